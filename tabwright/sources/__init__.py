"""Readers and writers for tables, CSV deliveries, models and job output directories."""
