"""Distributed training and scoring of Gini trees, with data and nodes kept in Spark tables."""
