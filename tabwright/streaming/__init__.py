"""Structured Streaming file sources and Parquet upsert sinks."""
