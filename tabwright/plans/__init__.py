"""Predefined queries and jobs, composed from the operators.

A query takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns a DataFrame.
Queries that also write files take an optional ``output`` directory, which defaults to a new one
under ``spark.checkpoint.dir``. A job, ``run_...(spark, source, output)``, reads one table or an
equivalent CSV with a header row and writes a directory of reports, tables and models.

The ``*_sql`` modules are DuckDB SQL reference implementations, which the tests compare against.
"""
