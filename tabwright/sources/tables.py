"""Locate and read input tables for queries and jobs."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.columns import to_snake_case
from tabwright.sources.csv import QuarantineHandler, read_csv


class Source(NamedTuple):
    """A job's input path, with the ``read_csv`` options to use for CSV input."""

    path: str
    multi_line: bool = False
    quarantine: QuarantineHandler | None = None

    @classmethod
    def of(cls, source: "str | Source") -> "Source":
        return source if isinstance(source, cls) else cls(source)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named Parquet table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _contains_csv(spark: SparkSession, path: str) -> bool:
    if path.rstrip("/").endswith(".parquet"):
        return False
    files = spark.read.text(path).inputFiles()
    return any(".csv" in name.rsplit("/", 1)[-1].lower() for name in files)


def read_source(
    spark: SparkSession,
    source: str | Source,
    key_col: str,
    types: Mapping[str, str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a job's input from Parquet or from CSV with a header row.

    CSV headers are converted to snake case (``MonthlyCharges`` becomes ``monthly_charges``) and
    then mapped through ``aliases``. If a CSV lacks ``key_col``, the row number is used as the key.
    """
    path, multi_line, quarantine = Source.of(source)
    if not _contains_csv(spark, path):
        return spark.read.parquet(path)

    def normalize_header(header: str) -> str:
        name = to_snake_case(header)
        return (aliases or {}).get(name, name)

    types = {key_col: "bigint", **types}
    return read_csv(
        spark,
        path,
        types,
        position=key_col,
        rename=normalize_header,
        multi_line=multi_line,
        quarantine=quarantine,
    )
