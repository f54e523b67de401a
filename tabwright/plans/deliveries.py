"""Validation, schema inference and loading of CSV files delivered to the ``export_lines`` table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, struct, when

from tabwright.execution import new_scratch_path
from tabwright.functions.categories import recode
from tabwright.functions.text import nullify_missing, to_boolean, to_whole_number
from tabwright.operators.prepare import coerce_numbers
from tabwright.plans import creatures
from tabwright.plans.cells import samples
from tabwright.plans.churn import subscribers
from tabwright.plans.wine import measures
from tabwright.sources.deliveries import Deliveries
from tabwright.sources.runs import RunFolder
from tabwright.sources.tables import read_table

logger = logging.getLogger(__name__)

LABEL_COLUMNS = {
    "cells": samples.CLASS_CODE,
    "churn": subscribers.LABEL,
    "wine": measures.QUALITY,
}


def read_deliveries(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> Deliveries:
    """Read the delivered files, optionally filtered to one folder."""
    lines = read_table(spark, data_dir, "export_lines")
    return Deliveries(lines.filter(col("folder") == folder) if folder else lines)


def csv_file_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each file's columns, records and rejected lines, and check for its label column.

    Rejected lines are written to the 'quarantine' table with their file and rejection reason.
    """
    deliveries = read_deliveries(spark, data_dir)
    run = RunFolder(spark, output or new_scratch_path(spark, "delivery-check"))
    rejected = run.write_table("quarantine", deliveries.rejected_lines())
    label_name = recode(col("folder"), LABEL_COLUMNS)
    has_label = when(
        label_name.isNotNull(), array_contains("header", label_name).eqNullSafe(True)
    )
    return (
        deliveries.summary(rejected).withColumn("has_label", has_label).drop("header")
    )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected line with its rejection reason so that the sender can fix it."""
    return read_deliveries(spark, data_dir).rejected_lines()


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from all of its values."""
    return read_deliveries(spark, data_dir).infer_schemas()


def csv_numeric_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that contain only unsigned numbers, and count and sum their values."""
    return read_deliveries(spark, data_dir).promote_numbers()


def report_rejected_tissue_files(deliveries: Deliveries, run: RunFolder) -> None:
    """List the files missing the class column in the 'refused_files' report."""
    rejected_files = deliveries.files_without(samples.CLASS_CODE)
    run.write_report("refused_files", rejected_files)
    if not rejected_files.isEmpty():
        logger.warning("Files without a class column were refused; see %s", run.path)


def cell_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the tissue files into one typed DataFrame.

    Files missing the class column are rejected and listed in the 'refused_files' report.
    """
    deliveries = read_deliveries(spark, data_dir, "cells")
    run = RunFolder(spark, output or new_scratch_path(spark, "tissue-load"))
    report_rejected_tissue_files(deliveries, run)
    columns = [*samples.GRADES, samples.CLASS_CODE]
    records = coerce_numbers(
        deliveries.records(columns, required=samples.CLASS_CODE), columns
    )
    return records.withColumn("class_recoded", samples.recode_class()).drop(
        samples.CLASS_CODE
    )


def churn_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subscriber files into one typed DataFrame, cleaned like the subscriber table."""
    features = [*subscribers.NUMERIC_COLUMNS, *subscribers.CATEGORICAL_COLUMNS]
    columns = [subscribers.CUSTOMER, *features, subscribers.LABEL]
    records = read_deliveries(spark, data_dir, "churn").records(columns)
    # Nest the lineage columns in a struct so that numeric and string cleaning skips them.
    with_lineage = records.select(
        struct("line_id", "file_name").alias("origin"), *columns
    )
    return subscribers.clean_records(with_lineage).select("origin.*", *columns)


def wine_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wine files into one typed DataFrame. Quality is null for files that lack it."""
    columns = [*measures.MEASURES, measures.QUALITY]
    return coerce_numbers(
        read_deliveries(spark, data_dir, "wine").records(columns), columns
    )


def creature_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster files into one typed DataFrame.

    Invalid numeric or boolean values become null, and the record is kept.
    """
    null_values = ("", "NA", "N/A", "NaN")
    parsers = {
        **dict.fromkeys(
            ("name", "type_1"), lambda text: nullify_missing(text, null_values)
        ),
        **dict.fromkeys(creatures.STATS, to_whole_number),
        "legendary": to_boolean,
    }
    records = read_deliveries(spark, data_dir, "creatures").records(list(parsers))
    return records.withColumns(
        {name: parse(col(name)) for name, parse in parsers.items()}
    )
