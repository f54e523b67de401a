"""Helpers for selecting corpus columns and joining results back to documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from tabwright.execution import materialize
from tabwright.operators.joins import can_broadcast, disable_broadcast, salted_join
from tabwright.session import set_default

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# Spark's default 64 MiB batch is held in multiple copies, off-heap and in the Python worker.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = "2m"

_ROWS_PER_SALT = 32


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, replacing null text with an empty string.

    Also lowers the session's Arrow batch size unless it is already configured.
    """
    set_default(docs.sparkSession, _ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, _text_or_empty().alias("text"), *extra_cols)


def row_key() -> Column:
    """Build a composite key that handles null or duplicate IDs. Duplicate rows share a key."""
    text_hash = xxhash64(_text_or_empty())
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's ``row_key`` as ``key``, along with its ``text``."""
    return select_texts(docs).select(row_key().alias("key"), "text")


def select_training_texts(docs: DataFrame, is_training: Column) -> DataFrame:
    """Select ``key``, ``training`` and ``text``, treating a null ``is_training`` as false."""
    training = coalesce(is_training, lit(False)).alias("training")
    return select_texts(docs, training).select(
        row_key().alias("key"), "training", "text"
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join narrow lookup rows. They are cheap to replicate, so even small groups are salted."""
    return salted_join(df, lookup_df, join_keys, _ROWS_PER_SALT)


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys_df = materialize(keys.select("key"))
    right_df = (
        broadcast(keys_df) if can_broadcast(keys_df) else disable_broadcast(keys_df)
    )
    return docs.join(right_df, row_key() == right_df["key"], how)


def semi_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``row_key`` appears in the ``key`` column of ``keys``."""
    return _join_on_row_key(docs, keys, "left_semi")


def anti_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows matching ``keys``. Text is shuffled only if the keys are too large to broadcast."""
    return _join_on_row_key(docs, keys, "left_anti")
