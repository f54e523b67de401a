"""Skew-resistant joins to lookup tables with one row per join key."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tabwright.execution import create_small_df, get_parallelism

MAX_BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 * 1024**2
ROWS_PER_SALT = 100_000
# Only the most frequent keys are salted. Any key past this limit holds under 0.01% of the rows.
MAX_SALTED_KEYS = 10_000


def can_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame to check whether its row count and size are within the broadcast limits."""
    if df.count() > MAX_BROADCAST_ROWS:
        return False
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for data whose size Spark would underestimate, such as long arrays."""
    return df.hint("merge")


def lookup_join(facts: DataFrame, details: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``details`` with a broadcast join if it is small enough, otherwise a salted join."""
    return choose_join_strategy(details)(facts, details, keys)


def choose_join_strategy(details: DataFrame) -> Callable[..., DataFrame]:
    """Return the join function ``lookup_join`` would use, for repeated joins to the same table."""
    return _broadcast_join if can_broadcast(details) else salted_join


def _broadcast_join(
    facts: DataFrame, details: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return facts.join(broadcast(details), list(keys), "left")


def salted_join(
    facts: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join ``details``, salting hot keys to spread their fact rows across several tasks."""
    spark = facts.sparkSession
    key_hash = xxhash64(*keys).alias("_key_hash")
    hot_key_counts = (
        facts.groupBy(key_hash)
        .count()
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"))
        .limit(MAX_SALTED_KEYS)
        .collect()
    )
    if not hot_key_counts:
        return facts.join(disable_broadcast(details), list(keys), "left")

    max_salts = 4 * get_parallelism(spark)
    salt_counts = [
        (key, min(math.ceil(n / rows_per_salt), max_salts)) for key, n in hot_key_counts
    ]
    hot_keys_df = broadcast(
        create_small_df(spark, salt_counts, "_key_hash long, _salts long")
    )
    n_salts = coalesce("_salts", lit(1))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys_df, "_key_hash", "left")
            .drop("_key_hash")
        )

    # Derive the salt from the row contents and partition ID, so it is deterministic across task
    # retries and identical rows from different partitions are still spread out.
    salt = pmod(xxhash64("*", spark_partition_id()), n_salts)
    salted_df = with_salt_count(facts).withColumn("_salt", salt)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    replicated_df = (
        with_salt_count(details).withColumn("_salt", all_salts).drop("_salts")
    )
    joined_df = salted_df.drop("_salts").join(
        disable_broadcast(replicated_df), [*keys, "_salt"], "left"
    )
    return joined_df.drop("_salt")
