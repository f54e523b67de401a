"""Stratified splits and folds with exact class counts.

Rows are ordered by the MD5 hash of a seed and their unique key, so assignments are deterministic
across clusters and can be reproduced in any SQL engine. Rows with a null label are dropped.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, md5, substring, when

from tabwright.execution import collect_bounded
from tabwright.functions.categories import recode
from tabwright.operators.ordering import (
    BUCKET_COL,
    number_bucketed_rows,
    get_bucket_count,
)

SPLIT_COL = "split"
FOLD_COL = "fold"
MAX_CLASSES = 100
DIGEST_DIGITS = 32
DIGITS_PER_SCAN = 3

Quota = Callable[[Mapping[int, int], Fraction], dict[int, int]]


def _hash_key(key_col: str, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), col(key_col).cast("string")))


def proportional_quota(sizes: Mapping[int, int], share: Fraction) -> dict[int, int]:
    """Round the training size down and allocate it to classes by the largest remainder method."""
    n_rows = sum(sizes.values())
    n_train = math.floor(share * n_rows)
    quota = {label: n_train * size // n_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(n_train * sizes[label] % n_rows), label)
    )
    for label in by_remainder[: n_train - sum(quota.values())]:
        quota[label] += 1
    return quota


def ceiling_quota(sizes: Mapping[int, int], share: Fraction) -> dict[int, int]:
    """Round the training size of each class up."""
    return {label: math.ceil(share * size) for label, size in sizes.items()}


def _count_hash_prefixes(
    hashed_df: DataFrame, prefix_len: int
) -> dict[int, dict[str, int]]:
    """Count rows per class and hash prefix of length ``prefix_len``, in ascending prefix order."""
    counts_df = hashed_df.groupBy("label", substring("digest", 1, prefix_len)).count()
    limit = MAX_CLASSES * 16**DIGITS_PER_SCAN
    counts: dict[int, dict[str, int]] = {}
    for label, prefix, n in sorted(
        collect_bounded(counts_df, limit, "strata; is the label a class?")
    ):
        counts.setdefault(label, {})[prefix] = n
    return counts


def _find_hash_cutoffs(
    hashed_df: DataFrame, share: Fraction, quota: Quota
) -> dict[int, str]:
    """Find each class's cutoff: hashes that sort below it are training rows, the rest test rows.

    Each scan counts rows by a longer hash prefix, restricted to the prefix that exceeded the
    remaining training quota in the previous scan. This avoids shuffling or sorting the input rows.
    """
    prefix_len = DIGITS_PER_SCAN
    counts = _count_hash_prefixes(hashed_df, prefix_len)
    remaining = quota(
        {label: sum(by_prefix.values()) for label, by_prefix in counts.items()}, share
    )
    hash_upper_bound = "g"
    cutoffs = dict.fromkeys(counts, hash_upper_bound)
    while True:
        for label, by_prefix in counts.items():
            for prefix, n in by_prefix.items():
                if n > remaining[label]:
                    cutoffs[label] = prefix
                    break
                remaining[label] -= n
        unresolved = {label: cutoffs[label] for label in counts if remaining[label]}
        if not unresolved:
            return cutoffs
        if prefix_len >= DIGEST_DIGITS:
            raise ValueError("The key of a stratified split must be unique")
        prefix_len += DIGITS_PER_SCAN
        boundary_df = hashed_df.filter(
            col("digest").startswith(recode(col("label"), unresolved))
        )
        counts = _count_hash_prefixes(boundary_df, prefix_len)


def stratified_split(
    df: DataFrame,
    key_col: str,
    label_col: str,
    train_fraction: float = 0.75,
    seed: int = 42,
    quota: Quota = proportional_quota,
) -> DataFrame:
    """Add ``split``: 'train' for each class's first ``train_fraction`` by hash, else 'test'."""
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, not {train_fraction}"
        )
    labelled_df = df.filter(col(label_col).isNotNull())
    key_hash = _hash_key(key_col, seed)
    hashed_df = labelled_df.select(
        col(label_col).alias("label"), key_hash.alias("digest")
    )
    cutoff = recode(
        col(label_col),
        _find_hash_cutoffs(hashed_df, Fraction(str(train_fraction)), quota),
    )
    return labelled_df.withColumn(
        SPLIT_COL, when(key_hash < cutoff, "train").otherwise("test")
    )


def get_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test DataFrames based on the ``split`` column."""
    is_train = col(SPLIT_COL) == "train"
    return df.filter(is_train).drop(SPLIT_COL), df.filter(~is_train).drop(SPLIT_COL)


def with_shuffled_row_numbers(
    df: DataFrame, key_col: str, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_no``, a 1-based row number within each group, in reproducible random order."""
    prefix_len = math.ceil(math.log(get_bucket_count(df), 16))
    hashed_df = df.withColumn("_digest", _hash_key(key_col, seed))
    bucketed_df = hashed_df.withColumn(BUCKET_COL, substring("_digest", 1, prefix_len))
    return number_bucketed_rows(bucketed_df, by, ["_digest", key_col]).drop(
        "_digest", "group_size"
    )


def assign_stratified_folds(
    df: DataFrame, key_col: str, label_col: str, n_folds: int = 5, seed: int = 42
) -> DataFrame:
    """Add a 1-based ``fold`` column, assigned round-robin within each class in hash order."""
    numbered_df = with_shuffled_row_numbers(
        df.filter(col(label_col).isNotNull()), key_col, seed, by=[label_col]
    )
    return numbered_df.withColumn(
        FOLD_COL, ((col("row_no") - 1) % n_folds + 1).cast("int")
    ).drop("row_no")


def get_fold_train_test(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training rows (all other folds) and the held-out rows for ``fold``."""
    return df.filter(col(FOLD_COL) != fold), df.filter(col(FOLD_COL) == fold)
