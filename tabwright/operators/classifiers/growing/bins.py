"""Feature binning. Rows with identical bins and labels are aggregated into one weighted record."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from tabwright.execution import freeze_gc, materialize, get_num_partitions
from tabwright.operators.arrow import as_matrix
from tabwright.operators.stage import FEATURES_COL

MAX_SUPPORTED_BINS = 256
# Only the bin thresholds are estimated from a sample. Trees are trained on all rows.
SAMPLE_ROWS = 10_000
MIN_BLOCK_ROWS = 16_384
MAX_BLOCK_ROWS = 262_144
# Small blocks share a task so that task startup overhead does not dominate.
MIN_TASK_ROWS = 131_072


class Blocks(NamedTuple):
    """A checkpoint of ``count`` blocks (``block``, ``rows``) that hold ``n_distinct`` records."""

    table: DataFrame
    count: int
    n_distinct: int


@dataclass(frozen=True)
class Bins:
    """Ascending ``thresholds`` per feature. A value's bin is the number of thresholds below it."""

    thresholds: list[list[float]]

    @classmethod
    def fit(cls, df: DataFrame, n_rows: int, max_bins: int, seed: int) -> "Bins":
        if not 2 <= max_bins <= MAX_SUPPORTED_BINS:
            raise ValueError(
                f"max_bins must lie between 2 and {MAX_SUPPORTED_BINS}, not {max_bins}"
            )
        sample = (
            df.select(FEATURES_COL)
            .sample(min(SAMPLE_ROWS / n_rows, 1.0), seed)
            .toArrow()
        )
        return cls(
            [
                _find_bin_thresholds(values, max_bins)
                for values in as_matrix(sample[FEATURES_COL]).T
            ]
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array(
            [len(feature_thresholds) + 1 for feature_thresholds in self.thresholds]
        )

    @cached_property
    def record(self) -> np.dtype:
        """The record dtype: bit-packed bins ``code``, ``label``, and a count or row index ``n``."""
        n_bytes = max(byte for byte, _, _ in self._packing) + 1
        return np.dtype([("code", "u1", (n_bytes,)), ("label", "u1"), ("n", "<i8")])

    @cached_property
    def _packing(self) -> list[tuple[int, int, int]]:
        """Each feature's byte index, bit shift and mask within a packed code."""
        used_bits = [0] * len(self.thresholds)
        packing = []
        for feature_thresholds in self.thresholds:
            bits = max(len(feature_thresholds).bit_length(), 1)
            byte = next(i for i, n_used in enumerate(used_bits) if n_used + bits <= 8)
            packing.append((byte, used_bits[byte], (1 << bits) - 1))
            used_bits[byte] += bits
        return packing

    def locate(self, matrix: np.ndarray) -> np.ndarray:
        """Map a feature matrix to bin indices of shape (n_features, n_rows)."""
        freeze_gc()
        columns = zip(self.thresholds, matrix.T, strict=True)
        return np.array(
            [np.searchsorted(*column).astype(np.uint8) for column in columns]
        )

    def unpack(self, records: np.ndarray) -> np.ndarray:
        """Unpack records into bin indices of shape (n_features, n_records)."""
        return self.decode(np.ascontiguousarray(records["code"].T))

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Decode (n_bytes, n_rows) packed codes into (n_features, n_rows) bin indices."""
        return np.array(
            [codes[byte] // (1 << shift) & mask for byte, shift, mask in self._packing]
        )

    def per_bin(self, byte_histograms: np.ndarray) -> np.ndarray:
        """Convert per-byte histograms (n_bytes, n, 256) to per-bin histograms (n, total_bins)."""
        feature_histograms = []
        for (byte, shift, mask), size in zip(self._packing, self.sizes, strict=True):
            by_bits = byte_histograms[byte].reshape(
                byte_histograms.shape[1], -1, mask + 1, 1 << shift
            )
            feature_histograms.append(np.einsum("lhbs->lb", by_bits[:, :, :size]))
        return np.hstack(feature_histograms)

    def each_block(self, tables: Iterable) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the block ID and records for each row of the given Arrow tables or batches."""
        freeze_gc()
        for table in tables:
            for block_id, payload in zip(
                table["block"].to_pylist(), table["rows"], strict=True
            ):
                yield block_id, np.frombuffer(payload.as_buffer(), self.record)

    def joined(self, blocks: pa.Table) -> np.ndarray:
        """Concatenate the records of the given blocks."""
        return np.frombuffer(b"".join(blocks["rows"].to_pylist()), self.record)

    def code(self, finite_only: bool = False) -> Column:
        """Return a binary column of each row's bit-packed feature bins."""

        @arrow_udf("binary")
        def pack(features: pa.Array) -> pa.Array:
            matrix = as_matrix(features)
            if finite_only and not np.isfinite(matrix).all():
                raise ValueError("The features of training rows must be finite")
            packed = np.zeros((*self.record["code"].shape, len(matrix)), np.uint8)
            for (byte, shift, _), bin_ids in zip(
                self._packing, self.locate(matrix), strict=True
            ):
                packed[byte] |= bin_ids << shift
            return as_binary(packed.T)

        return pack(FEATURES_COL)


def fold_rows(bins: Bins, coded: DataFrame, n_rows: int) -> Blocks:
    """Count rows per ``code`` and ``label`` and hash-partition them into deterministic blocks."""
    n_blocks = get_num_partitions(n_rows, MIN_BLOCK_ROWS, MAX_BLOCK_ROWS)

    def serialize_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("code", "ascending"), ("label", "ascending")])
        labels = rows["label"].to_numpy()
        records = np.zeros(len(rows), bins.record)
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("The labels of training rows must be 0 or 1")
        codes = np.frombuffer(b"".join(rows["code"].to_numpy()), np.uint8)
        records["code"] = codes.reshape(len(rows), -1)
        records["label"], records["n"] = labels, rows["count"].to_numpy()
        return pa.table(
            {
                "block": rows["block"][:1],
                "size": [len(rows)],
                "rows": [records.tobytes()],
            }
        )

    blocks_df = materialize(
        coded.groupBy("code", "label")
        .count()
        .withColumn("block", pmod(xxhash64("code"), lit(n_blocks)).cast("int"))
        .repartitionById(
            get_num_partitions(n_rows, MIN_TASK_ROWS, MAX_BLOCK_ROWS), "block"
        )
        .groupBy("block")
        .applyInArrow(serialize_block, "block int, size long, rows binary")
    )
    return Blocks(
        blocks_df.drop("size"), n_blocks, blocks_df.agg(F.sum("size")).first()[0]
    )


def as_binary(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a byte matrix to one binary value."""
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers).cast(
        pa.binary()
    )


def _find_bin_thresholds(values: np.ndarray, max_bins: int) -> list[float]:
    """Return midpoints between distinct values to use as bin thresholds.

    With more than ``max_bins`` distinct values, select those that give roughly equal-frequency bins.
    """
    distinct, counts = np.unique(values.astype(float), return_counts=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    if len(distinct) <= max_bins:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    thresholds = []
    target = stride = len(values) / max_bins
    for i, midpoint in enumerate(midpoints):
        if abs(cumulative_counts[i] - target) < abs(cumulative_counts[i + 1] - target):
            thresholds.append(midpoint)
            target += stride
    return thresholds
