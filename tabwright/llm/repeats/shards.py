"""Range-partition a corpus into numbered shards of roughly equal size.

Documents are ordered by ``doc_id``, nulls last. Ties between rows with the same ID are broken by a
hash of the text.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, xxhash64

from tabwright.execution import materialize
from tabwright.llm import arrays
from tabwright.llm.corpus import select_texts
from tabwright.operators.ordering import (
    with_running_totals,
    compute_bucket_boundaries,
    with_range_buckets,
)

# Caps the shard boundary list sent to every task at 64 MiB. Larger corpora get larger shards.
MAX_SHARDS = 1 << 22

_SORT_COLUMNS = ["place", "tie"]
_MAX_SORT_KEY = 2**63 - 1
_ROW_BYTES = 32


class Shards(NamedTuple):
    """A sharded corpus.

    Each row of ``parts`` contains a ``shard`` ID below ``count`` and compressed ``documents``.
    """

    parts: DataFrame
    count: int
    size: int


def shard_corpus(docs: DataFrame, shard_bytes: int) -> Shards:
    """Split the corpus wherever its cumulative size crosses a multiple of ``shard_bytes``."""
    keyed_docs = select_texts(docs).withColumns(
        {"place": coalesce("doc_id", lit(_MAX_SORT_KEY)), "tie": xxhash64("text")}
    )
    doc_sizes = materialize(
        keyed_docs.select(
            *_SORT_COLUMNS, (octet_length("text") + _ROW_BYTES).alias("n")
        )
    )
    total_bytes = doc_sizes.agg(F.sum("n")).first()[0] or 0
    size = max(shard_bytes, math.ceil(total_bytes / MAX_SHARDS))
    boundaries = _cuts(doc_sizes, size)

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = np.searchsorted(boundaries, _sort_keys(batch)).astype(np.int32)
            order = np.argsort(shard_ids, kind="stable")
            offsets = arrays.run_offsets(arrays.run_start_mask(shard_ids[order]))
            parts = [
                _compress(batch.take(order[start:end]))
                for start, end in pairwise(offsets)
            ]
            documents = pa.array(parts, pa.binary())
            yield pa.record_batch(
                {"shard": shard_ids[order[offsets[:-1]]], "documents": documents}
            )

    return Shards(
        keyed_docs.mapInArrow(split_by_shard, "shard int, documents binary"),
        len(boundaries) + 1,
        size,
    )


def read_shard(parts: pa.Table) -> pa.Table:
    """Read all parts of one shard into a sorted table of ``doc_id`` and ``text``."""
    tables = [
        pa.ipc.open_stream(part.as_buffer()).read_all() for part in parts["documents"]
    ]
    sorted_docs = pa.concat_tables(tables).sort_by(
        [(name, "ascending") for name in _SORT_COLUMNS]
    )
    return sorted_docs.select(["doc_id", "text"])


def _cuts(doc_sizes: DataFrame, size: int) -> np.ndarray:
    """Return the shard boundaries: the sort key of the last document in each full shard."""
    sort_key = col("place")
    totals = with_running_totals(
        with_range_buckets(
            doc_sizes, sort_key, compute_bucket_boundaries(doc_sizes, sort_key)
        ),
        [],
        _SORT_COLUMNS,
        ["n"],
    )
    is_boundary = expr(f"n_so_far div {size} > (n_so_far - n) div {size}")
    return np.unique(
        _sort_keys(totals.filter(is_boundary).select(*_SORT_COLUMNS).toArrow())
    )


def _sort_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.rec.fromarrays(
        [rows[name].to_numpy() for name in _SORT_COLUMNS], names=_SORT_COLUMNS
    )


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
