"""Pack documents into training sequences, shortest pack first (Krell et al., 2021).

The packing plan is built from the histogram of piece lengths alone, so its size depends on the
sequence length rather than the corpus size. Each piece is assigned a slot in the plan by its rank
among pieces of the same length.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tabwright.execution import collect_bounded, materialize, create_small_df
from tabwright.llm import arrays
from tabwright.llm.corpus import select_texts
from tabwright.llm.subwords import ID_TYPE, SubwordEncoder
from tabwright.operators.ordering import BUCKET_COL, number_bucketed_rows

# The ordered contents of a pack, as (length, number of pieces of that length) pairs.
Pattern = tuple[tuple[int, int], ...]

SEQUENCE_LENGTH = 2048
# Pieces of the same length are ranked in slices; a single task then sums the slice sizes.
PIECES_PER_SLICE = 200
MAX_SLICES = 100_000

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_SCHEMA = "length long, first_rank long, pieces long, per_pack long, first_pack long, offset long"


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into full sequences and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32) per
    piece. A null or empty text yields one piece containing only ``eos_id``. Each row is treated as
    a separate document, even if its id is null or duplicated.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in SubwordEncoder(tokenizer_json).encode(batches):
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // sequence_length)
            doc_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
            start = (
                arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
                * sequence_length
            )
            length = np.minimum(doc_lengths[doc_idx] - start, sequence_length)
            pieces = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_lengths[doc_idx],
                "ids": arrays.to_binary_array(ids, arrays.lengths_to_offsets(length)),
            }
            yield pa.record_batch(pieces)

    return select_texts(docs).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def plan_packs(histogram: Mapping[int, int], sequence_length: int) -> Counter[Pattern]:
    """Compute the number of packs of each pattern needed for a histogram of piece lengths.

    Pieces are placed longest first into the currently shortest packs. Pieces that fit no existing
    pack go into new packs, with as many per pack as fit.
    """
    pack_heap: list[tuple[int, Pattern, int]] = []

    def push_packs(
        used: int, pattern: Pattern, n_packs: int, length: int, n_pieces: int
    ) -> None:
        if pattern and pattern[-1][0] == length:
            new_pattern = (*pattern[:-1], (length, pattern[-1][1] + n_pieces))
        else:
            new_pattern = (*pattern, (length, n_pieces))
        if n_packs and n_pieces:
            heapq.heappush(pack_heap, (used + length * n_pieces, new_pattern, n_packs))

    for length, remaining in sorted(histogram.items(), reverse=True):
        if not 0 < length <= sequence_length:
            raise ValueError(
                f"Cannot pack a piece of {length} into sequences of {sequence_length}"
            )
        while remaining and pack_heap and pack_heap[0][0] + length <= sequence_length:
            used, pattern, n_packs = heapq.heappop(pack_heap)
            if n_packs > remaining:
                heapq.heappush(pack_heap, (used, pattern, n_packs - remaining))
            push_packs(used, pattern, min(n_packs, remaining), length, 1)
            remaining -= min(n_packs, remaining)
        per_pack = sequence_length // length
        push_packs(0, (), remaining // per_pack, length, per_pack)
        push_packs(0, (), 1, length, remaining % per_pack)

    plan = Counter()
    for _, pattern, n_packs in sorted(pack_heap, reverse=True):
        plan[pattern] += n_packs
    return plan


def _assign_slots(plan: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Assign a range of piece ranks to each length in each pattern."""
    next_rank, first_pack = Counter(), 0
    for pattern, n_packs in plan.items():
        offset = 0
        for length, per_pack in pattern:
            yield length, next_rank[
                length
            ], n_packs * per_pack, per_pack, first_pack, offset
            next_rank[length] += n_packs * per_pack
            offset += length * per_pack
        first_pack += n_packs


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack rows by ``length``, adding or replacing the ``sequence_id`` and ``offset`` columns.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are
    ranked by a hash of the row, so the result does not depend on the partitioning.
    """
    payload = pieces.drop("sequence_id", "offset")
    staged = materialize(payload.select("length", struct("*").alias("piece")))
    counts = collect_bounded(
        staged.groupBy("length").count(), sequence_length, "piece lengths"
    )
    histogram = dict(counts)
    # Each length adds at most two patterns, of at most sqrt(2 * sequence_length) lengths each.
    slots = create_small_df(
        pieces.sparkSession,
        _assign_slots(plan_packs(histogram, sequence_length)),
        _SLOT_SCHEMA,
    )

    n_slices = math.ceil(max(histogram.values(), default=1) / PIECES_PER_SLICE)
    hashed = staged.withColumn("order", xxhash64("piece"))
    bucketed = hashed.withColumn(
        BUCKET_COL, pmod("order", lit(min(n_slices, MAX_SLICES)))
    )
    ranked = number_bucketed_rows(bucketed, ["length"], ["order"])

    rank_in_slot = col("row_no") - 1 - col("first_rank")
    return (
        ranked.join(broadcast(slots), "length")
        .filter((rank_in_slot >= 0) & (rank_in_slot < col("pieces")))
        .withColumn("place", rank_in_slot)
        .select(
            "piece.*",
            expr("first_pack + place div per_pack").alias("sequence_id"),
            expr("offset + place % per_pack * length").alias("offset"),
        )
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens`` before padding, the ``offsets`` of its pieces, and
    ``ids``. A sequence is padded to ``sequence_length`` unless its length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = rpad(ids, sequence_length * ID_TYPE.itemsize, padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )
