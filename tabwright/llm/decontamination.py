"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each item window is represented as a set of (shingle, offset) pairs. A document span that contains
m of those n shingles must contain one of the n - m + 1 that are rarest in the corpus. Only these
prefix tokens are used as join keys, so common phrases generate no candidates unless a window has
nothing rarer. A Bloom filter prunes the remaining corpus shingles before the join, so the
benchmark can be of any size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    flatten,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    when,
)

from tabwright.execution import collect_bounded, materialize
from tabwright.llm import arrays
from tabwright.llm.bloom import BloomFilter
from tabwright.llm.corpus import ROW_KEY_TYPE, select_keyed_texts, anti_join_documents
from tabwright.llm.words import (
    LOWER_ALPHANUMERIC_WORDS,
    Words,
    sequence_hashes,
    slice_batches,
)
from tabwright.operators.joins import lookup_join

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

_WINDOW_SCHEMA = "item_id string, phrase string, width long, tokens array<long>"
_PROBE_SCHEMA = (
    f"key {ROW_KEY_TYPE}, n_words long, token long, position long, context string"
)


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    window_size: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Find where windows of benchmark ``items`` (``item_id``, ``text``) occur in documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_size`` consecutive words of an item, or the whole item if it is shorter; items with
    no words have no windows. A window matches an equally long document span if at least a
    ``containment`` fraction of its shingles appear at the same offsets, so 1 means an exact match.

    Returns one row per input row, including null or duplicate ids: ``key``, ``doc_id``,
    ``n_words``, ``hit_words`` (sorted word positions covered by any match) and ``item_ids``
    (distinct, sorted as strings). Items with a null id produce hits but are not listed.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    texts = select_keyed_texts(docs)
    windows = materialize(_build_item_windows(items, window_size))
    width_rows = collect_bounded(
        windows.select("width").distinct(), SHINGLE_WORDS, "shingle widths"
    )
    widths = [row.width for row in width_rows]

    prefixes = materialize(_select_prefix_tokens(windows, texts, widths, containment))
    probes = materialize(
        _probe(texts, BloomFilter.of(prefixes, "token"), widths, window_size)
    )
    matches = _verify_matches(
        probes.filter(col("token").isNotNull()), prefixes, window_size
    )
    hits = matches.groupBy("key").agg(
        sort_array(array_distinct(flatten(collect_set("words")))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    doc_lengths = probes.filter(col("token").isNull()).select("key", "n_words")
    return lookup_join(doc_lengths, materialize(hits), ["key"]).select(
        "key",
        "key.doc_id",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain a window of any benchmark item, leaving other rows unchanged."""
    overlaps = find_overlaps(docs, items, window_size)
    return anti_join_documents(docs, overlaps.filter(F.size("hit_words") > 0))


def _build_item_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Return the distinct windows of each item, with their shingle hashes in order."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"], LOWER_ALPHANUMERIC_WORDS)
            hashes = words.hashes()
            word_counts = np.diff(words.offsets)
            for size in range(1, window_size + 1):
                window_counts = np.where(
                    np.minimum(word_counts, window_size) == size,
                    word_counts - size + 1,
                    0,
                )
                starts = arrays.concat_ranges(words.offsets[:-1], window_counts)
                width = min(size, SHINGLE_WORDS)
                shingle_counts = np.full(len(starts), size - width + 1)
                tokens = sequence_hashes(hashes, width)[
                    arrays.concat_ranges(starts, shingle_counts)
                ]
                columns = {
                    "item_id": batch["item_id"].take(
                        arrays.segment_ids_at(words.offsets, starts)
                    ),
                    "phrase": _to_string_array(words.passages(starts, starts + size)),
                    "width": np.full(len(starts), width),
                    "tokens": arrays.to_list_array(
                        tokens.view(np.int64), arrays.lengths_to_offsets(shingle_counts)
                    ),
                }
                yield pa.record_batch(columns)

    texts = items.select(col("item_id").cast("string"), "text")
    return texts.mapInArrow(extract_windows, _WINDOW_SCHEMA).distinct()


def _to_string_array(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).view(pa.string())


def _filter_shingles(
    words: Words, bloom_filter: BloomFilter, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, yield the hashes and positions of the shingles that pass the Bloom filter."""
    hashes = words.hashes()
    for width in widths:
        starts = arrays.window_starts(words.offsets, width)
        tokens = sequence_hashes(hashes, width)[starts]
        is_candidate = bloom_filter.passes(tokens)
        yield tokens[is_candidate].view(np.int64), starts[is_candidate]


def _select_prefix_tokens(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int], containment: float
) -> DataFrame:
    """Select each window's rarest shingles in the corpus, enough that any match contains one."""
    shingles = windows.select(
        "item_id",
        "phrase",
        "width",
        F.size("tokens").alias("n_shingles"),
        ceil(F.round(F.size("tokens") * containment, 9)).alias("needed"),
        posexplode("tokens").alias("offset", "token"),
    )
    bloom_filter = BloomFilter.of(shingles, "token")

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"], LOWER_ALPHANUMERIC_WORDS)
            for tokens, _ in _filter_shingles(words, bloom_filter, widths):
                yield pa.record_batch(
                    list(np.unique(tokens, return_counts=True)), ["token", "n"]
                )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "token long, n long"
    )
    frequencies = materialize(
        partial_counts.groupBy("token").agg(F.sum("n").alias("frequency"))
    )
    by_frequency = Window.partitionBy("item_id", "phrase").orderBy(
        "frequency", "token", "offset"
    )
    return (
        lookup_join(shingles, frequencies, ["token"])
        .withColumn("rarity", row_number().over(by_frequency))
        .filter(col("rarity") <= col("n_shingles") - col("needed") + 1)
        .drop("rarity", "frequency")
    )


def _probe(
    texts: DataFrame, bloom_filter: BloomFilter, widths: Sequence[int], window_size: int
) -> DataFrame:
    """Emit a null-token row per document, and a row per candidate prefix token with its context."""

    def scan_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "n_words", "token", "position", "context"]
        for batch in slice_batches(batches):
            words = Words(batch["text"], LOWER_ALPHANUMERIC_WORDS)
            word_counts = np.diff(words.offsets)
            null_columns = [
                pa.nulls(len(batch), dtype)
                for dtype in (pa.int64(), pa.int64(), pa.string())
            ]
            yield pa.record_batch([batch["key"], word_counts, *null_columns], names)
            for tokens, starts in _filter_shingles(words, bloom_filter, widths):
                doc_idx = arrays.segment_ids_at(words.offsets, starts)
                doc_starts = words.offsets[doc_idx]
                doc_ends = words.offsets[doc_idx + 1]
                context_bounds = np.maximum(
                    starts - window_size, doc_starts
                ), np.minimum(starts + window_size, doc_ends)
                columns = [
                    word_counts[doc_idx],
                    tokens,
                    starts - doc_starts,
                    _to_string_array(words.passages(*context_bounds)),
                ]
                yield pa.record_batch([batch["key"].take(doc_idx), *columns], names)

    return texts.mapInArrow(scan_documents, _PROBE_SCHEMA)


def _verify_matches(
    probes: DataFrame, prefixes: DataFrame, window_size: int
) -> DataFrame:
    """Verify candidates by aligning each window on its prefix token and comparing actual words."""
    start = col("position") - col("offset")
    end = start + col("n_shingles") + col("width") - 1
    start_in_context = least("position", lit(window_size)) - col("offset")

    def shingle_matches(shingle_pos: Column) -> Column:
        doc_shingle = F.slice("context", start_in_context + shingle_pos, "width")
        return doc_shingle == F.slice("phrase", shingle_pos, "width")

    n_matching = F.size(F.filter(sequence(lit(1), "n_shingles"), shingle_matches))
    in_bounds = (start >= 0) & (end <= col("n_words"))
    return (
        lookup_join(probes, prefixes, ["token"])
        .withColumns({name: split(name, " ") for name in ("context", "phrase")})
        .filter(when(in_bounds, n_matching) >= col("needed"))
        .select("key", "item_id", sequence(start, end - 1).alias("words"))
    )
