"""Exact training word counts and subword encoding for a corpus.

The most frequent words, which would be hot keys in a join, are encoded once and sent to the tasks
in a lookup table of bounded size. Only the remaining rare words are encoded on the fly and joined
to their counts.
"""

import math
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    log10,
    posexplode,
    struct,
    when,
)
from tokenizers import Tokenizer

from tabwright.execution import materialize
from tabwright.llm import arrays
from tabwright.llm.corpus import ROW_KEY_TYPE
from tabwright.llm.subwords import SubwordEncoder
from tabwright.llm.words import LOWER_WORDS, Words, index_words, slice_batches
from tabwright.operators.joins import salted_join

# Limits on the slot count and word length keep the lookup table to about 50 MiB.
MAX_SLOTS = 1 << 21
_MAX_WORD_BYTES = 32

# The end-of-text token is counted as the empty word.
_END_TOKEN = b""
_ENCODED_SCHEMA = (
    f"key {ROW_KEY_TYPE}, training boolean, ids binary, "
    "n_words long, log_counts double, rare_words array<binary>"
)


class _FrequentWords(NamedTuple):
    """A direct-mapped hash table that resolves collisions by keeping the most frequent word."""

    hashes: np.ndarray
    log_counts: np.ndarray
    id_offsets: np.ndarray
    ids: np.ndarray

    def read(
        self, texts: pa.Array, encoder: SubwordEncoder, end_id: int
    ) -> dict[str, pa.Array]:
        """Encode texts with the lookup table, falling back to ``encoder`` for rare words.

        Returns per text: token ids, word count, the sum of log10(count + 1) over the words found in
        the table, and the words not found.
        """
        words = Words(texts, LOWER_WORDS)
        hashes = words.hashes()
        slots = (hashes & (len(self.hashes) - 1)).view(np.int64)
        rare_idx = np.flatnonzero(self.hashes.take(slots) != hashes)
        rare_words = words.strings(rare_idx)
        rare_ids, rare_offsets = encoder.encode_words(rare_words)

        starts = self.id_offsets.take(slots)
        log_counts = self.log_counts.take(slots)
        lengths = self.id_offsets[1:].take(slots) - starts
        lengths[rare_idx], log_counts[rare_idx] = np.diff(rare_offsets), 0
        offsets = arrays.lengths_to_offsets(lengths)
        ids = self.ids.take(arrays.concat_ranges(starts, lengths), mode="clip")
        ids[arrays.concat_ranges(offsets[rare_idx], lengths[rare_idx])] = rare_ids
        bounds = offsets[words.offsets]
        return {
            "ids": arrays.to_binary_array(
                np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            ),
            "n_words": np.diff(words.offsets),
            "log_counts": arrays.sums(log_counts, words.offsets),
            "rare_words": arrays.to_list_array(
                rare_words, np.searchsorted(rare_idx, words.offsets)
            ),
        }


class Lexicon:
    """Word counts from the ``training`` rows of a corpus, plus a subword tokenizer.

    Words are split on ASCII whitespace, with A-Z lowercased. Every text also gets an end-of-text
    token with id ``n_ids - 1``.
    """

    def __init__(self, texts: DataFrame, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.n_ids = max(Tokenizer.from_str(self._definition).get_vocab().values()) + 2
        self.id_type = np.min_scalar_type(self.n_ids)
        partial_counts = (
            texts.filter("training")
            .select("text")
            .mapInArrow(_count_words, "word binary, n long")
        )
        self._counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        )
        n_end_tokens = F.sum(when(col("word") == _END_TOKEN, col("n")))
        totals = self._counts.agg(F.sum("n"), count("*"), n_end_tokens).first()
        self._tokens, self._distinct, self._ends = (total or 0 for total in totals)

    def encode(self, texts: DataFrame, max_slots: int = MAX_SLOTS) -> DataFrame:
        """Replace ``text`` with its token ``ids`` and the columns required by ``with_baseline``."""
        frequent_words = self._frequent(max_slots)
        tokenizer_json = self._definition
        end_id = self.n_ids - 1

        def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = SubwordEncoder(tokenizer_json)
            for batch in slice_batches(batches):
                columns = frequent_words.read(batch["text"], encoder, end_id)
                yield pa.record_batch(
                    {"key": batch["key"], "training": batch["training"], **columns}
                )

        return texts.mapInArrow(encode_texts, _ENCODED_SCHEMA)

    def with_baseline(self, rows: DataFrame, encoded: DataFrame) -> DataFrame:
        """Add the unigram baseline score (with add-one smoothing) and its token counts.

        ``rows`` must have the ``key``, ``n_words`` and ``log_counts`` columns from ``encoded``.
        """
        rare_words = encoded.select(
            "key", posexplode("rare_words").alias("place", "word")
        )
        rows_per_key = count_if(col("place") == 0)
        rare_word_stats = (
            salted_join(rare_words, self._counts, ["word"])
            .groupBy("key")
            .agg(
                (count_if(col("n").isNull()) / rows_per_key)
                .cast("long")
                .alias("n_unknown"),
                (F.sum(log10(col("n") + 1)) / rows_per_key).alias("rare_logs"),
            )
        )
        joined = salted_join(rows, rare_word_stats, ["key"]).fillna(
            0, ["n_unknown", "rare_logs"]
        )
        n_tokens = col("n_words") + 1
        log_total = math.log10(self._tokens + self._distinct + 1)
        log_count_sum = (
            col("log_counts") + col("rare_logs") + math.log10(self._ends + 1)
        )
        baseline_columns = {
            "n_tokens": n_tokens,
            "n_known": col("n_words") - col("n_unknown") + int(self._ends > 0),
            "train_tokens": lit(self._tokens).cast("long"),
            "base_score": log_count_sum - n_tokens * log_total,
        }
        return joined.withColumns(baseline_columns).drop(
            "n_words", "log_counts", "n_unknown", "rare_logs"
        )

    def _frequent(self, max_slots: int) -> _FrequentWords:
        n_slots = 1 << (min(8 * self._distinct + 1, max_slots).bit_length() - 1)
        tokenizer_json = self._definition
        id_type = self.id_type

        def add_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "hash", Words(batch["word"]).hashes().view(np.int64)
                )

        def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = SubwordEncoder(tokenizer_json)
            for batch in batches:
                ids, offsets = encoder.encode_words(batch["word"])
                packed_ids = arrays.to_binary_array(ids.astype(id_type), offsets)
                yield batch.drop_columns("word").append_column("ids", packed_ids)

        top_words = (
            self._counts.filter(length("word").between(1, _MAX_WORD_BYTES))
            .mapInArrow(add_hashes, "word binary, n long, hash long")
            .groupBy(col("hash").bitwiseAND(n_slots - 1))
            .agg(F.max(struct("n", "hash", "word")).alias("winner"))
            .select("winner.*")
            .mapInArrow(encode_words, "n long, hash long, ids binary")
            .toArrow()
        )
        slots = top_words["hash"].to_numpy() & (n_slots - 1)
        hashes = ~np.arange(n_slots)
        log_counts = np.zeros(n_slots)
        lengths = np.zeros(n_slots, np.int32)
        hashes[slots], log_counts[slots] = top_words["hash"], np.log10(
            top_words["n"].to_numpy() + 1
        )
        ids, offsets = arrays.unpack(top_words["ids"].take(np.argsort(slots)), id_type)
        lengths[np.sort(slots)] = np.diff(offsets)
        id_offsets = arrays.lengths_to_offsets(lengths).astype(np.int32)
        return _FrequentWords(
            hashes.view(np.uint64), log_counts, id_offsets, np.pad(ids, (0, 1))
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, slices in index_words(batches, LOWER_WORDS):
        counts = np.zeros(len(words), np.int64)
        for texts in slices:
            np.add.at(counts, texts.codes, 1)
        yield from slice_batches(
            [pa.record_batch({"word": words, "n": counts})], column="word"
        )
        yield pa.record_batch(
            {"word": [_END_TOKEN], "n": [sum(len(t.offsets) - 1 for t in slices)]}
        )
