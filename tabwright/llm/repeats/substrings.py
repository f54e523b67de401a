"""Remove duplicate word sequences using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, so every window contains a full
block. Only these anchor blocks are indexed, and every rolling block of the corpus probes the index.
Each hit is extended word by word in both directions against the first anchor with the same hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabwright.llm import arrays
from tabwright.llm.arrays import ArrowColumn
from tabwright.llm.repeats.exchange import remove_repeats
from tabwright.llm.words import Words, sequence_hashes

SHARD_BYTES = 4 * 1024**2


def remove_repeated_words(
    docs: DataFrame, window: int = 20, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. "Earlier" means in a
    document with a smaller ID (nulls last), or at a lower position in the same document. Windows
    are matched against the original input. Rows with the same ID are separate documents in a
    deterministic order, so the second of two identical rows has its words removed. Texts shorter
    than a window are unchanged.

    Returns per row: ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the maximal removed ranges
    of word positions) and ``text``, without the removed words and their trailing whitespace.
    """
    return remove_repeats(docs, BlockHashMatcher(window), shard_bytes).select(
        "doc_id",
        col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        col("kept").cast("string").alias("text"),
    )


@dataclass(frozen=True)
class BlockHashMatcher:
    """A matcher that uses hashes of word blocks as keys."""

    width: int
    settles_own_shard = False

    @property
    def block(self) -> int:
        return (self.width + 1) // 2

    def units(self, texts: ArrowColumn) -> Words:
        return Words(texts)

    def keys(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = np.maximum(np.diff(words.offsets) - self.block + 1, 0)
        positions = arrays.concat_ranges(words.offsets[:-1], counts)
        is_anchor = (
            positions - np.repeat(words.offsets[:-1], counts)
        ) % self.block == 0
        return (
            positions,
            sequence_hashes(words.hashes(), self.block)[positions],
            is_anchor,
        )

    def windows_at(
        self, words: Words, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of candidate window starts for each block.

        A window is a candidate if the block could be the first anchor in its first occurrence.
        """
        doc_indices = arrays.segment_ids_at(words.offsets, positions)
        range_starts = np.maximum(
            positions - self.block + 1, words.offsets[doc_indices]
        )
        return (
            range_starts,
            np.minimum(positions, words.offsets[doc_indices + 1] - self.width) + 1,
        )

    def index(self, words: Words) -> "AnchorIndex":
        return AnchorIndex(self, words)

    def cut(
        self, texts: ArrowColumn, words: Words, removal_mask: np.ndarray
    ) -> pa.Array:
        data, byte_offsets = arrays.unpack(texts)
        removed_indices = np.flatnonzero(removal_mask)
        doc_indices = arrays.segment_ids_at(words.offsets, removed_indices)
        # Words adds a space after each text, so subtract the document index to get source offsets.
        next_starts = (
            np.append(words.starts, len(words.data))[removed_indices + 1] - doc_indices
        )
        ends = np.minimum(next_starts, byte_offsets[doc_indices + 1])
        starts = words.starts[removed_indices] - doc_indices
        removed_bytes = arrays.sums(
            ends - starts, np.searchsorted(removed_indices, words.offsets)
        )
        cleaned_data = data[~arrays.span_mask(starts, ends, len(data))]
        return arrays.to_binary_array(
            cleaned_data, byte_offsets - arrays.lengths_to_offsets(removed_bytes)
        )


class AnchorIndex:
    """An index from each block hash to its first anchor in one shard."""

    def __init__(self, matcher: BlockHashMatcher, words: Words):
        self._matcher, self._words = matcher, words
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        self._blocks = positions, keys, is_anchor = matcher.keys(words)
        self._keys, first_indices = np.unique(keys[is_anchor], return_index=True)
        self._anchors = positions[is_anchor][first_indices]

    def own_repeats(self) -> tuple[np.ndarray, np.ndarray]:
        hits, anchors = self._probe(*self._blocks[:2])
        hits, anchors = hits[anchors < hits], anchors[anchors < hits]
        is_duplicate = self._extend(self._words, self._codes, hits, anchors)
        is_candidate = _in_ranges(
            *self._matcher.windows_at(self._words, hits), len(is_duplicate)
        )
        return np.flatnonzero(is_duplicate), np.flatnonzero(
            is_candidate & ~is_duplicate
        )

    def holds(self, excerpts: Words, starts: np.ndarray) -> np.ndarray:
        codes = pc.fill_null(
            pc.index_in(excerpts.strings(), self._vocabulary), -1
        ).to_numpy()
        hits, anchors = self._probe(*self._matcher.keys(excerpts)[:2])
        return self._extend(excerpts, codes, hits, anchors)[starts]

    def _probe(
        self, positions: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hit_indices, anchor_indices = arrays.find_in_sorted(self._keys, keys)
        return positions[hit_indices], self._anchors[anchor_indices]

    def _extend(
        self, words: Words, codes: np.ndarray, hits: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Extend each hit to an exact match and return a mask of the matched window starts.

        Long matches have a hit in every block, so extension is capped and the adjacent hit covers
        the rest. This avoids rescanning the same words.
        """
        width = self._matcher.width
        local_offsets = self._words.offsets
        hit_docs = arrays.segment_ids_at(words.offsets, hits)
        anchor_docs = arrays.segment_ids_at(local_offsets, anchors)

        def count_matching_words(
            start_offset: int, step: int, max_lengths: np.ndarray
        ) -> np.ndarray:
            lengths = np.zeros(len(hits), np.int64)
            active = np.flatnonzero(max_lengths > 0)
            while len(active):
                shift = start_offset + step * lengths[active]
                active = active[
                    codes[hits[active] + shift] == self._codes[anchors[active] + shift]
                ]
                lengths[active] += 1
                active = active[lengths[active] < max_lengths[active]]
            return lengths

        max_left = np.minimum(
            hits - words.offsets[hit_docs], anchors - local_offsets[anchor_docs]
        )
        max_right = np.minimum(
            words.offsets[hit_docs + 1] - hits, local_offsets[anchor_docs + 1] - anchors
        )
        starts = hits - count_matching_words(
            -1, -1, np.minimum(max_left, self._matcher.block - 1)
        )
        ends = hits + count_matching_words(0, 1, np.minimum(max_right, width))
        return _in_ranges(starts, ends - width + 1, len(codes))


def _in_ranges(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return arrays.span_mask(starts[starts < ends], ends[starts < ends], size)
