"""Remove duplicate byte strings using suffix arrays.

Within a shard, equal strings are adjacent in the suffix array. Across shards, a string is looked up
by binary search in the suffix array of the first shard that contains its minimizer. The minimizer
is the minimum hash of the string's seeds (long substrings), so it is the same for every occurrence.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.llm import arrays
from tabwright.llm.arrays import ArrowColumn
from tabwright.llm.repeats.exchange import remove_repeats
from tabwright.llm.repeats.suffix_array import (
    common_prefixes,
    locate,
    strings,
    build_suffix_array,
)

SHARD_BYTES = 2 * 1024**2

_HASH_BATCH_SIZE = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in an earlier document.

    Texts are compared as UTF-8 bytes, and substrings never cross document boundaries. Substrings
    are matched against the original input, and repeats within one document are retained. "Earlier"
    means a smaller ID (nulls last). Rows with the same ID are separate documents in a deterministic
    order, so the second of two identical rows has its bytes removed. Texts shorter than ``length``
    are unchanged.

    Returns per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed byte
    ranges) and ``kept``, the remaining bytes. A span may begin or end inside a multibyte character.
    """
    cleaned = remove_repeats(docs, SuffixArrayMatcher(length), shard_bytes)
    return cleaned.withColumnRenamed("n_units", "n_bytes")


class Bytes(NamedTuple):
    """The concatenated bytes of multiple texts, with their offsets."""

    data: np.ndarray
    offsets: np.ndarray

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        return [
            data[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]


@dataclass(frozen=True)
class SuffixArrayMatcher:
    """A matcher keyed by minimizer. Each position is a range of windows that share a minimizer."""

    width: int
    settles_own_shard = True

    def __post_init__(self):
        if self.width < 8:
            raise ValueError("Repeated strings must have at least 8 bytes")

    def units(self, texts: ArrowColumn) -> Bytes:
        return Bytes(*arrays.unpack(texts))

    def keys(self, units: Bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        minimizers = _minimizers(units.data, self.width)
        is_full_window = _full_window_mask(units.offsets, self.width)[: len(minimizers)]
        run_offsets = arrays.run_offsets(
            arrays.run_start_mask(minimizers, is_full_window)
        )
        runs = np.column_stack([run_offsets[:-1], run_offsets[1:]])[
            is_full_window[run_offsets[:-1]]
        ]
        return runs, arrays.mix64(minimizers[runs[:, 0]]), np.ones(len(runs), bool)

    def windows_at(
        self, units: Bytes, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return positions[:, 0], positions[:, 1]

    def index(self, units: Bytes) -> "SuffixIndex":
        return SuffixIndex(units, self.width)

    def cut(
        self, texts: ArrowColumn, units: Bytes, removal_mask: np.ndarray
    ) -> pa.Array:
        cumulative_removed = arrays.lengths_to_offsets(
            arrays.sums(removal_mask, units.offsets)
        )
        return arrays.to_binary_array(
            units.data[~removal_mask], units.offsets - cumulative_removed
        )


class SuffixIndex:
    """An index of a shard's suffixes that start a full window, sorted and grouped by window."""

    def __init__(self, texts: Bytes, width: int):
        self._texts, self._width = texts, width
        order = build_suffix_array(texts.data, width)
        self._whole = _full_window_mask(texts.offsets, width)
        self._suffixes = order.compress(self._whole.take(order))
        self._heads = _differs_from_previous(texts.data, self._suffixes, width)

    def own_repeats(self) -> tuple[np.ndarray, np.ndarray]:
        has_duplicates = ~(self._heads & np.roll(self._heads, -1))
        starts = self._suffixes[has_duplicates]
        group_offsets = arrays.run_offsets(self._heads[has_duplicates])
        doc_indices = arrays.segment_ids_at(self._texts.offsets, starts)
        in_later_doc = doc_indices > np.repeat(
            np.minimum.reduceat(doc_indices, group_offsets[:-1]), np.diff(group_offsets)
        )
        return starts[in_later_doc], np.empty(0, np.int64)

    def holds(self, excerpts: Bytes, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the excerpt windows that occur in this shard.

        Looks up the first window in each short run of consecutive windows. If the last one also
        matches at the same relative offset, the whole run matches. Otherwise, falls back to looking
        up each window.
        """
        data = self._texts.data
        width = self._width
        distinct_suffixes = self._suffixes[self._heads]
        is_run_start = arrays.run_start_mask(
            starts - np.arange(len(starts)), starts // (width // 2)
        )
        run_lengths = np.diff(arrays.run_offsets(is_run_start))
        run_starts = starts[is_run_start]
        positions = locate(data, distinct_suffixes, excerpts.data, run_starts, width)
        is_run_match = (positions >= 0) & (positions + run_lengths <= len(data))
        is_run_match[is_run_match] = self._whole[
            (positions + run_lengths - 1)[is_run_match]
        ]
        last_in_excerpt = (run_starts + run_lengths - 1)[is_run_match]
        last_in_shard = (positions + run_lengths - 1)[is_run_match]
        is_run_match[is_run_match] = (
            strings(excerpts.data, width)[last_in_excerpt]
            == strings(data, width)[last_in_shard]
        )

        is_match = np.repeat(is_run_match, run_lengths)
        is_match[~is_match] = (
            locate(data, distinct_suffixes, excerpts.data, starts[~is_match], width)
            >= 0
        )
        return is_match


def _differs_from_previous(
    data: np.ndarray, suffixes: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of sorted suffixes whose first ``width`` bytes differ from the previous one's.

    Most adjacent suffixes differ in the last of these bytes, so checking it first usually avoids a
    full comparison.
    """
    is_group_start = arrays.run_start_mask(data[width - 1 :].take(suffixes))
    candidates = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
    is_group_start[candidates] = (
        common_prefixes(data, suffixes.take(candidates), width) < width
    )
    return is_group_start


def _full_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    return arrays.span_mask(offsets[:-1], ends, offsets[-1])


def _minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum seed hash in each sliding window of ``width`` bytes.

    Seeds span about two thirds of a window, so they rarely repeat by chance but are still shared by
    many adjacent windows.
    """
    seed_length = 8 * max(2 * width // 3 // 8, 1)
    uint64_values = arrays.uint64_windows(data)
    minimizers = np.empty(max(len(data) - width + 1, 0), np.uint64)
    for start in range(0, len(minimizers), _HASH_BATCH_SIZE):
        end = min(start + _HASH_BATCH_SIZE, len(minimizers))
        chunk_hashes = arrays.mix64(uint64_values[start : end + width - 8].copy())
        hashes = chunk_hashes[: end - start + width - seed_length].copy()
        for shift in range(8, seed_length, 8):
            hashes *= arrays.GOLDEN_GAMMA
            hashes += chunk_hashes[shift : shift + len(hashes)]
        n_seeds = 1
        while step := min(n_seeds, width - seed_length + 1 - n_seeds):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_seeds += step
        minimizers[start:end] = hashes
    return minimizers
