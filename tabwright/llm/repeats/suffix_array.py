"""Suffix arrays of byte strings: construction, longest common prefixes (LCP) and binary search."""

import math

import numpy as np

from tabwright.llm import arrays

# Arrays of this many elements fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
_COMPARE_BATCH_BYTES = 1 << 18
_INDEX_SAMPLES_PER_STRING = 8


def build_suffix_array(data: np.ndarray, limit: float = math.inf) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order (Larsson and Sadakane, 2007).

    Suffixes are first grouped by a short prefix. Each prefix-doubling pass then sorts the suffixes
    in each unsorted group by the rank of the suffix ``depth`` bytes ahead, skipping those already
    sorted. Suffixes that share their first ``limit`` bytes (zero-padded past the end of the data)
    are adjacent, in unspecified order.
    """
    size = len(data)
    depth = (64 - max(size, 1).bit_length()) // 8
    prefixes = arrays.uint64_windows(data, ">")[:size] >> np.uint64(64 - 8 * depth)
    prefixes, order = _sort_with_indices(prefixes, 8 * depth)
    order, is_group_start = order.astype(np.int32), arrays.run_start_mask(prefixes)
    del prefixes

    # A suffix's rank is its group's first index. Sentinels past the end sort shorter suffixes first.
    rank = np.empty(size + depth, np.int32)
    rank[size:] = -1 - np.arange(depth)
    min_rank = -depth
    rank_bits = (size + depth).bit_length()

    def update_ranks(
        indices: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray
    ) -> tuple:
        """Update the ranks of a block's suffixes and return the entries that are still tied."""
        rank.put(suffixes, np.maximum.accumulate(indices * is_group_start))
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        return indices.take(tied), suffixes.take(tied), is_group_start.take(tied)

    def refine_groups(
        indices: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray
    ) -> tuple:
        group_ids = np.cumsum(is_group_start)
        keys = group_ids << rank_bits | rank.take(suffixes + depth) - min_rank
        keys, permutation = _sort_with_indices(
            keys.view(np.uint64), int(group_ids[-1]).bit_length() + rank_bits
        )
        suffixes = suffixes.take(permutation)
        order.put(indices, suffixes)
        return update_ranks(indices, suffixes, arrays.run_start_mask(keys))

    unsorted = [
        update_ranks(
            np.arange(start, end, dtype=np.int32),
            order[start:end],
            is_group_start[start:end],
        )
        for start, end in _group_aligned_blocks(is_group_start)
    ]
    while depth < limit and (
        unsorted := [block for block in unsorted if len(block[0])]
    ):
        unsorted = [refine_groups(*block) for block in unsorted]
        depth *= 2
    return order


def _group_aligned_blocks(is_group_start: np.ndarray) -> list[tuple[int, int]]:
    group_offsets = arrays.run_offsets(is_group_start)
    boundaries = group_offsets[
        np.searchsorted(group_offsets, np.arange(0, len(is_group_start), _BLOCK_SIZE))
    ]
    boundaries = arrays.distinct(np.append(boundaries, len(is_group_start))).tolist()
    return list(zip(boundaries, boundaries[1:], strict=False))


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. May overwrite ``keys``."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 64:
        permutation = np.argsort(keys)
        return keys[permutation], permutation
    # Sorting keys with their indices packed into the low bits is several times faster than argsort.
    keys <<= np.uint64(index_bits)
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    return keys >> np.uint64(index_bits), keys.view(np.int64) & ((1 << index_bits) - 1)


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor, capped at ``limit``.

    Each prefix is fetched in one contiguous read and reused for both adjacent comparisons.
    """
    size, width = len(data), limit + 1
    windows = strings(np.pad(data, (0, width)), width)
    lcp = np.zeros(len(order), np.int32)
    batch_size = max(_COMPARE_BATCH_BYTES // width, 1)
    for batch_start in range(1, len(order), batch_size):
        suffixes = order[batch_start - 1 : batch_start + batch_size].astype(np.intp)
        prefixes = windows[suffixes].view(np.uint8).reshape(-1, width)
        is_mismatch = prefixes[1:] != prefixes[:-1]
        is_mismatch[:, limit] = True
        max_lcp = size - np.maximum(suffixes[1:], suffixes[:-1])
        lcp[batch_start : batch_start + batch_size] = np.minimum(
            is_mismatch.argmax(axis=1), max_lcp
        )
    return lcp


def locate(
    data: np.ndarray,
    suffixes: np.ndarray,
    query_data: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the position of a suffix that begins with each query, or -1 if there is none.

    Queries are the ``width`` bytes at each of ``starts`` in ``query_data``. ``suffixes`` must be
    sorted and at least ``width`` bytes long, and ``width`` must be at least 8. A binary search on
    the 8-byte prefixes of evenly sampled suffixes narrows each query to a few candidates, then a
    second binary search compares full strings.
    """
    positions = np.full(len(starts), -1)
    if not len(suffixes) or not len(starts):
        return positions
    stride = max(len(suffixes) // (_INDEX_SAMPLES_PER_STRING * len(starts)), 1)
    sampled_prefixes = arrays.uint64_windows(data)[suffixes[::stride]].byteswap()
    query_windows = arrays.uint64_windows(query_data)
    indexed_strings = strings(data, width)
    query_strings = strings(query_data, width)

    for batch_start in range(0, len(starts), _BLOCK_SIZE):
        query_prefixes = query_windows[
            starts[batch_start : batch_start + _BLOCK_SIZE]
        ].byteswap()
        active = np.argsort(query_prefixes)
        low, high = (
            np.searchsorted(sampled_prefixes, query_prefixes[active], side)
            for side in ("left", "right")
        )
        low = np.maximum((low - 1) * stride + 1, 0)
        high = np.minimum(high * stride, len(suffixes))
        active += batch_start
        while (is_pending := (low < high) & (positions[active] < 0)).any():
            active, low, high = active[is_pending], low[is_pending], high[is_pending]
            mid = (low + high) // 2
            pivots = indexed_strings[suffixes[mid]]
            queries = query_strings[starts[active]]
            positions[active], search_right = (
                np.where(pivots == queries, suffixes[mid], -1),
                pivots < queries,
            )
            low = np.where(search_right, mid + 1, low)
            high = np.where(search_right, high, mid)
    return positions


def strings(data: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding-window view of ``data`` as byte strings of length ``width``."""
    return np.ndarray(max(len(data) - width + 1, 0), f"S{width}", data, strides=(1,))
