"""Find duplicate windows across a corpus without pairwise shard comparisons.

A matcher assigns keys to windows so that all occurrences of a window share a key indexed by the
first occurrence. The *home shard* of a key is the first shard that indexes it.

1. Shards send their distinct keys to a bucketed directory, which returns any earlier home shards.
2. Shards send excerpts containing those keys' windows to the home shards. Text with no key in an
   earlier shard is not sent. To handle skew, hot home shards are replicated so that each task
   receives at most about one shard's worth of excerpts.
3. Each home shard matches its own text and the incoming excerpts against its index.
4. A window not found in its home shard is *unresolved*. Its first occurrence was routed to the same
   shard and is also unresolved, so these windows are deduplicated by 128-bit fingerprint.

Positions are offsets in units (words or bytes) from the start of a shard.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)

from tabwright.execution import materialize
from tabwright.llm import arrays
from tabwright.llm.arrays import ArrowColumn
from tabwright.llm.repeats.shards import Shards, read_shard, shard_corpus
from tabwright.operators.joins import lookup_join

SHARDS_PER_BUCKET = 2

_LOOKUP_RESULT_DTYPE = np.dtype([("key", "<u8"), ("home", "<u4")])
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("end", "<u4")])
_UNRESOLVED_WINDOW_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("shard", "<u4"), ("start", "<u4")]
)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_FINGERPRINTS_PER_BATCH = 100_000

_KEY_SCHEMA = "bucket int, shard int, indexed boolean, tags binary"
_LOOKUP_RESULT_SCHEMA = "shard int, records binary"
_EXCERPT_SCHEMA = "home int, shard int, start long, text binary"
_MATCH_SCHEMA = "settled boolean, target int, records binary"
_CLEANED_SCHEMA = (
    "doc_id long, n_units long, n_removed long, "
    "spans array<struct<start: long, end: long>>, kept binary"
)


class Units(Protocol):
    """Texts flattened into one sequence of units, where text i starts at ``offsets[i]``."""

    offsets: np.ndarray

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the text of each range. Equal unit sequences produce equal bytes."""


class Index(Protocol):
    """A search index over the text of one shard."""

    def own_repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of within-shard duplicates and of unresolved windows."""

    def holds(self, excerpts: Units, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the windows from later shards that are found in this index."""


class Matcher(Protocol):
    """A strategy for finding duplicate windows of ``width`` units."""

    width: int
    # True if the index finds all duplicates within its shard, leaving none unresolved.
    settles_own_shard: bool

    def units(self, texts: ArrowColumn) -> Units:
        """Split texts into units."""

    def keys(self, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the keyed positions, their 64-bit keys, and a mask of the indexed keys."""

    def windows_at(
        self, units: Units, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of window starts covered by each key. Ranges may be empty."""

    def index(self, units: Units) -> Index:
        """Build the search index for a shard."""

    def cut(
        self, texts: ArrowColumn, units: Units, removal_mask: np.ndarray
    ) -> pa.Array:
        """Return the bytes of each text with the masked units removed."""


def remove_repeats(docs: DataFrame, matcher: Matcher, shard_bytes: int) -> DataFrame:
    """Remove duplicate windows from the corpus.

    Returns ``doc_id``, ``n_units``, ``n_removed``, the removed ``spans`` and ``kept`` per document.
    """
    shards = shard_corpus(docs, shard_bytes)
    steps = _Steps(matcher, math.ceil(shards.count / SHARDS_PER_BUCKET))

    keys = shards.parts.groupBy("shard").applyInArrow(
        _as_plain_function(steps.publish_keys), _KEY_SCHEMA
    )
    lookups = keys.groupBy("bucket").applyInArrow(
        _lookup_home_shards, _LOOKUP_RESULT_SCHEMA
    )
    excerpts = materialize(
        _cogroup_with_shards(shards, lookups, steps.cut_excerpts, _EXCERPT_SCHEMA)
    )

    matches = materialize(_match_excerpts(shards, excerpts, steps))
    unresolved = matches.filter(~col("settled")).groupBy("target")
    fingerprint_matches = unresolved.applyInArrow(
        _as_plain_function(steps.settle_bucket), _MATCH_SCHEMA
    )
    spans = (
        matches.filter("settled")
        .union(fingerprint_matches)
        .withColumnRenamed("target", "shard")
    )
    return _cogroup_with_shards(shards, spans, steps.remove_spans, _CLEANED_SCHEMA)


def _as_plain_function(step: Callable[[pa.Table], pa.Table]) -> Callable:
    """Wrap a bound method so Spark does not count ``self`` when inspecting its signature."""
    return lambda rows: step(rows)


def _cogroup_with_shards(
    shards: Shards, rows: DataFrame, step: Callable, schema: str
) -> DataFrame:
    """Cogroup the shard parts with ``rows`` by shard ID and apply ``step`` to each group."""
    cogrouped = shards.parts.groupBy("shard").cogroup(rows.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda parts, shard_rows: step(parts, shard_rows), schema
    )


def _match_excerpts(shards: Shards, excerpts: DataFrame, steps: "_Steps") -> DataFrame:
    """Match excerpts against their home shards, replicating hot shards to handle skew."""
    n_replicas = ceil(F.sum(octet_length("text")) / shards.size).cast("int")
    replica_counts = materialize(
        excerpts.groupBy("home").agg(n_replicas.alias("copies"))
    )
    replica_id = explode(sequence(lit(0), coalesce("copies", lit(1)) - 1))
    home_shards = lookup_join(
        shards.parts.withColumnRenamed("shard", "home"), replica_counts, ["home"]
    )
    home_shards = home_shards.select("home", replica_id.alias("copy"), "documents")
    salt = pmod(F.hash("shard", "start"), col("copies"))
    salted_excerpts = (
        lookup_join(excerpts, replica_counts, ["home"])
        .withColumn("copy", salt)
        .drop("copies")
    )
    cogrouped = home_shards.groupBy("home", "copy").cogroup(
        salted_excerpts.groupBy("home", "copy")
    )
    return cogrouped.applyInArrow(
        lambda parts, excerpt_rows: steps.match(parts, excerpt_rows), _MATCH_SCHEMA
    )


def _lookup_home_shards(rows: pa.Table) -> pa.Table:
    """For one directory bucket, look up each shard's keys that an earlier shard indexes."""

    def unpack_sorted_entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tags, offsets = arrays.unpack(table["tags"], np.uint32)
        shard_ids = np.repeat(
            table["shard"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        entries = np.sort(tags.astype(np.uint64) << 32 | shard_ids)
        return (entries >> 32).astype(np.uint32), entries.astype(np.uint32)

    indexed_tags, home_shards = unpack_sorted_entries(rows.filter(rows["indexed"]))
    query_tags, query_shards = unpack_sorted_entries(rows)
    hits, entry_indices = arrays.find_in_sorted(indexed_tags, query_tags)
    is_earlier = home_shards[entry_indices] < query_shards[hits]
    hits = hits[is_earlier]
    entry_indices = entry_indices[is_earlier]
    keys = np.uint64(rows["bucket"][0].as_py() << 32) | query_tags[hits]
    lookups = np.rec.fromarrays(
        [keys, home_shards[entry_indices]], _LOOKUP_RESULT_DTYPE
    )
    return pa.table(
        list(arrays.pack_by_target(query_shards[hits], lookups)), ["shard", "records"]
    )


def _build_match_table(
    is_resolved: bool, targets: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack duplicate spans by shard if ``is_resolved``, otherwise unresolved windows by bucket."""
    targets, packed = arrays.pack_by_target(targets, records)
    flags = np.full(len(targets), is_resolved)
    return pa.table({"settled": flags, "target": targets, "records": packed})


def _merge_ranges(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges within each group."""
    group_offsets = groups.astype(np.int64) << 32
    starts = np.sort(group_offsets + starts)
    ends = np.sort(group_offsets + ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


class _Steps(NamedTuple):
    """Per-shard and per-bucket processing steps that run inside Spark tasks."""

    matcher: Matcher
    buckets: int

    def _directory_keys(self, keys: np.ndarray) -> np.ndarray:
        """Map each key to a bucket ID and a 32-bit tag. Collisions only shuffle extra excerpts."""
        return ((keys >> 32) * np.uint64(self.buckets) & ~_LOW_32_MASK) | (
            keys & _LOW_32_MASK
        )

    def publish_keys(self, parts: pa.Table) -> pa.Table:
        _, keys, indexed_mask = self.matcher.keys(
            self.matcher.units(read_shard(parts)["text"])
        )

        def build_key_table(is_indexed: bool) -> pa.Table:
            distinct_keys = arrays.distinct(
                self._directory_keys(keys[indexed_mask == is_indexed])
            )
            buckets, tags = arrays.pack_by_target(
                distinct_keys >> 32, distinct_keys.astype(np.uint32)
            )
            repeat = partial(pa.repeat, size=len(buckets))
            source_columns = {
                "shard": repeat(parts["shard"][0]),
                "indexed": repeat(is_indexed),
            }
            return pa.table({"bucket": buckets, **source_columns, "tags": tags})

        return pa.concat_tables([build_key_table(True), build_key_table(False)])

    def cut_excerpts(self, parts: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        units = self.matcher.units(read_shard(parts)["text"])
        lookups, _ = arrays.unpack(lookup_rows["records"], _LOOKUP_RESULT_DTYPE)
        lookups = lookups[np.argsort(lookups["key"])]
        positions, keys, _ = self.matcher.keys(units)
        hits, lookup_indices = arrays.find_in_sorted(
            lookups["key"].copy(), self._directory_keys(keys)
        )
        range_starts, range_ends = self.matcher.windows_at(units, positions[hits])
        nonempty = range_starts < range_ends
        home_shards, starts, ends = _merge_ranges(
            lookups["home"][lookup_indices][nonempty],
            range_starts[nonempty],
            range_ends[nonempty],
        )
        excerpts = {
            "home": home_shards.astype(np.int32),
            "shard": pa.repeat(parts["shard"][0], len(home_shards)),
            "start": starts,
            "text": pa.array(
                units.passages(starts, ends + self.matcher.width - 1), pa.binary()
            ),
        }
        return pa.table(excerpts)

    def match(self, parts: pa.Table, excerpt_rows: pa.Table) -> pa.Table:
        local_units = self.matcher.units(read_shard(parts)["text"])
        index = self.matcher.index(local_units)

        excerpts = self.matcher.units(excerpt_rows["text"])
        windows = arrays.window_starts(excerpts.offsets, self.matcher.width)
        counts = np.diff(excerpts.offsets) - self.matcher.width + 1
        shard_ids = np.repeat(excerpt_rows["shard"].to_numpy(), counts)
        starts = arrays.concat_ranges(excerpt_rows["start"].to_numpy(), counts)
        is_match = index.holds(excerpts, windows)
        resolved = [self._spans(shard_ids[is_match], starts[is_match])]
        unresolved = [
            self._open(
                excerpts, windows[~is_match], shard_ids[~is_match], starts[~is_match]
            )
        ]

        if parts["copy"][0].as_py() == 0:
            home_shard = parts["home"][0].as_py()
            duplicates, candidates = index.own_repeats()
            resolved.append(
                self._spans(np.full(len(duplicates), home_shard), duplicates)
            )
            unresolved.append(
                self._open(
                    local_units,
                    candidates,
                    np.full(len(candidates), home_shard),
                    candidates,
                )
            )

        # Deduplicate before the shuffle so buckets receive one record per window per task.
        duplicate_spans, first_occurrences = self._settle(np.concatenate(unresolved))
        forwarded = _build_match_table(
            False,
            first_occurrences["high"] % np.uint64(self.buckets),
            first_occurrences,
        )
        return pa.concat_tables([*resolved, duplicate_spans, forwarded])

    def settle_bucket(self, rows: pa.Table) -> pa.Table:
        return self._settle(
            arrays.unpack(rows["records"], _UNRESOLVED_WINDOW_DTYPE)[0]
        )[0]

    def remove_spans(self, parts: pa.Table, span_rows: pa.Table) -> pa.Table:
        documents = read_shard(parts)
        units = self.matcher.units(documents["text"])
        duplicate_spans, _ = arrays.unpack(span_rows["records"], _SPAN_DTYPE)
        removal_mask = arrays.span_mask(
            duplicate_spans["start"], duplicate_spans["end"], units.offsets[-1]
        )

        # Pad each document with a separator so spans do not merge across document boundaries.
        starts, ends = arrays.true_runs(
            np.insert(removal_mask, units.offsets[1:], False)
        )
        padded_offsets = units.offsets + np.arange(len(units.offsets))
        doc_starts = padded_offsets[arrays.segment_ids_at(padded_offsets, starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        span_offsets = np.searchsorted(starts, padded_offsets)
        cleaned = {
            "doc_id": documents["doc_id"],
            "n_units": np.diff(units.offsets),
            "n_removed": arrays.sums(ends - starts, span_offsets),
            "spans": arrays.to_list_array(spans, span_offsets),
            "kept": self.matcher.cut(documents["text"], units, removal_mask),
        }
        return pa.table(cleaned)

    def _spans(self, shard_ids: np.ndarray, starts: np.ndarray) -> pa.Table:
        """Merge duplicate windows into maximal spans, keyed by shard."""
        shard_ids, starts, ends = _merge_ranges(
            shard_ids, starts, starts + self.matcher.width
        )
        return _build_match_table(
            True, shard_ids, np.rec.fromarrays([starts, ends], _SPAN_DTYPE)
        )

    def _open(
        self,
        units: Units,
        windows: np.ndarray,
        shard_ids: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        digests = bytearray()
        for batch_start in range(0, len(windows), _FINGERPRINTS_PER_BATCH):
            batch = windows[batch_start : batch_start + _FINGERPRINTS_PER_BATCH]
            passages = units.passages(batch, batch + self.matcher.width)
            digests += b"".join(map(xxhash.xxh3_128_digest, passages))
        halves = np.frombuffer(digests, "<u8")
        return np.rec.fromarrays(
            [halves[::2], halves[1::2], shard_ids, starts], _UNRESOLVED_WINDOW_DTYPE
        )

    def _settle(self, windows: np.ndarray) -> tuple[pa.Table, np.ndarray]:
        """Deduplicate windows by fingerprint, returning duplicate spans and first occurrences."""
        windows = windows[np.lexsort([windows["low"], windows["high"]])]
        positions = windows["shard"].astype(np.int64) << 32
        if not self.matcher.settles_own_shard:
            positions += windows["start"]
        group_offsets = arrays.run_offsets(
            arrays.run_start_mask(windows["high"], windows["low"])
        )
        is_duplicate = positions > np.repeat(
            np.minimum.reduceat(positions, group_offsets[:-1]), np.diff(group_offsets)
        )
        return (
            self._spans(windows["shard"][is_duplicate], windows["start"][is_duplicate]),
            windows[~is_duplicate],
        )
