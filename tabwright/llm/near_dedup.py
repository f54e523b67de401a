"""Near-duplicate document detection using MinHash LSH.

Documents with identical shingle sets are collapsed into one node. Nodes in an LSH bucket are
compared only with the bucket's centre, so a bucket of n nodes yields n - 1 candidate pairs. This
resolves almost every bucket. Where members remain in different components, an exact prefix filter
finds the missing edges without pairing members of the same component. Every edge is verified
against the full shingle sets.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, least, row_number, struct

from tabwright.execution import materialize
from tabwright.llm import arrays
from tabwright.llm.components import connected_components, with_components
from tabwright.llm.corpus import (
    ROW_KEY_TYPE,
    salted_left_join,
    select_keyed_texts,
    semi_join_documents,
    anti_join_documents,
)
from tabwright.llm.minhash import Banding, shingle_sets
from tabwright.llm.words import byte_lengths, slice_batches
from tabwright.operators.joins import disable_broadcast, salted_join

SIMILARITY_THRESHOLD = 0.8
SHINGLE_WORDS = 5
MISS_RATE = 1e-6

_COMPARE_BATCH_BYTES = 1024**2
_PAIRS_PER_SALT = 64
_SKETCH_SCHEMA = (
    f"key {ROW_KEY_TYPE}, n_shingles long, digest binary, buckets array<long>"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Group documents connected by a shingle-set Jaccard similarity of at least ``similarity``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words forms one shingle. LSH misses a pair exactly at the threshold with probability
    ``miss_rate``, and more similar pairs far less often.

    Returns per row: ``key``, ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its
    connected component) and ``kept`` (whether that equals ``doc_id``). Rows with no words or a null
    id never match and are kept. Rows that share an id belong to the same group.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    jaccard = _Jaccard(Fraction(similarity).limit_denominator(10**6), shingle_words)
    sketches = materialize(
        _compute_sketches(docs, Banding.for_threshold(similarity, miss_rate), jaccard)
    )
    is_eligible = (col("n_shingles") > 0) & col("key.doc_id").isNotNull()

    eligible = sketches.filter(is_eligible)
    node_ids = eligible.groupBy("digest").agg(F.min("key.doc_id").alias("node"))
    doc_nodes = materialize(
        salted_left_join(eligible, node_ids, ["digest"]).drop("digest")
    )
    members = materialize(
        _assign_bucket_centres(doc_nodes.filter(col("key.doc_id") == col("node")))
    )
    candidates = semi_join_documents(docs, members.select("key").distinct())
    texts = materialize(select_keyed_texts(candidates).distinct())
    components = _find_components(members, texts, jaccard)

    ineligible = sketches.filter(~is_eligible).select("key", "n_shingles", "key.doc_id")
    labelled = (
        with_components(doc_nodes, components)
        .select("key", "n_shingles", "component")
        .union(ineligible)
    )
    return labelled.select(
        "key",
        "key.doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one unmodified row of ``docs`` per near-duplicate group, plus all rows with a null id.

    If several rows share a group's lowest id, keep one copy of the row with the lowest text hash.
    """
    groups = find_near_duplicate_groups(docs, similarity, shingle_words)
    groups = materialize(groups.filter(col("doc_id").isNotNull()))
    kept_by_id = groups.filter("kept").groupBy("doc_id")
    duplicate_ids = materialize(
        kept_by_id.agg(F.min("key").alias("key"), count("*").alias("n")).filter(
            col("n") > 1
        )
    )
    duplicate_id_rows = groups.join(
        disable_broadcast(duplicate_ids), "doc_id", "left_semi"
    )
    unique_docs = anti_join_documents(
        docs, groups.filter(~col("kept")).unionByName(duplicate_id_rows)
    )
    return unique_docs.unionByName(
        semi_join_documents(docs, duplicate_ids).dropDuplicates(["doc_id"])
    )


class _Jaccard(NamedTuple):
    """Jaccard similarity threshold check using integer arithmetic."""

    threshold: Fraction
    shingle_words: int

    def suffices(
        self, overlap: Column | int, size: Column | int, other_size: Column | int
    ):
        """Check whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        union_size = size + other_size - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, jaccard: _Jaccard) -> DataFrame:
    """Return doc ids ``a`` and ``b`` of the key pairs whose exact similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = byte_lengths(batch["text_a"]) + byte_lengths(batch["text_b"])
            for start, end in arrays.chunk_ranges(sizes, _COMPARE_BATCH_BYTES):
                chunk = batch[start:end]
                sets = (
                    shingle_sets(chunk[f"text_{side}"], jaccard.shingle_words)
                    for side in "ab"
                )
                is_match = [
                    jaccard.suffices(
                        len(arrays.find_in_sorted(a, b)[0]), len(a), len(b)
                    )
                    for a, b in zip(*sets, strict=True)
                ]
                yield chunk.select(["a", "b"]).filter(pa.array(is_match))

    # The skewed keys are on side a, so salt that join and replicate their texts across the salts.
    with_text_a = salted_join(
        materialize(pairs), texts.toDF("a", "text_a"), ["a"], _PAIRS_PER_SALT
    )
    with_texts = with_text_a.join(disable_broadcast(texts.toDF("b", "text_b")), "b")
    ids = (col(f"{side}.doc_id").alias(side) for side in "ab")
    return with_texts.select(*ids, "text_a", "text_b").mapInArrow(
        verify_batches, "a long, b long"
    )


def _compute_sketches(
    docs: DataFrame, banding: Banding, jaccard: _Jaccard
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], jaccard.shingle_words)
            columns = {
                "key": batch["key"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "buckets": pa.array(list(banding.buckets(sets))),
            }
            yield pa.record_batch(columns)

    return select_keyed_texts(docs).mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _assign_bucket_centres(nodes: DataFrame) -> DataFrame:
    """Return ``key``, ``bucket`` and the ``centre`` key for each member of a multi-member bucket.

    The centre is the member with the most collisions across all bands. It is the most likely to
    match the others and tends to be the same in every band, which limits the distinct pair count.
    """
    members = nodes.select("key", explode("buckets").alias("bucket"))
    sizes = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    members = materialize(
        salted_left_join(members, sizes, ["bucket"]).dropna(subset="size")
    )
    collisions = members.withColumn(
        "met", F.sum("size").over(Window.partitionBy("key"))
    )
    centres = collisions.groupBy("bucket").agg(
        F.max(struct("met", "key"))["key"].alias("centre")
    )
    return salted_left_join(members.drop("size"), centres, ["bucket"])


def _find_components(
    members: DataFrame, texts: DataFrame, jaccard: _Jaccard
) -> DataFrame:
    """Compute connected components over all matches between nodes that share a bucket."""
    non_centres = members.filter(col("key") != col("centre"))
    pairs = non_centres.select(
        col("centre").alias("a"), col("key").alias("b")
    ).distinct()
    components = connected_components(_verify_pairs(pairs, texts, jaccard))

    leaves = non_centres.select("bucket", "key", col("key.doc_id").alias("node"))
    leaves = materialize(with_components(leaves, components))
    buckets = leaves.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved = salted_left_join(leaves, buckets.filter("mixed"), ["bucket"]).filter(
        "mixed"
    )
    unresolved = materialize(unresolved.select("key", "component").distinct())
    if unresolved.isEmpty():
        return components

    pairs = _find_cross_component_pairs(
        unresolved.join(disable_broadcast(texts), "key"), jaccard
    )
    return connected_components(
        components.toDF("a", "b").union(_verify_pairs(pairs, texts, jaccard))
    )


def _find_cross_component_pairs(members: DataFrame, jaccard: _Jaccard) -> DataFrame:
    """Generate candidate key pairs across components by prefix filtering, with no false negatives.

    With shingles sorted rarest first, the overlap of two sets is bounded by either set's suffix
    length (``rest``) at their first common shingle. Pairs are generated only at shingles where this
    bound can meet the threshold.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = pa.array(
                [
                    hashes.view(np.int64)
                    for hashes in shingle_sets(batch["text"], jaccard.shingle_words)
                ]
            )
            yield batch.select(["key", "component"]).append_column("shingles", sets)

    schema = f"key {ROW_KEY_TYPE}, component long, shingles array<long>"
    size, suffix_len = col("size"), col("rest")
    shingles = (
        materialize(members.mapInArrow(extract_shingles, schema))
        .withColumn("size", F.size("shingles").cast("long"))
        .select("key", "component", "size", explode("shingles").alias("shingle"))
    )
    doc_freqs = (
        shingles.groupBy("shingle").agg(count("*").alias("n")).filter(col("n") > 1)
    )
    frequency_window = Window.partitionBy("key").orderBy(desc("n"), "shingle")
    prefixes = materialize(
        salted_left_join(shingles, doc_freqs, ["shingle"])
        .dropna(subset="n")
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(jaccard.suffices(suffix_len, size, suffix_len))
        .drop("n")
    )

    # Every cross-component pair has a member outside the largest component for its shingle.
    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("n"), F.min("size").alias("smallest")
    )
    largest_components = component_stats.groupBy("shingle").agg(
        F.max(struct("n", "component"))["component"].alias("leader"),
        F.min("smallest").alias("smallest"),
    )
    minority_members = (
        salted_left_join(prefixes, largest_components, ["shingle"])
        .filter(col("component") != col("leader"))
        .filter(jaccard.suffices(suffix_len, size, col("smallest")))
        .select("shingle", struct("key", "component", "size", "rest").alias("outsider"))
    )
    return (
        salted_left_join(prefixes, minority_members, ["shingle"])
        .filter(col("component") != col("outsider.component"))
        .filter(
            jaccard.suffices(
                least(suffix_len, "outsider.rest"), size, col("outsider.size")
            )
        )
        .select(col("outsider.key").alias("a"), col("key").alias("b"))
        .distinct()
    )
