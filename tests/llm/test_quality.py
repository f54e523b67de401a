"""Test that the quality ranker recovers known preferences and predicts held-out labels."""

import random
import zlib

import numpy as np
import pytest

from tabwright.llm.quality import (
    PASS_SCORE,
    drop_low_quality,
    fit_preferences,
    score_quality,
)
from tabwright.llm.queries import quality_scores
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    assign_doc_ids,
    generate_words,
    read_sample_rows,
)


def make_label_table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def mixed():
    """Return documents (every fourth is low-quality, all-caps text) and labels for the first half."""
    rng = random.Random(5)
    words = [generate_words(rng, rng.randrange(20, 200)) for _ in range(200)]
    texts = [
        " ".join(w) if i % 4 else "!! ".join(w).upper() for i, w in enumerate(words)
    ]
    return assign_doc_ids(texts), [
        (doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)
    ]


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    flip_mask = rng.logistic(size=len(differences)) > differences @ true_weights
    differences[flip_mask] *= -1
    assert fit_preferences(differences) == pytest.approx(true_weights, abs=0.06)


def test_drops_only_low_quality_documents_including_unlabelled(spark, mixed):
    docs_df = corpus(spark, mixed[0])
    labels_df = make_label_table(spark, mixed[1])
    filtered_df = drop_low_quality(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(200) if doc_id % 4
    ]


def test_high_quality_duplicates_do_not_shift_threshold(spark, mixed):
    docs, labels = mixed
    noisy_labels = [
        (doc_id, 1 - label if doc_id == 1 else label) for doc_id, label in labels
    ]
    duplicates = assign_doc_ids([docs[2][1]] * 3_000, 1_000)
    scored_df = score_quality(
        corpus(spark, docs + duplicates), make_label_table(spark, noisy_labels)
    )
    assert 50 <= scored_df.filter("NOT accepted").count() <= 55


@pytest.mark.parametrize("share", [0.0, 0.6, 1.0])
def test_threshold_is_exact_quantile(spark, mixed, share):
    scored_df = score_quality(
        corpus(spark, mixed[0]), make_label_table(spark, mixed[1]), share
    )
    assert scored_df.filter("NOT accepted").count() == 200 * share


def test_edge_case_rows_are_scored_by_text_only(spark, mixed):
    docs, labels = mixed
    rows = [*docs, *assign_doc_ids(EDGE_CASE_TEXTS, 500), docs[0], (None, docs[0][1])]
    edge_case_labels = [
        *labels,
        *labels[:9],
        (None, 1),
        (150, None),
        (151, 7),
        (9_999, 0),
    ]
    scored_df = score_quality(
        corpus(spark, rows), make_label_table(spark, edge_case_labels)
    )
    scores = collect_sorted_rows(scored_df, "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert scores[0][1] == scores[1][1] == scores[2][1] < PASS_SCORE


def test_accepts_all_documents_without_preference_pairs(spark, mixed):
    labels_df = make_label_table(spark, [(0, 0), (1, 0)])
    scored_df = score_quality(corpus(spark, mixed[0]), labels_df)
    assert set(collect_sorted_rows(scored_df, "score", "accepted")) == {
        (PASS_SCORE, True)
    }
    assert score_quality(corpus(spark, []), labels_df).collect() == []


def test_quality_scores_query_predicts_held_out_labels(spark, small_dir):
    labels = dict(read_sample_rows(small_dir, "labels", ["doc_id", "quality"]))
    rows = quality_scores(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(np.equal(predictions, label)) >= 0.95
