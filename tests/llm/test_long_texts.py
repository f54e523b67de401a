"""Test that no operator truncates a text much larger than a slice or shard."""

import random

import pytest
from pyspark.sql.functions import col, lit
from tabwright.llm.lm.scoring import score_documents
from tabwright.llm.near_dedup import find_near_duplicate_groups
from tabwright.llm.packing import split_into_pieces
from tabwright.llm.quality import score_quality
from tabwright.llm.queries import PIECE_VOCABULARY, SUBWORD_TOKENIZER
from tabwright.llm.repeats.substrings import remove_repeated_words
from tabwright.llm.repeats.suffixes import remove_repeated_bytes
from tabwright.llm.subwords import get_tokenizer_path
from tabwright.llm.token_counts import count_tokens
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import corpus, generate_words

N_WORDS = 100_000
BODY = " ".join(generate_words(random.Random(11), N_WORDS))
# Thirty words, ending with a fake credential.
ENDING = " ".join(
    [*(f"end{number}" for number in range(29)), "token=plainlymadeupvalue"]
)


@pytest.fixture(scope="module")
def docs(spark):
    """Create three documents: the ending only, the body plus the ending, and the body only."""
    return corpus(spark, [(1, ENDING), (2, f"{BODY} {ENDING}"), (3, BODY)])


def values(df, column):
    return [value for _, value in collect_sorted_rows(df, "doc_id", column)]


def test_repeat_removal_covers_full_text(docs):
    assert values(remove_repeated_words(docs, shard_bytes=50_000), "n_removed") == [
        0,
        30,
        N_WORDS,
    ]
    removed_counts = values(
        remove_repeated_bytes(docs, shard_bytes=50_000), "n_removed"
    )
    assert removed_counts == [0, len(ENDING), len(BODY)]


def test_near_duplicate_detection_covers_full_text(docs):
    groups = collect_sorted_rows(
        find_near_duplicate_groups(docs), "doc_id", "n_shingles", "component_id"
    )
    assert groups == [(1, 26, 1), (2, N_WORDS + 26, 2), (3, N_WORDS - 4, 2)]


def test_token_counts_are_additive(docs):
    tokenizer_path = get_tokenizer_path(SUBWORD_TOKENIZER)
    for counts_df, column in (
        (count_tokens(docs, get_tokenizer_path(PIECE_VOCABULARY)), col("n_tokens")),
        (
            split_into_pieces(docs, tokenizer_path, 1).groupBy("doc_id").sum("length"),
            col("sum(length)") - 1,
        ),
        (score_documents(docs, lit(True), tokenizer_path), col("n_subwords") - 1),
    ):
        ending_count, combined_count, body_count = values(counts_df, column)
        assert combined_count == body_count + ending_count and body_count > N_WORDS


def test_quality_scoring_distinguishes_texts_by_suffix(spark):
    docs_df = corpus(spark, [(1, BODY), (2, BODY + " ###" * 500)])
    labels_df = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert values(score_quality(docs_df, labels_df), "accepted") == [True, False]
