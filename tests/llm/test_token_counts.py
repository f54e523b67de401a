"""Test token counts against the unigram model from the ``tokenizers`` library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tabwright.llm.queries import PIECE_VOCABULARY, token_counts
from tabwright.llm.subwords import get_tokenizer_path
from tabwright.llm.token_counts import PieceCounter, count_tokens, extract_vocabulary
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    assign_doc_ids,
    read_sample_documents,
)


def make_unigram_model(scores, byte_fallback):
    reserved = ["<unk>", *(f"<0x{code:02X}>" for code in range(256))]
    return Unigram(
        [*((piece, 0.0) for piece in reserved), *scores.items()], 0, byte_fallback
    )


@pytest.fixture(scope="module")
def expected_counts():
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_VOCABULARY))
    model = make_unigram_model(*extract_vocabulary(processor))

    def count_bytes_and_tokens(text):
        return len(text.encode()), len(model.tokenize(processor.normalize(text)))

    return lambda docs: [
        (doc_id, *count_bytes_and_tokens(text or "")) for doc_id, text in docs
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=2, max_size=4), st.sampled_from([-2.0, -3.0, -4.0])
    ),
    st.text("aaabb▁é?", max_size=30),
    st.booleans(),
)
def test_counts_match_tokenizer_for_ties_and_unknown_characters(
    multi_char_scores, text, byte_fallback
):
    scores = {**dict.fromkeys("ab▁", -1.0), **multi_char_scores}
    expected = len(make_unigram_model(scores, byte_fallback).tokenize(text))
    assert PieceCounter(scores, byte_fallback).count(text) == expected


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {**dict.fromkeys("abcd", -1.0), "abc": -3.0, "cd": -2.0}
    assert PieceCounter(scores, byte_fallback=False).count("abcd") == 3


def test_counts_tokens_for_edge_case_rows(spark, expected_counts):
    docs = [
        (None, "no id"),
        (0, "repeated row"),
        *assign_doc_ids(["repeated row", *EDGE_CASE_TEXTS, " " * 99]),
    ]
    model_path = get_tokenizer_path(PIECE_VOCABULARY)
    assert collect_sorted_rows(
        count_tokens(corpus(spark, docs), model_path)
    ) == expected_counts(docs)
    assert count_tokens(corpus(spark, []), model_path).collect() == []


def test_token_counts_query_matches_reference_for_all_documents(
    spark, tiny_dir, expected_counts
):
    docs = sorted(read_sample_documents(tiny_dir))
    assert collect_sorted_rows(token_counts(spark, tiny_dir)) == expected_counts(docs)
