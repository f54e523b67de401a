"""Test word- and byte-level substring deduplication against a brute-force sliding-window scan."""

import os
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm.queries import repeated_bytes, repeated_words
from tabwright.llm.repeats import suffixes
from tabwright.llm.repeats.substrings import remove_repeated_words
from tabwright.llm.repeats.suffix_array import (
    common_prefixes,
    locate,
    build_suffix_array,
)
from tabwright.llm.repeats.suffixes import remove_repeated_bytes
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_overlapping_texts,
    generate_words,
    sha256,
    read_sample_documents,
)


def scan_repeats(docs, tokenize, window_size, within_document):
    """Yield each document's ID, units (words or bytes) and removal mask."""
    seen = set()
    for doc_id, text in sorted(docs):
        units = tokenize((text or "").encode())
        removal_mask = [False] * len(units)
        seen_in_doc = set()
        for start in range(len(units) - window_size + 1):
            window = units[start : start + window_size]
            if window in seen or (within_document and window in seen_in_doc):
                removal_mask[start : start + window_size] = [True] * window_size
            seen_in_doc.add(window)
        seen |= seen_in_doc
        yield doc_id, units, removal_mask


def scan_repeated_words(docs, window_size=20):
    return scan_repeats(
        docs, lambda text: tuple(text.split()), window_size, within_document=True
    )


def scan_repeated_bytes(docs, window_size=50):
    return scan_repeats(docs, bytes, window_size, within_document=False)


def get_removed_spans(removal_mask):
    runs = [
        list(run)
        for is_removed, run in groupby(
            range(len(removal_mask)), removal_mask.__getitem__
        )
        if is_removed
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def get_retained_units(units, removal_mask):
    return [
        unit
        for unit, is_removed in zip(units, removal_mask, strict=True)
        if not is_removed
    ]


def generate_corpus_with_repeats(vocab_size):
    """Generate equal numbers of overlapping, duplicate and shared-line texts, plus edge cases."""
    rng = random.Random(vocab_size)
    shared_line = " ".join(generate_words(rng, 17))
    duplicate_text = " ".join(generate_words(rng, 60))
    texts = (
        generate_overlapping_texts(rng, 100, vocab_size)
        + [duplicate_text] * 100
        + [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a " * 900]
    )
    texts += [
        " ".join([*generate_words(rng, 4, 3), shared_line, *generate_words(rng, 4, 3)])
        for _ in range(100)
    ]
    ids = rng.sample(range(-(10**15), 10**15), len(texts) - 2) + [2**63 - 1, -(2**63)]
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize(("vocabulary", "window"), [(5_000, 20), (2, 20), (4, 7)])
def test_repeated_words_match_brute_force(spark, vocabulary, window):
    docs = generate_corpus_with_repeats(vocabulary)
    cleaned_df = remove_repeated_words(corpus(spark, docs), window, shard_bytes=6_000)
    actual = [
        (*row[:4], row[4].encode().split()) for row in collect_sorted_rows(cleaned_df)
    ]
    assert actual == [
        (
            doc_id,
            len(words),
            sum(removal_mask),
            get_removed_spans(removal_mask),
            get_retained_units(words, removal_mask),
        )
        for doc_id, words, removal_mask in scan_repeated_words(docs, window)
    ]


@pytest.mark.parametrize(("vocabulary", "length"), [(5_000, 50), (2, 50), (30, 13)])
def test_repeated_bytes_match_brute_force(spark, vocabulary, length):
    docs = generate_corpus_with_repeats(vocabulary)
    assert collect_sorted_rows(
        remove_repeated_bytes(corpus(spark, docs), length, shard_bytes=6_000)
    ) == [
        (
            doc_id,
            len(data),
            sum(removal_mask),
            get_removed_spans(removal_mask),
            bytes(get_retained_units(data, removal_mask)),
        )
        for doc_id, data, removal_mask in scan_repeated_bytes(docs, length)
    ]


def test_preserves_whitespace_around_retained_words(spark):
    docs_df = corpus(spark, [(1, "a b c"), (2, " x\ty\na  b\nc z\n")])
    cleaned_df = remove_repeated_words(docs_df, window=3)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, "a b c"),
        (2, " x\ty\nz\n"),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_duplicate_rows_and_null_ids_count_as_later_occurrences(spark, remove):
    text = " ".join(generate_words(random.Random(0), 30))
    cleaned_df = remove(
        corpus(spark, [(None, text), (4, text), (4, text), (None, None)])
    )
    assert sorted(
        (row.doc_id or 0, row.n_removed > 0) for row in cleaned_df.collect()
    ) == [
        (0, False),
        (0, True),
        (4, False),
        (4, True),
    ]
    assert remove(corpus(spark, [])).collect() == []


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 255]), max_size=300).map(bytes))
def test_suffix_array_matches_sorted_suffixes(text):
    data = np.frombuffer(text, np.uint8)
    order = build_suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    prefixes = [b"", *(text[start : start + 20] for start in order)]
    expected_lcp = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
    assert common_prefixes(data, order, 20).tolist() == expected_lcp

    query_text = text[::-1]
    starts = np.arange(max(len(text) - 9, 0))
    positions = locate(
        data,
        order[order < len(starts)],
        np.frombuffer(query_text, np.uint8),
        starts,
        10,
    )
    for start, position in zip(starts, positions, strict=True):
        pattern = query_text[start : start + 10]
        assert (
            pattern not in text if position < 0 else text.startswith(pattern, position)
        )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 255]), max_size=100).map(bytes),
    st.integers(8, 60),
)
def test_prefix_limited_suffix_array_is_searchable(chunk, limit):
    text = chunk * 3
    data = np.frombuffer(text, np.uint8)
    order = build_suffix_array(data, limit)
    assert sorted(order) == list(range(len(text)))
    prefixes = [text[start : start + limit].ljust(limit, b"\0") for start in order]
    assert prefixes == sorted(prefixes)
    full_window_starts = order[order <= len(text) - limit]
    for start in full_window_starts[::7]:
        (position,) = locate(data, full_window_starts, data, np.array([start]), limit)
        assert position >= 0 and text.startswith(text[start : start + limit], position)


def test_suffix_index_compares_only_candidate_matches(monkeypatch):
    data = np.random.default_rng(3).integers(256, size=20_000, dtype=np.uint8)
    data[15_000:15_060] = data[100:160]
    comparison_counts = []

    def common_prefixes_spy(data, order, limit):
        comparison_counts.append(len(order))
        return common_prefixes(data, order, limit)

    monkeypatch.setattr(suffixes, "common_prefixes", common_prefixes_spy)
    index = suffixes.SuffixIndex(
        suffixes.Bytes(data, np.array([0, 10_000, 20_000])), 50
    )
    assert sorted(index.own_repeats()[0]) == list(range(15_000, 15_011))
    assert 22 <= sum(comparison_counts) < 500


def test_repeat_queries_match_brute_force(spark, tiny_dir):
    docs = read_sample_documents(tiny_dir)
    assert collect_sorted_rows(repeated_words(spark, tiny_dir)) == [
        (
            doc_id,
            len(words),
            sum(removal_mask),
            sha256(b" ".join(get_retained_units(words, removal_mask))),
        )
        for doc_id, words, removal_mask in scan_repeated_words(docs)
    ]
    assert collect_sorted_rows(repeated_bytes(spark, tiny_dir)) == [
        (
            doc_id,
            len(data),
            sum(removal_mask),
            len(get_removed_spans(removal_mask)),
            sha256(bytes(get_retained_units(data, removal_mask))),
        )
        for doc_id, data, removal_mask in scan_repeated_bytes(docs)
    ]
