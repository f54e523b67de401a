"""Test the prefix-filtered join against brute-force sliding-window n-gram matching."""

import random
import re
from collections import defaultdict

import pytest

from tabwright.llm.decontamination import drop_contaminated, find_overlaps
from tabwright.llm.queries import benchmark_overlaps
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    assign_doc_ids,
    generate_words,
    sha256,
    read_sample_rows,
    read_sample_documents,
)

RESULT_COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids")


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def build_ngram_index(items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    return ngram_index


def overlaps(docs, ngram_index, find_matches):
    """Yield each document's overlaps. ``find_matches`` maps a word span to its matching n-grams."""
    sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in docs:
        words, hit_positions, item_ids = tokenize_words(text), set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                for ngram in find_matches(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[ngram]
        yield doc_id, len(words), sorted(hit_positions), sorted(
            str(item_id) for item_id in item_ids - {None}
        )


def find_exact_overlaps(docs, items):
    ngram_index = build_ngram_index(items)
    return list(
        overlaps(docs, ngram_index, lambda words: [words] * (words in ngram_index))
    )


def make_benchmark_table(spark, items):
    return corpus(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.fixture(scope="module")
def planted():
    """Return documents with partial, title-cased or edited quotes, and items of varying length."""
    rng = random.Random(2)
    items = [generate_words(rng, size, 60) for size in (2, 3, 4, 9, 10, 11, 25, 40)]
    texts = []
    for _ in range(150):
        excerpt = rng.choice(items)[rng.choice([0, 0, 1, 5]) :][
            : rng.choice([9, 10, 14, 50])
        ]
        if excerpt and rng.random() < 0.4:
            excerpt[rng.randrange(len(excerpt))] = "slip"
        words = [
            *generate_words(rng, rng.choice([0, 3, 30]), 60),
            *excerpt,
            *generate_words(rng, rng.randrange(3)),
        ]
        texts.append(rng.choice([" ", ", ", "_\n"]).join(words).title())
    items = [" ".join(item) for item in items]
    edge_case_items = [
        (7, items[7]),
        (100, items[6]),
        (None, "two words"),
        (9, "ONE"),
        (10, "?!"),
    ]
    return assign_doc_ids([*texts, *EDGE_CASE_TEXTS]), [
        *assign_doc_ids(items),
        *edge_case_items,
        (11, None),
        (12, "梦想"),
    ]


def test_exact_overlaps_match_brute_force(spark, planted):
    docs, items = planted
    overlaps_df = find_overlaps(corpus(spark, docs), make_benchmark_table(spark, items))
    assert collect_sorted_rows(overlaps_df, *RESULT_COLUMNS) == find_exact_overlaps(
        docs, items
    )


def test_partial_containment_matches_brute_force(spark, planted):
    docs, items = planted
    ngram_index = build_ngram_index(items)

    def find_partial_matches(words):
        offsets = range(max(len(words) - 2, 1))
        for ngram in ngram_index:
            n_shared = sum(words[i : i + 3] == ngram[i : i + 3] for i in offsets)
            if len(ngram) == len(words) and n_shared >= 0.6 * len(offsets):
                yield ngram

    overlaps_df = find_overlaps(
        corpus(spark, docs), make_benchmark_table(spark, items), containment=0.6
    )
    expected = list(overlaps(docs, ngram_index, find_partial_matches))
    assert (
        collect_sorted_rows(overlaps_df, *RESULT_COLUMNS)
        == expected
        != find_exact_overlaps(docs, items)
    )


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    docs_df = corpus(
        spark, [(1, "a b c"), (1, "a b c"), (1, "x"), (None, "b c"), (None, "y")]
    )
    items_df = make_benchmark_table(spark, [(5, "B, c")])
    assert collect_sorted_rows(find_overlaps(docs_df, items_df), *RESULT_COLUMNS) == [
        (None, 1, [], []),
        (None, 2, [0, 1], ["5"]),
        (1, 1, [], []),
        *[(1, 3, [1, 2], ["5"])] * 2,
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [(None, "y"), (1, "x")]


def test_handles_empty_corpus_or_benchmark(spark):
    docs_df = corpus(spark, [(1, "a b")])
    items_df = make_benchmark_table(spark, [(1, "a b")])
    assert collect_sorted_rows(
        find_overlaps(docs_df, make_benchmark_table(spark, [])), *RESULT_COLUMNS
    ) == [(1, 2, [], [])]
    assert find_overlaps(corpus(spark, []), items_df).collect() == []


def test_benchmark_overlaps_query_matches_brute_force(spark, small_dir):
    items = read_sample_rows(small_dir, "benchmark", ["item_id", "text"])
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, item_ids in find_exact_overlaps(
            read_sample_documents(small_dir), items
        )
    ]
    assert collect_sorted_rows(benchmark_overlaps(spark, small_dir)) == expected
    assert any(row[-1] for row in expected)
