"""Test that sequence packing preserves all tokens, respects the length limit and keeps padding low."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_packs,
)
from tabwright.llm.queries import SUBWORD_TOKENIZER, packed_pieces
from tabwright.llm.subwords import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    assign_doc_ids,
    generate_overlapping_texts,
    read_sample_documents,
)


def expected_pieces(docs, tokenizer_name, size):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), size):
            yield doc_id, start, np.array(
                ids[start : start + size], "<u4"
            ).tobytes(), len(ids)


def check_and_get_sequence_lengths(pieces):
    """Yield the length of each sequence after asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        yield sum(lengths)


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    expected_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if expected_sizes and min(expected_sizes) + length <= 24:
            expected_sizes[expected_sizes.index(min(expected_sizes))] += length
        else:
            expected_sizes.append(length)

    packed_counts, actual_sizes = Counter(), []
    for pattern, count in plan_packs(histogram, 24).items():
        actual_sizes += [sum(length * n_pieces for length, n_pieces in pattern)] * count
        packed_counts.update({length: n_pieces * count for length, n_pieces in pattern})
    assert packed_counts == histogram and sorted(actual_sizes) == sorted(expected_sizes)


@pytest.mark.parametrize("name", [SUBWORD_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(1)
    random_texts = [
        "".join(chr(rng.randrange(0x500)) for _ in range(300)) for _ in range(40)
    ]
    docs = assign_doc_ids(
        [
            *generate_overlapping_texts(rng, 40, 5_000),
            *EDGE_CASE_TEXTS,
            *random_texts,
            *["the same"] * 40,
        ]
    )
    docs += [docs[0], (None, "no id")]
    packed_df = pack_pieces(
        split_into_pieces(corpus(spark, docs), get_tokenizer_path(name), 1, 96), 96
    )
    pieces = packed_df.collect()
    assert max(check_and_get_sequence_lengths(pieces)) == 96

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 96).collect()
    }
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 96 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding

    def unpack_piece(piece):
        ids = sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
        return piece.doc_id, piece.start, bytes(ids), piece.doc_tokens

    assert Counter(map(unpack_piece, pieces)) == Counter(
        expected_pieces(docs, name, 96)
    )


def test_skewed_lengths_pack_efficiently_regardless_of_partitioning(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 5, id % 61 + 1) AS length"
    )
    pieces_df = pieces_df.selectExpr("*", "0 AS offset", "0 AS row_no", "0 AS piece")
    first, second = (
        pack_pieces(pieces_df.repartition(n), 64).collect() for n in (2, 7)
    )
    assert sorted(first) == sorted(second)
    assert np.mean(list(check_and_get_sequence_lengths(first))) > 0.98 * 64


def test_empty_corpus_produces_no_pieces(spark):
    pieces_df = split_into_pieces(
        corpus(spark, []), get_tokenizer_path(SUBWORD_TOKENIZER), 1
    )
    assert pack_pieces(pieces_df).collect() == []


def test_packed_pieces_query_returns_all_pieces_with_low_padding(spark, small_dir):
    pieces = packed_pieces(spark, small_dir).collect()
    expected = expected_pieces(
        read_sample_documents(small_dir), SUBWORD_TOKENIZER, 2048
    )
    assert sorted(piece[:5] for piece in pieces) == [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens)
        for doc_id, start, ids, doc_tokens in expected
    ]
    lengths = list(check_and_get_sequence_lengths(pieces))
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048
