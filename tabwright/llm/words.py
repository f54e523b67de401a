"""Tokenize batches of texts and hash words and n-grams."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabwright.llm import arrays
from tabwright.llm.arrays import ArrowColumn

WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Process text in slices of this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 512 * 1024
INDEX_BATCH_BYTES = 40 * 1024**2

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def make_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally A-Z to a-z."""
    table = bytes(range(256)).lower() if lower else bytes(range(256))
    return bytes(_SPACE if code in separators else code for code in table)


PLAIN_WORDS = make_translation_table(WHITESPACE, lower=False)
LOWER_WORDS = make_translation_table(WHITESPACE, lower=True)
LOWER_ALPHANUMERIC_WORDS = make_translation_table(NON_ALPHANUMERIC, lower=True)


def byte_lengths(texts: ArrowColumn) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy()


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices smaller than ``target_bytes`` plus one text."""
    for batch in batches:
        for start, end in arrays.chunk_ranges(
            byte_lengths(batch[column]) + 1, target_bytes
        ):
            yield batch.slice(start, end - start)


class Words:
    """Tokenized texts as one flat sequence of words. Text i starts at word ``offsets[i]``."""

    def __init__(self, texts: ArrowColumn, translation_table: bytes = PLAIN_WORDS):
        raw, bounds = arrays.unpack(texts)
        delimited = np.insert(raw, bounds[1:], _SPACE)
        self.data = np.frombuffer(
            delimited.tobytes().translate(translation_table), np.uint8
        )
        self.starts, self.ends = arrays.true_runs(self.data != _SPACE)
        self.offsets = np.searchsorted(self.starts, bounds + np.arange(len(bounds)))

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return all words, or only those at ``indices``, as a binary array."""
        lengths = self.ends - self.starts
        if indices is None:
            return arrays.to_binary_array(
                self.data[self.data != _SPACE], arrays.lengths_to_offsets(lengths)
            )
        word_bytes = self.data[
            arrays.concat_ranges(self.starts[indices], lengths[indices])
        ]
        return arrays.to_binary_array(
            word_bytes, arrays.lengths_to_offsets(lengths[indices])
        )

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words of each non-empty range, joined by single spaces."""
        data = self.data.tobytes()
        bounds = zip(
            self.starts[starts].tolist(), self.ends[ends - 1].tolist(), strict=True
        )
        return [b" ".join(data[start:end].split()) for start, end in bounds]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        windows = arrays.uint64_windows(self.data)
        lengths = self.ends - self.starts
        prefixes = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = arrays.mix64(
            prefixes + lengths.astype(np.uint64) * arrays.GOLDEN_GAMMA
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = (
                windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = arrays.mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for idx in pending.tolist():
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes


def sequence_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive words."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, ngram_size):
        combined *= arrays.GOLDEN_GAMMA
        combined += hashes[shift : shift + count]
    return arrays.mix64(combined)


class IndexedTexts(NamedTuple):
    """Dictionary-encoded texts, with their non-text columns in ``rows``.

    ``codes`` holds each word's vocabulary index, and ``offsets`` marks where each text starts.
    """

    rows: pa.RecordBatch
    codes: np.ndarray
    offsets: np.ndarray


def index_words(
    batches: Iterable[pa.RecordBatch], translation_table: bytes = PLAIN_WORDS
) -> Iterator[tuple[pa.Array, list[IndexedTexts]]]:
    """Yield a vocabulary and the dictionary-encoded texts for each large chunk of input.

    This lets callers process each distinct word once without keeping the raw texts in memory.
    """
    vocabularies, slices, buffered_bytes = [], [], 0

    def merge_vocabularies() -> tuple[pa.Array, list[IndexedTexts]]:
        encoded = pa.concat_arrays(vocabularies).dictionary_encode()
        code_maps = np.split(
            encoded.indices.to_numpy(), np.cumsum(list(map(len, vocabularies)))
        )
        for texts, code_map in zip(slices, code_maps, strict=False):
            texts.codes[:] = code_map[texts.codes]
        vocabularies.clear()
        return encoded.dictionary, slices

    for batch in slice_batches(batches):
        words = Words(batch["text"], translation_table)
        encoded = words.strings().dictionary_encode()
        copied_rows = batch.drop_columns("text").take(np.arange(len(batch)))
        vocabularies.append(encoded.dictionary)
        slices.append(
            IndexedTexts(copied_rows, encoded.indices.to_numpy().copy(), words.offsets)
        )
        buffered_bytes += len(words.data)
        if buffered_bytes >= INDEX_BATCH_BYTES:
            yield merge_vocabularies()
            slices, buffered_bytes = [], 0
    if slices:
        yield merge_vocabularies()
