"""Encode text as subword token IDs using the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tabwright.llm import arrays
from tabwright.llm.words import byte_lengths, index_words, slice_batches

ID_TYPE = np.dtype("<u4")

_IdsAndCounts = tuple[list[int], Sequence[int]]
_ENCODE_BATCH_BYTES = 2 * 1024
_WHITESPACE_TEST_TEXT = (
    "A  probe's\ttext,\n\nwith 12 kinds\r\nof spacing.\x0b(It\x0cends) "
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SubwordEncoder:
    """Encodes texts inside a Spark task, without special tokens, padding or truncation.

    If the tokenizer discards whitespace, a text's token IDs are the concatenated IDs of its words,
    so each distinct word in a batch of texts is encoded only once.
    """

    def __init__(self, tokenizer_json: str):
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        full_text_ids = self._encode_apart([_WHITESPACE_TEST_TEXT])[0]
        self._drops_spacing = (
            full_text_ids == self._encode_apart(_WHITESPACE_TEST_TEXT.split())[0]
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield small batches with the flattened token IDs of ``text`` and per-row offsets."""
        if not self._drops_spacing:
            for batch in slice_batches(batches):
                yield batch, *_encode_in_chunks(batch["text"], self._encode_apart)
            return
        for words, slices in index_words(batches):
            ids_by_word = arrays.to_binary_array(*self.encode_words(words))
            for rows, codes, offsets in slices:
                token_ids, word_offsets = arrays.unpack(
                    ids_by_word.take(codes), ID_TYPE
                )
                yield rows, token_ids, word_offsets[offsets]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode individual words, returning flattened token IDs and per-word offsets."""
        encode_fn = self._encode_together if self._drops_spacing else self._encode_apart
        return _encode_in_chunks(words, encode_fn)

    def _encode_apart(self, texts: list[str]) -> _IdsAndCounts:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [token_id for encoding in encodings for token_id in encoding.ids], list(
            map(len, encodings)
        )

    def _encode_together(self, words: list[str]) -> _IdsAndCounts:
        """Encode space-joined words in one call, which is twice as fast as one call per word."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = arrays.lengths_to_offsets(
            np.fromiter(map(len, words), np.int64) + 1
        )
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        return encoding.ids, np.diff(np.searchsorted(token_starts, word_starts))


def _encode_in_chunks(
    texts: pa.Array, encode_fn: Callable[[list[str]], _IdsAndCounts]
) -> tuple[np.ndarray, np.ndarray]:
    token_ids = [np.empty(0, ID_TYPE)]
    counts = np.empty(len(texts), np.int64)
    for start, end in arrays.chunk_ranges(byte_lengths(texts) + 1, _ENCODE_BATCH_BYTES):
        raw_texts = texts[start:end].cast(pa.binary()).to_numpy(zero_copy_only=False)
        chunk_ids, counts[start:end] = encode_fn(
            [text.decode(errors="replace") for text in raw_texts]
        )
        token_ids.append(np.array(chunk_ids, ID_TYPE))
    return np.concatenate(token_ids), arrays.lengths_to_offsets(counts)
