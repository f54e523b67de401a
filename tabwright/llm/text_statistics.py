"""Document features that distinguish prose from all-caps text, lists, markup and repetition."""

import string

import numpy as np

from tabwright.llm import arrays
from tabwright.llm.arrays import ArrowColumn
from tabwright.llm.words import LOWER_WORDS, Words, sequence_hashes

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t\n\r",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "|/\\<>[]{}=_",
    "#$%&*+@^`~",
)
_WORD_LENGTH_EDGES = (2, 4, 8, 16, 32)
_REPEAT_WIDTHS = (1, 2, 5)


def compute_text_statistics(texts: ArrowColumn) -> np.ndarray:
    """Return one row of size, character class, word length and repetition features per text.

    Fractions are square-root transformed so a short low-quality passage is still detectable in a
    long text.
    """
    words = Words(texts, LOWER_WORDS)
    word_counts = np.diff(words.offsets)
    length_bins = np.searchsorted(
        _WORD_LENGTH_EDGES, words.ends - words.starts, side="right"
    )
    length_fractions = _class_fractions(
        length_bins, words.offsets, len(_WORD_LENGTH_EDGES) + 1
    )
    fractions = np.column_stack(
        [_character_fractions(texts), length_fractions, *_repeat_fractions(words)]
    )
    size_features = [np.log1p(word_counts), 1 / np.sqrt(word_counts + 1)]
    return np.column_stack([*size_features, np.sqrt(fractions)]).astype(np.float32)


def _class_fractions(
    class_ids: np.ndarray, offsets: np.ndarray, n_classes: int
) -> np.ndarray:
    flat_indices = arrays.segment_ids(offsets) * n_classes + class_ids
    counts = np.bincount(
        flat_indices, minlength=(len(offsets) - 1) * n_classes
    ).reshape(-1, n_classes)
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def _character_fractions(texts: ArrowColumn) -> np.ndarray:
    """Return the fraction of each text's bytes in each character class.

    Non-ASCII bytes count as lowercase letters so that no language is penalized for its script.
    """
    byte_to_class = np.zeros(256, np.uint8)
    byte_to_class[:128] = len(_CHARACTER_CLASSES)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = arrays.unpack(texts)
    return _class_fractions(
        byte_to_class.take(data), offsets, len(_CHARACTER_CLASSES) + 1
    )


def _repeat_fractions(words: Words) -> list[np.ndarray]:
    """Return the rates of consecutive duplicate words and duplicate n-grams within each text."""
    hashes = words.hashes()
    doc_indices = arrays.segment_ids(words.offsets)
    word_counts = np.diff(words.offsets)
    duplicate_doc_indices = [doc_indices[~arrays.run_start_mask(hashes, doc_indices)]]
    doc_bits = len(word_counts).bit_length()
    for width in _REPEAT_WIDTHS:
        starts = arrays.window_starts(words.offsets, width)
        ngram_keys = doc_indices[starts].astype(np.uint64) << (64 - doc_bits)
        ngram_keys |= sequence_hashes(hashes, width)[starts] >> doc_bits
        duplicate_doc_indices.append(
            doc_indices[starts][~arrays.run_start_mask(np.sort(ngram_keys))]
        )
    return [
        np.bincount(indices, minlength=len(word_counts)) / np.maximum(word_counts, 1)
        for indices in duplicate_doc_indices
    ]
