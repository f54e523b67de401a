"""Count a unigram tokenizer's tokens without materializing them.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. The Viterbi algorithm
stores only the best score and its piece count at each position, so no backtracking is needed.
"""

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tabwright.llm.corpus import select_texts

# SentencePiece represents a space with this symbol.
SPACE_MARK = "▁"

_WORD_PATTERN = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")
_MAX_CACHED_WORDS = 750_000
_MAX_CACHED_WORD_LENGTH = 40


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Count the pieces in each text's best-scoring segmentation under a SentencePiece vocabulary.

    The pieces and scores are interpreted as a unigram model, so counts for a BPE model differ from
    those of its own encoder. The model's normalization and byte fallback settings apply.

    Returns ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, regardless of its ID. Null or
    empty texts have zero tokens, and BOS and EOS tokens are not counted.
    """
    model_proto = Path(model_path).read_bytes()

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model_proto)
        counter = PieceCounter(*extract_vocabulary(processor))
        for batch in batches:
            texts = (value.as_py() for value in batch["text"].cast(pa.large_binary()))
            counts = [
                (
                    len(text),
                    counter.count(processor.normalize(text.decode(errors="replace"))),
                )
                for text in texts
            ]
            columns = (
                pa.array(column, pa.int64()) for column in zip(*counts, strict=True)
            )
            yield pa.record_batch(
                [batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_tokens"]
            )

    return select_texts(docs).mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def extract_vocabulary(
    processor: SentencePieceProcessor,
) -> tuple[dict[str, float], bool]:
    """Return the scores of non-reserved pieces and whether the model supports byte fallback."""
    piece_ids = range(processor.vocab_size())
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    normal_ids = (
        piece_id
        for piece_id in piece_ids
        if not any(check(piece_id) for check in reserved_checks)
    )
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in normal_ids
    }
    return scores, any(map(processor.is_byte, piece_ids))


class PieceCounter:
    """Counts the pieces in normalized texts.

    Tie-breaking matches the ``tokenizers`` unigram model: when two segmentations of a prefix have
    equal scores, the one with the longer last piece is chosen. A run of out-of-vocabulary characters
    counts as one unknown token, or as one token per UTF-8 byte with ``byte_fallback``.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._alphabet = frozenset("".join(scores))
        if not scores or not self._alphabet <= scores.keys():
            raise ValueError("Every character of a piece must be a piece itself")
        self._known_run = re.compile(
            f"([{re.escape(''.join(sorted(self._alphabet)))}]+)"
        )
        self._byte_fallback = byte_fallback
        self._stays_in_words = all(_WORD_PATTERN.fullmatch(piece) for piece in scores)
        self._remembered: dict[str, int] = {}
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()

    def count(self, text: str) -> int:
        """Return the piece count, caching per-word counts if no piece crosses a word boundary."""
        if not self._stays_in_words:
            return self._count_anew(text)
        get_cached = self._remembered.get
        return sum(
            [
                get_cached(word) or self._count_word(word)
                for word in _WORD_PATTERN.findall(text)
            ]
        )

    def _count_word(self, word: str) -> int:
        count = self._count_anew(word)
        if (
            len(word) <= _MAX_CACHED_WORD_LENGTH
            and len(self._remembered) < _MAX_CACHED_WORDS
        ):
            self._remembered[word] = count
        return count

    def _count_anew(self, text: str) -> int:
        if self._alphabet.issuperset(text):
            return self._viterbi(text)
        # No piece spans an unknown character, so the known runs can be segmented independently.
        runs = self._known_run.split(text)
        unknown_counts = (
            len(run.encode()) if self._byte_fallback else bool(run) for run in runs[::2]
        )
        return sum(unknown_counts) + sum(map(self._viterbi, runs[1::2]))

    def _viterbi(self, text: str) -> int:
        best_scores, piece_counts = [0.0], [0]
        # Matches with the same end arrive longest first, so the strict comparison keeps the longest
        # piece on ties.
        for last_index, (length, score) in self._matcher.iter(text):
            end = last_index + 1
            score += best_scores[end - length]
            if end == len(best_scores):
                best_scores.append(score)
                piece_counts.append(piece_counts[end - length] + 1)
            elif score > best_scores[end]:
                best_scores[end], piece_counts[end] = (
                    score,
                    piece_counts[end - length] + 1,
                )
        return piece_counts[-1]
