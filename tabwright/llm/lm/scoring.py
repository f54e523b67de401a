"""Train the attention model on a corpus and use it to score every document.

Texts are encoded once. Training documents are hash-partitioned into a few rounds, each split into
shards. Every shard trains its own model replica, and the replicas' weights are averaged for the
next round. One epoch therefore covers every training token, and the result does not depend on how
the input is partitioned.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tabwright.execution import collect_bounded, materialize
from tabwright.llm import arrays
from tabwright.llm.corpus import select_training_texts
from tabwright.llm.lm import attention
from tabwright.llm.lm.attention import Vocabulary
from tabwright.llm.lm.lexicon import MAX_SLOTS, Lexicon
from tabwright.llm.words import slice_batches

TRAINING_ROUNDS = 4
SHARD_TOKENS = 2_000_000
LEARNING_RATE = 0.02

# Weights are averaged in fixed point at this resolution, since integer sums have no rounding error.
_WEIGHT_UNIT = 2.0**-48


def score_documents(
    docs: DataFrame,
    is_training: Column,
    tokenizer_path: str,
    shard_tokens: int = SHARD_TOKENS,
    max_slots: int = MAX_SLOTS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Each text is split into words, with A-Z lowercased, followed by an end-of-text token. Null or
    empty texts are scored on that token alone. The tokenizer splits each word into subwords and
    should mark word ends. Duplicate rows are trained on once per occurrence. With no training rows,
    all subwords are equally likely.

    Returns one row per input row, regardless of id: ``key``, ``doc_id``, ``n_subwords`` and
    ``score``, the model's log10 probability of the text. The unigram baseline ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over the ``n_tokens`` tokens (words plus end-of-text), ``n_known``
    of which have a training count c above 0. N is ``train_tokens`` and V is the number of distinct
    training tokens.
    """
    texts = select_training_texts(docs, is_training)
    lexicon = Lexicon(texts, tokenizer_path)
    encoded = materialize(lexicon.encode(texts, max_slots))
    corpus = _EncodedCorpus(encoded, lexicon.n_ids, lexicon.id_type)
    vocabulary = Vocabulary.from_counts(corpus.training_counts())
    scored = materialize(
        corpus.score(vocabulary, corpus.train(vocabulary, shard_tokens))
    )
    return lexicon.with_baseline(scored, encoded).withColumn(
        "doc_id", col("key.doc_id")
    )


class _EncodedCorpus:
    """A corpus materialized as token ids."""

    def __init__(self, rows: DataFrame, n_ids: int, id_type: np.dtype):
        self._rows = rows
        self._n_ids = n_ids
        self._id_type = id_type

    def training_counts(self) -> np.ndarray:
        """Count the occurrences of each token id in the training documents."""
        n_ids, id_type = self._n_ids, self._id_type

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_ids, np.int64)
            for batch in slice_batches(batches, column="ids"):
                counts += np.bincount(
                    arrays.unpack(batch["ids"], id_type)[0], minlength=n_ids
                )
            yield pa.record_batch(
                {"index": np.flatnonzero(counts), "amount": counts[counts > 0]}
            )

        training_df = self._rows.filter("training").select("ids")
        return _sum_vectors(
            training_df.mapInArrow(count_tokens, "index long, amount long"), n_ids
        )

    def train(self, vocabulary: Vocabulary, shard_tokens: int) -> np.ndarray:
        """Train for one epoch, decaying the learning rate to zero, and return the weights."""
        round_expr = pmod(xxhash64("key"), lit(TRAINING_ROUNDS))
        training_df = self._rows.filter("training").withColumn("wave", round_expr)
        n_tokens = F.sum(octet_length("ids")) / self._id_type.itemsize
        tokens_by_round = dict(
            collect_bounded(
                training_df.groupBy("wave").agg(n_tokens), TRAINING_ROUNDS, "waves"
            )
        )

        weights = attention.init_weights(vocabulary)
        total_tokens = sum(tokens_by_round.values())
        remaining = total_tokens
        for round_id, round_tokens in sorted(tokens_by_round.items()):
            lr_range = (
                LEARNING_RATE * remaining / total_tokens,
                LEARNING_RATE * (remaining - round_tokens) / total_tokens,
            )
            shard_id = pmod(
                F.hash("key"), lit(math.ceil(round_tokens / shard_tokens))
            ).alias("shard")
            shards = training_df.filter(col("wave") == round_id).select(
                shard_id, "key.*", "ids"
            )
            weights = self._train_wave(
                shards, round_tokens, vocabulary, weights, lr_range
            )
            remaining -= round_tokens
        return weights

    def _train_wave(
        self,
        shards: DataFrame,
        round_tokens: float,
        vocabulary: Vocabulary,
        weights: np.ndarray,
        lr_range: tuple[float, float],
    ) -> np.ndarray:
        id_type = self._id_type

        def train_shard(rows: pa.Table) -> pa.Table:
            ids, offsets = arrays.unpack(rows.sort_by("text_hash")["ids"], id_type)
            shard_weights = attention.train(
                weights, *vocabulary.windows(ids, offsets), lr_range
            )
            scaled_weights = np.rint(
                shard_weights.astype(float) * (len(ids) / round_tokens / _WEIGHT_UNIT)
            )
            return pa.table(
                {
                    "index": np.arange(len(shard_weights)),
                    "amount": scaled_weights.astype(np.int64),
                }
            )

        contributions = shards.groupBy("shard").applyInArrow(
            train_shard, "index long, amount long"
        )
        return (_sum_vectors(contributions, len(weights)) * _WEIGHT_UNIT).astype(
            np.float32
        )

    def score(self, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
        """Compute the log10 probability of every document."""
        id_type = self._id_type

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, column="ids"):
                ids, offsets = arrays.unpack(batch["ids"], id_type)
                log_probs = attention.log_probabilities(
                    weights, vocabulary, ids, offsets
                )
                with_counts = batch.drop_columns("ids").append_column(
                    "n_subwords", np.diff(offsets)
                )
                yield with_counts.append_column("score", log_probs / math.log(10))

        rows = self._rows.drop("training", "rare_words")
        schema = (
            rows.drop("ids").schema.add("n_subwords", "long").add("score", "double")
        )
        return rows.mapInArrow(score_batches, schema)


def _sum_vectors(entries: DataFrame, size: int) -> np.ndarray:
    """Sum ``amount`` by ``index`` into a dense vector of length ``size``."""
    totals = entries.groupBy("index").sum("amount").toArrow()
    vector = np.zeros(size, np.int64)
    vector[totals[0].to_numpy()] = totals[1].to_numpy()
    return vector
