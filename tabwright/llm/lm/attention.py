"""A small causal self-attention language model in NumPy.

A text is read in windows of ``WINDOW`` tokens that advance by ``STRIDE``. A window predicts only
its last ``STRIDE`` tokens, so each token is scored once and sees at least the overlap before it.

One attention head, with a learned bias for each distance, feeds a rectified layer together with the
last token. With a single head, the key projection merges into the query's. The output is a tree: a
softmax picks a class, another a leaf of it, and rare tokens share leaves by their counts.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tabwright.llm import arrays

WINDOW = 32
STRIDE = 16
WIDTH = 16
HIDDEN_SIZE = 32
NUM_EMBEDDINGS = 2048
# The number of classes, and of leaves in each. A power of two.
BRANCHES = 32
WINDOWS_PER_BATCH = 256

# Few windows are learned from in smaller batches, so that a pass still takes enough steps.
_TARGET_STEPS = 200
_MIN_BATCH_SIZE = 32
_SHARED_LEAVES = 64
_START_TOKEN_ID = NUM_EMBEDDINGS - 1
_IGNORE_INDEX = BRANCHES**2
# Logits are clipped to so many bits, which spares softmax the search for their maximum.
_MAX_BITS = 43.0
_BITS_PER_NAT = math.log2(math.e)
# BLAS multiplies matrices of at most so many rows nearly twice as fast as tall ones.
_MATMUL_BLOCK_ROWS = 256
_DISTANCE = np.arange(WINDOW - STRIDE, WINDOW)[:, None] - np.arange(WINDOW)
_CAUSAL_MASK = _DISTANCE >= 0


class Vocabulary(NamedTuple):
    """For each token id: its embedding row, its leaf, and its log probability within the leaf."""

    rows: np.ndarray
    leaves: np.ndarray
    log_shares: np.ndarray
    leaf_counts: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Vocabulary":
        """Give frequent tokens rows and leaves of their own. Unseen ones stay possible."""
        rank = np.argsort(np.argsort(-counts, kind="stable"))

        def place(own: int, shared: int) -> np.ndarray:
            return np.where(rank < own, rank, own + rank % shared).astype(np.int16)

        leaves = place(_IGNORE_INDEX - _SHARED_LEAVES, _SHARED_LEAVES)
        smoothed = counts + 0.01
        leaf_counts = np.bincount(leaves, smoothed, _IGNORE_INDEX)
        rows = place(NUM_EMBEDDINGS * 3 // 4, NUM_EMBEDDINGS // 4 - 1)
        return cls(rows, leaves, np.log(smoothed / leaf_counts[leaves]), leaf_counts)

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The input rows and the target leaves of the windows of some texts, in text order."""
        lengths = np.diff(offsets)
        overlap = WINDOW - STRIDE
        counts = -(-lengths // STRIDE)
        bounds = arrays.lengths_to_offsets(counts * STRIDE + overlap)
        places = arrays.concat_ranges(bounds[:-1] + overlap, lengths)
        inputs = np.full(bounds[-1] + WINDOW, _START_TOKEN_ID, np.int16)
        targets = np.full(len(inputs), _IGNORE_INDEX, np.int16)
        inputs[1:][places], targets[places] = self.rows.take(ids), self.leaves.take(ids)
        inputs[bounds[:-1]] = _START_TOKEN_ID
        starts = (
            np.repeat(bounds[:-1], counts)
            + arrays.concat_ranges(0 * counts, counts) * STRIDE
        )
        view = np.lib.stride_tricks.sliding_window_view
        return view(inputs, WINDOW)[starts], view(targets, STRIDE)[starts + overlap]


class Weights(NamedTuple):
    """Views into one flat vector. The last hidden unit is always 1, so its weights are biases."""

    embedding: np.ndarray
    query: np.ndarray
    distance: np.ndarray
    own: np.ndarray
    value: np.ndarray
    classes: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, flat: np.ndarray) -> "Weights":
        spans = zip(pairwise(_WEIGHT_OFFSETS), _WEIGHT_SHAPES, strict=True)
        return cls(*(flat[start:end].reshape(shape) for (start, end), shape in spans))


_WEIGHT_SHAPES = (
    (NUM_EMBEDDINGS, WIDTH),
    (WIDTH, WIDTH),
    (WINDOW,),
    (WIDTH, HIDDEN_SIZE),
    (WIDTH, HIDDEN_SIZE),
    (HIDDEN_SIZE, BRANCHES),
    (BRANCHES, HIDDEN_SIZE, BRANCHES),
)
_WEIGHT_OFFSETS = arrays.lengths_to_offsets(
    np.array([math.prod(shape) for shape in _WEIGHT_SHAPES])
).tolist()


def init_weights(vocabulary: Vocabulary) -> np.ndarray:
    """Random features under an output that predicts tokens by their counts alone."""
    flat = (
        np.random.default_rng(0)
        .normal(0, WIDTH**-0.5, _WEIGHT_OFFSETS[-1])
        .astype(np.float32)
    )
    weights = Weights.of(flat)
    weights.distance[:] = -np.log1p(np.arange(WINDOW))
    weights.classes[:] = weights.leaves[:] = 0
    counts = np.maximum(vocabulary.leaf_counts, 1e-9).reshape(BRANCHES, BRANCHES)
    weights.classes[-1] = np.log(counts.sum(axis=1) / counts.sum())
    weights.leaves[:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return flat


def _exp_and_sum_inplace(
    bits: np.ndarray, factors: np.ndarray | None = None
) -> np.ndarray:
    """Turn logits in bits into unnormalised chances, in place, and sum them over the last axis.

    Optional prior ``factors`` multiply them; 0 masks an entry.
    """
    np.exp2(np.clip(bits, -_MAX_BITS, _MAX_BITS, out=bits), out=bits)
    if factors is not None:
        bits *= factors
    totals = bits.reshape(-1, bits.shape[-1]) @ np.ones(bits.shape[-1], bits.dtype)
    return totals.reshape(*bits.shape[:-1], 1)


def _split_row_blocks(rows: np.ndarray) -> np.ndarray:
    """A tall matrix as a stack of short ones."""
    return rows.reshape(
        -1, math.gcd(rows.size // rows.shape[-1], _MATMUL_BLOCK_ROWS), rows.shape[-1]
    )


def _matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``rows @ matrix``."""
    return (_split_row_blocks(rows) @ np.ascontiguousarray(matrix)).reshape(
        *rows.shape[:-1], -1
    )


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sum of the outer products of corresponding rows."""
    return (_split_row_blocks(left).swapaxes(1, 2) @ _split_row_blocks(right)).sum(
        axis=0
    )


class ForwardPass:
    """The forward pass over a batch of windows, kept for the backward pass."""

    def __init__(self, flat: np.ndarray, inputs: np.ndarray, targets: np.ndarray):
        self._flat, self._inputs = flat, inputs
        self._weights = weights = Weights.of(flat)
        self._context = context = weights.embedding.take(inputs, axis=0)
        self._last = np.ascontiguousarray(context[:, -STRIDE:])
        self._queries = _matmul(self._last, weights.query * _BITS_PER_NAT)
        self._keys = np.ascontiguousarray(context.swapaxes(1, 2))
        self._attention = self._queries @ self._keys
        nearness = np.exp(weights.distance[_DISTANCE]) * _CAUSAL_MASK
        self._normalizers = 1 / _exp_and_sum_inplace(self._attention, nearness)
        self._attended = self._attention @ context
        self._attended *= self._normalizers
        hidden = _matmul(self._last, weights.own)
        hidden += _matmul(self._attended, weights.value)
        self._predict(hidden.reshape(-1, HIDDEN_SIZE), targets.ravel())

    def _predict(self, hidden: np.ndarray, targets: np.ndarray) -> None:
        """Both softmaxes, with the tokens in the order of their leaves and the padding left out."""
        order = np.argsort(targets, kind="stable")
        leaves = targets.take(order)
        first_leaves = np.arange(BRANCHES + 1, dtype=np.int16) * BRANCHES
        bounds = np.searchsorted(leaves, first_leaves).tolist()
        self._order, leaves = order[: bounds[-1]], leaves[: bounds[-1]]
        self._by_class = [
            (number, slice(first, min(first + _MATMUL_BLOCK_ROWS, end)))
            for number, (start, end) in enumerate(pairwise(bounds))
            for first in range(start, end, _MATMUL_BLOCK_ROWS)
        ]
        self._hidden = hidden = hidden.take(self._order, axis=0)
        np.clip(hidden, 0, np.inf, out=hidden)
        hidden[:, -1] = 1

        of_classes = np.broadcast_to(self._weights.classes, self._weights.leaves.shape)
        self._outputs = np.concatenate([of_classes, self._weights.leaves], axis=2)
        self._chances = chances = np.empty((len(hidden), 2 * BRANCHES), hidden.dtype)
        in_bits = self._outputs * _BITS_PER_NAT
        for number, tokens in self._by_class:
            np.matmul(hidden[tokens], in_bits[number], out=chances[tokens])
        self._totals = _exp_and_sum_inplace(chances.reshape(-1, BRANCHES))
        branches = np.column_stack(
            [leaves // BRANCHES, leaves & (BRANCHES - 1)]
        ).ravel()
        self._chosen = np.arange(0, chances.size, BRANCHES) + branches

    def log_probabilities(self) -> np.ndarray:
        """The natural log probability of each target leaf, one row per window; 0 for padding."""
        logs = np.zeros(len(self._last) * STRIDE)
        branches = np.log(self._chances.take(self._chosen) / self._totals.ravel())
        logs[self._order] = branches[::2] + branches[1::2]
        return logs.reshape(-1, STRIDE)

    def gradient(self) -> np.ndarray:
        """The gradient of the summed negative log probability. Consumes the forward pass."""
        flat = np.zeros_like(self._flat)
        gradient = Weights.of(flat)
        self._back_through_attention(gradient, self._back_through_output(gradient))
        return flat

    def _back_through_output(self, gradient: Weights) -> np.ndarray:
        hidden, misses = self._hidden, self._chances
        by_softmax = misses.reshape(-1, BRANCHES)
        by_softmax *= 1 / self._totals
        misses.ravel()[self._chosen] -= 1
        of_outputs = np.zeros_like(self._outputs)
        backwards = np.ascontiguousarray(self._outputs.swapaxes(1, 2))
        # The extra row stays 0, and is the error of all padding.
        errors = np.zeros((len(hidden) + 1, HIDDEN_SIZE), hidden.dtype)
        for number, tokens in self._by_class:
            of_outputs[number] += hidden[tokens].T @ misses[tokens]
            np.matmul(misses[tokens], backwards[number], out=errors[tokens])
        gradient.classes[:] = of_outputs.sum(axis=0)[:, :BRANCHES]
        gradient.leaves[:] = of_outputs[:, :, BRANCHES:]
        errors[:-1] *= hidden > 0
        errors[:, -1] = 0
        rows = np.full(len(self._last) * STRIDE, len(hidden))
        rows[self._order] = np.arange(len(hidden))
        return errors.take(rows.reshape(-1, STRIDE), axis=0)

    def _back_through_attention(self, gradient: Weights, errors: np.ndarray) -> None:
        weights, context = self._weights, self._context
        gradient.own[:] = _outer_sum(self._last, errors)
        gradient.value[:] = _outer_sum(self._attended, errors)
        of_last = _matmul(errors, weights.own.T)
        of_attended = _matmul(errors, weights.value.T)
        of_attended *= self._normalizers
        of_scores = of_attended @ self._keys
        of_scores -= np.einsum("wtd,wtd->wt", of_attended, self._attended)[:, :, None]
        of_scores *= self._attention
        gradient.distance[:] = np.bincount(
            _DISTANCE[_CAUSAL_MASK], of_scores.sum(axis=0)[_CAUSAL_MASK]
        )
        of_queries = of_scores @ context
        gradient.query[:] = _outer_sum(self._last, of_queries)
        of_last += _matmul(of_queries, weights.query.T)

        self._queries *= 1 / _BITS_PER_NAT
        of_context = self._attention.swapaxes(1, 2) @ of_attended
        of_context += of_scores.swapaxes(1, 2) @ self._queries
        of_context[:, -STRIDE:] += of_last
        _scatter_add(gradient.embedding, self._inputs.ravel(), of_context)


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``table[rows] += values`` with repeated rows. Read as complex, two numbers go at a time."""
    pairs = table.view(np.result_type(table.dtype, np.complex64))
    cells = np.arange(pairs.size).reshape(pairs.shape).take(rows, axis=0)
    np.add.at(pairs.ravel(), cells.ravel(), values.view(pairs.dtype).ravel())


def _batch_slices(count: int, size: int = WINDOWS_PER_BATCH) -> Iterator[slice]:
    return (slice(at, at + size) for at in range(0, count, size))


def train(
    flat: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    rates: tuple[float, float],
) -> np.ndarray:
    """The weights after one shuffled pass of RMSProp, from the first rate to the second."""
    flat, squares = flat.copy(), np.full_like(flat, 1e-3)
    order = np.random.default_rng(0).permutation(len(inputs))
    size = min(max(len(order) // _TARGET_STEPS, _MIN_BATCH_SIZE), WINDOWS_PER_BATCH)
    for step, batch in enumerate(_batch_slices(len(order), size), start=1):
        gradient = ForwardPass(
            flat, inputs[order[batch]], targets[order[batch]]
        ).gradient()
        # The floor keeps tiny gradients from being blown up to full steps.
        change = np.square(gradient)
        change += 1e-3
        change -= squares
        change *= max(1 / step, 0.02)
        squares += change
        gradient /= np.sqrt(squares, out=change)
        gradient *= rates[0] + (rates[1] - rates[0]) * batch.start / len(order)
        flat -= gradient
    return flat


def log_probabilities(
    flat: np.ndarray, vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """The natural log probability of each text's tokens."""
    inputs, targets = vocabulary.windows(ids, offsets)
    per_window = np.zeros(len(inputs))
    for batch in _batch_slices(len(inputs)):
        prediction = ForwardPass(flat, inputs[batch], targets[batch])
        per_window[batch] = prediction.log_probabilities().sum(axis=1)
    of_leaves = arrays.sums(
        per_window, arrays.lengths_to_offsets(-(-np.diff(offsets) // STRIDE))
    )
    return of_leaves + arrays.sums(vocabulary.log_shares.take(ids), offsets)
