"""A convolutional text classifier: hashed word embeddings, filters of several widths, max pooling.

See Kim, "Convolutional neural networks for sentence classification", 2014. Max pooling lets a
single phrase determine the score regardless of text length. Each filter keeps its top k
activations, so one spurious match can count for less than several. A word's embedding is the sum
of the embeddings of its hash and its prefix hashes, so inflected forms share parameters.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starwake.llm.arrays import (
    lengths_to_offsets,
    mix,
    concat_ranges,
    reduce_by_key,
    iter_slices,
)
from starwake.llm.words import TokenizedTexts, hash_ranges

STEM_BYTES = (4, 5, 6, 7)
_PIECES_PER_WORD = 1 + len(STEM_BYTES)


@dataclass(frozen=True)
class TextCnnConfig:
    """Network architecture and training hyperparameters."""

    hash_bits: int = 40
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima: int = 3
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.02
    weight_decay: float = 0.003
    seed: int = 0


class _EncodedTexts(NamedTuple):
    """Subword features per distinct word, each token's index into them, and per-text offsets."""

    pieces: np.ndarray
    words: np.ndarray
    bounds: np.ndarray


@dataclass
class TextCnn:
    """A trained network. Only hash buckets seen in training are stored; the rest embed as zero."""

    hash_bits: int
    buckets: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        scores = [np.zeros(0)]
        for chunk in iter_slices(pa.table({"text": texts})):
            subwords, word_ids, offsets = _encode(chunk["text"], self.hash_bits)
            embedding_ids = self.buckets.get_indexer(subwords.ravel()).reshape(
                subwords.shape
            )
            pooled, _ = self._pool(_EncodedTexts(embedding_ids, word_ids, offsets))
            scores.append(self._head(pooled)[1])
        return np.concatenate(scores)

    def gradients(self, batch: _EncodedTexts, labels: np.ndarray) -> tuple:
        """Return (dense gradients, embedding indices, embedding gradients) for the log loss."""
        pooled, windows = self._pool(batch)
        features, scores = self._head(pooled)
        grad_logits = (scores - labels) / len(labels)
        grad_pooled = (
            grad_logits[:, None, None] * self.weights * (features > 0)
        ).astype(np.float32)
        dense_grads = [
            np.einsum("tkf,tkfwd->fwd", grad_pooled, self._vectors(batch)[windows]),
            grad_pooled.sum(axis=(0, 1)),
            np.tensordot(grad_logits, features, 1),
            grad_logits.sum(keepdims=True),
        ]
        grad_inputs = (grad_pooled[..., None, None] * self.filters).reshape(
            windows.size, -1
        )
        word_ids, grad_words = reduce_by_key(windows.ravel(), grad_inputs, np.add)
        return (
            dense_grads,
            batch.pieces[word_ids[word_ids >= 0]],
            grad_words[word_ids >= 0, None],
        )

    def _vectors(self, batch: _EncodedTexts) -> np.ndarray:
        """Embed each distinct word and append a zero padding row. `pieces` holds embedding indices."""
        return np.vstack(
            [self.embeddings.take(batch.pieces.T, 0).sum(0), self.embeddings[-1]]
        )

    def _pool(self, batch: _EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Convolve all filters over the zero-padded texts and apply k-max pooling.

        Return the top activations by text, rank and filter, and the word window behind each one.
        """
        top_k, (num_filters, max_width, _) = len(self.weights), self.filters.shape
        lengths = np.diff(batch.bounds)
        starts = lengths_to_offsets(lengths + top_k + max_width)
        padded = np.full(starts[-1], -1)
        padded[concat_ranges(starts[:-1], lengths)] = batch.words
        windows = sliding_window_view(padded, max_width)
        inputs = (
            self._vectors(batch).take(windows.ravel(), axis=0).reshape(len(windows), -1)
        )

        flat_filters = self.filters.reshape(num_filters, -1)
        filter_idx = np.arange(num_filters)
        pooled = np.empty((len(lengths), top_k, num_filters), np.float32)
        positions = np.empty(pooled.shape, np.int64)
        for text_idx, (start, length) in enumerate(
            zip(starts.tolist(), lengths.tolist())
        ):
            activations = flat_filters @ inputs[start : start + length + top_k].T
            for rank in range(top_k):
                positions[text_idx, rank] = max_idx = activations.argmax(axis=1)
                pooled[text_idx, rank] = activations[filter_idx, max_idx]
                activations[filter_idx, max_idx] = -np.inf
        return pooled, windows[positions + starts[:-1, None, None]]

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = (features * self.weights).sum(axis=(1, 2)) + self.bias
        return features, 0.5 + 0.5 * np.tanh(logits / 2)


def train(
    texts: pa.Array | pa.ChunkedArray, labels: np.ndarray, config: TextCnnConfig
) -> TextCnn:
    """Fit a network to texts labelled 0 or 1. If a class is missing, it learns only the prior."""
    (embedding_ids, word_ids, offsets), buckets = _encode_all(texts, config.hash_bits)
    rng = np.random.default_rng(config.seed)
    model = _initialize_model(
        buckets, (labels.sum() + 0.5) / (len(labels) + 5), config, rng
    )
    if len(set(labels)) < 2:
        return model
    for subword_idx in range(_PIECES_PER_WORD):
        model.embeddings[
            :, subword_idx % config.dimensions
        ] += _compute_label_association(
            _EncodedTexts(embedding_ids[:, subword_idx], word_ids, offsets),
            labels,
            len(buckets) + 1,
        )

    filter_mask = model.filters != 0
    lengths = np.diff(offsets)
    optimizer = _Adam([model.filters, model.filter_bias, model.weights, model.bias])
    for step in range(config.steps):
        batch_idx = rng.integers(len(labels), size=config.batch_size)
        batch_word_ids, batch_vocab = pd.factorize(
            word_ids[concat_ranges(offsets[batch_idx], lengths[batch_idx])]
        )
        batch = _EncodedTexts(
            embedding_ids[batch_vocab],
            batch_word_ids,
            lengths_to_offsets(lengths[batch_idx]),
        )
        dense_grads, active_ids, embedding_grads = model.gradients(
            batch, labels[batch_idx]
        )
        dense_grads[0] = (
            dense_grads[0] + config.weight_decay * model.filters
        ) * filter_mask
        dense_grads[2] = dense_grads[2] + config.weight_decay * model.weights
        lr_scale = 1 - step / config.steps
        optimizer.step(dense_grads, config.learning_rate * lr_scale)
        # Unlike Adam, plain SGD barely updates rare words, which avoids memorising individual texts.
        np.subtract.at(
            model.embeddings,
            active_ids,
            config.embedding_rate * lr_scale * embedding_grads,
        )
        model.embeddings[-1] = 0
    return model


def _encode(texts: pa.ChunkedArray, hash_bits: int) -> _EncodedTexts:
    tokens = TokenizedTexts(texts, bare=True)
    codes, unique_hashes = pd.factorize(tokens.hashes)
    occurrence_idx = np.empty(len(unique_hashes), np.int64)
    occurrence_idx[codes] = np.arange(len(codes))
    starts = tokens.starts[occurrence_idx]
    ends = tokens.ends[occurrence_idx]
    prefix_hashes = (
        hash_ranges(tokens.data, starts, np.minimum(ends - starts, n)) + n
        for n in STEM_BYTES
    )
    subwords = np.column_stack([unique_hashes, *map(mix, prefix_hashes)])
    return _EncodedTexts(
        subwords & (2**hash_bits - 1), codes.astype(np.int32), tokens.bounds
    )


def _encode_all(
    texts: pa.Array | pa.ChunkedArray, hash_bits: int
) -> tuple[_EncodedTexts, np.ndarray]:
    """Encode texts with embedding indices as `pieces`, and return each index's hash bucket.

    Indices are assigned slice by slice to avoid holding all the 64-bit hashes in memory at once.
    """
    buckets = np.zeros(0, np.int64)
    chunks = []
    word_offset = 0
    for column in [
        chunk["text"] for chunk in iter_slices(pa.table({"text": texts}))
    ] or [texts]:
        subwords, word_ids, offsets = _encode(column, hash_bits)
        codes, chunk_buckets = pd.factorize(subwords.ravel())
        positions = pd.Index(chunk_buckets).get_indexer(buckets)
        embedding_ids = np.full(len(chunk_buckets), -1, np.int32)
        embedding_ids[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        unseen_idx = np.flatnonzero(embedding_ids < 0)
        embedding_ids[unseen_idx] = len(buckets) + np.arange(len(unseen_idx))
        buckets = np.append(buckets, chunk_buckets[unseen_idx])
        chunks.append(
            _EncodedTexts(
                embedding_ids[codes].reshape(subwords.shape),
                word_ids + word_offset,
                offsets,
            )
        )
        word_offset += len(subwords)
    encoded = _EncodedTexts(
        np.vstack([chunk.pieces for chunk in chunks]),
        np.concatenate([chunk.words for chunk in chunks]),
        lengths_to_offsets(np.concatenate([np.diff(chunk.bounds) for chunk in chunks])),
    )
    return encoded, buckets


def _initialize_model(
    buckets: np.ndarray, prior: float, config: TextCnnConfig, rng: np.random.Generator
) -> TextCnn:
    widths = np.repeat(config.widths, config.filters_per_width)
    filters = 0.3 * rng.standard_normal(
        (len(widths), widths.max(), config.dimensions), np.float32
    )
    filters[np.arange(widths.max()) >= widths[:, None]] = 0
    embeddings = rng.standard_normal((len(buckets) + 1, config.dimensions), np.float32)
    embeddings *= 0.002
    embeddings[-1] = 0
    head = (
        np.zeros(len(widths)),
        np.zeros((config.maxima, len(widths))),
        np.log([prior / (1 - prior)]),
    )
    return TextCnn(config.hash_bits, pd.Index(buckets), embeddings, filters, *head)


def _compute_label_association(
    sample: _EncodedTexts, labels: np.ndarray, num_embeddings: int
) -> np.ndarray:
    """Return an initial value per bucket: its lift in positive rate, or zero if not significant.

    Max pooling only backpropagates to the selected positions, so with random initialization a
    predictive word may never get a gradient. Longer texts are more likely to contain any word, so
    the base rate is weighted by text size. To correct for multiple testing, the likelihood ratio
    must exceed the number of buckets tested.
    """
    doc_counts, positives = np.zeros((2, num_embeddings), np.int32)
    for label, word_ids in zip(labels, np.split(sample.words, sample.bounds[1:-1])):
        # Fancy-indexed += counts each bucket once per text, even if its index is repeated.
        embedding_ids = sample.pieces[word_ids]
        doc_counts[embedding_ids] += 1
        positives[embedding_ids] += label == 1
    seen_ids = np.flatnonzero(doc_counts)
    doc_counts = doc_counts[seen_ids]
    positives = positives[seen_ids]
    base_rate = (positives.sum() + 1) / (doc_counts.sum() + 2)
    positive_rate = (positives + base_rate) / (doc_counts + 1)
    llr = positives * np.log(positive_rate / base_rate) + (
        doc_counts - positives
    ) * np.log((1 - positive_rate) / (1 - base_rate))
    lift = np.maximum(positive_rate - base_rate, 0) / (1 - base_rate)
    values = np.zeros(num_embeddings)
    values[seen_ids] = np.where(
        llr > np.log(np.count_nonzero(doc_counts > 1) + 1), lift, 0
    )
    return values


class _Adam:
    def __init__(self, parameters: list[np.ndarray]):
        self._parameters, self._steps = parameters, 0
        self._means = [np.zeros(parameter.shape) for parameter in parameters]
        self._squares = [np.zeros(parameter.shape) for parameter in parameters]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for parameter, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
