"""A convolutional text classifier in NumPy (after Kim, 2014): hashed word embeddings, filters and max pooling.

A word's vector is the sum of the embeddings for its full-word hash and its stem hashes, so inflected forms share
parameters. Only hashes that proved useful in training are stored; all others map to the zero vector.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geomart.llm.arrays import (
    Ragged,
    lookup_sorted,
    hash_strings,
    split_into_terms,
    batch_texts,
)
from geomart.llm.logistic import sigmoid

KERNEL_WIDTHS = (1, 2, 3)
EMBEDDING_DIM = 12
FILTERS_PER_WIDTH = 8
STEM_LENGTHS = (4, 5, 6, 7)

_PADDING = max(KERNEL_WIDTHS) - 1
_MAX_BATCH_BYTES = 8 * 2**20
_WORDS_AT_ONCE = 2**14

_BATCH_SIZE = 32
_EPOCHS = 4
_MIN_STEPS = 300
_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 0.01
_WORD_DROPOUT = 0.3
_INIT_SCALE = 0.01


def _hash_features(terms: pa.Array) -> np.ndarray:
    """Hash each term and its stems, using 0 where the stem length exceeds the term length."""
    lengths = pc.utf8_length(terms).to_numpy()
    columns = [~hash_strings(terms.to_pylist())]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(terms, 0, length).dictionary_encode()
        columns.append(
            hash_strings(stems.dictionary.to_pylist())[stems.indices.to_numpy()]
            * (lengths >= length)
        )
    return np.stack(columns, axis=1)


def _pad_texts(token_ids: Ragged) -> Ragged:
    """Insert padding tokens (-1) before each text and after the last, so no filter window spans two texts."""
    values = np.insert(token_ids.values, np.repeat(token_ids.bounds, _PADDING), -1)
    return Ragged(
        values, token_ids.bounds + _PADDING * np.arange(len(token_ids.bounds))
    )


@dataclass
class TextCNN:
    """A text CNN. ``embeddings`` has a row per sorted hash plus a final zero row; ``filters`` an array per width."""

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        """Map each term's feature hashes to embedding row indices, with a final entry for the padding token."""
        features = np.vstack(
            [features, np.zeros((1, features.shape[1]), features.dtype)]
        )
        return lookup_sorted(self.hashes, features).astype(np.int32)

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Convolve the word vectors into feature maps of shape (filters, positions)."""
        num_positions = len(vectors) - _PADDING
        return np.vstack(
            [
                sum(
                    tap @ vectors[shift : shift + num_positions].T
                    for shift, tap in enumerate(kernel)
                )
                for kernel in self.filters
            ]
        )

    def logits(self, features: np.ndarray, token_ids: Ragged) -> np.ndarray:
        """Return the positive-class logit for each text, given its token IDs and the terms' feature hashes.

        The convolution runs in fixed-size chunks, so its memory use does not grow with text length.
        """
        vectors = self._embed(self.rows_of(features))
        padded = _pad_texts(token_ids)
        pooled = np.full((len(token_ids), len(self.biases)), -np.inf)
        for start in range(0, padded.bounds[-1], _WORDS_AT_ONCE):
            stop = min(start + _WORDS_AT_ONCE, padded.bounds[-1])
            feature_maps = self._responses(
                vectors.take(padded.values[start : stop + _PADDING], axis=0)
            )
            text_slice = slice(
                np.searchsorted(padded.bounds, start, "right") - 1,
                np.searchsorted(padded.bounds, stop),
            )
            chunk_max = np.maximum.reduceat(
                feature_maps, np.maximum(padded.bounds[text_slice] - start, 0), axis=1
            )
            pooled[text_slice] = np.maximum(pooled[text_slice], chunk_max.T)
        return np.maximum(pooled + self.biases, 0) @ self.weights + self.intercept

    def gradients(
        self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Compute mean log loss gradients for the dense parameters and each word vector, given padded texts.

        Max pooling backpropagates only to each filter's argmax window in each text.
        """
        vectors = self._embed(rows)
        feature_maps = self._responses(vectors)
        max_indices = np.array(
            [
                start + feature_maps[:, start:stop].argmax(axis=1)
                for start, stop in pairwise(offsets)
            ]
        )
        pooled = np.maximum(
            feature_maps[np.arange(len(feature_maps)), max_indices] + self.biases, 0
        )
        logit_grads = (sigmoid(pooled @ self.weights + self.intercept) - labels) / len(
            labels
        )
        pooled_grads = np.outer(logit_grads, self.weights) * (pooled > 0)
        filter_grads = []
        vector_grads = np.zeros_like(vectors)
        for kernel, starts, output_grads in zip(
            self.filters,
            np.hsplit(max_indices, len(KERNEL_WIDTHS)),
            np.hsplit(pooled_grads, len(KERNEL_WIDTHS)),
        ):
            windows = starts + np.arange(len(kernel))[:, None, None]
            filter_grads.append(
                np.einsum("tf,stfd->sfd", output_grads, vectors[windows])
            )
            np.add.at(
                vector_grads,
                windows,
                np.einsum("tf,sfd->stfd", output_grads, kernel).astype(vectors.dtype),
            )
        return [
            *filter_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        ], vector_grads

    def dense_arrays(self) -> list[np.ndarray]:
        return [*self.filters, self.biases, self.weights, self.intercept]


def _wilson_feature_scores(
    positives: np.ndarray, totals: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score each feature from 0 to 1 by how far the lower bound of its positive rate exceeds the base rate.

    Uses the Wilson score interval, with the confidence level adjusted for the number of features tested.
    """
    z_squared = math.log(len(totals) + 2)
    margin = np.sqrt(
        z_squared * (positives * (totals - positives) / totals + z_squared / 4)
    )
    lower_bound = (positives + z_squared / 2 - margin) / (totals + z_squared)
    scores = np.maximum(lower_bound - base_rate, 0)
    return scores / max(scores.max(initial=0), 1e-9)


def _init_network(
    features: np.ndarray,
    token_ids: Ragged,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> TextCNN:
    """Initialize a network over hashes seen in at least two texts, warm-starting its first filters on predictive words.

    With purely random initialization, max pooling rarely selects the one word in thousands that determines the label.
    """
    hashes, hash_indices = np.unique(features, return_inverse=True)
    counts = np.zeros((2, len(hashes)))
    for text_index, label in enumerate(labels):
        counts[label, hash_indices[token_ids[text_index]]] += 1
    vocab_mask = (counts.sum(axis=0) > 1) & (hashes != 0)
    embeddings = np.zeros((vocab_mask.sum() + 1, EMBEDDING_DIM), np.float32)
    embeddings[:-1] = (
        rng.standard_normal((vocab_mask.sum(), EMBEDDING_DIM), np.float32) * _INIT_SCALE
    )
    embeddings[:-1, 0] = _wilson_feature_scores(
        counts[1, vocab_mask],
        counts[:, vocab_mask].sum(axis=0),
        labels.sum() / max(len(labels), 1),
    )
    filters = [
        rng.standard_normal((width, FILTERS_PER_WIDTH, EMBEDDING_DIM), np.float32) / 5
        for width in KERNEL_WIDTHS
    ]
    weights = rng.standard_normal(len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH) / 5
    filters[0][0, :2, 0], weights[:2] = 2, 2
    return TextCNN(
        hashes[vocab_mask],
        embeddings,
        filters,
        np.zeros_like(weights),
        weights,
        np.array([-3.0]),
    )


def train_network(texts: pa.Array, labels: np.ndarray, seed: Sequence[int]) -> TextCNN:
    """Train a network on texts labelled 0 or 1, using Adam for the dense parameters and SGD for the embeddings.

    Word dropout stops the model from relying on only the most predictive word in each text. After training,
    embeddings that never grew beyond their initialization scale are pruned, which removes nearly all of them.
    """
    terms, token_ids = split_into_terms(texts)
    features = _hash_features(terms)
    rng = np.random.default_rng(seed)
    network = _init_network(features, token_ids, labels, rng)
    rows_by_term = network.rows_of(features)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network.dense_arrays()] for _ in range(2)
    )
    num_steps = (
        max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH_SIZE) if len(labels) else 0
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = _pad_texts(token_ids.take(batch_indices))
        rows = rows_by_term.take(
            np.where(rng.random(len(batch.values)) < _WORD_DROPOUT, -1, batch.values),
            axis=0,
        )
        dense_grads, vector_grads = network.gradients(
            rows, batch.bounds, labels[batch_indices]
        )
        lr_decay = 1 - (step - 1) / num_steps
        for param, grad, first_moment, second_moment in zip(
            network.dense_arrays(), dense_grads, first_moments, second_moments
        ):
            first_moment += (grad - first_moment) / min(step, 10)
            second_moment += (grad**2 - second_moment) / min(step, 200)
            param -= (
                lr_decay
                * _LEARNING_RATE
                * (
                    first_moment / (np.sqrt(second_moment) + 1e-6)
                    + _WEIGHT_DECAY * param
                )
            )
        active_positions = np.flatnonzero(vector_grads[:, 0])
        np.subtract.at(
            network.embeddings,
            rows[active_positions],
            lr_decay * _EMBEDDING_LEARNING_RATE * vector_grads[active_positions, None],
        )
        network.embeddings[-1] = 0
    retained_rows = np.flatnonzero(
        np.linalg.norm(network.embeddings, axis=1)
        > 2 * _INIT_SCALE * math.sqrt(EMBEDDING_DIM)
    )
    return replace(
        network,
        hashes=network.hashes[retained_rows],
        embeddings=network.embeddings[np.append(retained_rows, -1)],
    )


def predict_logits(networks: Sequence[TextCNN], texts: pa.Array) -> np.ndarray:
    """Return logits of shape (networks, texts), scoring each text without truncation."""
    logits = np.empty((len(networks), len(texts)))
    for batch_slice in batch_texts(texts, _MAX_BATCH_BYTES):
        terms, token_ids = split_into_terms(texts[batch_slice])
        features = _hash_features(terms)
        logits[:, batch_slice] = [
            network.logits(features, token_ids) for network in networks
        ]
    return logits
