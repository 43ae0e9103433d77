"""A convolutional text classifier in NumPy (Kim, "Convolutional neural networks for sentence classification", 2014).

Each word is represented by the sum of two hashed embeddings, one for the word and one for its prefix, so inflected
forms share parameters. Convolution filters of several widths are followed by global max pooling and a logistic
output layer. Max pooling ensures that a single insult is not diluted in a long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from spokeworks.llm.additive import sigmoid
from spokeworks.llm.texts import (
    Texts,
    changes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    span_hashes,
)

STEM_LETTERS = 4
EMBEDDING_DIM = 8
FILTER_WIDTHS = np.repeat([1, 2, 3], 8)
MAX_FILTER_WIDTH = int(FILTER_WIDTHS.max())
BATCH_SIZE = 32
MIN_STEPS = 300
LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.01


def hash_words(texts: Texts) -> Texts:
    """Encode each word as a 64-bit integer that packs the 32-bit hashes of the word and its prefix."""
    words = texts.folded().as_words()
    starts, ends = words.bounds[:-1], words.bounds[1:]
    span_ends = np.column_stack([ends, np.minimum(starts + STEM_LETTERS, ends - 1)])
    hashes = span_hashes(words.data, starts[:, None], span_ends).astype(np.uint32)
    return Texts(hashes.ravel().view(np.uint64), words.offsets)


@dataclass(frozen=True)
class Network:
    """A text CNN. ``embeddings`` has one row per entry in ``hashes`` and a final zero row for unknown hashes."""

    hashes: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def log_odds(self, words: Texts) -> np.ndarray:
        _, windows, starts = self._windows(words)
        pooled = np.maximum.reduceat(self.filters @ windows.T, starts, axis=1).T
        return (
            np.maximum(pooled + self.filter_bias, 0).astype(float) @ self.output
            + self.output_bias
        )

    def gradients(
        self, words: Texts, labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Backpropagate the summed log loss.

        Returns the gradients of the four dense parameters, the affected embedding row indices, and their gradients.
        """
        padded_ids, windows, starts = self._windows(words)
        feature_maps = self.filters @ windows.T
        max_indices = (
            np.array(
                [
                    segment.argmax(1)
                    for segment in np.split(feature_maps, starts[1:], axis=1)
                ]
            )
            + starts[:, None]
        )
        pooled = np.maximum(
            feature_maps[np.arange(len(feature_maps)), max_indices] + self.filter_bias,
            0,
        )
        errors = sigmoid(pooled @ self.output + self.output_bias) - labels
        pooled_grads = errors[:, None] * self.output * (pooled > 0)
        filter_grads = (
            np.einsum("tf,tfw->fw", pooled_grads, windows[max_indices]) * _filter_mask()
        )
        embedding_grads = (pooled_grads[:, :, None] * self.filters).reshape(
            -1, 1, EMBEDDING_DIM
        )
        embedding_ids = padded_ids[
            max_indices[:, :, None] + np.arange(MAX_FILTER_WIDTH)
        ].reshape(-1, 2)
        return (
            [
                filter_grads,
                pooled_grads.sum(0),
                errors @ pooled,
                errors.sum(keepdims=True),
            ],
            embedding_ids,
            embedding_grads,
        )

    def _windows(self, words: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return embedding index pairs (padded after each text), sliding windows, and each text's start offset."""
        embedding_ids = (
            self.hashes.get_indexer(words.data.view(np.uint32))
            .astype(np.int32)
            .reshape(-1, 2)
        )
        lengths = np.diff(words.offsets)
        offsets = lengths_to_offsets(lengths + MAX_FILTER_WIDTH)
        padded_ids = np.full((offsets[-1] + MAX_FILTER_WIDTH, 2), -1, np.int32)
        padded_ids.view(np.int64)[concat_ranges(offsets[:-1], lengths)] = (
            embedding_ids.view(np.int64)
        )
        embedded = self.embeddings.take(
            padded_ids[:, 0], axis=0
        ) + self.embeddings.take(padded_ids[:, 1], axis=0)
        windows = sliding_window_view(
            embedded.ravel(), MAX_FILTER_WIDTH * EMBEDDING_DIM
        )[::EMBEDDING_DIM].copy()
        # Zero the trailing padding windows, which would otherwise overlap the next text.
        windows[offsets[1:, None] - np.arange(1, MAX_FILTER_WIDTH)] = 0
        return padded_ids, windows, offsets[:-1]


def fit(words: Texts, labels: np.ndarray, epochs: int, seed: int = 0) -> Network:
    """Train the network by backpropagation, using Adam for the dense parameters and SGD for the embeddings."""
    rng = np.random.default_rng(seed)
    network = _init_network(words, labels, rng)
    lengths = np.diff(words.offsets)
    params = [network.filters, network.filter_bias, network.output, network.output_bias]
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    num_steps = max(MIN_STEPS, epochs * len(words) // BATCH_SIZE) if len(words) else 0
    for step in range(1, num_steps + 1):
        indices = rng.integers(len(words), size=BATCH_SIZE)
        lr_scale = min(1, 2 - 2 * step / num_steps)
        batch = Texts(
            words.data[concat_ranges(words.offsets[indices], lengths[indices])],
            lengths_to_offsets(lengths[indices]),
        )
        dense_grads, embedding_ids, embedding_grads = network.gradients(
            batch, labels[indices]
        )
        for param, grad, m, v in zip(
            params, dense_grads, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= (
                lr_scale
                * LEARNING_RATE
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)
            )
        np.subtract.at(
            network.embeddings,
            embedding_ids,
            (lr_scale * EMBEDDING_LEARNING_RATE * embedding_grads).astype(np.float32),
        )
        network.embeddings[-1] = 0
    return network


def _init_network(
    words: Texts, labels: np.ndarray, rng: np.random.Generator
) -> Network:
    """Initialise a network whose first embedding dimension encodes how overrepresented a hash is in positive texts.

    With fully random initialisation, max pooling would route most gradients to arbitrary words in long texts.
    """
    (hashes, doc_counts, positive_counts), prior = _count_hashes(words, labels), (
        labels.sum() + 1
    ) / (len(labels) + 2)
    embeddings = np.zeros((len(hashes) + 1, EMBEDDING_DIM), np.float32)
    embeddings[:-1] = rng.normal(0, 0.01, (len(hashes), EMBEDDING_DIM))
    embeddings[:-1, 0] = (
        4
        * np.maximum(
            (positive_counts - prior * doc_counts) / (doc_counts + 4) / (1 - prior), 0
        )
        ** 2
    )
    filters = (rng.normal(0, 0.3, _filter_mask().shape) * _filter_mask()).astype(
        np.float32
    )
    zeros = np.zeros(len(filters), np.float32)
    return Network(hashes, embeddings, filters, zeros, zeros.copy(), np.zeros(1) - 2)


def _count_hashes(
    words: Texts, labels: np.ndarray
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return the distinct hashes and their document frequencies across all texts and across positive texts."""

    def deduplicate_per_text(block: Texts) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(
            offsets_to_parent_indices(2 * block.offsets) << 32
            | block.data.view(np.uint32)
        )
        pairs = pairs[changes(pairs)]
        return pairs >> 32, pairs.astype(np.uint32)

    all_hashes = np.concatenate(
        [
            np.empty(0, np.uint32),
            *(deduplicate_per_text(block)[1] for _, block in words.blocks()),
        ]
    )
    hashes, doc_counts = np.unique(all_hashes, return_counts=True)
    hashes, positive_counts = pd.Index(hashes), np.zeros(len(hashes) + 1)
    for rows, block in words.blocks():
        text_indices, block_hashes = deduplicate_per_text(block)
        np.add.at(
            positive_counts,
            hashes.get_indexer(block_hashes),
            labels[rows][text_indices],
        )
    return hashes, doc_counts, positive_counts[:-1]


def _filter_mask() -> np.ndarray:
    """Return a mask that limits each filter to its own width within the widest window."""
    return (
        np.arange(MAX_FILTER_WIDTH * EMBEDDING_DIM)
        < FILTER_WIDTHS[:, None] * EMBEDDING_DIM
    )
