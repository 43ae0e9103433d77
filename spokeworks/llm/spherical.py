"""Spherical k-means for fitting centroids on bounded samples of unit vectors."""

from __future__ import annotations

import numpy as np

ITERATIONS = 8
CELLS_PER_STEP = 1 << 22


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero rows are left unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def split_into_batches(vectors: np.ndarray, num_targets: int) -> list[np.ndarray]:
    """Split rows into batches to bound the size of each similarity matrix against ``num_targets`` vectors."""
    return np.array_split(vectors, len(vectors) * num_targets // CELLS_PER_STEP + 1)


def centroids(
    vectors: np.ndarray, num_clusters: int, closest: float = 0.999
) -> np.ndarray:
    """Run spherical k-means seeded with the first rows, merging centroids with cosine similarity above ``closest``."""
    centers = _drop_similar_vectors(vectors[:num_clusters], closest)
    for _ in range(ITERATIONS):
        labels = np.concatenate(
            [
                (batch @ centers.T).argmax(1)
                for batch in split_into_batches(vectors, len(centers))
            ]
        )
        clusters = np.split(
            np.argsort(labels, kind="stable"), np.cumsum(np.bincount(labels))
        )
        centers = _drop_similar_vectors(
            normalize_rows(
                np.array([vectors[rows].sum(0) for rows in clusters if len(rows)])
            ),
            closest,
        )
    return centers


def _drop_similar_vectors(vectors: np.ndarray, closest: float) -> np.ndarray:
    return vectors[
        [
            not (vectors[:row] @ vectors[row] > closest).any()
            for row in range(len(vectors))
        ]
    ]
