"""A flat proximity graph over the unit vectors of one shard.

The graph is built in batches using greedy search and robust pruning (Subramanya et al., "DiskANN", 2019).
The adjacency matrix has one row of neighbours per node, padded with ``NO_NODE``.
"""

from __future__ import annotations

import numpy as np

from spokeworks.llm.texts import lengths_to_offsets, concat_ranges

NO_NODE = -1
BATCH_SIZE = 128
ALPHA = 1.2


def medoid(vectors: np.ndarray) -> int:
    return int((vectors @ vectors.sum(0)).argmax())


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build the graph, medoid first: search for each node's neighbours, prune them and add reverse edges."""
    num_nodes = len(vectors)
    entry_point = medoid(vectors)
    # Allocate twice the degree per row so that reverse edges rarely force another pruning pass.
    adjacency = np.full((num_nodes, 2 * degree), NO_NODE)
    for batch in np.split(
        np.roll(np.arange(num_nodes), -entry_point),
        np.arange(BATCH_SIZE, num_nodes, BATCH_SIZE),
    ):
        candidates = greedy_search(
            vectors,
            adjacency,
            vectors[batch],
            np.full((len(batch), 1), entry_point),
            beam,
        )
        batch_neighbours = batch[
            np.argsort(-vectors[batch] @ vectors[batch].T, axis=1)[:, : degree // 2 + 1]
        ]
        adjacency[batch, :degree] = _robust_prune(
            vectors, batch, np.hstack([candidates, batch_neighbours]), degree
        )
        sources, slots = np.nonzero(adjacency[batch] != NO_NODE)
        targets, rows = np.unique(adjacency[batch[sources], slots], return_inverse=True)
        merged = _deduplicate_neighbours(
            np.hstack(
                [
                    adjacency[targets],
                    to_padded_matrix(rows, batch[sources], len(targets)),
                ]
            )
        )
        needs_pruning = (merged[:, 2 * degree :] != NO_NODE).any(1)
        adjacency[targets] = np.where(
            needs_pruning[:, None], NO_NODE, merged[:, : 2 * degree]
        )
        adjacency[targets[needs_pruning], :degree] = _robust_prune(
            vectors, targets[needs_pruning], merged[needs_pruning], degree
        )
    for nodes in np.array_split(
        np.flatnonzero(adjacency[:, degree] != NO_NODE), num_nodes // BATCH_SIZE + 1
    ):
        adjacency[nodes, :degree] = _robust_prune(
            vectors, nodes, adjacency[nodes], degree
        )
    return adjacency[:, :degree]


def greedy_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the ``beam`` nearest nodes found for each query by repeatedly expanding the nearest unexpanded node."""
    beam_nodes = np.full((len(queries), beam), NO_NODE)
    beam_similarities = np.full((len(queries), beam), -np.inf, np.float32)
    seen, expanded = np.zeros((2, len(queries), len(vectors) + 1), bool)
    seen[:, NO_NODE] = expanded[:, NO_NODE] = True
    active = np.arange(len(queries))
    frontier = _deduplicate_neighbours(entry_points)
    while len(active):
        row_indices = np.arange(len(active))[:, None]
        rows, slots = np.nonzero(~seen[active[:, None], frontier])
        seen[active[rows], frontier[rows, slots]] = True
        similarities = np.full(frontier.shape, -np.inf, np.float32)
        similarities[rows, slots] = np.einsum(
            "ij,ij->i",
            vectors.take(frontier[rows, slots], 0),
            queries.take(active[rows], 0),
        )
        nodes = np.hstack([beam_nodes[active], frontier])
        similarities = np.hstack([beam_similarities[active], similarities])
        top_k = np.argpartition(-similarities, beam - 1, axis=1)[:, :beam]
        beam_similarities[active] = similarities = similarities[row_indices, top_k]
        beam_nodes[active] = nodes = np.where(
            similarities > -np.inf, nodes[row_indices, top_k], NO_NODE
        )
        unexpanded_similarities = np.where(
            expanded[active[:, None], nodes], -np.inf, similarities
        )
        has_unexpanded = unexpanded_similarities.max(1) > -np.inf
        active = active[has_unexpanded]
        next_nodes = nodes[row_indices[:, 0], unexpanded_similarities.argmax(1)][
            has_unexpanded
        ]
        expanded[active, next_nodes], frontier = True, adjacency[next_nodes]
    return beam_nodes


def range_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
    min_similarity: float,
) -> np.ndarray:
    """Return a mask of the nodes found for each query with a cosine similarity of at least ``min_similarity``.

    After the greedy search, edges are traversed in both directions until no more in-range nodes are reached, so
    the result size is not limited by the beam width.
    """
    sources, slots = np.nonzero(adjacency != NO_NODE)
    edges = np.stack([sources, adjacency[sources, slots]])
    sources, targets = np.hstack([edges, edges[::-1]])
    offsets = lengths_to_offsets(np.bincount(sources, minlength=len(vectors)))
    targets = targets[np.argsort(sources)]
    in_range = np.zeros((len(queries), len(vectors)), bool)
    for start in range(0, len(queries), 4 * BATCH_SIZE):
        block = slice(start, start + 4 * BATCH_SIZE)
        candidates = greedy_search(
            vectors, adjacency, queries[block], entry_points[block], beam
        )
        for query, nodes, hits in zip(queries[block], candidates, in_range[block]):
            nodes = nodes[nodes != NO_NODE]
            seen = np.zeros(len(vectors), bool)
            while len(nodes):
                seen[nodes] = True
                nodes = nodes[vectors[nodes] @ query >= min_similarity]
                hits[nodes], reached = True, np.zeros_like(seen)
                reached[
                    targets[
                        concat_ranges(
                            offsets[nodes], offsets[nodes + 1] - offsets[nodes]
                        )
                    ]
                ] = True
                nodes = np.flatnonzero(reached & ~seen)
    return in_range


def to_padded_matrix(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Group ``values`` by row index into a matrix of ``num_rows`` rows, padded with ``NO_NODE``."""
    row_sizes = np.bincount(row_indices, minlength=num_rows)
    order = np.argsort(row_indices, kind="stable")
    matrix = np.full((num_rows, row_sizes.max(initial=1)), NO_NODE)
    matrix[row_indices[order], concat_ranges(np.zeros_like(row_sizes), row_sizes)] = (
        values[order]
    )
    return matrix


def _robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Repeatedly select the nearest candidate and drop those that are ``ALPHA`` times closer to it than to the node."""
    candidates = _deduplicate_neighbours(
        np.where(candidates == nodes[:, None], NO_NODE, candidates)
    )
    candidate_vectors = vectors[candidates]
    row_indices = np.arange(len(nodes))
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    distances = np.where(
        candidates == NO_NODE,
        np.inf,
        1 - np.einsum("ncd,nd->nc", candidate_vectors, vectors[nodes]),
    )
    pairwise_distances = (
        1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
    )
    neighbours = np.full((len(nodes), degree), NO_NODE)
    for slot in range(degree):
        nearest = distances.argmin(1)
        neighbours[:, slot] = np.where(
            distances[row_indices, nearest] < np.inf,
            candidates[row_indices, nearest],
            NO_NODE,
        )
        distances[
            ALPHA**2 * pairwise_distances[row_indices, nearest] + 1e-5 < distances
        ] = np.inf
        distances[row_indices, nearest] = np.inf
    return neighbours


def _deduplicate_neighbours(nodes: np.ndarray) -> np.ndarray:
    """Deduplicate each row and move the ``NO_NODE`` padding to the end."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = NO_NODE
    return np.sort(nodes, axis=1)[:, ::-1]
