"""Exact network simplex solver for min-cost flow on small graphs, used as a reference to validate plans."""

from __future__ import annotations

import numpy as np


def min_cost_block_flow(
    src: np.ndarray, dst: np.ndarray, cost: np.ndarray, supply: np.ndarray
) -> np.ndarray:
    """Return the min-cost flow on each edge such that every node's net outflow equals its ``supply``.

    Flow is positive from ``src`` to ``dst`` and negative in the reverse direction.
    Nodes are zero-indexed, edges are uncapacitated, and costs are positive integers.
    """
    tree = _FlowTree(supply.tolist(), detour=int(cost.max(initial=0)) * len(supply) + 1)
    edges = list(zip(src.tolist(), dst.tolist(), cost.tolist()))
    while True:
        potentials = np.array(tree.price)
        saving = np.abs(potentials[src] - potentials[dst]) - cost
        candidates = np.flatnonzero(saving > 0)
        if not len(candidates):
            break
        for edge in candidates[np.argsort(-saving[candidates], kind="stable")][
            : len(supply)
        ].tolist():
            tree.offer(edge, *edges[edge])
    flow = np.zeros(len(edges), np.int64)
    for node, (edge, flow_to_parent) in enumerate(zip(tree.link, tree.sent)):
        if edge is not None:
            flow[edge] = flow_to_parent if edges[edge][0] == node else -flow_to_parent
        elif flow_to_parent:
            raise ValueError(
                "supplies don't balance within a connected part of the block"
            )
    return flow


class _FlowTree:
    """Spanning tree basis that carries all flow.

    Initially, every node is attached to an artificial root at the big-M cost ``detour``.

    For each node, ``link`` is the edge to its ``parent`` and ``sent`` is the flow to that parent. The node
    potential, ``price``, increases by exactly the edge cost in the direction of flow.
    """

    def __init__(self, supply: list[int], detour: int):
        self.root = len(supply)
        self.parent = [self.root] * len(supply)
        self.link: list[int | None] = [None] * len(supply)
        self.sent = supply
        self.price = [-detour if amount >= 0 else detour for amount in supply] + [0]
        self.children = [set() for _ in supply] + [set(range(len(supply)))]

    def offer(self, edge: int, u: int, v: int, cost: int) -> None:
        """If the edge has a negative reduced cost, augment flow along its cycle and pivot it into the tree."""
        potential = self.price
        parent = self.parent
        flow = self.sent
        tail, head = (u, v) if potential[u] < potential[v] else (v, u)
        saving = potential[head] - potential[tail] - cost
        if saving <= 0:
            return
        tail_path = self._ancestry(tail)
        head_path = self._ancestry(head)
        while tail_path and head_path and tail_path[-1] == head_path[-1]:
            del tail_path[-1], head_path[-1]
        # Choose the last blocking edge along the cycle as the leaving edge to prevent cycling.
        decreasing = [
            node
            for node in reversed(head_path)
            if potential[node] > potential[parent[node]]
        ]
        decreasing += [
            node for node in tail_path if potential[node] < potential[parent[node]]
        ]
        leaving_node = min(decreasing, key=lambda node: abs(flow[node]))
        delta = abs(flow[leaving_node])
        for node in tail_path:
            flow[node] -= delta
        for node in head_path:
            flow[node] += delta
        if leaving_node in tail_path:
            self._rehang(
                tail_path[: tail_path.index(leaving_node) + 1],
                head,
                edge,
                delta,
                saving,
            )
        else:
            self._rehang(
                head_path[: head_path.index(leaving_node) + 1],
                tail,
                edge,
                -delta,
                -saving,
            )

    def _ancestry(self, node: int) -> list[int]:
        path = []
        while node != self.root:
            path.append(node)
            node = self.parent[node]
        return path

    def _rehang(
        self, path: list[int], parent: int, edge: int, flow: int, potential_delta: int
    ) -> None:
        """Reverse a path, attach it to a new parent, and update the node potentials in its subtree."""
        for node in path:
            self.children[self.parent[node]].remove(node)
            self.children[parent].add(node)
            next_state = node, self.link[node], -self.sent[node]
            self.parent[node], self.link[node], self.sent[node] = parent, edge, flow
            parent, edge, flow = next_state
        subtree = path[:1]
        for node in subtree:
            self.price[node] += potential_delta
            subtree += self.children[node]
