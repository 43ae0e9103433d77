"""Approximate minimum-cost flow on an undirected graph by message passing, with a certified optimality gap.

Each link is stored as two *arcs*, one per endpoint, and each node stores its own state on a self-loop. The arcs of
neighbouring nodes form a *block*, which stays on its executor. A sweep shuffles only the messages between blocks:
the state of their boundary nodes, once per node. There are two kinds of sweep:

- *Pricing* is the primal-dual iteration of Pock and Chambolle ("Diagonal preconditioning for first order
  primal-dual algorithms", 2011). A node's price rises while it has excess supply, and a link's flow grows
  while the prices at its endpoints differ by more than its cost.
- *Settling* restores feasibility: it rounds the flows to integers and routes any excess to the nearest node with a
  deficit. It also lowers the prices until none differs from a neighbour's by more than the link's cost.

These dual-feasible prices give a lower bound on the cost of any feasible flow. Pricing continues until the cost of
a settled flow is within the tolerance of that bound.
"""

from __future__ import annotations

import logging
import pickle
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.network.edges import join_node_values, symmetrize_edges
from spokeworks.operators.joins import salted_join
from spokeworks.scratch import (
    materialize,
    materialize_with_metrics,
    configure_checkpoint_dir,
)

# Pickle the sweep functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOLERANCE = 0.25
ARCS_PER_TASK = 500_000
ARCS_PER_NODE = 50_000
# Neighbourhood radius in hops, and the maximum degree of a node that a neighbourhood can expand through.
NEIGHBOURHOOD_HOPS = 3
NEIGHBOURHOOD_ARCS = 500
SWEEPS_PER_JOB = 5
SWEEPS_PER_CHECKPOINT = 32
SWEEPS_PER_CHECK = 4
MAX_SWEEPS_PER_CHECK = 16
# Sweeps per epoch. After each epoch, pricing restarts from its running means with step sizes adapted to the flows.
INITIAL_EPOCH_LENGTHS = (8, 8, 16, 16)
MAX_ATTEMPTS = 30

# State carried between sweeps: link fields, node fields sent to neighbours, and node fields that stay local.
_LINK_FIELDS = ("flow", "mean_flow", "step", "level")
_SHARED_NODE_FIELDS = ("price", "distance")
_LOCAL_NODE_FIELDS = ("mean_price",)

Arcs = dict[str, np.ndarray]
# A block's layout, arc state, local node state, outgoing messages keyed by receiver, and convergence metrics.
Block = dict[str, dict]


def min_cost_flow(links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return ``a``, ``b`` and an integer ``flow`` that costs at most ``1 + tolerance`` times the optimum.

    Expects one link per node pair, with a positive unit ``cost`` and an initial ``flow``. Negative flow runs from
    ``b`` to ``a``. Each node's net outflow is preserved. Raises ``RuntimeError`` if the cost cannot be certified.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    indexed_links, metrics = materialize_with_metrics(
        _index_nodes(materialize(links.select("a", "b", "cost", "flow"))),
        links=F.count("*"),
        short=F.percentile_approx(F.nullif("cost", F.lit(0)), 0.1),
    )
    num_partitions = 3 * metrics["links"] // ARCS_PER_TASK + 2
    lower_bound = 0.0
    pricing_fn = partial(
        _update_flows_and_prices, metrics["short"], min(tolerance, 1) / 10
    )
    configure_checkpoint_dir(links.sparkSession)
    with closing(_Graph(num_partitions)) as graph:
        priced_state = graph.start(_build_arcs(indexed_links, num_partitions))
        for attempt in range(MAX_ATTEMPTS):
            epoch_lengths = (
                [16 + 8 * attempt] * (attempt + 1) if attempt else INITIAL_EPOCH_LENGTHS
            )
            sweeps = [
                partial(pricing_fn, iteration, epoch_length)
                for epoch_length in epoch_lengths
                for iteration in range(epoch_length)
            ]
            priced_state = graph.run(priced_state, sweeps)
            feasible_state = graph.settle(priced_state)
            flows, cost = _extract_link_flows(links.sparkSession, feasible_state.blocks)
            lower_bound = max(lower_bound, feasible_state.tally["bound"])
            logging.getLogger(__name__).info(
                "a flow costs %.0f, and none costs less than %.0f", cost, lower_bound
            )
            if cost <= (1 + tolerance) * lower_bound:
                joined = indexed_links.filter(F.col("a").isNotNull()).join(
                    flows, ["low", "high"], "left"
                )
                flow = F.zeroifnull("planned") * F.col("direction")
                return joined.select("a", "b", flow.cast("long").alias("flow"))
    raise RuntimeError(
        f"no flow could be proven to be within {tolerance} of the cheapest"
    )


@dataclass(frozen=True)
class _State:
    """Solver state: blocks keyed by ID, the sweep count since the last checkpoint, and metrics summed over blocks."""

    blocks: RDD
    unsaved: int = 0
    tally: Counter = field(default_factory=Counter)


@dataclass
class _Graph:
    """Block-partitioned graph. Uses an RDD, as a DataFrame loses its partitioning in a Python UDF and is reshuffled."""

    tasks: int
    cached: list[RDD] = field(default_factory=list)

    def start(self, arcs: DataFrame) -> _State:
        packed = arcs.groupBy("block").applyInArrow(
            _pack_block, "block int, content binary"
        )
        return _State(
            self._cache(
                packed.rdd.map(tuple).partitionBy(self.tasks).mapValues(pickle.loads)
            )
        )

    def run(self, state: _State, sweeps: Sequence[Callable], *kept: _State) -> _State:
        """Run the sweeps in order. Only the result and the ``kept`` states stay cached."""
        for batch_start in range(0, len(sweeps), SWEEPS_PER_JOB):
            blocks = state.blocks
            sweeps_since_checkpoint = state.unsaved
            for update_fn in sweeps[batch_start : batch_start + SWEEPS_PER_JOB]:
                blocks_and_messages = blocks.union(
                    blocks.flatMap(_outgoing_messages).partitionBy(self.tasks)
                )
                blocks = self._cache(
                    blocks_and_messages.mapPartitions(
                        partial(_deliver_messages, update_fn),
                        preservesPartitioning=True,
                    )
                )
                sweeps_since_checkpoint += 1
            if sweeps_since_checkpoint >= SWEEPS_PER_CHECKPOINT:
                blocks.checkpoint()
                sweeps_since_checkpoint = 0
            state = _State(blocks, sweeps_since_checkpoint)
            for block_metrics in (
                blocks.values().map(lambda block: block["tally"]).collect()
            ):
                state.tally.update(block_metrics)
            self._keep_only(state, *kept)
        return state

    def settle(self, priced_state: _State) -> _State:
        """Balance every node. Routing towards the smaller side (excess or deficit) halves the unbalanced nodes per pass."""
        state = self.run(priced_state, [_round_flows], priced_state)
        while state.tally["over"] or state.tally["lowered"]:
            mark_destinations = partial(
                _mark_destinations,
                1 if state.tally["over"] < state.tally["under"] else -1,
            )
            state = self.run(
                state,
                [mark_destinations, *[_route_excess] * SWEEPS_PER_CHECK],
                priced_state,
            )
            for check_number in count(1):
                if not state.tally["astray"]:
                    break
                state = self.run(
                    state,
                    [_route_excess]
                    * min(check_number * SWEEPS_PER_CHECK, MAX_SWEEPS_PER_CHECK),
                    priced_state,
                )
        return state

    def close(self) -> None:
        self._keep_only()

    def _keep_only(self, *states: _State) -> None:
        retained_rdds = [state.blocks for state in states]
        for blocks in self.cached:
            if blocks not in retained_rdds:
                blocks.unpersist()
        self.cached = retained_rdds

    def _cache(self, blocks: RDD) -> RDD:
        self.cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        return blocks


def _index_nodes(links: DataFrame) -> DataFrame:
    """Assign node IDs and orient links from ``low`` to ``high``. Split high-degree nodes into shards linked at zero cost."""
    shards = (
        symmetrize_edges(links)
        .groupBy("a")
        .agg(F.ceil(F.count("*") / ARCS_PER_NODE).alias("parts"))
    )
    shards = shards.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    nodes = materialize(shards.withColumn("id", F.monotonically_increasing_id()))
    links_with_ids = join_node_values(
        links,
        nodes.filter(F.col("part") == 0).select("a", F.struct("id", "parts")),
        "node",
    )

    def get_shard_id(endpoint: str, other_endpoint: str) -> Column:
        return F.col(f"node_{endpoint}.id") + F.pmod(
            F.xxhash64(other_endpoint), F.col(f"node_{endpoint}.parts")
        )

    a = get_shard_id("a", "b")
    b = get_shard_id("b", "a")
    direction = F.when(a < b, 1).otherwise(-1)
    indexed_links = links_with_ids.select(
        "a",
        "b",
        F.least(a, b),
        F.greatest(a, b),
        "cost",
        direction * F.col("flow"),
        direction,
    )
    shard_links = nodes.filter(F.col("part") > 0).selectExpr(
        "NULL", "NULL", "id - part", "id", "0", "0", "1"
    )
    return indexed_links.union(shard_links).toDF(
        "a", "b", "low", "high", "cost", "flow", "direction"
    )


def _partition_nodes(links: DataFrame, blocks: int) -> DataFrame:
    """Assign each node ``a`` to a ``block``, giving blocks similar arc counts and few boundary nodes.

    Nodes are range-partitioned by the minimum hash in their neighbourhood, which nearby nodes tend to share.
    """
    edges = symmetrize_edges(links.selectExpr("low AS a", "high AS b"))
    min_hash = F.min(F.least(F.xxhash64("a"), F.xxhash64("b")))
    nodes = materialize(
        edges.groupBy("a").agg(F.count("*").alias("arcs"), min_hash.alias("least"))
    )
    for _ in range(NEIGHBOURHOOD_HOPS - 1):
        neighbour_hashes = nodes.filter(F.col("arcs") <= NEIGHBOURHOOD_ARCS).selectExpr(
            "a AS b", "0L AS arcs", "least"
        )
        candidates = nodes.unionByName(
            salted_join(edges, neighbour_hashes, ["b"], spread_by=["a"]).drop("b")
        )
        nodes = materialize(
            candidates.groupBy("a").agg(
                F.max("arcs").alias("arcs"), F.min("least").alias("least")
            )
        )
    weighted_nodes = nodes.withColumn(
        "arcs", F.explode(F.sequence(F.lit(0), "arcs"))
    ).select("least", "a")
    partitioned_nodes = weighted_nodes.repartitionByRange(blocks, "least", "a")
    return materialize(
        partitioned_nodes.select("a", F.spark_partition_id().alias("block")).distinct()
    )


def _build_arcs(links: DataFrame, blocks: int) -> DataFrame:
    """Expand each link into two directed arcs, with the block IDs of both endpoints."""
    links_with_blocks = join_node_values(
        links.selectExpr("low AS a", "high AS b", "cost", "flow"),
        _partition_nodes(links, blocks),
        "block",
    )
    forward_fields = "a, b, block_a, block_b, flow"
    reverse_fields = "b, a, block_b, block_a, -flow"
    arc_schema = (
        "struct<node: long, peer: long, block: int, peer_block: int, flow: double>"
    )
    arc_pair = F.array(
        *[
            F.expr(f"struct({fields})").cast(arc_schema)
            for fields in (forward_fields, reverse_fields)
        ]
    )
    return links_with_blocks.select(
        F.inline(arc_pair), F.col("cost").cast("double").alias("cost")
    )


def _pack_block(ends: pa.Table) -> pa.Table:
    """Serialize a block as one row. Arcs start with zero flow, and each self-loop holds its node's negated supply."""
    input_arcs = {name: ends[name].to_numpy() for name in ends.column_names}
    nodes, input_node_index, block_id = (
        *np.unique(input_arcs["node"], return_inverse=True),
        input_arcs["block"][0],
    )
    self_loops = {
        "node": nodes,
        "peer": nodes,
        "peer_block": np.full(len(nodes), block_id),
        "cost": np.zeros(len(nodes)),
    }
    self_loops["flow"], input_arcs["flow"] = -np.bincount(
        input_node_index, input_arcs["flow"]
    ), np.zeros(len(ends))
    arcs = {
        name: np.append(input_arcs[name], values) for name, values in self_loops.items()
    }
    order = np.lexsort((arcs["peer"], arcs["node"]))
    arcs = {name: values[order] for name, values in arcs.items()}
    _, node_index, degrees = np.unique(
        arcs["node"], return_inverse=True, return_counts=True
    )
    peers, first_arc_index, peer_index = np.unique(
        arcs["peer"], return_index=True, return_inverse=True
    )
    receivers, boundary_nodes = np.divmod(
        np.unique(arcs["peer_block"].astype(np.int64) * len(nodes) + node_index),
        len(nodes),
    )
    receivers, offsets = np.unique(receivers, return_index=True)
    layout = {
        "number": int(block_id),
        "nodes": nodes,
        "degrees": degrees,
        "peers": peers,
        "homes": arcs["peer_block"][first_arc_index],
        "of_peer": peer_index.astype(np.int32),
        "cost": arcs["cost"],
        # Boundary values are sent without node IDs: both blocks order them by node, and messages are sorted by sender.
        "borders": dict(zip(receivers.tolist(), np.split(boundary_nodes, offsets[1:]))),
        "in_mail": np.argsort(
            np.argsort(arcs["peer_block"][first_arc_index], kind="stable")
        ),
    }
    block = {"layout": layout, "numbers": {"flow": arcs["flow"]}, "own": {}, "mail": {}}
    return pa.table({"block": ends["block"][:1], "content": [pickle.dumps(block)]})


def _extract_link_flows(spark: SparkSession, blocks: RDD) -> tuple[DataFrame, float]:
    """Sum the partial flows on settled arcs. Return ``low``, ``high`` and ``planned`` per used link, and the total cost."""

    def extract_arc_flows(block: Block) -> Iterable[tuple]:
        arcs = _unpack_block(block)
        node, peer = arcs["node"], arcs["peer"]
        forward_flow = np.sign(peer - node) * arcs["flow"]
        columns = (
            np.minimum(node, peer),
            np.maximum(node, peer),
            forward_flow,
            arcs["cost"],
        )
        return zip(*[column[forward_flow != 0].tolist() for column in columns])

    arc_flows = spark.createDataFrame(
        blocks.values().flatMap(extract_arc_flows),
        "low long, high long, flow double, cost double",
    )
    flows, metrics = materialize_with_metrics(
        arc_flows.groupBy("low", "high").agg(
            F.sum("flow").alias("planned"), F.max("cost").alias("cost")
        ),
        cost=F.zeroifnull(F.sum(F.abs("planned") * F.col("cost"))),
    )
    return flows.drop("cost"), metrics["cost"]


class _Nodes:
    """Per-node aggregations over a block's sorted arcs. Each method repeats a node's result for all of its arcs."""

    def __init__(self, arcs: Arcs, degrees: np.ndarray):
        self.starts = np.cumsum(degrees) - degrees
        self.of_arc = np.repeat(np.arange(len(degrees)), degrees)
        self.is_own = arcs["node"] == arcs["peer"]

    def own(self, values: np.ndarray) -> np.ndarray:
        return values[self.is_own][self.of_arc]

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)[self.of_arc]

    def least(self, values: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(values, self.starts)[self.of_arc]


def _outgoing_messages(numbered: tuple[int, Block]) -> list[tuple[int, dict]]:
    sender, block = numbered
    return [
        (receiver, message)
        for receiver, message in block["mail"].items()
        if receiver != sender
    ]


def _deliver_messages(
    play: Callable[[Arcs, _Nodes], Arcs], items: Iterable[tuple[int, dict]]
) -> Iterator[tuple[int, Block]]:
    blocks, messages = {}, defaultdict(list)
    for block_id, item in items:
        if "sender" in item:
            messages[block_id].append(item)
        else:
            blocks[block_id] = item
    if messages.keys() - blocks.keys():
        raise RuntimeError("blocks and their mail are not partitioned alike")
    for block_id, block in blocks.items():
        if block_id in block["mail"]:
            messages[block_id].append(block["mail"][block_id])
        yield block_id, _sweep(
            play,
            block,
            sorted(messages[block_id], key=lambda message: message["sender"]),
        )


def _unpack_block(block: Block, messages: Sequence[dict] = ()) -> Arcs:
    """Expand a block into per-arc arrays, merging in peer state from ``messages``. Unset fields default to zero."""
    layout = block["layout"]
    degrees = block["layout"]["degrees"]
    arcs = defaultdict(
        partial(np.zeros, len(layout["cost"])), block["numbers"], cost=layout["cost"]
    )
    arcs.update(
        {name: np.repeat(values, degrees) for name, values in block["own"].items()}
    )
    arcs.update(
        node=np.repeat(layout["nodes"], degrees),
        peer=layout["peers"][layout["of_peer"]],
    )
    if messages:
        for name in messages[0].keys() & _SHARED_NODE_FIELDS:
            arcs[name] = np.concatenate([message[name] for message in messages])[
                layout["in_mail"]
            ][layout["of_peer"]]
        targets, loads = (
            np.concatenate([message[name] for message in messages])
            for name in ("targets", "loads")
        )
        np.add.at(arcs["load"], np.searchsorted(arcs["node"], targets), loads)
    return arcs


def _sweep(
    play: Callable[[Arcs, _Nodes], Arcs], block: Block, messages: Sequence[dict]
) -> Block:
    layout = block["layout"]
    arcs = _unpack_block(block, messages)
    nodes = _Nodes(arcs, layout["degrees"])
    updates = play(arcs, nodes)
    arcs.update(updates)
    shared_state = {
        name: updates[name][nodes.starts]
        for name in updates.keys() & _SHARED_NODE_FIELDS
    }
    loaded_arcs = np.flatnonzero(arcs["load"])
    targets = arcs["peer"][loaded_arcs]
    loads = arcs["load"][loaded_arcs]
    target_blocks = layout["homes"][layout["of_peer"][loaded_arcs]]

    def build_message(receiver: int, boundary_nodes: np.ndarray) -> dict:
        receiver_mask = target_blocks == receiver
        message = {
            "sender": layout["number"],
            "targets": targets[receiver_mask],
            "loads": loads[receiver_mask],
        }
        return message | {
            name: values[boundary_nodes] for name, values in shared_state.items()
        }

    return {
        "layout": layout,
        "numbers": {
            name: arcs[name]
            for name in _LINK_FIELDS
            if name == "flow" or name in updates
        },
        "own": {
            name: updates[name][nodes.starts]
            for name in updates.keys() & _LOCAL_NODE_FIELDS
        },
        "mail": {
            receiver: build_message(receiver, boundary_nodes)
            for receiver, boundary_nodes in layout["borders"].items()
        },
        "tally": {
            "over": int((loads > 0).sum()),
            "under": int((loads < 0).sum()),
            "astray": int((arcs["distance"][loaded_arcs] > 0).sum()),
            "lowered": int((arcs["lowered"] > 0).sum()),
            "bound": -float((arcs["flow"][nodes.is_own] * shared_state["price"]).sum()),
        },
    }


def _update_flows_and_prices(
    short_link: float, jitter: float, done: int, stretch: int, arcs: Arcs, nodes: _Nodes
) -> Arcs:
    """Run one primal-dual iteration: update each link's flow identically at both endpoints, then each node's price.

    A link's step size is its expected flow change divided by its expected price change. Costs are perturbed by
    ``jitter`` to break ties, since equal-cost flows would otherwise be averaged into a fractional solution.
    """
    step_size = arcs["step"]
    price_level = arcs["level"]
    prev_flow = arcs["flow"]
    price = nodes.own(arcs["price"])
    price_diff = price - arcs["price"]
    if not done:
        length = np.maximum(arcs["cost"], short_link / 2)
        price_level = (price + arcs["price"]) / 2
        flow_scale = (
            np.minimum(1, np.maximum(short_link, np.abs(price_diff) / 2) / length)
            + np.abs(prev_flow) / 2
        )
        step_size = (
            ~nodes.is_own
            * flow_scale
            / np.max(
                [length, np.abs(price_diff), np.abs(price_level - arcs["level"])],
                axis=0,
            )
        )
    noise = (
        (arcs["node"] % 1009 + 1) * (arcs["peer"] % 1009 + 1)
    ) ** 3 % 1013 / 1013 - 0.5
    trial_flow = prev_flow + step_size * price_diff
    flow = np.sign(trial_flow) * np.maximum(
        np.abs(trial_flow) - step_size * arcs["cost"] * (1 + jitter * noise), 0
    )
    price = price + nodes.total(prev_flow - 2 * flow) / (2 * nodes.total(step_size))
    mean_flow = flow + (arcs["mean_flow"] - flow) * done / (done + 4)
    mean_price = price + (nodes.own(arcs["mean_price"]) - price) * done / (done + 4)
    if done + 1 == stretch:
        flow, price = mean_flow, mean_price
    return dict(
        flow=flow,
        price=price,
        mean_flow=mean_flow,
        mean_price=mean_price,
        step=step_size,
        level=price_level,
    )


def _round_flows(arcs: Arcs, nodes: _Nodes) -> Arcs:
    """Round the flows, keep each on one arc of its link, and store each node's imbalance as its self-loop's load."""
    flow = np.rint(arcs["flow"])
    load = -nodes.total(flow) * nodes.is_own
    return {
        "flow": flow * (arcs["node"] <= arcs["peer"]),
        "load": load,
    } | _lower_prices(arcs, nodes)


def _mark_destinations(sign: int, arcs: Arcs, nodes: _Nodes) -> Arcs:
    """Mark nodes whose load has the given ``sign`` as the routing destinations for all other loads."""
    load = nodes.total(arcs["load"])
    return {
        "distance": np.where(np.sign(load) == sign, 0, np.inf),
        "load": load * nodes.is_own,
    } | _lower_prices(arcs, nodes)


def _route_excess(arcs: Arcs, nodes: _Nodes) -> Arcs:
    """Relax the distances and move each load one hop towards the nearest known destination."""
    distance_via_peer = arcs["distance"] + np.maximum(arcs["cost"], 0.5) * ~nodes.is_own
    distance = nodes.least(distance_via_peer)
    is_next_hop = (distance_via_peer == distance) & (
        nodes.is_own == ((distance == 0) | np.isinf(distance))
    )
    arc_index = np.arange(len(is_next_hop))
    load = nodes.total(arcs["load"]) * (
        arc_index == nodes.least(np.where(is_next_hop, arc_index, len(arc_index)))
    )
    return {
        "distance": distance,
        "load": load,
        "flow": arcs["flow"] + load * ~nodes.is_own,
    } | _lower_prices(arcs, nodes)


def _lower_prices(arcs: Arcs, nodes: _Nodes) -> Arcs:
    price = nodes.least(arcs["price"] + arcs["cost"])
    return {"price": price, "lowered": nodes.own(arcs["price"]) - price}
