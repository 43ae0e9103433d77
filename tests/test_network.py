"""Tests for the graph algorithms against single-machine reference implementations."""

import heapq
import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from spokeworks.network import edges, queries, transport
from spokeworks.network.components import connected_components, relabel_components
from spokeworks.network.zones import modular_zones
from spokeworks.operators import joins
from spokeworks.session import create_local_df, settings
from tests.awkward import generate_edge_case_tables
from tests.simplex import min_cost_block_flow
from tests.support import (
    assert_rows,
    make_trip_records,
    make_trip,
    select,
    count_shuffled_bytes,
    write_data,
)

DISTINCT_ENDPOINTS_FILTER = "origin <> '' AND dest <> '' AND origin <> dest"


def reference_components(pairs):
    """Return (node, smallest node in its component, component size) for each node in an edge list."""
    members = {}
    for a, b in pairs:
        merged = members.get(a, {a}) | members.get(b, {b})
        members.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in members.items()
    ]


def has_negative_cycle(links, flow, num_nodes):
    """Return whether the residual graph has a negative-cost cycle. The flow is optimal if it has none."""
    distance = np.full((num_nodes, num_nodes), np.inf)
    for (a, b, cost), units in zip(links, flow):
        distance[a, b], distance[b, a] = -cost if units < 0 else cost, (
            -cost if units > 0 else cost
        )
    for via in range(num_nodes):
        distance = np.minimum(distance, distance[:, [via]] + distance[[via], :])
    return (distance.diagonal() < 0).any()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    pairs = [
        *pairwise(f"chain {n}" for n in range(400)),
        *(("hub", f"leaf {n}") for n in range(300)),
        ("", ""),
    ]
    components_df = relabel_components(
        connected_components(create_local_df(spark, pairs, "a string, b string"))
    )
    assert_rows(components_df, reference_components(pairs))


def test_service_areas(spark, tmp_path):
    routes = [
        ("B", "A"),
        ("B", "C"),
        ("a", "a"),
        ("D", None),
        ("", "E"),
        ("", "F"),
        ("😀", "ﬁ"),
        (None, ""),
    ]
    data_dir = write_data(
        tmp_path,
        trip_records=make_trip_records(
            (None, None, a, None, b, None) for a, b in routes
        ),
    )
    expected = (
        [(p, "A", 3) for p in "ABC"]
        + [(p, p, 1) for p in "aDEF"]
        + [(p, "ﬁ", 2) for p in "😀ﬁ"]
    )
    assert_rows(queries.service_areas(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_linked_riders(spark, request, data):
    data = request.getfixturevalue(data)
    first_uid_by_phone, pairs = {}, []
    for uid, phone in select(
        data,
        "SELECT uid, phone FROM user_info UNION ALL SELECT uid, phone FROM user_updates",
    ):
        digits = re.sub("[^0-9]", "", phone or "")
        if uid is not None:
            pairs.append(
                (
                    uid,
                    (
                        first_uid_by_phone.setdefault(digits, uid)
                        if digits.strip("0")
                        else uid
                    ),
                )
            )
    assert_rows(queries.linked_riders(spark, data), reference_components(pairs))


def test_drift_rank_with_sharded_hub_and_dangling_node(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 5)
    monkeypatch.setattr(edges, "EDGES_PER_TASK", 5)
    one_way_trips = make_trip_records(
        [
            ("b", "u", "spring", "x", "Gate", None),
            ("b", "u", "Gate", "y", "sink", None),
        ],
        10_000,
    )
    data_dir = write_data(
        tmp_path,
        trip_records=generate_edge_case_tables()["trip_records"] + one_way_trips,
    )
    routes = select(
        data_dir, "SELECT origin, dest FROM trips WHERE origin <> '' AND dest <> ''"
    )
    places = {place for route in routes for place in route}
    targets = {
        place: [b for a, b in routes if a == place] or places for place in places
    }
    scores = dict.fromkeys(places, 1 / len(places))
    for _ in range(20):
        prev_scores = scores
        scores = dict.fromkeys(places, 0.15 / len(places))
        for place in places:
            for target in targets[place]:
                scores[target] += 0.85 * prev_scores[place] / len(targets[place])
    assert dict(queries.bike_drift_rank(spark, data_dir).collect()) == pytest.approx(
        scores, rel=1e-9
    )


def test_shortest_ride_times(spark, sample):
    grouped_rides_sql = f"FROM rides WHERE {DISTINCT_ENDPOINTS_FILTER} GROUP BY"
    adjacency = defaultdict(list)
    for a, b, durations in select(
        sample,
        f"SELECT origin, dest, list(seconds) {grouped_rides_sql} ALL HAVING count(*) >= 3",
    ):
        adjacency[a].append((b, sorted(durations)[(len(durations) - 1) // 2]))
    _, source = min(
        select(sample, f"SELECT -count(*), origin {grouped_rides_sql} origin")
    )
    shortest_paths, queue = {}, [(0, 0, source)]
    while queue:
        seconds, legs, place = heapq.heappop(queue)
        if place not in shortest_paths:
            shortest_paths[place] = (place, seconds, legs)
            for target, cost in adjacency[place]:
                heapq.heappush(queue, (seconds + cost, legs + 1, target))
    assert_rows(queries.shortest_ride_times(spark, sample), shortest_paths.values())


def test_shortest_ride_times_break_ties_by_fewest_legs(spark, tmp_path):
    routes = [("A", "B", 0), ("B", "A", 0), ("B", "C", 60), ("A", "C", 60)]
    routes += [("A", "D", 99), ("C", "D", 9), ("E", "A", 1)]
    trips = [
        make_trip(a, b, a, b, datetime(2024, 1, 1) + timedelta(day), cost)
        for a, b, cost in routes
        for day in range(3)
    ]
    data_dir = write_data(
        tmp_path,
        trip_records=make_trip_records(
            [*trips, make_trip("b", "u", "A", "F", datetime(2024, 1, 1), 5)]
        ),
    )
    assert_rows(
        queries.shortest_ride_times(spark, data_dir),
        [("A", 0, 0), ("B", 0, 1), ("C", 60, 1), ("D", 69, 2)],
    )


def test_zones_are_connected_modular_and_deterministic(spark, sample):
    links = Counter(
        select(
            sample, f"SELECT origin, dest FROM trips WHERE {DISTINCT_ENDPOINTS_FILTER}"
        )
    )
    rows = queries.rebalancing_zones(spark, sample).collect()
    zones = {place: name for place, _, name in rows}
    assert {place: count for place, count, _ in rows} == Counter(
        place for link in links.elements() for place in link
    )
    intra_zone_links = [(a, b) for a, b in links if zones[a] == zones[b]]
    assert zones == {
        place: name
        for place, name, _ in reference_components(
            intra_zone_links + [(place, place) for place in zones]
        )
    }
    zone_degrees = Counter(zones[place] for link in links.elements() for place in link)
    expected_intra_zone_fraction = sum(
        (count / zone_degrees.total()) ** 2 for count in zone_degrees.values()
    )
    assert (
        sum(links[link] for link in intra_zone_links) / links.total()
        - expected_intra_zone_fraction
        >= 0.5
    )
    inter_zone_counts = Counter(
        frozenset({zones[a], zones[b]})
        for a, b in links.elements()
        if zones[a] != zones[b]
    )
    assert all(
        count <= zone_degrees[a] * zone_degrees[b] / zone_degrees.total()
        for (a, b), count in inter_zone_counts.items()
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        assert_rows(queries.rebalancing_zones(spark, sample), rows)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_ring_of_cliques_yields_one_zone_per_clique(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 2)
    cliques = [[f"{name}{n}" for n in range(4)] for name in "abcd"]
    links = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    links += [
        (clique[0], next_clique[1], 1)
        for clique, next_clique in pairwise(cliques + cliques[:1])
    ]
    zones_df = relabel_components(
        modular_zones(create_local_df(spark, links, "a string, b string, weight long"))
    )
    assert_rows(
        zones_df, [(node, clique[0], 4) for clique in cliques for node in clique]
    )


@pytest.mark.parametrize("seed", range(60))
def test_reference_solver_finds_optimal_flow(seed):
    rng, num_nodes = random.Random(seed), 14
    links = [
        (a, b, rng.choice([1, 1, 2, 9]))
        for a, b in rng.sample(list(combinations(range(num_nodes), 2)), seed + 1)
    ]
    a, b, cost = np.array(links).T
    feasible_flow = np.array([rng.randint(-2, 2) for _ in links])

    def compute_net_outflow(flow):
        return (
            np.bincount(a, flow, num_nodes) - np.bincount(b, flow, num_nodes)
        ).astype(np.int64)

    flow = min_cost_block_flow(a, b, cost, compute_net_outflow(feasible_flow))
    assert (compute_net_outflow(flow) == compute_net_outflow(feasible_flow)).all()
    assert not has_negative_cycle(links, flow, num_nodes)


def assert_near_optimal(data_dir, plan_df, tolerance=0.25):
    """Validate a rebalancing plan and return the optimal cost.

    Assert that the plan uses only existing links, balances every place, and costs within `tolerance` of the optimum.
    """
    durations, surplus = defaultdict(list), Counter()
    for origin, dest, seconds in select(
        data_dir,
        f"SELECT origin, dest, seconds FROM rides WHERE {DISTINCT_ENDPOINTS_FILTER}",
    ):
        durations[min(origin, dest), max(origin, dest)].append(seconds)
        surplus.update({dest: 1, origin: -1})
    cost = {
        link: 1 + sorted(seconds)[(len(seconds) - 1) // 2]
        for link, seconds in durations.items()
    }
    node_ids = {place: index for index, place in enumerate(surplus)}
    links = np.array([(node_ids[a], node_ids[b], cost[a, b]) for a, b in cost]).T
    optimal_cost = (
        np.abs(min_cost_block_flow(*links, np.array(list(surplus.values())))) @ links[2]
    )
    plan_cost = 0
    for a, b, bikes in plan_df.collect():
        assert bikes > 0
        surplus.update({a: -bikes, b: bikes})
        plan_cost += bikes * cost.pop((min(a, b), max(a, b)))
    assert not any(surplus.values())
    assert optimal_cost <= plan_cost <= (1 + tolerance) * optimal_cost
    return optimal_cost


def scattered_places(draw):
    points = [(draw.random(), draw.random()) for _ in range(1_500)]
    pairs = draw.sample(list(combinations(range(1_500), 2)), 60_000)
    return [(a, b, 60 + int(3_000 * math.dist(points[a], points[b]))) for a, b in pairs]


def street_grid(draw):
    grid_points = product(range(15), range(14))
    return [
        (*link, draw.randint(60, 400))
        for x, y in grid_points
        for link in [((x, y), (x, y + 1)), ((y, x), (y + 1, x))]
    ]


def ring_around_a_hub(draw):
    spokes = [("hub", n, draw.randint(300, 900)) for n in range(400)]
    return spokes + [(n, (n + 1) % 400, draw.randint(60, 400)) for n in range(400)]


@pytest.mark.parametrize("graph", [scattered_places, street_grid, ring_around_a_hub])
def test_rebalancing_plan_is_near_optimal_across_topologies(
    spark, tmp_path, monkeypatch, graph
):
    monkeypatch.setattr(transport, "ARCS_PER_NODE", 150)
    rng, day = random.Random(0), datetime(2024, 1, 1)
    trips = [
        make_trip(f"{a} {b}", "u", *rng.sample([str(a), str(b)], 2), day, seconds)
        for a, b, seconds in graph(rng)
    ]
    data_dir = write_data(tmp_path, trip_records=make_trip_records(trips))
    assert_near_optimal(data_dir, queries.rebalancing_plan(spark, data_dir))


def test_solver_iterations_do_not_reshuffle_links_or_leak_cached_rdds(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(transport, "ARCS_PER_TASK", 15_000)
    rng, day = random.Random(0), datetime(2024, 1, 1)
    links = [
        (a, a + gap, 60 * gap + rng.randint(0, 200))
        for a in range(250)
        for gap in range(1, 41)
    ]
    trips = [
        make_trip(f"{a} {b}", "u", *rng.sample([str(a), str(b)], 2), day, seconds)
        for a, b, seconds in links
    ]
    data_dir = write_data(tmp_path, trip_records=make_trip_records(trips))

    def run_and_validate_plan():
        assert_near_optimal(data_dir, queries.rebalancing_plan(spark, data_dir))

    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    assert (
        0
        < count_shuffled_bytes(spark, tmp_path / "log", run_and_validate_plan)
        / len(links)
        < 600
    )
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize("data, tolerance", [("awkward", 0.02), ("sample", 0.25)])
def test_rebalancing_plan_meets_tolerance_and_logs_valid_lower_bound(
    spark, request, caplog, data, tolerance
):
    data = request.getfixturevalue(data)
    with caplog.at_level("INFO", transport.__name__):
        optimal_cost = assert_near_optimal(
            data, queries.rebalancing_plan(spark, data, tolerance), tolerance
        )
    plan_cost, lower_bound = caplog.records[-1].args
    assert plan_cost / (1 + tolerance) <= lower_bound <= optimal_cost + 1e-6


@pytest.mark.parametrize(
    "query",
    [
        queries.service_areas,
        queries.bike_drift_rank,
        queries.shortest_ride_times,
        queries.rebalancing_zones,
        queries.rebalancing_plan,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
