"""Tests for model accuracy on held-out sample trips and behaviour on small synthetic datasets."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import median

import numpy as np
import pytest

from spokeworks.models import destination, queries
from spokeworks.session import create_local_df, settings
from spokeworks.sources.tables import Table
from tests.support import (
    assert_rows,
    make_trip_records,
    make_trip,
    sample_data,
    select,
    count_shuffled_bytes,
    write_data,
)

APRIL = datetime(2024, 4, 1)
ROUTED = "origin <> '' AND dest <> ''"
PAST = "start_ts < TIMESTAMP '2024-04-01'"
ALTERNATE_PARTITIONING = {
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

# Reference SQL for each model's non-predicted columns, which come first in its output.
FACTS = {
    queries.trip_duration_model: f"SELECT seq, seconds FROM rides WHERE {ROUTED} AND NOT {PAST}",
    queries.destination_model: f"SELECT seq, dest FROM trips WHERE {ROUTED} AND NOT {PAST}",
    queries.place_demand_forecast: f"""
        SELECT p.origin, block, count(seq)
        FROM (SELECT DISTINCT origin,
                unnest(range(TIMESTAMP '2024-04-01', TIMESTAMP '2024-04-15', INTERVAL 6 HOUR)) block
              FROM trips WHERE origin <> '' AND year(start_ts) = 2024 AND {PAST}) p
        LEFT JOIN trips t ON t.origin = p.origin AND time_bucket(INTERVAL 6 HOUR, start_ts) = block GROUP BY ALL""",
    queries.rider_segments: "SELECT uid, count(start_ts) AS n FROM trips GROUP BY uid HAVING n >= 10",
    queries.rider_lapse_model: """
        SELECT uid, count(*) FILTER (strftime(start_ts, '%Y-%m') = '2024-03') AS n,
            count(*) FILTER (strftime(start_ts, '%Y-%m') = '2024-04') = 0 FROM trips GROUP BY uid HAVING n > 0""",
    queries.unusual_trip_scores: "SELECT seq, uid FROM rides",
}


def run_and_validate_model(spark, query, data_dir, output_dir=None):
    """Run a model and return its rows.

    Assert that non-predicted columns match the reference SQL and that all floats are finite and non-negative.
    """
    rows = query(spark, data_dir, output_dir and str(output_dir)).collect()
    expected = select(data_dir, FACTS[query])
    assert_rows([row[: len(expected[0])] for row in rows], expected)
    assert all(
        math.isfinite(value) and value >= 0
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    return rows


def read_quality_metrics(spark, output_dir, model_name):
    assert Table(spark, f"{output_dir}/{model_name}").exists
    return dict(Table(spark, f"{output_dir}/{model_name}_quality").read().collect())


@pytest.mark.parametrize("query", FACTS)
def test_model_handles_edge_case_rows(spark, awkward, query):
    rows = run_and_validate_model(spark, query, awkward)
    assert rows and all(
        value is not None
        for row in rows
        for name, value in row.asDict().items()
        if name != "reason"
    )


@pytest.mark.parametrize("query", FACTS)
def test_model_handles_empty_training_set(spark, tmp_path, query):
    run_and_validate_model(
        spark,
        query,
        write_data(
            tmp_path,
            trip_records=make_trip_records([make_trip("b", "u", "A", "B", APRIL, 60)]),
        ),
    )


def test_duration_model_beats_global_median_baseline(spark, sample, tmp_path):
    rows = run_and_validate_model(spark, queries.trip_duration_model, sample, tmp_path)
    ((median_seconds,),) = select(
        sample, f"SELECT median(seconds) FROM rides WHERE {ROUTED} AND {PAST}"
    )
    error = median(abs(row.predicted_seconds - row.actual_seconds) for row in rows)
    baseline = median(abs(median_seconds - row.actual_seconds) for row in rows)
    assert error <= 0.7 * baseline
    assert all(
        r.quoted_charge
        == 1 + sum(r.predicted_seconds // 60 > bound for bound in (30, 60, 90))
        for r in rows
    )
    metrics = read_quality_metrics(spark, tmp_path, "duration_model")
    assert metrics == pytest.approx(
        {"median_error": error, "baseline_median_error": baseline}, rel=0.01
    )


def test_destination_model_beats_most_frequent_per_origin_baseline(
    spark, sample, tmp_path
):
    rows = run_and_validate_model(spark, queries.destination_model, sample, tmp_path)
    counts = select(
        sample,
        f"SELECT -count(*), dest, origin FROM trips WHERE {ROUTED} AND {PAST} GROUP BY ALL",
    )
    top_dest_by_origin = {
        origin: dest for _, dest, origin in sorted(counts, reverse=True)
    }
    holdout_routes = select(
        sample, f"SELECT origin, dest FROM trips WHERE {ROUTED} AND NOT {PAST}"
    )
    accuracy = np.mean([row.dest == row.predicted_dest for row in rows])
    baseline = np.mean(
        [top_dest_by_origin.get(origin) == dest for origin, dest in holdout_routes]
    )
    assert accuracy >= 1.25 * baseline
    assert {row.predicted_dest for row in rows} <= {dest for _, dest, _ in counts}
    metrics = read_quality_metrics(spark, tmp_path, "destination_model")
    assert metrics == pytest.approx(
        {"accuracy": accuracy, "baseline_accuracy": baseline}
    )


def test_demand_forecast_beats_constant_rate_baseline(spark, sample, tmp_path):
    rows = run_and_validate_model(
        spark, queries.place_demand_forecast, sample, tmp_path
    )
    training_sql = f"SELECT origin, count(*) FROM trips WHERE year(start_ts) = 2024 AND {PAST} GROUP BY origin"
    trip_counts = dict(select(sample, training_sql))
    error = sum((row.forecast - row.actual) ** 2 for row in rows)
    baseline = sum((trip_counts[row.origin] / 364 - row.actual) ** 2 for row in rows)
    assert error <= 0.9 * baseline
    metrics = read_quality_metrics(spark, tmp_path, "demand_model")
    assert metrics == pytest.approx(
        {"squared_error": error, "baseline_squared_error": baseline}
    )


def test_segments_are_compact_and_deterministic(spark, sample, tmp_path):
    rows = run_and_validate_model(spark, queries.rider_segments, sample, tmp_path)
    start_counts = Counter(select(sample, "SELECT uid, hour(start_ts) // 4 FROM trips"))
    profiles = np.array(
        [
            [start_counts[row.uid, period] / row.trips for period in range(6)]
            for row in rows
        ]
    )
    labels = np.array([row.segment for row in rows])
    centroids = np.array([profiles[labels == index].mean(axis=0) for index in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.55 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    segment_summaries = sorted(Table(spark, f"{tmp_path}/segments").read().collect())
    assert [row.riders for row in segment_summaries] == np.bincount(labels).tolist()
    assert np.allclose([row.mean_profile for row in segment_summaries], centroids)
    with settings(spark, ALTERNATE_PARTITIONING):
        assert_rows(queries.rider_segments(spark, sample), rows)


def test_fewer_distinct_profiles_than_segments(spark, tmp_path):
    hours = {"early": 8, "also early": 9, "late": 21}
    trips = [
        make_trip("b", uid, "A", "B", datetime(2024, 1, day, hours[uid]), 60)
        for uid in hours
        for day in range(1, 11)
    ]
    segments_df = queries.rider_segments(
        spark, write_data(tmp_path, trip_records=make_trip_records(trips))
    )
    assert_rows(segments_df, [("early", 10, 0), ("also early", 10, 0), ("late", 10, 1)])


def test_lapse_model_assigns_higher_risk_to_lapsed_riders(spark, sample, tmp_path):
    rows = run_and_validate_model(spark, queries.rider_lapse_model, sample, tmp_path)
    lapsed, retained = (
        np.array([row.risk for row in rows if row.lapsed == outcome])
        for outcome in (True, False)
    )
    auc = (np.sign(lapsed[:, None] - retained).mean() + 1) / 2
    assert auc >= 0.7 and max(row.risk for row in rows) <= 1
    assert read_quality_metrics(spark, tmp_path, "lapse_model")["auc"] == pytest.approx(
        auc, abs=0.001
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (queries.trip_duration_model, ["seq", "predicted_seconds"]),
        (queries.destination_model, ["seq", "predicted_dest"]),
        (queries.place_demand_forecast, ["origin", "block_ts", "forecast"]),
        (queries.rider_lapse_model, ["uid", "risk"]),
    ],
)
def test_predictions_are_independent_of_holdout_data_and_partitioning(
    spark, tmp_path, query, columns
):
    original_dir = sample_data("sf0.001")
    records = select(original_dir, "SELECT * FROM trip_records")
    holdout = [
        make_trip("new", uid, origin, dest, APRIL, 9_999)
        for _, _, uid, origin, _, dest, *_ in records
    ]
    modified_dir = write_data(
        tmp_path,
        trip_records=make_trip_records(holdout, first_seq=-len(holdout))
        + records[::-1],
    )
    expected = set(query(spark, original_dir).select(*columns).collect())
    with settings(spark, ALTERNATE_PARTITIONING):
        assert expected and expected <= set(
            query(spark, modified_dir).select(*columns).collect()
        )


def test_injected_anomalies_score_highest(spark, tmp_path):
    rng = random.Random(0)
    morning = datetime(2024, 1, 1, 8)
    normal_trips = [
        make_trip(
            "b",
            f"u{rider}",
            f"home {rider // 2}",
            f"work {rider // 2}",
            morning + timedelta(day),
            seconds,
        )
        for rider in range(6)
        for day in range(80)
        for seconds in [int(600 * (1 + rider // 2) * rng.uniform(0.9, 1.1))]
    ]
    anomalies = {
        "too_long": make_trip("odd", "u0", "home 0", "work 0", morning, 30_000),
        "too_short": make_trip("odd", "u4", "home 2", "work 2", morning, 20),
        "odd_hour": make_trip(
            "odd", "u1", "home 0", "work 0", morning.replace(hour=2), 600
        ),
        "odd_places": make_trip("odd", "u2", "home 0", "work 0", morning, 600),
    }
    data_dir = write_data(
        tmp_path, trip_records=make_trip_records([*anomalies.values(), *normal_trips])
    )
    flagged_df = queries.unusual_trip_scores(spark, data_dir, threshold=3).filter(
        "unusual"
    )
    assert_rows(flagged_df.select("seq", "reason"), enumerate(anomalies, start=1))


def test_duration_outlier_on_new_route_does_not_set_its_own_baseline(spark, tmp_path):
    rng = random.Random(0)
    morning = datetime(2024, 1, 1, 8)
    routes = ["AB", "BA", "CD", "DC"] * 40
    normal_trips = [
        make_trip("b", "u", *route, morning + timedelta(n), rng.randint(540, 660))
        for n, route in enumerate(routes)
    ]
    data_dir = write_data(
        tmp_path,
        trip_records=make_trip_records(
            [make_trip("odd", "u", "A", "C", morning, 7_200), *normal_trips]
        ),
    )
    assert_rows(
        queries.unusual_trip_scores(spark, data_dir)
        .filter("unusual")
        .select("seq", "reason"),
        [(1, "too_long")],
    )


def test_destination_ranked_fourth_in_every_context_can_rank_first_overall(spark):
    trip_df = create_local_df(
        spark,
        [(1, "u", "A", APRIL)],
        "seq long, uid string, origin string, start_ts timestamp_ntz",
    )
    contexts = [
        row.context
        for row in destination.fit(trip_df.selectExpr("*", "'B' AS dest")).collect()
    ]
    top_candidates = [
        (context, f"{context} {n}", 9, 250_000)
        for context in contexts
        for n in range(3)
    ]
    votes = top_candidates + [(context, "fourth", 3, 83_334) for context in contexts]
    model_df = create_local_df(
        spark, votes, "context long, dest string, count long, votes long"
    )
    assert destination.predict(model_df, trip_df).first().predicted_dest == "fourth"


def generate_town_trips(num_trips):
    """Yield synthetic trips for riders who each use a few places, plus one hot-key account that uses all of them."""
    rng = random.Random(0)
    for index in range(num_trips):
        rider = rng.randrange(num_trips // 25)
        uid, places = (
            (f"rider {rider}", range(rider, rider + 5))
            if index % 10
            else ("walk-up", range(200))
        )
        origin, dest = (f"Market Square {rng.choice(places) % 200}" for _ in range(2))
        start = APRIL + timedelta(minutes=rng.randrange(-120_000, 40_000))
        yield make_trip(
            f"bike {index}", uid, origin, dest, start, rng.randint(300, 900)
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_anomaly_scoring_has_bounded_shuffle_size(spark, tmp_path):
    data_dir = write_data(
        tmp_path, trip_records=make_trip_records(generate_town_trips(20_000))
    )
    shuffle_bytes = count_shuffled_bytes(
        spark,
        tmp_path / "log",
        lambda: run_and_validate_model(spark, queries.unusual_trip_scores, data_dir),
    )
    assert 0 < shuffle_bytes / 20_000 < 500


@pytest.mark.usefixtures("as_on_a_cluster")
def test_destination_model_matches_exhaustive_voting_with_bounded_shuffle_size(
    spark, tmp_path
):
    data_dir = write_data(
        tmp_path, trip_records=make_trip_records(generate_town_trips(20_000))
    )
    results = []
    shuffle_bytes = count_shuffled_bytes(
        spark,
        tmp_path / "log",
        lambda: results.append(queries.destination_model(spark, data_dir)),
    )
    day_part_sql = "((hour(start_ts) >= 4)::int + (hour(start_ts) >= 11)::int + (hour(start_ts) >= 16)::int) % 3"
    trips_sql = f"SELECT seq, uid, origin, {day_part_sql}, dest FROM trips"
    counts_by_context = defaultdict(Counter)
    expected = []
    for _, uid, origin, day_part, dest in select(data_dir, f"{trips_sql} WHERE {PAST}"):
        for context in (uid, origin), (uid, day_part), origin:
            counts_by_context[context][dest] += 1
    for seq, uid, origin, day_part, _ in select(
        data_dir, f"{trips_sql} WHERE NOT {PAST}"
    ):
        votes = Counter()
        for counts, excluded in (
            (counts_by_context[uid, origin], None),
            (counts_by_context[uid, day_part], origin),
            (counts_by_context[origin], None),
        ):
            total = counts.total() + destination.PRIOR_TRIPS
            votes.update(
                {
                    dest: math.ceil(n / total * 1_000_000)
                    for dest, n in counts.items()
                    if dest != excluded
                }
            )
        expected.append((seq, max(sorted(votes), key=votes.get)))
    assert_rows(results[0].select("seq", "predicted_dest"), expected)
    assert 0 < shuffle_bytes / 20_000 < 350
