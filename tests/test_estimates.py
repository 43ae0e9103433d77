"""Test approximate queries against exact results, using inputs large enough for the sketches to be lossy."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from spokeworks.estimates import bloom, queries, sketches
from tests.support import assert_rows, select


@pytest.fixture(params=["awkward", "sample", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


def test_active_rider_counts_are_exact_at_low_cardinality(spark, data):
    exact_sql = """
        WITH active AS (SELECT start_ts::DATE AS day, uid FROM reports WHERE uid IS NOT NULL)
        SELECT today, count(*) FILTER (day = today), count(DISTINCT uid) FILTER (day = today),
            count(DISTINCT uid) FILTER (day > today - 7), count(DISTINCT uid)
        FROM (SELECT DISTINCT day AS today FROM active) JOIN active ON day BETWEEN today - 29 AND today GROUP BY today
    """
    assert_rows(queries.approx_active_riders(spark, data), select(data, exact_sql))


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    def estimate_counts(df):
        counts_df = sketches.estimate_rolling_distinct_counts(
            sketches.build_daily_sketches(df, "day", "id"), "day", {"one": 1, "two": 2}
        )
        return [
            count
            for row in counts_df.orderBy("day").select("one", "two").collect()
            for count in row
        ]

    df = spark.range(200_000).withColumn("day", F.lit(date(2024, 1, 1)))
    df = df.union(
        spark.range(150_000, 300_000).withColumn("day", F.lit(date(2024, 1, 2)))
    )
    assert estimate_counts(df) == pytest.approx(
        [200_000, 200_000, 150_000, 300_000], rel=0.05
    )
    assert estimate_counts(df.union(df).repartition(5)) == estimate_counts(df)


def test_duration_quantiles_are_within_rank_error_bounds(spark, data):
    durations_sql = "SELECT origin, list(seconds ORDER BY seconds) FROM rides WHERE origin IS NOT NULL"
    durations = dict(
        select(data, f"{durations_sql} GROUP BY ROLLUP (origin) HAVING count(*) > 0")
    )
    rows = queries.approx_duration_quantiles(spark, data).collect()
    assert {origin: n for origin, n, *_ in rows} == {
        origin: len(values) for origin, values in durations.items()
    }
    for origin, n, *estimates in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(durations[origin], estimate)
            upper_rank = bisect_right(durations[origin], estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (q + 0.005) * n + 1
                and upper_rank >= (q - 0.005) * n - 1
            )


def test_frequent_keys_are_within_error_bounds(spark, data):
    ((n,),) = select(data, "SELECT count(*) FROM trip_records")
    counts_sql = "SELECT c, v, count(*) FROM trip_records UNPIVOT (v FOR c IN (bid, uid, origin, dest)) GROUP BY ALL"
    exact = {
        (column, value): count for column, value, count in select(data, counts_sql)
    }
    estimated = {
        (column, value): count
        for column, value, count in queries.approx_frequent_keys(spark, data).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.005 * n
    } <= estimated.keys()
    assert all(
        exact[key] >= 0.004 * n and abs(count - exact[key]) <= 0.001 * n
        for key, count in estimated.items()
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    value = (
        F.when(bucket < 5, "often")
        .when(bucket < 9, "too rare")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(500_000).select(value.alias("v"))
    ((_, frequent_value, estimate),) = sketches.estimate_frequent_values(
        df, ["v"], 0.0045
    ).collect()
    assert frequent_value == "often" and abs(estimate - 2_500) <= 500


def test_key_screen_has_no_false_negatives(spark, data):
    expected = select(
        data,
        """SELECT seq, (bid, uid, start_t), min(delivered_on) OVER (PARTITION BY bid, uid, start_t) < DATE '2024-04-01'
        FROM keyed_reports QUALIFY delivered_on >= DATE '2024-04-01'""",
    )
    actual = dict(queries.approx_key_screen(spark, data).collect())
    assert actual.keys() == {seq for seq, _, _ in expected}
    assert all(actual[seq] for seq, _, is_stored in expected if is_stored)
    new_key_results = {
        key: actual[seq] for seq, key, is_stored in expected if not is_stored
    }
    assert sum(new_key_results.values()) <= 0.02 * len(new_key_results) + 5


def test_bloom_filter_uses_under_two_bytes_per_key(spark):
    bloom_df = bloom.build_bloom_filter(spark.range(100_000), ["id"])
    assert bloom_df.count() * 64 < 2 * 100_000
    assert (
        bloom.probe_bloom_filter(spark.range(100_000, 200_000), ["id"], bloom_df, "id")
        .filter("maybe_stored")
        .count()
        < 1_000
    )
