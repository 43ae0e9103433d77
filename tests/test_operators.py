"""Compare the skew-resistant operators with their plain equivalents."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokeworks.operators import joins, ordered
from spokeworks.operators.counters import limit_crossings
from spokeworks.operators.intake import materialize_affected_rows
from spokeworks.operators.keys import first_per_key
from spokeworks.operators.ordered import SlicedHistories
from spokeworks.operators.quantiles import exact_percentiles
from spokeworks.operators.ranking import latest_values
from spokeworks.operators.updates import merge, update, with_null_columns
from spokeworks.session import create_local_df, settings
from spokeworks.sources.tables import Table
from tests.support import assert_rows, physical_plan, count_shuffled_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def largest_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def events(spark):
    """Skewed events with long runs of nulls: two hot keys span several slices, and the other keys do not."""
    rng = random.Random(3)
    keys = ["hot"] * 12 + ["warm"] * 6 + ["a", "i", "z"]
    rows = [
        (rng.choice(keys), t, None if 100 < t < 450 else rng.choice([None, -5, 0, t]))
        for t in range(600)
    ]
    return create_local_df(
        spark, rng.sample(rows, len(rows)), "k string, t int, v int"
    ).repartition(3)


def test_duplicates_are_dropped_before_shuffle(events):
    for ranked_df in (
        first_per_key(events, ["k", "v"], ["t"]),
        latest_values(events, "k", "v", "t"),
    ):
        limit_nodes = [
            line
            for line in physical_plan(ranked_df).splitlines()
            if "WindowGroupLimit" in line
        ]
        assert [line.split()[-1] for line in limit_nodes] == ["Final", "Partial"]


def test_single_row_batch_shuffles_only_affected_state_rows(spark, tmp_path):
    state_table = Table(spark, str(tmp_path / "state"))
    for revision in (1, 2):
        state_table.revise(
            spark.range(20_000).withColumn("revision", F.lit(revision)), ["id"]
        )
    affected_df = materialize_affected_rows(state_table, spark.range(7, 8), ["id"])
    assert count_shuffled_rows(affected_df) < 10
    assert_rows(affected_df, [(7, 2)])


def test_scans_match_window_functions(events):
    value_col = F.col("v")
    window = Window.partitionBy("k").orderBy("t")
    histories = SlicedHistories.of(events, ["k"], ["t"])
    scanned = histories.scan(
        total=ordered.running_sum(value_col),
        highest=ordered.preceding_max(value_col),
        known=ordered.last_non_null(value_col),
        before=ordered.previous_row("t", "v"),
        after=ordered.next_row("v"),
    ).scan(twice=ordered.running_sum(F.col("total")))
    expected_df = events.select(
        "*",
        F.zeroifnull(F.sum(value_col).over(window)).alias("total"),
        F.max(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.last(value_col, ignorenulls=True).over(window),
        F.lag(F.struct("t", "v")).over(window),
        F.lead(F.struct("v")).over(window),
    ).withColumn("twice", F.sum("total").over(window))
    assert_rows(
        scanned.rows.select(
            "k", "t", "v", "total", "highest", "known", "before", "after", "twice"
        ),
        expected_df,
    )
    assert largest_share(histories.by_slice()) < 0.2


def test_only_slice_boundary_keys_are_summarized(spark):
    short_histories_df = spark.range(6_000).select(
        (F.col("id") % 3_000).alias("k"), F.col("id").alias("t")
    )
    histories = SlicedHistories.of(short_histories_df, ["k"], ["t"])
    shuffled_count = count_shuffled_rows(
        histories.scan(total=ordered.running_sum(F.col("t"))).rows
    )
    # Shuffle overhead per slice: one row for its boundaries, plus two summaries that are each grouped and then sorted.
    assert 6_000 < shuffled_count <= 6_000 + 5 * histories.slices


def test_runs_are_merged_across_slices(events):
    expected = []
    for (key, _), run in groupby(
        sorted(events.collect()), key=lambda row: (row.k, row.v)
    ):
        times = [row.t for row in run]
        expected.append((key, times[0], len(times)))
    scanned = SlicedHistories.of(events, ["k"], ["t"]).scan(
        before=ordered.previous_row("v")
    )
    is_unchanged = F.col("before").isNotNull() & F.col("v").eqNullSafe(
        F.col("before.v")
    )
    assert_rows(
        scanned.runs(is_unchanged, first=(F.min, F.col("t")), length=(F.sum, F.lit(1))),
        expected,
    )


@pytest.mark.parametrize("limit", [1, 7, 60, 1500])
def test_limit_crossings_match_sequential_reference(spark, limit):
    rng = random.Random(limit)
    rows = sorted(
        (rng.choice("aHHHHHHHHkkkz"), t, rng.choice([0, 0, 1, 3, 7, 60]))
        for t in range(700)
    )
    expected = []
    for _, history in groupby(rows, key=lambda row: row[0]):
        running_total = crossing_count = row_count = 0
        for row in history:
            running_total = running_total + row[2]
            row_count = row_count + 1
            if running_total >= limit:
                crossing_count += 1
                expected.append((*row, crossing_count, running_total, row_count))
                running_total = row_count = 0
    histories = SlicedHistories.of(
        create_local_df(spark, rng.sample(rows, len(rows)), "k string, t int, v long"),
        ["k"],
        ["t"],
    )
    for batch_size in (3, 10_000):
        with settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            assert_rows(limit_crossings(histories, "v", limit), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, events, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 10)
    fact_df = events.withColumn("k", F.nullif("k", F.lit("z")))
    lookup_df = create_local_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "k string, n int",
    )
    assert_rows(
        joins.salted_join(fact_df, lookup_df, ["k"], ["t"], how),
        fact_df.join(lookup_df, "k", how),
    )


@pytest.mark.parametrize("hot", [7, None])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot):
    fact_df = spark.range(300_000).withColumn(
        "k", F.when(F.col("id") < 200_000, hot).otherwise(F.col("id"))
    )
    lookup_df = spark.range(100).select(F.col("id").alias("k"), F.lit("name"))
    assert largest_share(fact_df.join(lookup_df, "k", "left")) > 0.66
    assert (
        largest_share(joins.salted_join(fact_df, lookup_df, ["k"], ["id"], "left"))
        < 0.3
    )


def test_exact_percentiles_do_not_interpolate(spark):
    rows = (
        [("ten", n) for n in range(1, 11)]
        + [("one", 5)]
        + [("tied", n) for n in (1, 1, 1, 9)]
    )
    result_df = exact_percentiles(
        create_local_df(spark, rows, "k string, v int"),
        ["k"],
        "v",
        {"a": 50, "b": 90, "c": 91},
    )
    assert_rows(
        result_df, [("ten", 10, 5, 9, 10), ("one", 1, 5, 5, 5), ("tied", 4, 1, 9, 9)]
    )


def test_assignments_use_old_values_and_on_update_rule_uses_new_values(spark):
    df = create_local_df(
        spark, [(1, 10, 20), (2, 30, 40), (None, 50, 60)], "id int, a int, b int"
    )
    swapped_df = update(
        df, {"a": F.col("b"), "b": F.col("a")}, {"b": "b - 3"}, where=F.col("id") == 1
    )
    assert_rows(swapped_df, [(1, 20, 7), (2, 30, 40), (None, 50, 60)])
    with pytest.raises(ValueError):
        update(df, {"c": F.lit(1)})
    with pytest.raises(ValueError):
        with_null_columns(df, {"A": "int"})


def test_merge_updates_each_match_once_and_skips_on_update_rule_for_inserts(spark):
    target_df = create_local_df(spark, [(1, 10), (2, 20), (3, 30)], "id int, a int")
    source_df = create_local_df(
        spark,
        [(1, 7, 1), (1, 5, 2), (2, None, 1), (4, 40, 1)],
        "id int, a int, age int",
    )
    merged_df = merge(
        target_df, source_df, ["id"], {"a": "a - 3"}, prefer=["age"], insert=True
    )
    assert_rows(
        merged_df,
        [(1, 4, "updated"), (2, None, "updated"), (3, 30, "kept"), (4, 40, "inserted")],
    )
