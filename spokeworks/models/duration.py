"""Predict ride duration as the route's baseline duration multiplied by the rider's pace.

Values are on a log scale, in hundredths. A route's baseline is its median, shrunk towards a prior when it
has few trips. The prior, which is also used for unseen routes, is the mean of the two endpoints' medians.
Unseen endpoints fall back to the global median.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.network.edges import join_node_values
from spokeworks.operators.joins import salted_join
from spokeworks.scratch import materialize

LOG_SCALE = 100
# Prior weights, as pseudo-counts of trips.
ROUTE_PRIOR_TRIPS = 0.25
RIDER_PRIOR_TRIPS = 4
# When estimating pace, clip each trip to between about 2/3 and 1.5 times the route's median duration.
PACE_LIMIT = 40

# The route join key is a 96-bit hash, which is far smaller than two place names.
_ROUTE_KEY = ("route_high", "route_low")


def log_duration() -> Column:
    return F.round(F.log1p("seconds") * LOG_SCALE).cast("long")


def fit(rides: DataFrame) -> DataFrame:
    """Fit the model on materialized rides and return rows of (``term``, ``a``, ``b``, ``n``, ``value``)."""
    rides = _with_route_key(rides).withColumn("log_time", log_duration())

    def make_group_key(term: str, a: Column, b: Column) -> Column:
        return F.struct(F.lit(term).alias("term"), a.alias("a"), b.alias("b"))

    empty = F.lit("")
    group_keys = F.array(
        make_group_key("all", empty, empty),
        make_group_key("place", F.col("origin"), empty),
        make_group_key("route", F.col("a"), F.col("b")),
    )
    exploded_df = rides.select(F.inline(group_keys), "log_time")
    # An exact median is cheap here: each task shuffles one histogram per group, and the log scale keeps it small.
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY log_time)").cast(
        "long"
    )
    medians_df = materialize(
        exploded_df.groupBy("term", "a", "b").agg(
            F.count("*").alias("n"), median.alias("value")
        )
    )
    # Exclude rare routes: their median is the rider's own trip, so it carries no information about pace.
    routes_df = medians_df.filter((F.col("term") == "route") & (F.col("n") >= 3))
    clipped_residual = F.greatest(
        F.lit(-PACE_LIMIT),
        F.least(F.lit(PACE_LIMIT), F.col("log_time") - F.col("value")),
    )
    paces_df = (
        salted_join(
            _with_route_hash(rides),
            _with_route_hash(routes_df).select(*_ROUTE_KEY, "value"),
            _ROUTE_KEY,
            spread_by=["seq"],
        )
        .groupBy("uid")
        .agg(
            F.count("*").alias("n"),
            (F.sum(clipped_residual) / (F.count("*") + RIDER_PRIOR_TRIPS)).alias(
                "value"
            ),
        )
        .select(
            F.lit("rider").alias("term"),
            F.col("uid").alias("a"),
            empty.alias("b"),
            "n",
            "value",
        )
    )
    return medians_df.unionByName(paces_df)


def get_global_log_duration(model: DataFrame) -> float:
    """Return the median log duration of all training rides, or 0 if there were none."""
    row = model.filter(F.col("term") == "all").first()
    return row["value"] if row else 0.0


def predict(model: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` to materialized trips, using only ``uid``, ``origin`` and ``dest`` as features."""
    joined_df = salted_join(
        with_route_log_duration(model, trips),
        get_rider_paces(model),
        ["uid"],
        ["seq"],
        "left",
        keys_from=trips,
    )
    return joined_df.select(
        *trips.columns,
        pace_adjusted_seconds(F.col("usual"), F.col("pace")).alias("predicted_seconds"),
    )


def with_route_log_duration(model: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``usual``, the route's baseline log duration before any pace adjustment, to materialized trips."""
    global_median = F.lit(get_global_log_duration(model))
    n = F.zeroifnull("n")
    prior = (F.coalesce("at_a", global_median) + F.coalesce("at_b", global_median)) / 2
    baseline = (n * F.zeroifnull("value") + ROUTE_PRIOR_TRIPS * prior) / (
        n + ROUTE_PRIOR_TRIPS
    )
    keyed_df = _with_route_key(trips)
    route_keys_df = keyed_df.select("a", "b").dropna().distinct()
    medians_df = materialize(
        route_keys_df.join(
            _select_term(model, "route", "a", "b", "value", "n"), ["a", "b"], "left"
        )
    )
    routes_df = _with_route_hash(
        join_node_values(medians_df, _select_term(model, "place", "a", "value"), "at")
    )
    joined_df = salted_join(
        _with_route_hash(keyed_df),
        routes_df.select(*_ROUTE_KEY, baseline.alias("usual")),
        _ROUTE_KEY,
        ["seq"],
        "left",
    )
    return joined_df.select(*trips.columns, "usual")


def get_rider_paces(model: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``uid``, ``pace`` and any ``extra_cols`` for the riders in the model."""
    return _select_term(model, "rider", "a", "value", *extra_cols).toDF(
        "uid", "pace", *extra_cols
    )


def pace_adjusted_seconds(baseline: Column, pace: Column) -> Column:
    """Adjust a baseline log duration by ``pace`` and convert to seconds. A null pace (unseen rider) has no effect."""
    return F.greatest(F.lit(0.0), F.expm1((baseline + F.zeroifnull(pace)) / LOG_SCALE))


def _select_term(model: DataFrame, term: str, *columns: str) -> DataFrame:
    return model.filter(F.col("term") == term).select(*columns)


def _with_route_hash(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict(zip(_ROUTE_KEY, (F.xxhash64("a", "b"), F.hash("a", "b"))))
    )


def _with_route_key(trips: DataFrame) -> DataFrame:
    """Add the sorted endpoints ``a`` and ``b``, so that both directions of a route share one estimate."""
    return trips.withColumns(
        {"a": F.least("origin", "dest"), "b": F.greatest("origin", "dest")}
    )
