"""Anomaly scores for detecting faulty locks and account misuse.

A trip's score is the sum of three surprisals, each in nats (one more nat means e times less likely):

* the duration, compared with the prediction for the route and the rider's pace;
* the time of day, compared with the rider's usual start times;
* the origin and destination, compared with the rider's usual places.

Each trip is held out of the duration model and rider history it is compared with. Riders with few trips are
smoothed towards the global distribution.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.domain import has_route
from spokeworks.models import duration
from spokeworks.operators.quantiles import exact_percentiles
from spokeworks.scratch import materialize, materialize_with_metrics
from spokeworks.session import run_concurrently

PERIOD_HOURS = 3
FOLDS = 2
# Weight of the global prior, as a pseudo-count of trips per rider.
PRIOR_TRIPS = 5
# Lower bound on the median absolute deviation, in scaled log units (5%), for very regular rides.
MIN_TYPICAL_DEVIATION = 5
# To limit skew, accounts with more rides are split into shards of about this size.
RIDES_PER_SHARD = 1_000

_PERIOD_COLUMNS = [f"period_{index}" for index in range(24 // PERIOD_HOURS)]
_SHARD_KEY = ["uid", "shard"]


def fit_out_of_fold_duration_models(rides: DataFrame) -> DataFrame:
    """Fit one duration model per ``fold`` of the materialized rides, each trained on the other folds."""

    def fit_excluding_fold(fold: int) -> DataFrame:
        return duration.fit(
            rides.filter(has_route() & (_fold_id() != fold))
        ).withColumn("fold", F.lit(fold))

    return reduce(
        DataFrame.union,
        run_concurrently(rides.sparkSession, fit_excluding_fold, range(FOLDS)),
    )


def score(model: DataFrame, rides: DataFrame, threshold: float) -> DataFrame:
    """Add the three surprisals, their sum ``score``, the ``unusual`` flag and main ``reason`` to materialized rides.

    ``model`` is :func:`fit_out_of_fold_duration_models` of the same rides. ``reason`` is null below ``threshold``.
    """
    period = F.floor(F.hour("start_ts") / PERIOD_HOURS).cast("int")
    period_counts = [
        F.count_if(period == index).alias(name)
        for index, name in enumerate(_PERIOD_COLUMNS)
    ]
    riders, totals = materialize_with_metrics(
        rides.groupBy("uid").agg(F.count("*").alias("rider_trips"), *period_counts),
        **{name: F.zeroifnull(F.sum(name)) for name in _PERIOD_COLUMNS},
    )
    priors = [
        (totals[name] + 1) / (sum(totals.values()) + len(_PERIOD_COLUMNS))
        for name in _PERIOD_COLUMNS
    ]
    smoothed_total = F.col("rider_trips") - 1 + PRIOR_TRIPS
    smoothed_period_count = (
        F.get(F.array(*_PERIOD_COLUMNS), period)
        - 1
        + PRIOR_TRIPS * F.get(F.lit(priors), period)
    )
    smoothed_visits = F.greatest("origin_visits", "dest_visits") - 1 + PRIOR_TRIPS / 2
    feature_cols = {
        "deviation": duration.log_duration()
        - F.round(F.log1p("predicted_seconds") * duration.LOG_SCALE).cast("long"),
        "hour_surprise": -F.log(smoothed_period_count / smoothed_total),
        # Relative to the most visited place, so an account used all over the network scores low everywhere.
        "place_surprise": F.greatest(
            F.lit(0.0), F.log(F.col("most_visits") / smoothed_visits)
        ),
    }
    enriched_df = _with_expectations(model, rides, riders).withColumns(feature_cols)
    features_df = materialize(
        enriched_df.select(*rides.columns, "predicted_seconds", *feature_cols)
    )

    surprisal_cols = ["duration_surprise", "hour_surprise", "place_surprise"]
    scored_df = features_df.withColumn(
        "duration_surprise", _duration_surprisal(features_df, period)
    )
    scored_df = scored_df.withColumn("score", sum(map(F.col, surprisal_cols)))
    max_surprisal = F.greatest(*surprisal_cols)
    is_anomaly = F.col("score") >= threshold
    reason = (
        F.when(
            max_surprisal == F.col("duration_surprise"),
            F.when(F.col("deviation") > 0, "too_long").otherwise("too_short"),
        )
        .when(max_surprisal == F.col("hour_surprise"), "odd_hour")
        .otherwise("odd_places")
    )
    return scored_df.select(
        *rides.columns,
        F.col("predicted_seconds").alias("usual_seconds"),
        *surprisal_cols,
        "score",
        is_anomaly.alias("unusual"),
        F.when(is_anomaly, reason).alias("reason"),
    )


def _fold_id() -> Column:
    return F.pmod(F.hash("seq"), F.lit(FOLDS))


def _duration_surprisal(features_df: DataFrame, period: Column) -> Column:
    """Return the scaled deviation's surprisal under a Student's t-distribution, as legitimate detours are common.

    Afternoon leisure rides vary far more than commutes, and round trips vary most. The scale (median absolute
    deviation) is therefore estimated per period of the day, separately for round trips and trips missing a place.
    """
    trip_type = (
        F.when(~has_route(), 2).when(F.col("origin") == F.col("dest"), 1).otherwise(0)
    )
    segment = trip_type * len(_PERIOD_COLUMNS) + period
    deviations_df = features_df.select(
        segment.alias("kind"), F.abs("deviation").alias("size")
    )
    medians = dict(
        exact_percentiles(deviations_df, ["kind"], "size", {"median": 50})
        .drop("n")
        .collect()
    )
    scale = F.get(
        F.lit(
            [
                max(MIN_TYPICAL_DEVIATION, medians.get(k, 0))
                for k in range(3 * len(_PERIOD_COLUMNS))
            ]
        ),
        segment,
    )
    # Four degrees of freedom, at which the median absolute value is 0.74.
    return 2.5 * F.log1p((F.col("deviation") * 0.74 / scale) ** 2 / 4)


def _with_expectations(
    model: DataFrame, rides: DataFrame, riders: DataFrame
) -> DataFrame:
    """Add ``predicted_seconds``, rider statistics, and the rider's visits to the origin, destination and top place.

    Everything is aggregated per rider shard, so the joins share a key and full ride rows are shuffled only once.
    """
    riders = riders.withColumn("shards", F.ceil(F.col("rider_trips") / RIDES_PER_SHARD))
    hot_keys_df = materialize(
        riders.filter(F.col("shards") > 1).select("uid", "shards")
    )
    shard = F.pmod(F.xxhash64("seq"), F.coalesce("shards", F.lit(1)))
    sharded_df = (
        rides.join(hot_keys_df, "uid", "left").withColumn("shard", shard).drop("shards")
    )

    places = F.explode(
        F.array_distinct(F.array(F.xxhash64("origin"), F.xxhash64("dest")))
    ).alias("place")
    by_place = sharded_df.select(*_SHARD_KEY, places).groupBy("uid", "place")
    visits_df = materialize(
        by_place.agg(
            F.count("*").alias("visits"), F.collect_set("shard").alias("shards")
        )
    )
    rider_stats_df = (
        riders.join(
            visits_df.groupBy("uid").agg(F.max("visits").alias("most_visits")), "uid"
        )
        .join(
            duration.get_rider_paces(model, "fold")
            .groupBy("uid")
            .agg(_as_map("fold", "pace")),
            "uid",
            "left",
        )
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    )

    route_key = F.xxhash64(
        F.least("origin", "dest"), F.greatest("origin", "dest"), _fold_id()
    )

    def predict_fold(fold: int) -> DataFrame:
        fold_df = sharded_df.filter(_fold_id() == fold).withColumn("route", route_key)
        return duration.with_route_log_duration(
            model.filter(F.col("fold") == fold), fold_df
        )

    routes_df = reduce(
        DataFrame.union,
        run_concurrently(model.sparkSession, predict_fold, range(FOLDS)),
    )
    shard_visits_df = visits_df.withColumn("shard", F.explode("shards"))
    profiles_df = (
        routes_df.groupBy(*_SHARD_KEY)
        .agg(_as_map("route", "usual"))
        .join(
            shard_visits_df.groupBy(*_SHARD_KEY).agg(_as_map("place", "visits")),
            _SHARD_KEY,
        )
        .join(rider_stats_df, _SHARD_KEY)
    )
    visit_cols = {
        f"{endpoint}_visits": F.col("visits")[F.xxhash64(endpoint)]
        for endpoint in ("origin", "dest")
    }
    seconds = duration.pace_adjusted_seconds(
        F.col("usual")[route_key], F.col("pace")[_fold_id()]
    )
    return sharded_df.join(profiles_df, _SHARD_KEY).withColumns(
        visit_cols | {"predicted_seconds": seconds}
    )


def _as_map(key_col: str, value_col: str) -> Column:
    return F.map_from_entries(F.collect_set(F.struct(key_col, value_col))).alias(
        value_col
    )
