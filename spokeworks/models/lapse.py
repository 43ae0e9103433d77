"""Predict month-to-month rider churn with logistic regression on recent activity."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.functions.times import truncate_to_day
from spokeworks.models.training import round_parameters, prepare_training_data
from spokeworks.scratch import materialize_with_metrics
from spokeworks.session import create_local_df

FEATURES = (
    "quiet_days",
    "missed_days",
    "active_days",
    "last_week_share",
    "last_fortnight_share",
    "growth",
)


def previous_month(month: date) -> date:
    return (month - timedelta(1)).replace(day=1)


def daily_activity(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per ``uid`` and start ``day``."""
    valid_df = trips.dropna(subset=["start_ts"])
    return valid_df.groupBy("uid", truncate_to_day(F.col("start_ts")).alias("day")).agg(
        F.count("*").alias("trips")
    )


def build_rider_features(activity: DataFrame, month: date) -> DataFrame:
    """Return the previous month's riders with their ``trips`` in it, features (``signals``) and label (``lapsed``).

    Only the label uses data from ``month`` itself. The features use the two months before it.
    """
    day, trips = F.col("day"), F.col("trips")
    last_month = previous_month(month)
    in_last_month = (day >= last_month) & (day < month)

    def sum_trips_if(condition: Column) -> Column:
        return F.sum(F.when(condition, trips).otherwise(0))

    recent_df = activity.filter(
        (day >= previous_month(last_month)) & (F.trunc(day, "month") <= month)
    )
    riders = recent_df.groupBy("uid").agg(
        sum_trips_if(in_last_month).alias("trips"),
        sum_trips_if(day < last_month).alias("earlier"),
        sum_trips_if((day >= month - timedelta(7)) & (day < month)).alias("last_week"),
        sum_trips_if((day >= month - timedelta(14)) & (day < month)).alias(
            "last_fortnight"
        ),
        F.count_if(day < month).alias("days"),
        F.datediff(F.lit(month), F.min(day)).alias("known_for"),
        F.datediff(F.lit(month), F.max(F.when(day < month, day))).alias("quiet"),
        (sum_trips_if(day >= month) == 0).alias("lapsed"),
    )
    recency_days = F.col("quiet")
    active_days = F.col("days")
    feature_cols = {
        "quiet_days": recency_days / 30,
        # Expected number of active days since the last trip, at the rider's earlier activity rate.
        "missed_days": F.least(
            (recency_days - 1) * active_days / (F.col("known_for") - recency_days + 7),
            F.lit(8),
        ),
        "active_days": F.log(active_days),
        "last_week_share": F.col("last_week") / (trips + 2),
        "last_fortnight_share": F.col("last_fortnight") / (trips + 2),
        "growth": F.log((trips + 2) / (F.col("earlier") + 2)),
    }
    feature_array = F.array(*[feature_cols[name] for name in FEATURES])
    return riders.filter(trips > 0).select(
        "uid", "trips", "lapsed", feature_array.alias("signals")
    )


def fit(riders: DataFrame) -> DataFrame:
    """Fit the model and return (``term``, ``weight``) rows. If either class is missing, fit only the intercept."""
    features_df, counts = materialize_with_metrics(
        riders, all=F.count("*"), lapsed=F.count_if("lapsed")
    )
    num_retained = counts["all"] - counts["lapsed"]
    weights = [math.log((counts["lapsed"] + 1) / (num_retained + 1))] + [0.0] * len(
        FEATURES
    )
    if counts["lapsed"] and num_retained:
        train_df = prepare_training_data(
            features_df, counts["all"], "uid", "signals"
        ).withColumn("label", F.col("lapsed").cast("double"))
        model = LogisticRegression(
            regParam=0.003, maxIter=50, tol=1e-5, family="binomial"
        ).fit(train_df)
        weights = [model.intercept, *model.coefficients]
    terms = list(zip(("intercept", *FEATURES), round_parameters(weights)))
    return create_local_df(
        riders.sparkSession, terms, "term string, weight double"
    ).coalesce(1)


def predict(model: DataFrame, riders: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted churn probability."""
    weights = dict(model.collect())
    log_odds = weights["intercept"] + sum(
        F.get("signals", i) * weights[name] for i, name in enumerate(FEATURES)
    )
    return riders.withColumn("risk", 1 / (1 + F.exp(-log_odds)))
