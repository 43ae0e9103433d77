"""Model training and evaluation on a directory of input tables.

Predictive models are trained on trips that start before ``cutoff`` and evaluated on the remaining trips. Each
query saves its model to ``output_dir`` and its evaluation metrics to the ``<model>_quality`` table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.domain import (
    CUTOFF,
    STANDARD_POLICY,
    Policy,
    get_completed_trips,
    has_route,
    read_trips,
)
from spokeworks.functions.text import is_non_empty
from spokeworks.functions.times import truncate_to_day
from spokeworks.models import anomalies, demand, destination, duration, lapse, segments
from spokeworks.models.quality import compute_roc_auc, report_metrics
from spokeworks.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    output_folder,
)
from spokeworks.sources.tables import publish

FIRST_TRAINING_DAY = date(2024, 1, 1)

_RIDE_COLUMNS = ("seq", "uid", "origin", "dest", "start_ts")


def _split_train_test(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(trips)
    is_train = truncate_to_day(F.col("start_ts")) < cutoff
    return materialized.filter(is_train), materialized.filter(~is_train)


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train a trip duration model and predict the duration and upfront fare of each test trip."""
    output_path = output_folder(spark, output_dir)
    trips = (
        get_completed_trips(read_trips(spark, data_dir))
        .filter(has_route())
        .select(*_RIDE_COLUMNS, "seconds")
    )
    train_df, test_df = _split_train_test(trips, cutoff)
    model = publish(duration.fit(train_df), output_path, "duration_model")

    def median_absolute_error(prediction: Column) -> Column:
        return F.percentile_approx(F.abs(prediction - F.col("seconds")), 0.5)

    predictions, metrics = materialize_with_metrics(
        duration.predict(model, test_df).select("seq", "seconds", "predicted_seconds"),
        median_error=median_absolute_error(F.col("predicted_seconds")),
        baseline_median_error=median_absolute_error(
            F.expm1(F.lit(duration.get_global_log_duration(model) / duration.LOG_SCALE))
        ),
    )
    report_metrics(spark, output_path, "duration_model", metrics)
    charge = policy.tariff.charge(F.floor(F.col("predicted_seconds") / 60))
    return predictions.withColumnRenamed("seconds", "actual_seconds").withColumn(
        "quoted_charge", charge
    )


def destination_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each trip's destination from its rider, origin and start time."""
    output_path = output_folder(spark, output_dir)
    train_df, test_df = _split_train_test(
        read_trips(spark, data_dir).filter(has_route()).select(*_RIDE_COLUMNS), cutoff
    )
    model = publish(destination.fit(train_df), output_path, "destination_model")

    def accuracy(prediction_col: str) -> Column:
        return F.avg(F.col(prediction_col).eqNullSafe(F.col("dest")).cast("int"))

    predictions, metrics = materialize_with_metrics(
        test_df.select("seq", "dest").join(
            destination.predict(model, test_df.drop("dest")), "seq"
        ),
        accuracy=accuracy("predicted_dest"),
        baseline_accuracy=accuracy("commonest_dest"),
    )
    report_metrics(spark, output_path, "destination_model", metrics)
    return predictions.drop("commonest_dest")


def place_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = FIRST_TRAINING_DAY,
    cutoff: date = CUTOFF,
    days: int = 14,
) -> DataFrame:
    """Forecast departures per place in six-hour blocks for ``days`` days, starting at the cutoff."""
    output_path = output_folder(spark, output_dir)
    trips = read_trips(spark, data_dir).filter(
        is_non_empty(F.col("origin")) & F.col("start_ts").isNotNull()
    )
    departures = materialize(demand.count_departures_by_block(trips))
    model = publish(
        demand.fit(departures, first_day, cutoff), output_path, "demand_model"
    )
    forecasts, metrics = materialize_with_metrics(
        demand.predict(model, cutoff, days)
        .join(departures, ["origin", "block_ts"], "left")
        .fillna({"actual": 0}),
        squared_error=F.sum((F.col("forecast") - F.col("actual")) ** 2),
        baseline_squared_error=F.sum((F.col("mean_rate") - F.col("actual")) ** 2),
    )
    report_metrics(spark, output_path, "demand_model", metrics)
    return forecasts.select("origin", "block_ts", "actual", "forecast")


def rider_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment_count: int = 4,
    min_trips: int = 10,
) -> DataFrame:
    """Cluster regular riders by time-of-day profile and publish a summary to the ``segments`` table."""
    profiles, profile_count = materialize_with_count(
        segments.build_day_profiles(read_trips(spark, data_dir), min_trips)
    )
    assignments = segments.assign(
        segments.fit(profiles, profile_count, segment_count), profiles
    )
    publish(segments.summarize_segments(assignments), output_dir, "segments")
    return assignments.select("uid", "trips", "segment")


def rider_lapse_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict churn: which of the previous month's riders will take no trips in the cutoff month.

    The model is trained on features and labels from one month earlier, so its labels are known by the cutoff.
    """
    output_path = output_folder(spark, output_dir)
    month = cutoff.replace(day=1)
    last_month = lapse.previous_month(month)
    activity = materialize(lapse.daily_activity(read_trips(spark, data_dir)))
    model = publish(
        lapse.fit(lapse.build_rider_features(activity, last_month)),
        output_path,
        "lapse_model",
    )
    risk_scores = materialize(
        lapse.predict(model, lapse.build_rider_features(activity, month)).drop(
            "signals"
        )
    )
    report_metrics(
        spark,
        output_path,
        "lapse_model",
        {"auc": compute_roc_auc(risk_scores, "risk", "lapsed"), "baseline_auc": 0.5},
    )
    return risk_scores.withColumnRenamed("trips", f"{last_month:%B}_trips".lower())


def unusual_trip_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 12.0,
) -> DataFrame:
    """Compute an anomaly score for each billable trip, relative to what is typical for its rider, route and hour."""
    trips = materialize(
        get_completed_trips(read_trips(spark, data_dir))
        .select(*_RIDE_COLUMNS, "bid", "seconds", "charge")
        .fillna("")
    )
    model = publish(
        anomalies.fit_out_of_fold_duration_models(trips), output_dir, "usual_durations"
    )
    return anomalies.score(model, trips, threshold)
