"""Rider segmentation using k-means clustering of time-of-day profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.models.training import round_parameters, prepare_training_data
from spokeworks.scratch import cached
from spokeworks.session import run_concurrently

PERIOD_HOURS = 4
PERIODS = 24 // PERIOD_HOURS
# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def build_day_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Compute ``profile``, the share of trips starting in each period of the day, for riders with at least ``min_trips``."""
    period = F.floor(F.hour("start_ts") / PERIOD_HOURS)
    shares = F.array(
        *[F.count_if(period == index) / F.count("*") for index in range(PERIODS)]
    )
    profiles = (
        trips.dropna(subset=["start_ts"])
        .groupBy("uid")
        .agg(F.count("*").alias("trips"), shares.alias("profile"))
    )
    return profiles.filter(F.col("trips") >= min_trips)


def fit(
    profiles: DataFrame, profile_count: int, segment_count: int
) -> list[list[float]]:
    """Fit k-means on materialized profiles and return the centroids, sorted by mean time of day."""
    if profile_count == 0:
        return [[0.0] * PERIODS]
    # The default solver fails when there are fewer distinct profiles than segments.
    estimators = [
        KMeans(k=segment_count, seed=seed, maxIter=40, tol=1e-3, solver="row")
        for seed in SEEDS
    ]
    with cached(
        prepare_training_data(profiles, profile_count, "uid", "profile").select(
            "features"
        )
    ) as train_df:
        models = run_concurrently(
            train_df.sparkSession, lambda estimator: estimator.fit(train_df), estimators
        )
    best_model = min(
        models,
        key=lambda model: round_parameters(
            [model.summary.trainingCost / profile_count]
        ),
    )
    centroids = [round_parameters(centroid) for centroid in best_model.clusterCenters()]
    return sorted(
        centroids,
        key=lambda centroid: sum(index * share for index, share in enumerate(centroid)),
    )


def assign(centroids: list[list[float]], profiles: DataFrame) -> DataFrame:
    """Add a ``segment`` column with the index of the nearest centroid."""
    distances = F.array(
        *[
            sum((F.get("profile", i) - share) ** 2 for i, share in enumerate(c))
            for c in centroids
        ]
    )
    return profiles.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def summarize_segments(assignments: DataFrame) -> DataFrame:
    """Return the number of ``riders`` and the ``mean_profile`` for each segment."""
    mean_profile = F.array(
        *[F.avg(F.get("profile", index)) for index in range(PERIODS)]
    )
    return assignments.groupBy("segment").agg(
        F.count("*").alias("riders"), mean_profile.alias("mean_profile")
    )
