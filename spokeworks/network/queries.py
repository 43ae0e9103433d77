"""Graph queries over a directory of input tables. Trips are first aggregated to one row per route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.domain import get_completed_trips, has_route, read_trips
from spokeworks.functions.text import extract_digits
from spokeworks.network.components import connected_components, relabel_components
from spokeworks.network.edges import symmetrize_edges
from spokeworks.network.transport import TOLERANCE, min_cost_flow
from spokeworks.network.walks import page_rank, shortest_paths
from spokeworks.network.zones import modular_zones
from spokeworks.operators.quantiles import exact_percentiles
from spokeworks.scratch import materialize
from spokeworks.sources.datasets import read_dataset

# Node ID prefixes that prevent collisions between rider IDs and phone numbers.
_RIDER, _NUMBER = "r", "n"


def _undirected_trips(trips: DataFrame) -> DataFrame:
    """Return trips between distinct places, with the endpoints ordered so that ``a`` < ``b``."""
    one_way_trips = trips.filter(has_route() & (F.col("origin") != F.col("dest")))
    return one_way_trips.withColumns(
        {"a": F.least("origin", "dest"), "b": F.greatest("origin", "dest")}
    )


def service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service areas: the connected components of places linked by trips."""
    origin = F.nullif("origin", F.lit(""))
    dest = F.nullif("dest", F.lit(""))
    records = read_dataset(spark, data_dir, "trip_records")
    edges = records.select(
        F.coalesce(origin, dest).alias("a"), F.coalesce(dest, origin).alias("b")
    ).dropna()
    return relabel_components(connected_components(edges)).toDF(
        "place", "area", "area_size"
    )


def linked_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rider accounts that are connected through shared current or historical phone numbers.

    The rider-phone graph is bipartite, so a widely shared number adds one edge per rider rather than one per pair.
    """
    registered_phones = read_dataset(spark, data_dir, "user_info").select(
        "uid", "phone"
    )
    updated_phones = read_dataset(spark, data_dir, "user_updates").select(
        "uid", "phone"
    )
    rider_node = F.concat(F.lit(_RIDER), "uid")
    phone = F.col("phone")
    phone_node = F.when(
        phone.rlike("[1-9]"), F.concat(F.lit(_NUMBER), extract_digits(phone))
    )
    edges = (
        registered_phones.union(updated_phones)
        .dropna(subset=["uid"])
        .select(rider_node, F.coalesce(phone_node, rider_node))
        .toDF("a", "b")
    )
    riders = connected_components(edges).filter(F.col("node").startswith(_RIDER))
    return relabel_components(riders.select(F.substr("node", F.lit(2)), "group")).toDF(
        "uid", "group_uid", "group_size"
    )


def bike_drift_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Estimate where bikes accumulate in the long run, using PageRank weighted by trip count."""
    routes = (
        read_trips(spark, data_dir)
        .filter(has_route())
        .groupBy("origin", "dest")
        .count()
    )
    return page_rank(routes.toDF("a", "b", "weight"), iterations).toDF("place", "score")


def shortest_ride_times(
    spark: SparkSession, data_dir: str, min_trips: int = 3
) -> DataFrame:
    """Compute shortest ride times from the busiest origin, using routes with at least ``min_trips`` trips."""
    trips = _undirected_trips(get_completed_trips(read_trips(spark, data_dir)))
    routes = materialize(
        exact_percentiles(trips, ["origin", "dest"], "seconds", {"cost": 50})
    )
    busiest_origin = (
        routes.groupBy("origin")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "origin")
        .limit(1)
    )
    edges = routes.filter(F.col("n") >= min_trips).withColumnsRenamed(
        {"origin": "a", "dest": "b"}
    )
    return shortest_paths(edges, busiest_origin.select("origin")).toDF(
        "place", "seconds", "legs"
    )


def rebalancing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster places into connected crew zones so that most trips stay within one zone."""
    trips = _undirected_trips(read_trips(spark, data_dir))
    links = materialize(trips.groupBy("a", "b").agg(F.count("*").alias("weight")))
    weighted_degrees = (
        symmetrize_edges(links).groupBy(F.col("a").alias("node")).agg(F.sum("weight"))
    )
    return weighted_degrees.join(
        relabel_components(modular_zones(links)).drop("size"), "node"
    ).toDF("place", "links", "zone")


def rebalancing_plan(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Plan low-cost van transfers from places with a bike surplus to places with a deficit.

    The cost is guaranteed to be within a factor of ``1 + tolerance`` of the optimum. Reversing every trip gives
    a feasible but expensive flow, which defines each place's net supply.
    """
    trips = _undirected_trips(get_completed_trips(read_trips(spark, data_dir)))
    reverse_flow = F.when(F.col("dest") == F.col("a"), 1).otherwise(-1)
    trips = materialize(trips.select("a", "b", "seconds", reverse_flow.alias("flow")))
    links = (
        exact_percentiles(trips, ["a", "b"], "seconds", {"median": 50})
        .join(trips.groupBy("a", "b").agg(F.sum("flow").alias("flow")), ["a", "b"])
        .withColumn("cost", F.col("median") + 1)
    )
    is_forward = F.col("flow") > 0
    return (
        min_cost_flow(links, tolerance)
        .filter(F.col("flow") != 0)
        .select(
            F.when(is_forward, F.col("a")).otherwise(F.col("b")).alias("from_place"),
            F.when(is_forward, F.col("b")).otherwise(F.col("a")).alias("to_place"),
            F.abs("flow").alias("bikes"),
        )
    )
