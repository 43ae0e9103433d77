"""Find pairs of riders who repeatedly depart on the same route at the same time.

Departures are matched by an equi-join on route and time slot, so only trips close in time are compared.
A hot slot, caused by a mass ride or many clocks reset to one instant, would still make the join quadratic.
Prefix filtering avoids that without losing a pair: up to ``min_matches - 1`` departures per rider, those in
the hottest slots, are deferred. Matches between deferred departures can't qualify a pair on their own, so
they are counted in a second pass, and only for rider pairs that already have another match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeworks.domain import has_route
from spokeworks.functions.times import truncate_to_day, epoch_seconds
from spokeworks.operators.joins import salted_join
from spokeworks.scratch import checkpoint, materialize_with_count

HOT_SLOT_THRESHOLD = 100

_SLOT_KEY = ["slot", "origin", "dest"]
_DEPARTURE_KEY = ["second", "origin", "dest", "uid"]
_DAY_SECONDS = 86_400


def find_companions(
    trips: DataFrame,
    within_seconds: int = 120,
    min_matches: int = 3,
    crowd: int = HOT_SLOT_THRESHOLD,
) -> DataFrame:
    """Return rider pairs with at least ``min_matches`` pairs of same-route trips starting within ``within_seconds``.

    ``crowd`` is the departure count at which a slot is hot and eligible for deferral. It affects only performance.
    """
    slot_width = max(1, 2 * within_seconds)
    departures = checkpoint(
        trips.filter(has_route() & F.col("start_ts").isNotNull())
        .groupBy("origin", "dest", "uid", "start_ts")
        .agg(F.count("*").alias("trips"))
        .withColumn("second", epoch_seconds(F.col("start_ts")))
        .withColumn("slot", F.floor(F.col("second") / slot_width))
    )
    slot_sizes = departures.groupBy(*_SLOT_KEY).agg(F.count("*").alias("crowd"))
    hot_slots, hot_slot_count = materialize_with_count(
        slot_sizes.filter(F.col("crowd") >= crowd)
    )
    if hot_slot_count:
        deferred = checkpoint(
            _select_deferred_departures(
                departures, hot_slots, within_seconds, min_matches - 1
            )
        )
        flagged = departures.join(
            deferred.select(*_DEPARTURE_KEY, F.lit(True).alias("held")),
            _DEPARTURE_KEY,
            "left",
        )
        flagged = checkpoint(flagged.fillna({"held": False}))
        probes = _probes(flagged.filter(~F.col("held")), within_seconds, slot_width)
        candidates = salted_join(
            flagged, probes, _SLOT_KEY, spread_by=["uid", "second"]
        )
        pairs = _add_deferred_matches(
            checkpoint(_count_matches(candidates, within_seconds)),
            deferred,
            within_seconds,
        )
    else:
        candidates = departures.withColumn("held", F.lit(False)).join(
            _probes(departures, within_seconds, slot_width), _SLOT_KEY
        )
        pairs = _count_matches(candidates, within_seconds)
    return pairs.filter(F.col("matches") >= min_matches)


def _select_deferred_departures(
    departures: DataFrame, hot_slots: DataFrame, within_seconds: int, max_per_rider: int
) -> DataFrame:
    """Select up to ``max_per_rider`` isolated departures per rider, starting with the hottest slots.

    A departure is isolated if no trip can match both it and another trip by the same rider. Each deferred
    departure therefore matches at most one deferred departure of any other rider.
    """
    second = F.col("second")
    route_window = Window.partitionBy(
        "origin", "dest", "uid", truncate_to_day(F.col("start_ts"))
    ).orderBy(second)
    # The window is partitioned by day to limit its size, so assume a departure just outside each day boundary.
    midnight = second - F.pmod(second, F.lit(_DAY_SECONDS))
    min_gap = F.least(
        second - F.coalesce(F.lag(second).over(route_window), midnight - 1),
        F.coalesce(F.lead(second).over(route_window), midnight + _DAY_SECONDS) - second,
    )
    isolated = departures.withColumn("nearest", min_gap).filter(
        (F.col("trips") == 1) & (F.col("nearest") > 2 * within_seconds)
    )
    rank_window = Window.partitionBy("uid").orderBy(
        F.desc("crowd"), "origin", "dest", second
    )
    return (
        salted_join(isolated, hot_slots, _SLOT_KEY, spread_by=["uid"])
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_per_rider)
        .select(*_DEPARTURE_KEY, "start_ts")
    )


def _probes(departures: DataFrame, within_seconds: int, slot_width: int) -> DataFrame:
    """Explode each departure, as an ``other`` struct, into the two slots that may contain a match."""
    second = F.col("second")
    slots = F.sequence(
        F.floor((second - within_seconds) / slot_width),
        F.floor((second + within_seconds) / slot_width),
    )
    other = F.struct("uid", "second", "start_ts", "trips").alias("other")
    return departures.select(F.explode(slots).alias("slot"), "origin", "dest", other)


def _count_matches(candidates: DataFrame, within_seconds: int) -> DataFrame:
    """Aggregate matches per rider pair. Non-deferred departures join in both directions but are counted once."""
    other = F.col("other")
    should_count = F.when(F.col("held"), F.col("uid") != other["uid"]).otherwise(
        F.col("uid") < other["uid"]
    )
    return (
        candidates.filter(
            should_count & (F.abs(F.col("second") - other["second"]) <= within_seconds)
        )
        .groupBy(
            F.least("uid", "other.uid").alias("uid_a"),
            F.greatest("uid", "other.uid").alias("uid_b"),
        )
        .agg(
            F.sum(F.col("trips") * other["trips"]).alias("matches"),
            F.min(F.least("start_ts", "other.start_ts")).alias("first_ts"),
            F.max(F.greatest("start_ts", "other.start_ts")).alias("last_ts"),
        )
    )


def _add_deferred_matches(
    pairs: DataFrame, deferred: DataFrame, within_seconds: int
) -> DataFrame:
    """Update each existing pair's aggregates with the matches between its two riders' deferred departures."""
    deferred_by_rider = deferred.groupBy("uid").agg(
        F.collect_list(F.struct("origin", "dest", "second", "start_ts"))
    )
    for side, other_side in (("a", "b"), ("b", "a")):
        side_deferred = deferred_by_rider.toDF(f"uid_{side}", f"held_{side}")
        pairs = salted_join(
            pairs,
            side_deferred,
            [f"uid_{side}"],
            spread_by=[f"uid_{other_side}"],
            how="left",
        )

    def is_match(left: Column, right: Column) -> Column:
        same_route = (left["origin"] == right["origin"]) & (
            left["dest"] == right["dest"]
        )
        return same_route & (F.abs(left["second"] - right["second"]) <= within_seconds)

    def get_matched_starts(left_column: str, right_column: str) -> Column:
        return F.filter(
            left_column, lambda x: F.exists(right_column, lambda y: is_match(x, y))
        )["start_ts"]

    starts = F.concat(
        get_matched_starts("held_a", "held_b"), get_matched_starts("held_b", "held_a")
    )
    return pairs.select(
        "uid_a",
        "uid_b",
        (
            F.col("matches")
            + F.zeroifnull(F.array_size(get_matched_starts("held_a", "held_b")))
        ).alias("matches"),
        F.least("first_ts", F.array_min(starts)).alias("first_ts"),
        F.greatest("last_ts", F.array_max(starts)).alias("last_ts"),
    )
