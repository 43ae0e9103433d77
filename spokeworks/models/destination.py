"""Predict a trip's destination by weighted voting over similar historical trips.

Each trip has three contexts: rider and origin, rider and time of day, and origin alone. Each context votes for
destinations in proportion to their frequency within it. If all three contexts are unseen, the prediction
falls back to the destination with the most votes overall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeworks.operators.joins import salted_join
from spokeworks.operators.keys import build_key_prefilter
from spokeworks.operators.ranking import top_value
from spokeworks.scratch import materialize, materialize_with_count

# The features that define each context.
CONTEXTS = {
    "rider_place": ("uid", "origin"),
    "rider_time": ("uid", "day_part"),
    "place": ("origin",),
}
VOTES_PER_CONTEXT = 1_000_000
# Pseudo-count added to each context's trip total to down-weight rare contexts.
PRIOR_TRIPS = 2
# Destinations with more votes than this are a context's favourites, so there are at most 64 per context.
FAVOURITE_VOTES = VOTES_PER_CONTEXT // 64
# Start hours of the morning, midday and evening.
DAY_PARTS = (4, 11, 16)

_FEATURE_COLUMNS = ("uid", "origin", "day_part")


def fit(trips: DataFrame) -> DataFrame:
    """Compute the trip ``count`` and ``votes`` per ``context`` and destination."""
    contexts_df = _with_day_part(trips).select(F.inline(_context_keys()), "dest")
    total = F.sum("count").over(Window.partitionBy("context"))
    votes = F.ceil(F.col("count") / (total + PRIOR_TRIPS) * VOTES_PER_CONTEXT)
    return contexts_df.groupBy("context", "dest").count().withColumn("votes", votes)


def predict(model: DataFrame, trips: DataFrame) -> DataFrame:
    """Return ``seq``, ``predicted_dest`` and the per-origin baseline ``commonest_dest`` for materialized trips.

    Only each context's favourites are tallied at first. A full tally runs where other votes could change the winner.
    """
    fallback_df = (
        model.groupBy("dest")
        .agg(F.sum("votes").alias("votes"))
        .agg(top_value("dest", F.col("votes")))
    )
    input_df = _with_day_part(trips).select("seq", *_FEATURE_COLUMNS)
    features_df = materialize(input_df.select(*_FEATURE_COLUMNS).distinct())
    tallies_df, num_ambiguous = materialize_with_count(
        _tally_favourite_votes(model, features_df), where=F.col("is_close")
    )
    winners_df = tallies_df.filter(~F.col("is_close")).drop("is_close")
    if num_ambiguous:
        winners_df = winners_df.unionByName(
            _tally_all_votes(
                model, tallies_df.filter("is_close").select(*_FEATURE_COLUMNS)
            )
        )
    prediction = F.coalesce("winner", F.lit(fallback_df.first()[0])).alias(
        "predicted_dest"
    )
    return salted_join(
        input_df, winners_df, _FEATURE_COLUMNS, spread_by=["seq"], how="left"
    ).select("seq", prediction, "commonest_dest")


def _tally_favourite_votes(model: DataFrame, features_df: DataFrame) -> DataFrame:
    """Add ``commonest_dest``, the ``winner`` among the favourites, and ``is_close`` if a full tally is needed.

    Each context is joined as one summary row: its favourites, and ``rest``, the maximum votes of any other destination.
    """
    is_favourite = (F.col("votes") > FAVOURITE_VOTES) & F.col("dest").isNotNull()
    summaries_df = model.groupBy("context").agg(
        F.map_from_entries(
            F.collect_list(F.when(is_favourite, F.struct("dest", "votes")))
        ).alias("favourites"),
        F.max(F.when(~is_favourite, F.col("votes"))).alias("rest"),
        top_value("dest", F.col("count")).alias("commonest"),
    )
    contexts_df = features_df.select(F.inline(_context_keys())).distinct()
    summaries_df, joined_df = (
        materialize(summaries_df.join(contexts_df, "context")),
        features_df,
    )
    for index, kind in enumerate(CONTEXTS):
        keyed_dfs = [
            df.withColumn("context", _context_keys()[index]["context"])
            for df in (joined_df, features_df)
        ]
        baseline_cols = (
            [F.col("commonest").alias("commonest_dest")] if kind == "place" else []
        )
        summary = F.struct("favourites", "rest").alias(kind)
        lookup_df = summaries_df.filter(F.col("kind") == kind).select(
            "context", summary, *baseline_cols
        )
        joined_df = salted_join(
            keyed_dfs[0],
            lookup_df,
            ["context"],
            _FEATURE_COLUMNS,
            "left",
            keys_from=keyed_dfs[1],
        )

    def vote_bounds(dest: Column) -> Column:
        """Return a destination's lower vote bound, negated so that the best sorts first, and its upper bound."""
        votes = {kind: F.col(kind)["favourites"][dest] for kind in CONTEXTS}
        votes = {
            kind: F.when(_is_misleading(F.lit(kind), dest), 0).otherwise(votes[kind])
            for kind in CONTEXTS
        }
        lower_bound = sum(map(F.zeroifnull, votes.values()))
        upper_bound = sum(
            F.coalesce(votes[kind], F.col(kind)["rest"], F.lit(0)) for kind in CONTEXTS
        )
        return F.struct(
            (-lower_bound).alias("rank"), dest.alias("dest"), upper_bound.alias("most")
        )

    favourites = [
        F.coalesce(F.map_keys(F.col(kind)["favourites"]), F.array())
        for kind in CONTEXTS
    ]
    tallies_df = joined_df.withColumn(
        "tallies", F.transform(F.array_distinct(F.concat(*favourites)), vote_bounds)
    )
    tallies_df = tallies_df.withColumn("best", F.array_min("tallies"))
    best_votes = -F.zeroifnull("best.rank")
    max_other_votes = sum(F.zeroifnull(F.col(kind)["rest"]) for kind in CONTEXTS)

    def could_change_winner(tally: Column) -> Column:
        return (
            (tally["most"] >= best_votes)
            & (tally["most"] > -tally["rank"])
            & (tally["dest"] != F.col("best.dest"))
        )

    return tallies_df.select(
        *_FEATURE_COLUMNS,
        "commonest_dest",
        F.when(best_votes > 0, F.col("best.dest")).alias("winner"),
        (
            F.exists("tallies", could_change_winner)
            | (max_other_votes >= F.greatest(best_votes, F.lit(1)))
        ).alias("is_close"),
    )


def _tally_all_votes(model: DataFrame, features_df: DataFrame) -> DataFrame:
    """Return ``commonest_dest`` and the ``winner`` of a full tally. Feature combinations with no votes are dropped."""
    model = materialize(
        build_key_prefilter(
            features_df.select(F.inline(_context_keys())).distinct(), ["context"]
        )(model)
    )
    features_df = materialize(_with_max_votes(model, features_df))
    candidates_df = materialize(
        _find_candidate_destinations(model, features_df)
    ).select("*", F.inline(_context_keys()))
    eligible_df = candidates_df.filter(~_is_misleading(F.col("kind"), F.col("dest")))
    return (
        salted_join(eligible_df, model, ["context", "dest"], spread_by=_FEATURE_COLUMNS)
        .groupBy(*_FEATURE_COLUMNS, "commonest_dest", "dest")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*_FEATURE_COLUMNS, "commonest_dest")
        .agg(top_value("dest", F.col("votes")).alias("winner"))
    )


def _with_max_votes(model: DataFrame, features_df: DataFrame) -> DataFrame:
    """Add ``most``, the maximum votes for any (context, destination) pair, and the origin's ``commonest_dest``."""
    rank = F.row_number().over(
        Window.partitionBy("context").orderBy(F.desc("count"), "dest")
    )
    # Keep the top two in case the first is filtered out as misleading.
    top_dests_df = model.withColumn("choice", rank).filter(F.col("choice") <= 2)
    joined_df = salted_join(
        features_df.select("*", F.inline(_context_keys())),
        top_dests_df,
        ["context"],
        spread_by=_FEATURE_COLUMNS,
    )
    baseline_dest = F.max(
        F.when((F.col("kind") == "place") & (F.col("choice") == 1), F.col("dest"))
    )
    by_features = joined_df.filter(
        ~_is_misleading(F.col("kind"), F.col("dest"))
    ).groupBy(*_FEATURE_COLUMNS)
    return by_features.agg(
        F.max("votes").alias("most"), baseline_dest.alias("commonest_dest")
    )


def _find_candidate_destinations(model: DataFrame, features_df: DataFrame) -> DataFrame:
    """Return destinations that could win: a total of ``most`` requires ``most / len(CONTEXTS)`` from some context.

    The join key includes a log2 bucket of the votes, which prunes the many low-vote destinations of large contexts.
    """
    min_votes = F.col("most") / len(CONTEXTS)
    buckets = F.explode(F.sequence(F.floor(F.log2(min_votes)), F.floor(F.log2("most"))))
    contexts_df = features_df.select("*", F.inline(_context_keys())).withColumn(
        "magnitude", buckets
    )
    votes_df = model.withColumn("magnitude", F.floor(F.log2("votes")))
    matched_df = salted_join(
        contexts_df, votes_df, ["context", "magnitude"], spread_by=_FEATURE_COLUMNS
    ).filter(F.col("votes") >= min_votes)
    return matched_df.select(*_FEATURE_COLUMNS, "commonest_dest", "dest").distinct()


def _is_misleading(kind: Column, dest: Column) -> Column:
    """Flag ``rider_time`` votes for the origin, since that context would predict home even for a trip leaving home."""
    return (kind == "rider_time") & (dest == F.col("origin"))


def _with_day_part(trips: DataFrame) -> DataFrame:
    hour = F.hour("start_ts")
    morning, midday, evening = DAY_PARTS
    day_part = (
        F.when(hour.between(morning, midday - 1), 1)
        .when(hour.between(midday, evening - 1), 2)
        .otherwise(3)
    )
    return trips.withColumn("day_part", day_part)


def _context_keys() -> Column:
    """Return an array of (``kind``, feature hash) structs, one per context. A hash collision only distorts one vote."""
    hashes = {
        kind: F.xxhash64(F.lit(kind), *features) for kind, features in CONTEXTS.items()
    }
    return F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), hashes[kind].alias("context"))
            for kind in CONTEXTS
        ]
    )
