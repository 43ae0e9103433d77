"""Mix sources to target weights using only DataFrame functions.

Count the words in each source, assign weights and convert the weights to target word counts. A source's sampling
rate is its target divided by its size. Each of its documents is emitted ``floor(rate)`` times, plus once more with
probability equal to the fractional part of the rate::

    mix(docs, allocate_targets(assign_weights_by_name(compute_source_sizes(docs), {"books": 3, "web": 1})))

A null source is treated like any other. The sources table stays distributed regardless of its size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.llm.corpus import nest_columns, unnest_columns, uniform
from spokeworks.operators.joins import salted_join
from spokeworks.operators.ordered import SlicedHistories, running_sum
from spokeworks.scratch import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Return each ``source`` with its total word count as ``source_size``."""
    source = F.col("source").cast("string").alias("source")
    return materialize(
        docs.groupBy(source).agg(F.sum(_word_count()).alias("source_size"))
    )


def assign_weights_by_name(
    sources: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    """Add ``weight`` by source name. Sources missing from ``weights`` get 0 and are excluded from the mix."""
    weight_cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    ordered_sources = SlicedHistories.of(
        sources.withColumns({"corpus": F.lit(0), "key": _source_key()}),
        ["corpus"],
        ["key"],
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
    return ordered_sources.scan(rank=running_sum(F.lit(1))).rows.select(
        *sources.columns, weight.alias("weight")
    )


def allocate_targets(
    sources: DataFrame, share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add ``target``, each source's weighted allocation from a budget of ``share`` times the total word count.

    Targets are capped at ``max_rate`` times the source size. The excess is redistributed by weight among the
    uncapped sources until none exceeds its cap. If all sources are capped, the mix falls short of the budget.
    """
    sources, totals = materialize_with_metrics(
        sources, size=F.sum("source_size"), weight=F.sum("weight")
    )
    budget = share * (totals["size"] or 0)
    cap = float(max_rate) * F.col("source_size")
    words_per_weight = 0.0
    capped_words = 0.0
    uncapped_weight = totals["weight"]
    num_capped = 0
    prev_num_capped = None
    while uncapped_weight and num_capped != prev_num_capped:
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0.0)) / uncapped_weight
        )
        prev_num_capped = num_capped
        exceeds_cap = F.col("weight") * words_per_weight > cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(exceeds_cap),
            F.sum(F.when(exceeds_cap, cap)),
            F.sum(F.when(~exceeds_cap, F.col("weight"))),
        ).first()
    return sources.withColumn(
        "target", F.least(F.col("weight") * words_per_weight, cap)
    )


def sample_copy_counts(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, the number of times :func:`mix` emits the row.

    The extra copy is sampled using a hash of the id, text and ``seed``, so reruns and duplicate rows get the same
    result. A null text has size 0. A source with no words or no target gets no copies.
    """
    sampled_df = _with_copy_counts(docs, targets, seed)
    return unnest_columns(
        sampled_df,
        **{name: F.col(name) for name in ("size", "source_size", "target", "copies")},
    )


def mix(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged as many times as :func:`sample_copy_counts` specifies."""
    return unnest_columns(
        _with_copy_counts(docs, targets, seed).select(
            F.explode(F.array_repeat("row", "copies")).alias("row")
        )
    )


def _with_copy_counts(docs: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    nested_df = nest_columns(
        docs,
        key=_source_key(),
        size=_word_count(),
        draw=uniform("doc_id", "text", F.lit(seed)),
    )
    keyed_targets = targets.select(_source_key().alias("key"), "source_size", "target")
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("int")
    return salted_join(
        nested_df, keyed_targets, ["key"], spread_by=["draw"], how="left"
    ).withColumn("copies", copies.cast("int"))


def _word_count() -> Column:
    return F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")


def _source_key() -> Column:
    """Return a non-null key for ``source`` that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))
