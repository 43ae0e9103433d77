"""Skew-resistant running aggregates and lag/lead over each key's history.

A regular window sends all rows of a key to one task. Here the rows are range-partitioned by key and order
into evenly sized slices, so a long history spans several. Each window is evaluated within a slice, and a
one-row summary per slice propagates the result across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokeworks.scratch import checkpoint

SLICE = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window calculation split into four steps.

    ``within`` computes the local result within a slice. ``summary`` aggregates a slice to one value, given
    the sort key. ``across`` computes the carry-over from the other slices' summaries, and ``merge`` combines
    it with the local result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column) -> Scan:
    """Build a scan for the sum up to and including the current row. Nulls count as 0."""
    return Scan(
        within=lambda window: F.sum(value).over(_through_current_row(window)),
        summary=lambda order: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_before_current_row(window)),
        merge=lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def preceding_max(value: Column) -> Scan:
    """Build a scan for the maximum value before the current row."""
    return Scan(
        within=lambda window: F.max(value).over(_before_current_row(window)),
        summary=lambda order: F.max(value),
        across=lambda summary, window: F.max(summary).over(_before_current_row(window)),
        merge=F.greatest,
    )


def last_non_null(value: Column) -> Scan:
    """Build a scan for the last non-null value up to and including the current row (forward fill)."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _through_current_row(window)
        ),
        summary=lambda order: F.max_by(value, F.when(value.isNotNull(), order)),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _before_current_row(window)
        ),
        merge=F.coalesce,
    )


def previous_row(*columns: str) -> Scan:
    """Build a scan for a struct of the previous row's ``columns``, or null for the first row."""
    return Scan(
        within=lambda window: F.lag(F.struct(*columns)).over(window),
        summary=lambda order: F.max_by(F.struct(*columns), order),
        across=lambda summary, window: F.lag(summary).over(window),
        merge=F.coalesce,
    )


def next_row(*columns: str) -> Scan:
    """Build a scan for a struct of the next row's ``columns``, or null for the last row."""
    return Scan(
        within=lambda window: F.lead(F.struct(*columns)).over(window),
        summary=lambda order: F.min_by(F.struct(*columns), order),
        across=lambda summary, window: F.lead(summary).over(window),
        merge=F.coalesce,
    )


@dataclass(frozen=True)
class SlicedHistories:
    """Rows range-partitioned into slices by ``key`` and ``order``.

    ``ends`` holds each slice's first and last key, the only keys that can span slices. It has at most two
    rows per shuffle partition, so these boundary keys and their summaries are safe to broadcast.
    """

    sliced: DataFrame
    ends: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    slices: int
    gathered: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> SlicedHistories:
        """Partition ``df`` into slices. ``key`` must be non-null and ``order`` must be unique within a key."""
        # Range bounds are sampled, so checkpoint to give every consumer the same slices.
        sliced = checkpoint(
            df.repartitionByRange(*key, *order).withColumn(
                SLICE, F.spark_partition_id()
            )
        )
        boundary_keys = F.array_distinct(
            F.array(F.min(F.struct(*key)), F.max(F.struct(*key)))
        )
        ends = (
            sliced.groupBy(SLICE)
            .agg(boundary_keys.alias("_keys"))
            .select(SLICE, F.inline("_keys"))
        )
        return cls(
            sliced,
            ends,
            tuple(key),
            tuple(order),
            max(1, sliced.rdd.getNumPartitions()),
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE)

    def by_slice(self) -> DataFrame:
        """Return the rows with one slice per partition, using a partitioning known to the planner."""
        return (
            self.sliced
            if self.gathered
            else self.sliced.repartitionById(self.slices, SLICE)
        )

    def scan(self, **scans: Scan) -> SlicedHistories:
        """Add one column per scan. Chained calls can reference the added columns."""
        local = self.by_slice().withColumns(
            {name: scan.within(self._inside) for name, scan in scans.items()}
        )
        joined = local.join(
            F.broadcast(self._carried(scans)), [SLICE, *self.key], "left"
        )
        merged_cols = [
            scan.merge(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, scan in scans.items()
        ]
        return replace(
            self,
            sliced=joined.select(*self.sliced.columns, *merged_cols),
            gathered=True,
        )

    def runs(
        self,
        continues_run: Column,
        **measures: tuple[Callable[[Column], Column], Column],
    ) -> DataFrame:
        """Aggregate each run of consecutive rows into one row (gaps and islands).

        ``continues_run`` is true when a row belongs to the same run as the previous row. Each measure pairs
        an aggregate that can be reapplied to its partial results, such as ``F.sum``, with its input column.
        Runs are aggregated within each slice, and only those at a slice boundary are shuffled and merged.
        """
        run_id = F.col("_run")
        run_start_flag = F.when(continues_run, 0).otherwise(1)
        is_last = F.lead(F.lit(False), 1, True).over(self._inside)
        partial_aggs = [
            agg(value).alias(name) for name, (agg, value) in measures.items()
        ]
        partial_runs = checkpoint(
            self.by_slice()
            .withColumns(
                {
                    "_run": F.sum(run_start_flag).over(
                        _through_current_row(self._inside)
                    ),
                    "_last": is_last,
                }
            )
            .groupBy(SLICE, *self.key, "_run")
            .agg(F.bool_or("_last").alias("_last"), *partial_aggs)
            .join(
                F.broadcast(self.ends.withColumn("_outer", F.lit(True))),
                [SLICE, *self.key],
                "left",
            )
        )
        # Run 0 in a slice continues a run that started in an earlier slice.
        is_boundary_run = F.col("_outer").isNotNull() & (F.col("_last") | (run_id == 0))
        key_window = Window.partitionBy(*self.key).orderBy(SLICE, run_id)
        merged_runs = (
            partial_runs.filter(is_boundary_run)
            .withColumn("_whole", F.count_if(run_id > 0).over(key_window))
            .groupBy(*self.key, "_whole")
            .agg(*[agg(F.col(name)).alias(name) for name, (agg, _) in measures.items()])
        )
        return (
            partial_runs.filter(~is_boundary_run)
            .select(*self.key, *measures)
            .union(merged_runs.drop("_whole"))
        )

    @property
    def _inside(self) -> WindowSpec:
        return Window.partitionBy(SLICE, *self.key).orderBy(*self.order)

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the carry-over from other slices for each slice's boundary keys."""
        order = F.struct(*self.order)
        key_window = Window.partitionBy(*self.key).orderBy(SLICE)
        carry_cols = [
            scan.across(F.col(name), key_window).alias(f"_carried_{name}")
            for name, scan in scans.items()
        ]
        return (
            self.sliced.join(F.broadcast(self.ends), [SLICE, *self.key], "left_semi")
            .groupBy(SLICE, *self.key)
            .agg(*[scan.summary(order).alias(name) for name, scan in scans.items()])
            .select(SLICE, *self.key, *carry_cols)
        )
