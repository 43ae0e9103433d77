"""Deduplicate rows across deliveries, no matter how late a duplicate arrives.

Dates are represented as days since the Unix epoch. Date literals are converted through a calendar that skips
ten days in 1582, and a faulty clock can report any date.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.operators import keys
from spokeworks.scratch import materialize
from spokeworks.sources.tables import REMEMBERED_CHANGES, Table

DAY_NO = "day_no"
LOG_VERSION = "log_version"


def count_rows_per_day(df: DataFrame, day_no: Column) -> dict[int | None, int]:
    """Collect the row count per day. The result size is bounded by the number of days, not rows."""
    return dict(df.groupBy(day_no).count().collect())


def find_duplicate_candidates(
    existing: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    day_no: Column,
    day_counts: Mapping[int | None, int],
) -> DataFrame:
    """Return a superset of the existing keys that also appear in ``batch``, given its row count per day.

    Only the days in ``batch`` are read. A few late-arriving rows can span many old days, so the days with
    the fewest rows are prefiltered during the scan to avoid shuffling all of their keys.
    """

    def day_filter(days: Collection[int | None]) -> Column:
        return day_no.isin([day for day in days if day is not None]) | (
            day_no.isNull() & F.lit(None in days)
        )

    # Prefiltering is worthwhile for all of a small delivery, but only for the sparse days of a large one.
    row_budget = min(
        keys.MAX_SIEVE_ROWS, max(keys.MAX_SIEVE_ROWS, sum(day_counts.values())) // 10
    )
    days_by_count = sorted(day_counts, key=day_counts.get)
    cutoff = bisect_right(
        list(accumulate(day_counts[day] for day in days_by_count)), row_budget
    )
    is_sparse = day_filter(days_by_count[:cutoff])
    is_dense = day_filter(days_by_count[cutoff:])
    return (
        keys.prefilter_by_keys(existing.filter(is_sparse), batch.filter(is_sparse), key)
        .union(existing.filter(is_dense))
        .select(*key)
    )


def append_delivery(
    log: Table,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    day: Column,
    delivery_id: str,
) -> Table:
    """Append the first row for each new key to ``log``. Do nothing if ``delivery_id`` is already logged.

    ``day`` is a nullable date that must be the same for all rows of a key. The log is partitioned by month
    and its files are sorted by day, so a delivery is only checked against existing keys for its own days.
    """
    if delivery_id in log.changes:
        return log
    batch = batch.withColumn(DAY_NO, F.zeroifnull(F.unix_date(day)))
    day_no = F.col(DAY_NO)
    existing_keys = None
    if not log.is_blank:
        day_counts = count_rows_per_day(batch, day_no)
        existing_keys = find_duplicate_candidates(
            log.read(periods=set(map(_month_of, day_counts))),
            batch,
            key,
            day_no,
            day_counts,
        )
    month = F.trunc(F.date_from_unix_date(day_no), "month")
    new_rows = keys.first_per_key(
        batch, key, order, unless_in=existing_keys
    ).sortWithinPartitions(month, day_no)
    new_rows = new_rows.withColumn(LOG_VERSION, F.lit(log.version + 1))
    return log.append(
        new_rows.select(*log.schema.names) if log.exists else new_rows,
        delivery_id,
        period=month,
    ).compact()


def iter_pending_deliveries(
    log: Table, target: Table
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the ID and new rows of each delivery in ``log`` not yet applied to ``target``, oldest first.

    This lets a job that stopped between logging a delivery and applying it catch up on its next run.
    """
    applied_version = max(
        map(log.versions.get, log.versions.keys() & target.changes), default=0
    )
    if (
        target.changes
        and not applied_version
        and len(log.changes) == REMEMBERED_CHANGES
    ):
        raise RuntimeError(f"{target.path} is too far behind {log.path} to catch up")
    for delivery_id, version in log.versions.items():
        if version > applied_version:
            new_rows = log.read(since=applied_version + 1).filter(
                F.col(LOG_VERSION).between(applied_version + 1, version)
            )
            yield delivery_id, new_rows.drop(DAY_NO, LOG_VERSION)
            applied_version = version


def read_prior_deliveries(
    log: Table, delivery_id: str, first_day_no: int | None
) -> DataFrame:
    """Read rows from earlier deliveries dated ``first_day_no`` or later. Return no rows if it is ``None``."""
    months = (
        []
        if first_day_no is None
        else [month for month in log.periods if month >= _month_of(first_day_no)]
    )
    condition = (F.col(DAY_NO) >= first_day_no) & (
        F.col(LOG_VERSION) < log.versions[delivery_id]
    )
    return log.read(periods=months).filter(condition).drop(DAY_NO, LOG_VERSION)


def materialize_affected_rows(
    table: Table, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Materialize the table rows whose key appears in ``batch``. For a small batch, other rows aren't shuffled."""
    batch_keys = batch.select(*key).distinct()
    return materialize(
        table.read_narrowed(keys.build_key_prefilter(batch, key)).join(
            batch_keys, list(key), "left_semi"
        )
    )


def _month_of(day_no: int) -> str:
    return (date(1970, 1, 1) + timedelta(day_no)).replace(day=1).isoformat()
