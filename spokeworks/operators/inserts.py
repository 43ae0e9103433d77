"""Insert strategies for keyed tables: all-or-nothing, or skipping existing keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.operators import keys
from spokeworks.operators.constraints import is_sound
from spokeworks.sources.tables import Table


class InsertOutcome(NamedTuple):
    batch_rows: int
    bad_rows: int

    @property
    def accepted(self) -> bool:
        return self.bad_rows == 0


def insert_all_or_nothing(table: Table, batch: DataFrame) -> InsertOutcome:
    """Append a batch by column name, or write nothing if any row is invalid.

    A row is invalid if it violates a column constraint, or if its key already exists in the table or is
    duplicated in the batch.
    """
    spec, key = table.spec, list(table.spec.key)
    batch = batch.withColumns(
        {c: F.lit(None).cast("string") for c in spec.columns if c not in batch.columns}
    )
    key_counts = batch.groupBy(*key).agg(
        F.count("*").alias("_rows"), F.count_if(~is_sound(spec)).alias("_unsound")
    )
    existing_keys = get_candidate_keys(table, batch).withColumn("_stored", F.lit(True))
    invalid_count = F.when(
        F.col("_stored") | (F.col("_rows") > 1), F.col("_rows")
    ).otherwise(F.col("_unsound"))
    totals = key_counts.join(existing_keys, key, "left").agg(
        F.zeroifnull(F.sum("_rows")), F.zeroifnull(F.sum(invalid_count))
    )
    outcome = InsertOutcome(*totals.first())
    if outcome.accepted and outcome.batch_rows:
        table.append(batch)
    return outcome


def insert_new_keys(table: Table, batch: DataFrame, order: Sequence[str]) -> Table:
    """Append the first row by ``order`` for each new key. Existing rows are never overwritten.

    Columns outside the table schema, such as those used only for ordering, are dropped.
    """
    existing_keys = None if table.is_blank else get_candidate_keys(table, batch)
    new_rows = keys.first_per_key(batch, table.spec.key, order, unless_in=existing_keys)
    return table.append(
        new_rows.select(*[name for name in table.schema.names if name in batch.columns])
    )


def get_candidate_keys(table: Table, batch: DataFrame) -> DataFrame:
    """Return a superset of the table keys that also appear in ``batch``.

    Prefiltering avoids shuffling every key in the table for a small insert.
    """
    return table.read_narrowed(keys.build_key_prefilter(batch, table.spec.key)).select(
        *table.spec.key
    )
