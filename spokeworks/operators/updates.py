"""Update and merge transformations that apply the table's update rule once per updated row.

A rule maps columns to SQL expressions. It is evaluated against the updated row, even if no value changed.
Inserts don't trigger it. Column types are preserved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeworks.operators.keys import first_per_key

Rule = Mapping[str, str]

OUTCOME = "outcome"
UPDATED = "updated"
INSERTED = "inserted"
KEPT = "kept"


def with_null_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add all-null columns from a mapping of column names to SQL types."""
    if conflicting_cols := {name.lower() for name in column_types} & {
        name.lower() for name in df.columns
    }:
        raise ValueError(f"there are already columns named {sorted(conflicting_cols)}")
    return df.withColumns(
        {name: F.lit(None).cast(sql_type) for name, sql_type in column_types.items()}
    )


def update(
    df: DataFrame,
    assignments: Mapping[str, Column],
    rule: Rule | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Update the rows matching ``where`` (all by default). Assignments are evaluated against the original values."""
    flagged = df.withColumn("_updated", F.lit(True) if where is None else where)
    rule_assignments = {
        column: F.expr(expression) for column, expression in (rule or {}).items()
    }
    return _assign(_assign(flagged, assignments), rule_assignments).drop("_updated")


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    rule: Rule | None = None,
    prefer: Sequence[str | Column] = (),
    insert: bool = False,
) -> DataFrame:
    """Merge ``source`` into ``target`` by key, recording the action for each row in ``outcome``.

    Matched rows take the source values, including nulls, for all shared columns. The source is deduplicated
    to the first row per key ordered by ``prefer`` (by default, the row with the smallest values), so no target
    row is duplicated or updated twice. With ``insert``, unmatched source rows are also inserted (upsert).
    """
    key = list(key)
    update_cols = [
        column
        for column in source.columns
        if column in target.columns and column not in key
    ]
    changes = first_per_key(source, key, prefer or update_cols or key).select(
        *key, F.struct(*update_cols).alias("_new")
    )
    joined = target.withColumn("_known", F.lit(True)).join(
        changes, key, "full" if insert else "left"
    )
    in_source = F.col("_new").isNotNull()
    in_target = F.col("_known").isNotNull()
    merged = update(
        joined,
        {column: F.col("_new")[column] for column in update_cols},
        where=in_source,
    )
    outcome = F.when(~in_source, KEPT).when(in_target, UPDATED).otherwise(INSERTED)
    return update(merged, {}, rule, where=in_source & in_target).select(
        *target.columns, outcome.alias(OUTCOME)
    )


def _assign(df: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    column_types = {field.name: field.dataType for field in df.schema}
    if unknown_cols := assignments.keys() - column_types.keys():
        raise ValueError(f"there are no columns named {sorted(unknown_cols)}")
    return df.withColumns(
        {
            column: F.when(
                F.col("_updated"), value.cast(column_types[column])
            ).otherwise(F.col(column))
            for column, value in assignments.items()
        }
    )
