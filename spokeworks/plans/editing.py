"""Ad hoc table updates that enforce the table's key, check constraints and update rule."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.operators.constraints import enforce
from spokeworks.operators.joins import salted_join
from spokeworks.operators.keys import first_per_key
from spokeworks.operators.updates import update
from spokeworks.sources.tables import Table

SOURCE = "matched"


def update_table(
    table: Table,
    assignments: Mapping[str, str],
    where: str = "true",
    source: DataFrame | None = None,
    on: Sequence[str] = (),
) -> Table:
    """Set columns to Spark SQL expressions in the rows matching ``where``, and apply the update rule to each.

    If ``source`` is given, only rows that join to it on the ``on`` columns (the table key by default) are
    updated, and expressions can reference its columns as ``matched.<column>``. If several source rows match,
    the one that sorts first is used.

    Raises ``ConstraintError`` describing the violation, and leaves the table unchanged, if the result would
    violate the key or a check constraint.
    """
    target = table.read()
    spec = table.spec
    condition = F.expr(where)
    if source is not None:
        on = list(on or (spec.key if spec else ()))
        if not on or SOURCE in target.columns:
            raise ValueError(
                f"a joined update needs columns to match on, and a table with no column named {SOURCE}"
            )
        deduplicated_source = first_per_key(source, on, source.columns).select(
            *on, F.struct(*source.columns).alias(SOURCE)
        )
        target = salted_join(
            target,
            deduplicated_source,
            on,
            spread_by=spec.key if spec else target.columns,
            how="left",
        )
        condition &= F.col(SOURCE).isNotNull()
    assignment_exprs = {
        column: F.expr(expression) for column, expression in assignments.items()
    }
    updated = update(
        target, assignment_exprs, spec and spec.on_update, condition
    ).select(*table.schema.names)
    if spec is None:
        return table.replace(updated)
    modifies_key = not set(spec.key).isdisjoint([*assignments, *spec.on_update])
    return table.replace(
        updated, check=partial(enforce, spec=spec, check_key=modifies_key)
    )
