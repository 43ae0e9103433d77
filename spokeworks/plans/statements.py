"""Execution of user-supplied SQL against named tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.sources.tables import Table


@dataclass(frozen=True)
class StatementOutcome:
    """Either the stored result of a SQL statement or the error it raised."""

    rows: DataFrame | None = None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None


def run_statement(
    statement: str,
    parameters: Mapping[str, object],
    tables: Mapping[str, DataFrame],
    target: Table,
) -> StatementOutcome:
    """Execute a SQL statement eagerly and overwrite ``target`` with its result. A failure leaves it unchanged.

    ``:name`` markers are bound to ``parameters`` as values, never interpolated into the SQL. The tables are
    registered as temporary views that reject inserts. The statement itself is treated as trusted code.
    """
    for name, df in tables.items():
        # Spark allows an INSERT into a view that reads files directly; a no-op filter prevents that.
        df.filter(F.lit(True)).createOrReplaceTempView(name)
    try:
        return StatementOutcome(
            rows=target.replace(target.spark.sql(statement, dict(parameters))).read()
        )
    except (PySparkException, Py4JJavaError) as error:
        return StatementOutcome(error=error)
