"""Tests for database export (using in-process Derby) and user-supplied SQL. All data is synthetic."""

import pytest
from pyspark.errors import AnalysisException

from spokeworks.plans.queries import run_sql
from spokeworks.plans.statements import run_statement
from spokeworks.session import create_local_df
from spokeworks.sources.datasets import read_dataset
from spokeworks.sources.tables import Table, TableSpec
from tests.support import assert_rows

SPEC = TableSpec(("id", "order"))
ROWS = [("a", "O'Neil"), ("A", '"\\ '), ("a ", "😀" * 255), ("", "")]


def test_run_sql_binds_parameters_and_registers_stored_tables(spark, awkward, tmp_path):
    Table(spark, f"{tmp_path}/numbers").create(spark.range(2))
    statement = "SELECT :text AS text, id FROM numbers WHERE NOT EXISTS (SELECT 1 FROM bikes WHERE bid = :text)"
    result_df = run_sql(
        spark,
        awkward,
        statement,
        {"text": "' OR '1'='1"},
        stored={"numbers": f"{tmp_path}/numbers"},
    )
    assert_rows(result_df, [("' OR '1'='1", 0), ("' OR '1'='1", 1)])
    with pytest.raises(AnalysisException):
        run_sql(spark, awkward, "SELECT * FROM nowhere")


@pytest.mark.parametrize(
    "statement",
    [
        "SELEC 1",
        "SELECT int(bid) AS n FROM bikes",
        "SELECT :unbound",
        "INSERT OVERWRITE bikes VALUES ('x')",
    ],
)
def test_failed_statement_leaves_tables_unchanged(spark, tmp_path, statement):
    create_local_df(spark, [("b1",)], "bid string").write.parquet(
        f"{tmp_path}/bikes.parquet"
    )
    result_table = Table(spark, f"{tmp_path}/result").create(spark.range(1))
    outcome = run_statement(
        statement,
        {},
        {"bikes": read_dataset(spark, str(tmp_path), "bikes")},
        result_table,
    )
    assert not outcome.succeeded
    assert Table(spark, result_table.path).version == 1
    assert_rows(read_dataset(spark, str(tmp_path), "bikes"), [("b1",)])
