"""Tests for table registration, user-defined updates, and full-table database import and export on synthetic data."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from spokeworks.plans import queries
from spokeworks.session import create_local_df
from spokeworks.sources.tables import Table, TableSpec
from tests.support import assert_rows

TYPED = "n long, text string, money decimal(18,2), day date, at timestamp_ntz"
TYPED_ROWS = [
    *[
        (
            -5,
            " O'Neil 😀 ",
            Decimal("0.01"),
            date(1970, 1, 3),
            datetime(2024, 3, 10, 2, 30, 0, 7),
        )
    ]
    * 2,
    (2**40, "x" * 40_000, Decimal("-7.50"), None, datetime(2000, 1, 1)),
    (7, "", None, None, None),
    (None,) * 5,
]


def test_registered_table_reflects_data_and_schema_changes(spark, tmp_path):
    def make_df(*rows):
        return create_local_df(spark, rows, "id string, `a name` string")

    def assert_table_rows(*rows):
        assert spark.table("followed").dtypes == table.read().dtypes
        assert_rows(spark.table("followed"), rows)
        assert_rows(table.read(), rows)

    Table(spark, f"{tmp_path}/a table").define(TableSpec(("id", "a name"))).register(
        "followed"
    )
    table = Table(spark, f"{tmp_path}/a table")
    assert_table_rows()
    table.append(make_df(("1", "a"))).append(make_df(("2", "b"))).add_columns(
        {"n": "int"}
    ).append(make_df(("3", "c")))
    assert_table_rows(("1", "a", None), ("2", "b", None), ("3", "c", None))
    table.revise(
        make_df(("2", "new")).selectExpr("*", "7 AS n"),
        ["id"],
        removed=make_df(("1", "a")),
    )
    assert_table_rows(("2", "new", 7), ("3", "c", None))
    table.replace(make_df(("4", "d")))
    assert_table_rows(("4", "d"))
