"""Test the CLI with synthetic input files."""

import uuid
from pathlib import Path

import pytest

from spokeworks.catalog import QUERIES
from spokeworks.cli import STREAMS, main
from spokeworks.sources.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows, select, write_files, write_parquet


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def stored(spark, out):
    return lambda name: Table(spark, f"{out}/{name}").read()


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in [*QUERIES, *STREAMS] if f"| `{name}` |" not in jobs_doc
    ] == []


def test_load_and_enrich_with_custom_rules(tmp_path, out, stored):
    input_dir = write_files(
        tmp_path / "in",
        {"user/a": "u,Ann,1,10", "record/a": "b,u,A,2024/1/1-7:0:0,B,2024/1/1-7:20:0"},
    )
    rule_args = [
        "--separator",
        ",",
        "--evening",
        "6",
        "9",
        "--bounds",
        "10",
        "--prices",
        "1",
        "7",
        "--fee",
        "2",
    ]
    main(["files-to-reports", input_dir, out, *rule_args])
    assert_rows(stored("user_info"), [("u", "Ann", "1", "B", 8)])
    assert_rows(stored("record").select("charge"), [(7,)])


def test_load_import_and_show(tmp_path, out, stored, capsys):
    input_dir = write_files(
        tmp_path / "in", {"bike/a": "b1\nb1\nb2", "phone/a": "header\nD1  5"}
    )
    main(["load", input_dir, out])
    main(
        [
            "import",
            f"{input_dir}/phone",
            f"{out}/phones",
            "--file-type=text",
            "--separator= +",
            "--columns",
            "a",
            "b",
        ]
    )
    main(["show", f"{out}/phones"])
    assert_rows(stored("phones").select("a", "b"), [("D1", "5")])
    assert {"bike: 2 rows", "version 1, latest changes: []"} <= set(
        capsys.readouterr().out.splitlines()
    )


def test_report_is_persisted_and_queryable(awkward, out, stored):
    main(["run", "fleet_status", awkward, out, "--report-day", "1400-01-01"])
    statement = "SELECT trips FROM fleet WHERE bid = :bike"
    main(
        [
            "sql",
            awkward,
            out,
            statement,
            "--param",
            "bike=b0",
            "--table",
            f"fleet={out}/fleet_status_result",
        ]
    )
    assert_rows(stored("result"), [(0,)])


def test_refresh_and_export(awkward, out, stored):
    main(["refresh", awkward, out, "--result", "repair", "--delivery", "monday"])
    assert_rows(
        stored("repair").drop("added_time"), select(awkward, "SELECT * FROM repair")
    )
    main(
        [
            "export",
            awkward,
            out,
            "--url",
            f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true",
        ]
    )
    length_predicate = (
        "length(uname) <= 255 AND length(phone) <= 255 AND length(balance) <= 255"
    )
    assert_rows(
        stored("held_back"),
        select(
            awkward,
            f"SELECT * FROM registrations WHERE ({length_predicate}) IS NOT true",
        ),
    )


def test_stream(awkward, tmp_path, out, stored):
    write_parquet(
        tmp_path / "landing" / "all.parquet",
        "rentals",
        generate_edge_case_tables()["rentals"],
    )
    command = [
        "stream",
        str(tmp_path / "landing"),
        out,
        "--job",
        "accounts",
        "--bounds",
        "--prices",
        "5",
    ]
    with pytest.raises(SystemExit):
        main(command)
    main([*command, "--data-dir", awkward])
    charges_sql = "SELECT uid, 5 * count(rent_id) FROM accounts LEFT JOIN billable USING (uid) GROUP BY uid"
    assert_rows(
        stored("accounts").select("uid", "charged"), select(awkward, charges_sql)
    )


def test_generic_table_commands(spark, tmp_path, out):
    input_dir = write_files(tmp_path / "in", {"a": "1,x\n2,y\n1,z"})
    table_path = f"{out}/stock"
    jdbc_args = ["--url", f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"]
    main(
        [
            "create-table",
            table_path,
            "--columns",
            "id",
            "name",
            "--on-update",
            "name=upper(name)",
        ]
    )
    main(
        [
            "load-table",
            input_dir,
            out,
            "stock",
            "--separator",
            ",",
            "--columns",
            "id",
            "name",
        ]
    )
    main(["add-columns", table_path, "n=int"])
    main(["update", table_path, "n=int(id) * 10", "--where", "name = 'y'"])
    main(["register", table_path, "inventory"])
    main(["export-table", "inventory", "exported", *jdbc_args])
    main(["copy-tables", out, "exported", *jdbc_args])
    assert_rows(spark.table("exported"), [("1", "x", None), ("2", "Y", 20)])
