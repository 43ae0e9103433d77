"""Tests for whole-file imports. All names, phone numbers and corrupt files are synthetic."""

import pytest

from spokeworks.plans.imports import DIGEST, import_files, import_report, IngestResult
from spokeworks.sources.tables import Table, TableSpec
from tests.support import assert_rows, write_files
from tests.xls_writer import workbook


def test_file_with_malformed_line_is_rejected_until_corrected(spark, tmp_path):
    files = {
        "a.txt": "\r\nname;phone\r\nO'Neil ;1;;\r\n\r\n;2",
        "b.txt": "title\nD1;3\nD2;\n",
        "c.txt": "a;bare;title",
    }
    import_args = (
        spark,
        "text",
        write_files(tmp_path / "in", files),
        f"{tmp_path}/phones",
        ["doname", "phone"],
    )
    accepted = [("a.txt", 3, "O'Neil ", "1"), ("a.txt", 5, "", "2")]
    first_run = import_files(*import_args)
    assert_rows(first_run.table.read().drop(DIGEST), accepted)
    assert_rows(
        first_run.rejected.read(), [("b.txt", 3, "D2;", "1 fields instead of 2")]
    )

    write_files(tmp_path / "in", {"b.txt": "header\nD1;3\nD1;3\n"})
    second_run = import_files(*import_args)
    assert_rows(
        second_run.table.read().drop(DIGEST),
        [*accepted, ("b.txt", 2, "D1", "3"), ("b.txt", 3, "D1", "3")],
    )
    assert second_run.rejected.read().isEmpty()


def test_imports_all_sheets_and_reports_invalid_workbooks(spark, tmp_path):
    header = ["a", "b", "c"]
    files = {
        "good one.xls": workbook(
            [[], [""], header, ["x y", None, 850.5], [None]],
            [],
            [header],
            [header, [None, 980]],
        ),
        "wide.xls": workbook([header, ["fine"], ["x", "y", "z", "note"]]),
        "wide header.xls": workbook([[*header, "note"], ["x"]]),
        "cut.xls": workbook([header])[:700],
        "no bytes.xls": b"",
    }
    result = import_files(
        spark,
        "workbook",
        write_files(tmp_path / "in", files),
        f"{tmp_path}/roster",
        header,
    )
    assert_rows(
        result.table.read().drop(DIGEST),
        [
            ("good one.xls", 0, 3, "x y", "", "850.5"),
            ("good one.xls", 3, 1, "", "980", ""),
            ("wide header.xls", 0, 1, "x", "", ""),
        ],
    )
    assert_rows(
        result.rejected.read(),
        [
            ("wide.xls", 0, 2, "more than 3 columns"),
            ("cut.xls", None, None, "damaged or cut-off workbook"),
            ("no bytes.xls", None, None, "empty file"),
        ],
    )


def test_rejects_unsupported_file_type(spark, tmp_path):
    with pytest.raises(ValueError, match="file type"):
        import_files(spark, "pdf", str(tmp_path), f"{tmp_path}/table", ["a"])


def test_deduplicates_files_by_name_and_content(spark, tmp_path):
    def import_batch(day, files):
        return import_files(
            spark,
            "text",
            write_files(tmp_path / day, files),
            f"{tmp_path}/phones",
            ["a", "b"],
        )

    import_batch("mon", {"phones.txt": "h\nD1;1", "same.txt": "h\nD2;2"})
    edge_case_files = {
        "a%41.txt": "h\nD4;4",
        "aA.txt": "h\nD5",
        "_x.txt": "h\nD6;6",
        "none.txt": "",
    }
    result = import_batch(
        "tue", {"phones.txt": "h\nD3;3", "same.txt": "h\nD2;2", **edge_case_files}
    )
    assert_rows(result.table.read().select("b"), zip("1234"))
    expected = [(name, 1, "accepted", 1) for name in ("phones.txt", "a%41.txt")]
    expected += [("same.txt", 1, "already_imported", 1)]
    expected += [
        ("aA.txt", 1, "field_count", 0),
        ("_x.txt", None, "unreadable", 0),
        ("none.txt", 0, "accepted", 0),
    ]
    assert_rows(import_report(result), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_key_conflicts_resolve_to_first_accepted_file(spark, tmp_path):
    cases = {
        "a": ("1;x\n1;x\n2", "field_count"),
        "b": (f"1;{'x' * 256}\n1;x", "too_long"),
        "c": ("1;x\n1;y\nold;x", "repeated_key"),
        "d": ("1;x\nold;x", "key_exists"),
        "e": ("1;x\n;x", "accepted"),
        "f": (";x\n2;x", "key_exists"),
        "g": ("2;x\n3;x", "accepted"),
        "h": ("3;x\n4;x", "key_exists"),
        "i": ("4;x", "accepted"),
    }
    table = Table(spark, f"{tmp_path}/keyed").define(TableSpec(("id", "value")))
    table.append(spark.sql("SELECT 'old' AS id, '' AS value"))
    input_dir = write_files(
        tmp_path / "in", {name: f"header\n{text}" for name, (text, _) in cases.items()}
    )
    result = import_files(spark, "text", input_dir, table.path, ["id", "value"])
    expected_outcomes = [(name, outcome) for name, (_, outcome) in cases.items()]
    assert_rows(result.files.read().select("file_name", "outcome"), expected_outcomes)
    assert_rows(
        result.rejected.read().filter("file_name = 'h'"),
        [("h", 2, "3;x", "key_exists")],
    )
    rerun = import_files(spark, "text", input_dir, table.path, ["id", "value"])
    assert_rows(rerun.table.read().select("id"), zip(["old", "", *"1234"]))


def test_ingested_rows_include_field_count(spark, tmp_path):
    df = IngestResult(
        spark, "text", write_files(tmp_path, {"a": "h\n1\n1;2\n1;2;3"}), ["a", "b"]
    ).rows
    assert_rows(
        df.select("b", "field_count", "rejected"),
        [(None, 1, True), ("2", 2, False), ("2", 3, True)],
    )
