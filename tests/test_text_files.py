import pytest

from spokeworks.plans.loading import read_delimited
from spokeworks.session import settings
from spokeworks.sources.tables import TableSpec
from spokeworks.sources.text_files import read_lines, read_numbered_lines
from tests.support import assert_rows, write_files


@pytest.mark.parametrize("keep_empty", [False, True])
def test_line_numbers_do_not_depend_on_input_splits(spark, tmp_path, keep_empty):
    line_counts = {"a": 900, "b": 90}
    files = {
        name: ["" if n % 7 == 0 else f"{name} 站 {n}" for n in range(count)]
        for name, count in line_counts.items()
    }
    input_dir = write_files(
        tmp_path / "in", {name: "\r\n".join(lines) for name, lines in files.items()}
    )
    expected = [
        ("in", name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(
            (line for line in lines if line or keep_empty), start=1
        )
    ]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        assert read_lines(spark, input_dir).rdd.getNumPartitions() > 10
        assert_rows(read_numbered_lines(spark, input_dir, keep_empty), expected)


def test_file_names_are_preserved_verbatim(spark, tmp_path):
    files = {"t.txt": "a", "t.txt.volume-2": "b", "%5Fa b+é": "x\ry", "50%": " "}
    expected = [(name, 1, line) for name, line in files.items()]
    assert_rows(
        read_numbered_lines(spark, write_files(tmp_path, files)).drop("folder"),
        expected,
    )


def test_read_delimited_pads_and_truncates_lines_to_fit_schema(spark, tmp_path):
    cases = {
        "2;;y": ("2", "", "y"),
        "3;b": ("3", "b", ""),
        "4;c;z;extra;more": ("4", "c", "z"),
        "5;\\N;\\n": ("5", "", "\\n"),
        '6;"u;v";w': ("6", '"u', 'v"'),
        "7;d;e\r": ("7", "d", "e"),
        " ": (" ", "", ""),
        "😀" * 256: ("😀" * 255, "", ""),
    }
    input_dir = write_files(tmp_path, {"rows.txt": "\n\n".join(cases)})
    assert_rows(
        read_delimited(spark, input_dir, TableSpec(("a", "b", "c"))).select(
            "a", "b", "c"
        ),
        cases.values(),
    )
