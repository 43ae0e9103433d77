"""Test workbook decoding. Apart from the samples, all workbooks here, valid or corrupt, are synthetic."""

import struct
from contextlib import suppress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeworks.roster.queries import scan_workbook_cells
from spokeworks.sources.tables import Table
from spokeworks.sources.xls import decode_xls
from tests.support import assert_rows, sample_data, select, write_data
from tests.xls_writer import compound_file, record, section, workbook

SHEETS = st.lists(
    st.lists(st.lists(st.none() | st.text(max_size=90), max_size=5), max_size=8),
    max_size=3,
)


@settings(deadline=None, database=None, derandomize=True)
@given(SHEETS, st.integers(16, 200))
def test_text_round_trips_across_record_boundaries(sheets, record_size):
    cells = [
        (s, r, c, v)
        for s, rows in enumerate(sheets)
        for r, row in enumerate(rows)
        for c, v in enumerate(row)
    ]
    assert decode_xls(workbook(*sheets, record_size=record_size)) == [
        cell for cell in cells if cell[3]
    ]


def test_decoder_has_no_row_limit():
    rows = [[f"name {n}", n] for n in range(9_000)]
    assert [text for *_, text in decode_xls(workbook(rows))] == [
        str(value) for row in rows for value in row
    ]


def test_numbers_use_shortest_plain_decimal_notation():
    cases = {980.0: "980", 850.5: "850.5", 7100000012: "7100000012"}
    cases |= {1e21: "1" + "0" * 21, -1e-7: "-0.0000001", -0.0: "0"}
    assert [text for *_, text in decode_xls(workbook([list(cases)]))] == list(
        cases.values()
    )


def test_decodes_rk_numbers_inline_text_and_formulas_and_skips_charts():
    rk_values = [-5 << 2 | 2, 85050 << 2 | 3, 0x3FF80000, 0x3FF80001]
    sheet = (
        record(
            0x00BD,
            struct.pack("<HH", 0, 1)
            + b"".join(struct.pack("<Hi", 0, rk) for rk in rk_values)
            + b"\4\0",
        )
        + record(0x027E, struct.pack("<HHHi", 1, 0, 0, 7 << 2 | 2))
        + section(0x0020, record(0x0203, struct.pack("<HHHd", 0, 1, 0, 99)))
        + record(0x0204, struct.pack("<HHHHB", 2, 0, 0, 2, 0) + b"h\xe9")
        + record(0x0205, struct.pack("<HHH??", 3, 0, 0, True, False))
        + record(0x0006, struct.pack("<HHHd8x", 4, 0, 0, 2.5))
        + record(0x0006, struct.pack("<HHH6xH8x", 5, 0, 0, 0xFFFF))
        + record(0x0207, struct.pack("<HB", 3, 0) + b"sum")
    )
    expected = [
        (0, 0, column, text)
        for column, text in enumerate(["-5", "850.5", "1.5", "0.015"], start=1)
    ]
    expected += [
        (0, row, 0, text)
        for row, text in enumerate(["7", "hé", "true", "2.5", "sum"], start=1)
    ]
    assert decode_xls(workbook(sheet)) == expected


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"Department\tStudent",
        workbook([["a"]])[:200],
        compound_file(section(5, record(0x002F))),
    ],
)
def test_unreadable_content_raises_value_error(content):
    with pytest.raises(ValueError):
        decode_xls(content)


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(st.tuples(st.integers(8, 2559), st.integers(0, 255)), max_size=30),
    st.integers(0, 6000),
)
def test_corrupt_content_raises_only_value_error(mutations, length):
    content = bytearray(
        workbook([["head", "站" * 40], [1.5, "x"]], [["second"]], record_size=40)
    )
    for offset, value in mutations:
        content[offset] = value
    with suppress(ValueError):
        decode_xls(bytes(content[:length]))


def test_unreadable_workbooks_are_reported_without_failing_scan(spark, tmp_path):
    content = workbook([["a", "", None, " "]], [], [[], [2]])
    data_dir = write_data(
        tmp_path, roster_workbooks=[("one", content), ("bad", b""), ("copy", content)]
    )
    expected_cells = [(0, 0, 0, "a"), (0, 0, 3, " "), (2, 1, 0, "2")]
    result_df = scan_workbook_cells(spark, data_dir, f"{tmp_path}/out")
    assert_rows(
        result_df,
        [(name, *cell) for name in ("one", "copy") for cell in expected_cells],
    )
    assert_rows(
        Table(spark, f"{tmp_path}/out/unreadable_workbooks").read(),
        [("bad", "empty file")],
    )


def test_all_intact_sample_workbooks_are_decoded(spark, sample, tmp_path):
    assert (
        scan_workbook_cells(spark, sample, str(tmp_path)).filter("col_no > 7").isEmpty()
    )
    truncated_files = select(
        sample,
        "SELECT file_name FROM roster_workbooks WHERE octet_length(content) < 1024",
    )
    assert_rows(
        Table(spark, f"{tmp_path}/unreadable_workbooks").read().select("file_name"),
        truncated_files,
    )


def test_sample_workbook_decodes_to_expected_cells():
    query = (
        "SELECT content FROM roster_workbooks WHERE file_name = 'roster_00000_00.xls'"
    )
    ((content,),) = select(sample_data("sf0.001"), query)
    rows = [
        ["Department", "Student no.", "Name", "Sex", "Campus", "Dormitory", "Price"],
        [
            "岚汐学院",
            "7100000000",
            "Heszelyn Heszefen",
            "M",
            "Thilerix Campus",
            "Plozezor Hall 11",
            "980",
        ],
    ]
    assert decode_xls(content)[:14] == [
        (0, r, c, text) for r, row in enumerate(rows) for c, text in enumerate(row)
    ]
