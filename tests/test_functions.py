import unicodedata
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spokeworks.domain import Policy
from spokeworks.functions.amounts import parse_amount, deduct
from spokeworks.functions.tariffs import Tariff
from spokeworks.functions.text import collation_key, literal_pattern, strip_trailing_cr
from spokeworks.functions.times import (
    elapsed_minutes,
    truncate_to_hour,
    parse_timestamp,
)
from spokeworks.operators.lines import with_fields
from spokeworks.session import create_local_df


def assert_maps(spark, expression, cases, input_type="string"):
    input_df = create_local_df(spark, [(value,) for value in cases], f"x {input_type}")
    assert dict(input_df.select("x", expression).collect()) == cases


def test_parse_timestamp_requires_valid_time_and_exact_format(spark):
    valid = {
        "2024/03/05-08:07:09": datetime(2024, 3, 5, 8, 7, 9),
        "2024/3/5-8:7:9": datetime(2024, 3, 5, 8, 7, 9),
        "2024/03/10-02:30:00": datetime(2024, 3, 10, 2, 30),
        "1000/1/1-0:0:0": datetime(1000, 1, 1),
        "1582/10/10-0:0:0": datetime(1582, 10, 10),
        "9999/12/31-23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid = [
        None,
        "",
        "2023/02/29-00:00:00",
        "2024/13/01-00:00:00",
        "2024/01/01-24:00:00",
        "2024/01/01-10:00",
    ]
    invalid += [
        " 2024/01/01-10:00:00",
        "2024/01/01-10:00:00\n",
        "2024/01/01-10:00:00.5",
        "0999/01/01-10:00:00",
    ]
    assert_maps(spark, parse_timestamp(F.col("x")), valid | dict.fromkeys(invalid))


def test_time_functions_ignore_dst_transitions(spark):
    start = F.lit("2024-03-10 01:55:00.5").cast("timestamp_ntz")
    cases = {
        datetime(2024, 3, 10, 1, 55, 0, 499_999): None,
        datetime(2024, 3, 10, 1, 55, 0, 500_000): 0,
        datetime(2024, 3, 10, 2, 26): 30,
        datetime(2024, 3, 10, 3, 5, 1): 70,
        None: None,
    }
    assert_maps(spark, elapsed_minutes(start, F.col("x")), cases, "timestamp_ntz")
    dst_gap_cases = {datetime(2024, 3, 10, 2, 59): datetime(2024, 3, 10, 2)}
    assert_maps(spark, truncate_to_hour(F.col("x")), dst_gap_cases, "timestamp_ntz")


def test_amounts_round_to_exact_cents(spark):
    valid = {
        "50.5": "47.50",
        " +003 ": "0.00",
        "2.745": "-0.25",
        "-0.005": "-3.01",
        "2.996": "0.00",
    }
    valid |= {"1." + "4" * 60: "-1.56", "-999999999999999.999": "-1000000000000003.00"}
    invalid = [
        None,
        "",
        "12,50",
        "1e3",
        ".5",
        "5.",
        "\t5",
        "5\n",
        "1" * 16,
        "NaN",
        "５",
    ]
    assert_maps(
        spark,
        deduct(parse_amount("x"), 3).cast("string"),
        valid | dict.fromkeys(invalid),
    )


def test_decimal_amounts_skip_string_validation(spark):
    assert_maps(
        spark, parse_amount("x"), {Decimal("1e15"): Decimal("1e15")}, "decimal(18,2)"
    )


def test_tier_bounds_are_inclusive(spark):
    fares = {0: 1, 30: 1, 31: 2, 60: 2, 61: 3, 90: 3, 91: 4, None: None}
    assert_maps(spark, Tariff().charge(F.col("x")), fares, "long")
    assert_maps(
        spark, Tariff((), (5,)).charge(F.col("x")), {1000: 5, None: None}, "long"
    )


@pytest.mark.parametrize(
    "bounds, prices", [((30,), (1,)), ((30, 30), (1, 2, 3)), ((30,), (2, 1))]
)
def test_tariff_rejects_invalid_tiers(bounds, prices):
    with pytest.raises(ValueError):
        Tariff(bounds, prices)


def test_policy_rejects_evening_window_spanning_midnight():
    with pytest.raises(ValueError):
        Policy(evening=(22, 2))


def test_strips_only_one_trailing_carriage_return(spark):
    assert_maps(
        spark,
        strip_trailing_cr(F.col("x")),
        {"a\r": "a", "a\r\r": "a\r", "a\rb": "a\rb", "\r": "", "😀\r": "😀"},
    )


def test_drops_only_trailing_empty_fields(spark):
    cases = {
        "a;;b;;": ["a", "", "b"],
        ";a": ["", "a"],
        ";;": [],
        " ": [" "],
        '"a;b"': ['"a', 'b"'],
    }
    lines_df = create_local_df(spark, [(line,) for line in cases], "line string")
    assert dict(with_fields(lines_df, ";").collect()) == cases


@pytest.mark.parametrize("separator", ["|", ".", "\t", "\\E", "::", "§"])
def test_literal_pattern_escapes_regex_metacharacters(spark, separator):
    assert_maps(
        spark,
        F.split(F.col("x"), literal_pattern(separator)),
        {f"a{separator}b": ["a", "b"]},
    )


def test_collation_key_ignores_case_diacritics_and_trailing_spaces(spark):
    def normalize(text):
        return "".join(
            c
            for c in unicodedata.normalize("NFD", text)
            if unicodedata.category(c)[0] != "M"
        ).lower()

    texts = [chr(code) for code in [*range(0x20, 0x530), *range(0x1E00, 0x2000)]] + [
        "한글",
        "が",
        "कि",
    ]
    pairs_df = create_local_df(
        spark,
        [(f"{text} ́ ", normalize(text)) for text in texts],
        "x string, bare string",
    )
    assert (
        pairs_df.filter(
            collation_key(F.col("x")) != collation_key(F.col("bare"))
        ).collect()
        == []
    )


def test_collation_key_distinguishes_leading_spaces_and_base_letters(spark):
    assert_maps(
        spark,
        collation_key(F.col("x")) == collation_key(F.lit("Gate")),
        {"GÁTE ": True, " Gate": False, "Gato": False},
    )
