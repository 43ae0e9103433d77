"""Dormitory phone lookup, occupancy and fee checks for the student roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeworks.domain import SEPARATOR
from spokeworks.functions.amounts import parse_amount, total
from spokeworks.operators.joins import salted_join
from spokeworks.operators.lines import FILE_ORDER, drop_empty, drop_headers, with_fields
from spokeworks.operators.ranking import mode
from spokeworks.operators.sheets import SHEET_ROW
from spokeworks.scratch import checkpoint

ROSTER_COLUMNS = (
    "department",
    "sid",
    "sname",
    "ssex",
    "campus",
    "dormitory",
    "price_standard",
)
PHONE_COLUMNS = ("doname", "phone")


def phone_entries(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Parse phone list lines. Unlike an import, this skips malformed lines instead of rejecting the whole file."""
    parsed_df = with_fields(drop_headers(drop_empty(lines)), separator)
    columns = [
        F.get("fields", index).alias(name) for index, name in enumerate(PHONE_COLUMNS)
    ]
    return parsed_df.filter(F.size("fields") == len(PHONE_COLUMNS)).select(
        *FILE_ORDER, *columns
    )


def phone_directory(roster: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each roster row to its dormitory's first listed ``phone`` and count of distinct phone numbers."""
    phones = (
        entries.filter(F.col("doname") != "")
        .groupBy(F.col("doname").alias("dormitory"))
        .agg(
            F.min_by("phone", F.struct(*FILE_ORDER)).alias("phone"),
            F.countDistinct("phone").alias("phone_count"),
        )
    )
    joined_df = salted_join(
        roster, phones, ["dormitory"], spread_by=SHEET_ROW, how="left"
    )
    return joined_df.select(
        *SHEET_ROW,
        "sid",
        "dormitory",
        "phone",
        F.zeroifnull("phone_count").alias("phone_count"),
    )


def occupancy(roster: DataFrame) -> DataFrame:
    """Aggregate resident counts and fees per dormitory.

    A student's first row determines their assignment. Students listed at multiple addresses count as conflicts.
    """
    address = F.struct("campus", "dormitory")
    assignment = F.struct(
        "campus", "dormitory", parse_amount("price_standard").alias("price")
    )
    students = (
        roster.filter(F.col("sid") != "")
        .groupBy("sid")
        .agg(
            F.min_by(assignment, F.struct(*SHEET_ROW)).alias("assigned"),
            (F.min(address) != F.max(address)).alias("conflict"),
        )
        .select("assigned.*", "conflict")
    )
    return students.groupBy("campus", "dormitory").agg(
        F.count("*").alias("residents"),
        F.count_if("conflict").alias("conflicts"),
        total(F.col("price")).alias("fees"),
        F.count_if(F.isnull("price")).alias("unpriced"),
    )


def fee_mismatches(roster: DataFrame) -> DataFrame:
    """Return roster rows whose fee differs from their dormitory's most common fee (the lowest on a tie)."""
    join_keys = ["campus", "dormitory"]
    residents_df = roster.filter(F.col("dormitory") != "").withColumn(
        "fee", parse_amount("price_standard")
    )
    fees_df = checkpoint(
        residents_df.select(*SHEET_ROW, "sid", *join_keys, "fee").dropna(subset=["fee"])
    )
    mode_fees_df = mode(fees_df, join_keys, "fee").select(
        *join_keys, F.col("fee").alias("usual_fee")
    )
    joined_df = salted_join(fees_df, mode_fees_df, join_keys, spread_by=SHEET_ROW)
    return joined_df.filter(F.col("fee") != F.col("usual_fee")).select(
        *fees_df.columns, "usual_fee"
    )
