"""Parsing and exact decimal arithmetic for monetary amounts that arrive as strings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# An optional sign, up to 15 digits and an optional fraction, allowing leading and trailing spaces.
AMOUNT_PATTERN = r"\A *[+-]?[0-9]{1,15}([.][0-9]+)? *\z"


def parse_amount_sql(column: str) -> str:
    """Return :func:`parse_amount` as a SQL string, the format in which tables store their update rules."""
    quoted_name = "`" + column.replace("`", "``") + "`"
    return (
        f"CASE WHEN typeof({quoted_name}) <> 'string' OR CAST({quoted_name} AS STRING) RLIKE r'{AMOUNT_PATTERN}' "
        f"THEN try_cast({quoted_name} AS {MONEY_TYPE}) END"
    )


def parse_amount(column: str) -> Column:
    """Cast a string or numeric column to two decimals, rounding half away from zero; null for malformed strings."""
    return F.expr(parse_amount_sql(column))


def deduct(amount: Column, charge: Column | Decimal | int) -> Column:
    """Subtract ``charge`` from ``amount`` without widening the decimal type. The result may be negative."""
    return (amount - charge).cast(MONEY_TYPE)


def total(amount: Column) -> Column:
    """Return an aggregate expression that sums the non-null amounts, defaulting to 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)
