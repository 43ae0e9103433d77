"""Fares by duration tier."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tariff:
    """Tiered pricing: inclusive upper bounds in minutes, one price per bound, and a final price for longer rides."""

    bounds: tuple[int, ...] = (30, 60, 90)
    prices: tuple[int, ...] = (1, 2, 3, 4)

    def __post_init__(self) -> None:
        if len(self.prices) != len(self.bounds) + 1:
            raise ValueError(
                "a tariff needs one price per bound and one for longer rides"
            )
        if any(lower >= upper for lower, upper in pairwise(self.bounds)):
            raise ValueError("tariff bounds must rise")
        if any(price > next_price for price, next_price in pairwise(self.prices)):
            raise ValueError("a longer ride must not cost less")

    def charge(self, minutes: Column) -> Column:
        """Return the fare for a ride, or null if its duration is null."""
        fare_expr = F.when(minutes.isNull(), None)
        for bound, price in zip(self.bounds, self.prices):
            fare_expr = fare_expr.when(minutes <= bound, price)
        return fare_expr.otherwise(self.prices[-1]).cast("int")


STANDARD_TARIFF = Tariff()
