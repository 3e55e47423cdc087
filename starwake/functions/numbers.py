"""Growth, percentage and sum expressions with explicit zero and null handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def growth_pct(change: Column, base: Column) -> Column:
    """Return `change` as a percentage of `base`, or null if `base` is 0.

    Rounds to two decimal places, with ties away from zero. Uses decimal division because
    floating-point error can round ties incorrectly: 23 out of 160 must give 14.38, not 14.37.
    """
    unrounded_pct = F.try_divide(
        change.cast("decimal(19,0)") * 100, base.cast("decimal(19,0)")
    )
    return F.round(unrounded_pct, 2).cast("double")


def growth_columns(current: str, previous: str) -> list[Column]:
    """Build the star_growth and growth_pct columns from two star count columns."""
    change = F.col(current) - F.col(previous)
    return [
        change.alias("star_growth"),
        growth_pct(change, F.col(previous)).alias("growth_pct"),
    ]


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if `denominator` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def total(column: Column | str) -> Column:
    """Return an aggregate that sums the non-null values, defaulting to 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))
