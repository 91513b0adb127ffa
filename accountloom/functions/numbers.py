"""Null-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountloom.functions.text import ColumnOrName, as_column


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def null_to_false(condition: ColumnOrName) -> Column:
    """Replace null with false."""
    return F.coalesce(condition, F.lit(False))


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return null_to_zero(F.sum(value))


def count_true(*conditions: ColumnOrName) -> Column:
    """Count the true conditions in each row, treating null as false."""
    first, *rest = (null_to_false(condition).cast("int") for condition in conditions)
    return sum(rest, first)


def round_half_up(value: Column) -> Column:
    """Round half up to an integer, with an epsilon for floating-point error just below .5."""
    return F.floor(value + 0.5 + 1e-9).cast("int")


def floor_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, rounded down, or 0 if ``denominator`` is 0."""
    denominator = as_column(denominator)
    percent = F.call_function("div", as_column(numerator) * 100, denominator)
    return F.when(denominator > 0, percent).otherwise(0).cast("int")
