"""Blank string handling and case normalization. Trimming strips spaces, not other whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_filled(text: ColumnOrName) -> Column:
    """Check whether the string contains a non-space character. Never returns null."""
    return F.isnotnull(text) & (F.trim(text) != "")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty or only spaces. Never returns null."""
    return ~is_filled(text)


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank strings with null, leaving other values unchanged."""
    return F.when(F.trim(text) != "", as_column(text))


def fold(text: ColumnOrName) -> Column:
    """Trim and lowercase the string, returning null if it is blank."""
    return F.lower(F.nullif(F.trim(text), F.lit("")))
