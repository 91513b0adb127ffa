"""Helpers for SQL literals, small lookup tables and named conditions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountloom.functions.text import ColumnOrName, as_column


def sql_constant(value: object) -> str:
    """Format a string, number, date, ``None`` or a list of these as a SQL literal.

    Passing a long list to Spark this way is much faster than passing each element separately.
    """
    match value:
        case None:
            return "NULL"
        case str():
            # Also escape "{" so that Spark's variable substitution does not expand ${name}.
            return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case float():
            return f"{value!r}D"
        case list() | tuple():
            return f"array({', '.join(map(sql_constant, value))})"
    return str(value)


def literal_array(values: Iterable[object]) -> Column:
    """Build an array column from literal values."""
    return F.expr(sql_constant(list(values)))


def recode(
    value: ColumnOrName, mapping: Mapping[str, object], default: object
) -> Column:
    """Look up ``value`` in ``mapping`` by exact match, using ``default`` if null or unmapped."""
    lookup_map = F.map_from_arrays(
        literal_array(mapping), literal_array(mapping.values())
    )
    return F.coalesce(
        F.try_element_at(lookup_map, as_column(value)), F.expr(sql_constant(default))
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in the given order."""
    # Avoid array_compact, which would disable whole-stage codegen for the enclosing operator.
    names = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.array_remove(F.array(*names), "")


def first_matching_condition_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
