"""Parsing of typed records from uploaded files that each contain one JSON array of objects."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.sources.schemas import Fields, to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Tokens that the parser preserves verbatim: strings, punctuation, and integers other than -0.
_PASSTHROUGH_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!-0)-?[0-9]++(?![.eE])'
_NUMBER_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])"
)


def parse_json_records(
    uploads_df: DataFrame, file_name: str, fields: Fields
) -> DataFrame:
    """Parse uploads named ``file_name`` into one row per object, with ``position`` and typed fields.

    A field that is missing or has the wrong type is null; string fields accept numbers and
    booleans verbatim. A file that is not exactly one complete array of objects yields no records,
    only a single error row with a ``reason`` and the ``unreadable_text``.
    """
    # from_json accepts a single object as an array and ignores trailing content. With the text
    # wrapped in an outer array, a random sentinel is the second element only after exactly one array.
    sentinel = uuid4().hex
    wrapped = F.concat(
        F.lit("["), _quote_numbers(fields), F.lit(f',[{{"_end":"{sentinel}"}}]]')
    )
    parsed = F.from_json(
        wrapped,
        f"array<array<struct<{to_ddl(fields)}, _end string>>>",
        _STRICT_JSON_OPTIONS,
    )
    is_single_array = f"size(parsed) = 2 AND get(get(parsed, 1), 0)._end = '{sentinel}'"
    is_valid = f"{is_single_array} AND forall(parsed[0], item -> item IS NOT NULL)"
    return (
        uploads_df.filter(F.col("file_name") == file_name)
        .withColumn("parsed", parsed)
        .selectExpr("*", f"if({is_valid}, NULL, file_text) AS unreadable_text")
        .selectExpr(
            "file_id",
            "uploaded_at",
            "unreadable_text",
            "posexplode(if(unreadable_text IS NULL, parsed[0], array(NULL))) AS (position, record)",
        )
        .selectExpr(
            "file_id",
            "uploaded_at",
            "position",
            *(f"record.`{name}`" for name in fields),
            "unreadable_text",
            "if(unreadable_text IS NULL, NULL, 'unreadable_file') AS reason",
        )
    )


def _quote_numbers(fields: Fields) -> Column:
    """Quote the numbers in ``file_text`` that the parser would otherwise normalize, such as 1.50."""
    non_string_fields = (
        re.escape(name) for name, data_type in fields.items() if data_type != "string"
    )
    skip_pattern = "|".join(
        [
            *(rf'"{name}"\s*:\s*-0(?![.eE0-9])' for name in non_string_fields),
            _PASSTHROUGH_PATTERN,
        ]
    )
    return F.regexp_replace(
        "file_text", rf"\G((?:{skip_pattern})*+){_NUMBER_PATTERN}", '$1"$2"'
    )
