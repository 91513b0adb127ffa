"""Schema validation and data quality checks for uploads and feeds."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.lookups import matching_condition_names
from accountloom.functions.text import is_blank, is_filled
from accountloom.operators.joins import combine_summaries, skew_join, stack
from accountloom.sources.csv_uploads import csv_lines
from accountloom.sources.schemas import Feed

ROW_RULES = ("blank_keys", "repeated_keys", "out_of_range", "future_dates")

# All numeric fields must be non-negative. These also have an inclusive upper bound.
UPPER_LIMITS = {"feature_adoption_score": 100}


def validate_upload_schemas(uploads: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per uploaded feed file, listing its missing, extra and mistyped fields.

    Extra fields and column order do not affect the ``ok`` flag.
    """
    mistyped_fields = F.array_distinct(F.flatten(F.collect_set("mistyped_fields")))
    return (
        csv_lines(uploads, feed)
        .withColumn("mistyped_fields", F.expr("if(is_record, mistyped_fields, NULL)"))
        .groupBy("file_id", "file_name", "missing_fields", "extra_fields")
        .agg(mistyped_fields.alias("mistyped_fields"))
        .selectExpr(
            "file_id",
            "file_name",
            "sort_array(missing_fields) AS missing_fields",
            "sort_array(extra_fields) AS extra_fields",
            "sort_array(mistyped_fields) AS mistyped_fields",
            f"array_contains(missing_fields, '{feed.key}') AS key_missing",
            "size(missing_fields) + size(mistyped_fields) = 0 AS ok",
        )
    )


def find_rule_violations(records: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per feed record and violated ``rule``, with exact duplicates removed.

    When records share a key within a snapshot, all but the first violate ``repeated_keys``.
    """
    numeric_columns = [
        name
        for name, dtype in feed.fields.items()
        if dtype in ("int", "bigint", "double")
    ]
    date_columns = [name for name, dtype in feed.fields.items() if dtype == "date"]
    row_checks = {
        "blank_keys": is_blank(feed.key),
        "out_of_range": _any(map(_is_out_of_range, numeric_columns)),
        "future_dates": _any(
            F.col(name) > F.col("snapshot_date") for name in date_columns
        ),
    }
    key_columns = [feed.key, "snapshot_date"]
    duplicate_keys = (
        records.filter(is_filled(feed.key))
        .groupBy(*key_columns)
        .agg(F.min("record_id").alias("first_id"), F.max("record_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    duplicates = skew_join(records, duplicate_keys, key_columns).filter(
        "record_id > first_id"
    )
    violations = [
        records.withColumn("rule", F.explode(matching_condition_names(row_checks))),
        duplicates.select(*records.columns, F.lit("repeated_keys").alias("rule")),
    ]
    return stack(violations).distinct()


def count_rule_violations(
    records: DataFrame, violations: DataFrame, feed: Feed
) -> DataFrame:
    """Return one row with the feed's row count, redelivered row count and violations per rule."""
    table_name = F.lit(feed.name).alias("table_name")
    row_counts = records.agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct("record_id")).alias("redelivered"),
    )
    violation_counts = violations.agg(
        *(F.count_if(F.col("rule") == rule).alias(rule) for rule in ROW_RULES)
    )
    return combine_summaries([row_counts, violation_counts]).select(table_name, "*")


def _is_out_of_range(name: str) -> Column:
    value = F.col(name)
    is_invalid = (value < 0) | F.isnan(value)
    return (
        is_invalid | (value > UPPER_LIMITS[name])
        if name in UPPER_LIMITS
        else is_invalid
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))
