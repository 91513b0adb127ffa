"""Data profiling and row-level quality checks for model tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.functions.text import blank_to_null
from accountloom.model.mapping import SourceMapping
from accountloom.model.specs import ModelSpec
from accountloom.operators.joins import stack


def profile_fields(tables: Iterable[tuple[ModelSpec, DataFrame]]) -> DataFrame:
    """Return row, non-null and distinct counts for each model and field.

    All fields of all tables are counted in one aggregation over ``(field, value)`` pairs.
    """
    value_counts = (
        stack(_unpivot_fields(spec, df) for spec, df in tables)
        .groupBy("model_name", "field_name", "value")
        .agg(F.sum("weight").alias("rows"))
    )
    return value_counts.groupBy("model_name", "field_name").agg(
        F.sum("rows").alias("row_count"),
        F.expr("sum(if(value IS NULL, 0, rows)) AS filled_count"),
        F.count("value").alias("distinct_count"),
    )


def count_mapping_violations(mapping: SourceMapping, raw_df: DataFrame) -> DataFrame:
    """Return a one-row summary of data quality violations in the rows a mapping would load.

    ``failed_casts`` counts rows with a value that cannot be cast to its field's type.
    """
    spec = mapping.spec
    key = blank_to_null(spec.key)
    has_failed_cast = " OR ".join(
        f"(`{name}` IS NOT NULL AND try_cast(`{name}` AS {data_type}) IS NULL)"
        for name, data_type in spec.fields.items()
    )
    counts = mapping.renamed(raw_df).agg(
        F.lit(spec.name).alias("model_name"),
        F.count("*").alias("row_count"),
        F.count_if(key.isNull()).alias("blank_keys"),
        (F.count(key) - F.count_distinct(key)).alias("repeated_keys"),
        F.count_if(F.expr(has_failed_cast)).alias("failed_casts"),
    )
    return counts.selectExpr(
        "*", "blank_keys + repeated_keys + failed_casts = 0 AS passed"
    )


def _unpivot_fields(spec: ModelSpec, df: DataFrame) -> DataFrame:
    """Unpivot fields to strings. A zero-weight null row keeps empty tables in the output."""
    stack_args = ", ".join(
        # Adding zero normalises -0.0 to 0.0; they are equal but cast to different strings.
        f"'{name}', string(`{name}`{' + 0' if data_type == 'double' else ''})"
        for name, data_type in spec.fields.items()
    )
    placeholder_df = df.sparkSession.sql("SELECT 0 AS weight")
    return stack([df.selectExpr("*", "1 AS weight"), placeholder_df]).selectExpr(
        f"'{spec.name}' AS model_name",
        f"stack({len(spec.fields)}, {stack_args}) AS (field_name, value)",
        "weight",
    )
