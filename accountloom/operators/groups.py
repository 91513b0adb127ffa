"""Deduplication by key and group-level aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountloom.functions.text import ColumnOrName, is_filled
from accountloom.operators.joins import to_key_list, skew_join

FEED_VERSION_COLUMNS = ("snapshot_date", "record_id")
"""Columns that order feed records by recency: snapshot date, then arrival order."""


def first_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int = 1,
) -> DataFrame:
    """Return the first ``limit`` rows for each key in the given order.

    Spark plans a rank with a small limit as a partial top-k before the shuffle, so a hot key
    sends at most ``limit`` rows per input task to its reducer.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*to_key_list(keys)).orderBy(*order)
    )
    return (
        df.withColumn("_place", row_number).filter(f"_place <= {limit}").drop("_place")
    )


def latest_per_key(
    df: DataFrame, keys: str | Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest values in ``version_cols``."""
    return first_per_key(df, keys, [F.desc(name) for name in version_cols])


def get_latest_records(
    feed_df: DataFrame, key: str = "user_email", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest record for each exact, non-blank key within each ``group_cols`` group.

    A feed without version columns, such as a model table, is assumed to have one row per key.
    """
    valid_df = feed_df.filter(is_filled(key))
    if set(FEED_VERSION_COLUMNS).isdisjoint(feed_df.columns):
        return valid_df
    return latest_per_key(valid_df, [key, *group_cols], FEED_VERSION_COLUMNS)


def with_group_totals(
    df: DataFrame, keys: str | Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add per-key aggregates to every row. The aggregates are null where a key is null.

    This is a window aggregate written as aggregate-and-join, because a window would send all
    rows of a hot key through one task.
    """
    joined_df = skew_join(
        df, df.groupBy(*to_key_list(keys)).agg(*agg_exprs), keys, "left"
    )
    return joined_df.select(*df.columns, *joined_df.columns[len(df.columns) :])


def count_where(
    df: DataFrame,
    conditions: Mapping[str, Column],
    label_col: str,
    count_col: str,
    *agg_exprs: Column,
) -> DataFrame:
    """Return one row per named condition with its count of matching rows, including zero counts.

    ``agg_exprs`` are additional aggregates over all rows, repeated on every result row.
    """
    counts = F.create_map(
        *(
            expr
            for name, condition in conditions.items()
            for expr in (F.lit(name), F.count_if(condition))
        )
    )
    summary_df = df.agg(counts.alias("_counts"), *agg_exprs)
    return summary_df.select(
        F.explode("_counts").alias(label_col, count_col), "*"
    ).drop("_counts")
