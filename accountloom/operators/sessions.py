"""Gap-based sessionization of events."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountloom.functions.times import interval, time_bucket


def sessionize(
    events_df: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Group each key's events into sessions, splitting where inactivity exceeds ``gap``.

    Returns one row per session with the key, ``session_start``, ``session_end`` and each column in
    ``measures``, aggregated by its function. The functions must be able to re-aggregate their own
    partial results, as ``sum``, ``min`` and ``max`` can.

    Events in the same time bucket of width ``gap`` always share a session, so they are
    pre-aggregated. The window that merges buckets into sessions then sees at most one row per key
    and bucket, however many events the key has.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    buckets_df = events_df.groupBy(key, time_bucket(time_col, gap).alias("_slot")).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), *agg_exprs
    )
    key_window = Window.partitionBy(key).orderBy("_slot")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    exceeds_gap = F.col("_first") > F.lag("_last").over(key_window) + interval(gap)
    return (
        buckets_df.withColumn("_follows_pause", exceeds_gap)
        .withColumn("_session", F.count_if("_follows_pause").over(cumulative_window))
        .groupBy(key, "_session")
        .agg(
            F.min("_first").alias("session_start"),
            F.max("_last").alias("session_end"),
            *agg_exprs,
        )
        .drop("_session")
    )
