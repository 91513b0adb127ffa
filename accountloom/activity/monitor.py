"""Daily health monitoring for the activity feeds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountloom.functions.times import to_calendar_date, interval

LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)

BASELINE_DAYS = 7
"""Number of preceding days in the baseline. A day below half their mean event count is ``low``."""


def feed_states(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return one row per channel and arrival date in the inclusive range, even without events.

    ``feed_state`` is ``down`` for no events, ``low`` for unusually low volume, otherwise ``ok``.
    """
    is_late = F.col("received_at") > F.col("event_time") + interval(
        LATE_ARRIVAL_THRESHOLD
    )
    arrival_date = to_calendar_date("received_at").alias("arrival_date")
    arrival_counts = (
        events.filter(to_calendar_date("received_at").between(start_date, end_date))
        .groupBy("event_id", "channel", arrival_date, is_late.alias("is_late"))
        .agg(F.count("*").alias("copies"))
        .groupBy("channel", "arrival_date")
        .agg(
            F.count("*").alias("event_count"),
            F.expr("sum(copies - 1) AS redelivered"),
            F.count_if("is_late").alias("late_events"),
        )
    )
    dates = F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    date_spine = events.select("channel").distinct().withColumn("arrival_date", dates)

    baseline_window = (
        Window.partitionBy("channel")
        .orderBy("arrival_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    event_count = F.col("event_count")
    has_baseline = F.count("*").over(baseline_window) == BASELINE_DAYS
    is_low_volume = event_count * (2 * BASELINE_DAYS) < F.sum(event_count).over(
        baseline_window
    )
    state = (
        F.when(event_count == 0, "down")
        .when(has_baseline & is_low_volume, "low")
        .otherwise("ok")
    )
    daily_counts = date_spine.join(
        arrival_counts, ["channel", "arrival_date"], "left"
    ).fillna(0)
    return daily_counts.withColumn("feed_state", state)
