"""Sessionization and 30-day web metrics from raw page views."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.dates import window_start_date
from accountloom.functions.events import (
    DEMO_PAGES,
    PRODUCT_PAGES,
    is_page_view,
    is_view_of,
)
from accountloom.functions.numbers import count_true, null_to_false
from accountloom.functions.text import is_filled
from accountloom.functions.times import to_calendar_date
from accountloom.operators.sessions import sessionize

SESSION_GAP = timedelta(minutes=30)
"""Inactivity timeout. A longer gap between consecutive page views starts a new session."""


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize the page views of identified users, returning one row per session."""
    page_views = _get_identified_page_views(events, F.col("page_path")).withColumns(
        {
            "page_views": F.lit(1),
            "entry_page": F.struct("event_time", "event_id", "page_path"),
            "saw_demo": null_to_false(F.col("page_path").startswith(DEMO_PAGES)),
        }
    )
    aggregations = {"page_views": F.sum, "entry_page": F.min, "saw_demo": F.bool_or}
    user_sessions = sessionize(
        page_views, "user_email", "event_time", gap, aggregations
    )
    return user_sessions.withColumn("entry_page", F.col("entry_page.page_path"))


def build_web_analytics(
    events: DataFrame, as_of: date, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute web metrics for every user with a page view in the 30 days ending on ``as_of``."""
    page_views = _get_identified_page_views(
        events.filter(
            to_calendar_date("event_time").between(window_start_date(as_of), as_of)
        ),
        F.col("company_domain"),
        count_true(is_view_of(PRODUCT_PAGES)).alias("product_views"),
        count_true(is_view_of(DEMO_PAGES)).alias("demo_views"),
    ).selectExpr(
        "*",
        "1 AS views",
        "if(company_domain IS NULL, NULL, struct(event_time, event_id, company_domain)) AS origin",
    )
    aggregations = {
        "views": F.sum,
        "product_views": F.sum,
        "demo_views": F.sum,
        "origin": F.max,
    }
    session_minutes = F.expr(
        "double(cast(session_end - session_start AS decimal(20, 6))) / 60"
    )
    return (
        sessionize(page_views, "user_email", "event_time", gap, aggregations)
        .groupBy("user_email")
        .agg(
            F.max("origin")["company_domain"].alias("company_domain"),
            F.sum("views").alias("page_views_30d"),
            F.sum("product_views").alias("product_pages_viewed"),
            F.sum("demo_views").alias("demo_page_visits"),
            F.avg(session_minutes).alias("avg_session_minutes"),
            to_calendar_date(F.max("session_end")).alias("last_visit_date"),
        )
    )


def _get_identified_page_views(events: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return deduplicated page views with a non-blank ``user_email``."""
    page_views = events.filter(is_page_view() & is_filled("user_email"))
    return page_views.select(
        "event_id", "user_email", "event_time", *extra_columns
    ).distinct()
