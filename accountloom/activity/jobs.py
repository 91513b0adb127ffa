"""Jobs that process raw web and product activity events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from accountloom.activity import monitor, product, reach, web
from accountloom.dates import AS_OF, window_start_date
from accountloom.sources.raw import RawTables
from accountloom.sources.store import Store

MONITORED_DAYS = 90


def web_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionize each user's page views with a 30-minute inactivity timeout."""
    return web.sessions(_read_events(spark, input_dir))


def web_activity_30d(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Aggregate page views into 30-day web metrics per user and write them as a snapshot."""
    metrics = web.build_web_analytics(_read_events(spark, input_dir), as_of)
    return (
        Store(spark, output_dir).snapshots("web_activity").day(as_of).replace(metrics)
    )


def product_activity_30d(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Aggregate product events into 30-day usage metrics per user and write them as a snapshot."""
    metrics = product.build_product_usage(_read_events(spark, input_dir), as_of)
    return (
        Store(spark, output_dir)
        .snapshots("product_activity")
        .day(as_of)
        .replace(metrics)
    )


def feed_failure_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Report feed outages, low volume, late arrivals and duplicates for the last 90 days.

    Rows whose state is not ``ok`` are also written to an alert table.
    """
    store = Store(spark, output_dir)
    states = monitor.feed_states(
        _read_events(spark, input_dir), window_start_date(as_of, MONITORED_DAYS), as_of
    )
    states = store.publish("feed_states", states)
    store.publish("feed_alerts", states.filter("feed_state <> 'ok'"))
    return states


def domain_reach_approx(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active users per company, by month and overall.

    The monthly sketches are stored so other periods can be estimated without rescanning events.
    """
    sketches = reach.build_monthly_sketches(_read_events(spark, input_dir))
    return reach.estimate_reach(
        Store(spark, output_dir).publish("reach_sketches", sketches)
    )


def usage_percentiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Benchmark product usage per industry with approximate percentiles."""
    raw = RawTables(spark, input_dir)
    return product.compute_industry_percentiles(
        raw["crm_accounts"], raw["crm_contacts"], raw["product_usage"]
    )


def _read_events(spark: SparkSession, input_dir: str) -> DataFrame:
    return RawTables(spark, input_dir)["activity_events"]
