"""Aggregate user, case and deal signals into one row per account.

Each child table is aggregated to account level before joining, which avoids fan-out between cases,
deals and contacts. Spark prunes the signal columns that a job does not use.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.crm import (
    LATE_STAGES,
    is_escalated,
    is_open_case,
    is_open_deal,
)
from accountloom.functions.lookups import literal_array
from accountloom.functions.text import is_filled
from accountloom.functions.times import to_calendar_date
from accountloom.model.mapping import with_standard_names
from accountloom.operators.groups import FEED_VERSION_COLUMNS, get_latest_records
from accountloom.operators.joins import skew_join
from accountloom.session import parallel_map
from accountloom.sources.raw import RawTables
from accountloom.sources.schemas import PRODUCT_ACTIVITY_COLUMNS, WEB_ACTIVITY_COLUMNS
from accountloom.sources.store import Store

# Maps each raw table in AccountBook to its model table.
ACCOUNT_TABLE_MODELS = {
    "crm_accounts": "account",
    "crm_contacts": "individual",
    "crm_opportunities": "sales_order",
    "crm_cases": "case",
    "web_analytics": "web_analytics",
    "product_usage": "product_usage",
}

_METRICS_BY_FEED_FLAG = {
    "in_web": WEB_ACTIVITY_COLUMNS,
    "in_product": (*PRODUCT_ACTIVITY_COLUMNS, "active_users"),
}

# Aggregates over an account's users. Without data, totals are 0 and the other metrics are null.
USER_TOTALS = {
    "users": "count(*)",
    "contacts": "sum(contacts)",
    "web_users": "count_if(in_web)",
    "product_users": "count_if(in_product)",
    "page_views": "sum(page_views_30d)",
    "demo_visits": "sum(demo_page_visits)",
    "demo_visitors": "count_if(demo_page_visits > 0)",
    "api_calls": "sum(api_calls_30d)",
}
USER_METRIC_AGGREGATES = {
    "mean_adoption": "avg(feature_adoption_score)",
    "mean_page_views": "avg(page_views_30d)",
    "mean_demo_visits": "avg(demo_page_visits)",
    "last_login_date": "max(last_login_date)",
    "reported_users": "max(active_users)",
}
CRM_TOTALS = (
    "cases",
    "open_cases",
    "escalated_cases",
    "deals",
    "open_deals",
    "late_stage_deals",
    "open_deal_amount",
)


@dataclass(frozen=True)
class AccountBook:
    """The six tables that account health is computed from."""

    accounts: DataFrame
    contacts: DataFrame
    opportunities: DataFrame
    cases: DataFrame
    web: DataFrame
    product: DataFrame

    @classmethod
    def read(cls, raw: RawTables, as_of: date | None = None) -> AccountBook:
        """Read the raw tables, filtered to the ``as_of`` date if one is given."""
        return cls(
            *(filter_as_of(df, as_of) for df in raw.several(*ACCOUNT_TABLE_MODELS))
        )

    @classmethod
    def of_model(cls, store: Store) -> AccountBook:
        """Read the stored model tables and apply the standard column names."""
        tables = {
            name: store.table(f"model/{name}") for name in ACCOUNT_TABLE_MODELS.values()
        }
        model_dfs = parallel_map(
            store.spark, lambda table: table.read(), tables.values()
        )
        return cls(*map(with_standard_names, tables, model_dfs))


def filter_as_of(
    df: DataFrame,
    as_of: Column | date | None,
    resolve_column: Callable[[str], str] = str,
) -> DataFrame:
    """Exclude snapshots, cases and deals dated after ``as_of``; keep all rows if it is ``None``.

    Accounts, contacts, stages and statuses have no history, so they always reflect current state.
    ``resolve_column`` maps a standard column name to its name in ``df``.
    """
    for date_column in map(resolve_column, ("snapshot_date", "created_at")):
        if as_of is not None and date_column in df.columns:
            return df.filter(to_calendar_date(date_column) <= as_of)
    return df


def with_activity(
    people: DataFrame,
    web: DataFrame,
    product: DataFrame,
    key: str = "email",
    feed_key: str = "user_email",
) -> DataFrame:
    """Add the metrics from each person's latest web and product records.

    Records are joined on an exact match between ``key`` and a non-blank ``feed_key``.
    ``in_web`` and ``in_product`` indicate whether a match was found.
    """

    def get_latest_metrics(feed: DataFrame, flag: str) -> DataFrame:
        latest = get_latest_records(feed, feed_key)
        return latest.selectExpr(
            f"{feed_key} AS {key}", f"true AS {flag}", *_METRICS_BY_FEED_FLAG[flag]
        )

    activity = get_latest_metrics(web, "in_web").join(
        get_latest_metrics(product, "in_product"), key, "full"
    )
    return skew_join(people, activity, key, "left").fillna(
        False, list(_METRICS_BY_FEED_FLAG)
    )


def build_account_users(
    contacts: DataFrame, web: DataFrame, product: DataFrame
) -> DataFrame:
    """Return one row per account and contact email, with its activity and ``contacts`` count."""
    return with_activity(_count_contacts_by_email(contacts), web, product)


def account_signals(tables: AccountBook) -> DataFrame:
    """Return every account with its user, case and deal signals."""
    users = build_account_users(tables.contacts, tables.web, tables.product)
    return with_user_signals(compute_crm_signals(tables), users)


def compute_signals_by_date(
    tables: AccountBook, score_dates: Sequence[date]
) -> DataFrame:
    """Compute :func:`account_signals` as of each ``score_date`` (see :func:`filter_as_of`).

    No input row is shuffled more than once. Each feed is reduced to one row per person with the
    latest record as of each date, and rows are exploded by date only just before aggregation.
    """

    def explode_by_date(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "*", F.posexplode(literal_array(score_dates)).alias("day_no", "score_date")
        )
        return filter_as_of(exploded, F.col("score_date"))

    def get_latest_per_date(feed: DataFrame, flag: str) -> DataFrame:
        record = F.struct(*FEED_VERSION_COLUMNS, *_METRICS_BY_FEED_FLAG[flag])
        latest = (
            F.max(F.when(F.col("snapshot_date") <= day, record)) for day in score_dates
        )
        grouped = feed.filter(is_filled("user_email")).groupBy(
            F.col("user_email").alias("email")
        )
        return grouped.agg(F.array(*latest).alias(flag))

    web = get_latest_per_date(tables.web, "in_web")
    product = get_latest_per_date(tables.product, "in_product")
    activity = web.join(product, "email", "full")
    users = explode_by_date(
        skew_join(_count_contacts_by_email(tables.contacts), activity, "email", "left")
    ).selectExpr(
        "account_id",
        "score_date",
        "contacts",
        *(f"{flag}[day_no] IS NOT NULL AS {flag}" for flag in _METRICS_BY_FEED_FLAG),
        *(
            f"{flag}[day_no].{name} AS {name}"
            for flag in _METRICS_BY_FEED_FLAG
            for name in _METRICS_BY_FEED_FLAG[flag]
        ),
    )
    crm_tables = {
        name: explode_by_date(getattr(tables, name))
        for name in ("accounts", "opportunities", "cases")
    }
    group_by = ["score_date"]
    return with_user_signals(
        compute_crm_signals(replace(tables, **crm_tables), group_by), users, group_by
    ).drop("day_no")


def compute_crm_signals(tables: AccountBook, group_by: Sequence[str] = ()) -> DataFrame:
    """Return every account with its case and deal signals; ``group_by`` adds grouping keys."""
    keys = ["account_id", *group_by]
    return (
        tables.accounts.join(
            tables.cases.groupBy(*keys).agg(*case_signals()), keys, "left"
        )
        .join(tables.opportunities.groupBy(*keys).agg(*deal_signals()), keys, "left")
        .fillna(0, list(CRM_TOTALS))
    )


def with_user_signals(
    accounts: DataFrame,
    users: DataFrame,
    group_by: Sequence[str] = (),
    **extra_signals: str,
) -> DataFrame:
    """Add each account's user signals, plus any ``extra_signals`` given as SQL aggregates.

    ``users`` has the schema returned by :func:`build_account_users`.
    """
    keys = ["account_id", *group_by]
    aggregates = {**USER_TOTALS, **USER_METRIC_AGGREGATES, **extra_signals}
    user_signals = users.groupBy(*keys).agg(
        *(F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items())
    )
    return accounts.join(user_signals, keys, "left").fillna(0, list(USER_TOTALS))


def case_signals() -> list[Column]:
    """Return aggregate expressions for an account's support cases."""
    return [
        F.count("*").alias("cases"),
        F.count_if(is_open_case()).alias("open_cases"),
        F.count_if(is_escalated()).alias("escalated_cases"),
    ]


def deal_signals() -> list[Column]:
    """Return aggregate expressions for an account's opportunities."""
    is_open = is_open_deal()
    return [
        F.count("*").alias("deals"),
        F.count_if(is_open).alias("open_deals"),
        F.count_if(F.col("stage_name").isin(*LATE_STAGES)).alias("late_stage_deals"),
        F.sum(F.when(is_open, F.col("amount"))).alias("open_deal_amount"),
        F.avg(F.when(is_open, F.col("probability"))).alias("mean_open_probability"),
    ]


def _count_contacts_by_email(contacts: DataFrame) -> DataFrame:
    return contacts.groupBy("account_id", "email").agg(F.count("*").alias("contacts"))
