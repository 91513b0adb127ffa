"""Contact-level web and product activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.health.signals import AccountBook, with_activity
from accountloom.operators.flatten import flatten_children
from accountloom.operators.groups import first_per_key
from accountloom.sources.schemas import PRODUCT_ACTIVITY_COLUMNS, WEB_ACTIVITY_COLUMNS
from accountloom.sources.scratch import materialize

# Sort columns for ranking contacts by activity, in priority order.
ACTIVITY_ORDER = ("last_login_date", "api_calls_30d", "page_views_30d")


def join_contact_activity(
    contacts: DataFrame, web: DataFrame, product: DataFrame
) -> DataFrame:
    """Join each contact to their current web and product metrics by exact email match."""
    return with_activity(contacts, web, product).select(
        "contact_id",
        "account_id",
        "email",
        "in_web",
        "in_product",
        *WEB_ACTIVITY_COLUMNS,
        *PRODUCT_ACTIVITY_COLUMNS,
    )


def get_most_active_contacts(
    accounts: DataFrame, contacts: DataFrame, web: DataFrame, product: DataFrame
) -> DataFrame:
    """Return each account's most active contact, if any, breaking ties by the smallest id."""
    order_by = [*map(F.desc_nulls_last, ACTIVITY_ORDER), "contact_id"]
    most_active = first_per_key(
        with_activity(contacts, web, product), "account_id", order_by
    )
    return most_active.join(accounts.select("account_id"), "account_id").select(
        "account_id", "contact_id", "email", "title", *ACTIVITY_ORDER
    )


def build_drilldown(tables: AccountBook) -> DataFrame:
    """Build a flat table with every combination of an account's contacts, cases and deals.

    Intended for browsing. The joins fan out rows, so sums over this table would double count.
    """
    metric_cols = ("page_views_30d", "feature_adoption_score")
    contacts = join_contact_activity(tables.contacts, tables.web, tables.product)
    child_tables = {
        "contact_id": materialize(
            contacts.select("account_id", "contact_id", *metric_cols)
        ),
        "case_id": tables.cases.select("account_id", "case_id", "status"),
        "opportunity_id": tables.opportunities,
    }
    flattened = flatten_children(
        tables.accounts.select("account_id"), "account_id", child_tables
    )
    return flattened.select(
        "account_id",
        "contact_id",
        "case_id",
        "opportunity_id",
        *metric_cols,
        "status",
        "stage_name",
        "probability",
    )
