"""Constants and column expressions for raw activity events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL path prefixes of the website's sections.
PRODUCT_PAGES = "/product"
DEMO_PAGES = "/demo"
PRICING_PAGES = "/pricing"
COMPARISON_PAGES = "/compare"


def is_page_view() -> Column:
    """Filter condition for page views."""
    return F.col("event_type") == "page_view"


def is_view_of(path_prefix: str) -> Column:
    """Filter condition for page views whose path starts with ``path_prefix``."""
    return is_page_view() & F.col("page_path").startswith(path_prefix)


def is_login() -> Column:
    """Filter condition for product logins."""
    return F.col("event_type") == "login"


def api_call_count() -> Column:
    """Return the call count for API events, or null for other event types."""
    return F.when(F.col("event_type") == "api_call", F.col("api_calls"))
