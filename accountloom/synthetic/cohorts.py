"""Contact cohort selection for web tracking and product usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.functions.draws import Draws
from accountloom.functions.lookups import recode
from accountloom.functions.numbers import null_to_false
from accountloom.operators.sampling import sample_holdout_keys

# Job titles excluded from web tracking, and the size of the additional random holdout.
UNTRACKED_TITLES = ("VP of Sales", "Head of Customer Success")
WEB_HOLDOUT = 5

# Percentage of contacts who use the product, by job title. Unlisted titles default to 100.
PRODUCT_USE_BY_TITLE = {
    "VP of Sales": 0,
    "Head of Customer Success": 0,
    "Director of Product": 0,
    "VP of Engineering": 50,
}


def select_web_cohort(contacts: DataFrame, key: str, seed: int) -> DataFrame:
    """Flag contacts as ``eligible`` for tracking by title, and ``selected`` if not held out."""
    contacts = contacts.withColumn(
        "eligible", ~null_to_false(F.col("title").isin(*UNTRACKED_TITLES))
    )
    holdout_keys = sample_holdout_keys(
        contacts.filter("eligible"), key, WEB_HOLDOUT, seed
    )
    return contacts.withColumn(
        "selected", F.col("eligible") & ~F.col(key).isin(holdout_keys)
    )


def select_product_cohort(contacts: DataFrame, key: str, seed: int) -> DataFrame:
    """Add each contact's sampling percentage by title, ``keep_pct``, and a ``selected`` flag."""
    contacts = contacts.withColumn(
        "keep_pct", recode("title", PRODUCT_USE_BY_TITLE, 100)
    )
    return contacts.withColumn(
        "selected", Draws(seed, key).chance("uses product", F.col("keep_pct"))
    )
