"""Readiness gate that checks whether there is enough fresh data to rely on the scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.functions.numbers import null_to_false
from accountloom.functions.text import is_filled
from accountloom.health.score import score_accounts
from accountloom.health.signals import AccountBook
from accountloom.operators.joins import combine_summaries
from accountloom.sources.scratch import materialize

MIN_SCORED_ACCOUNTS = 25
SAMPLE_SIZE = 5


def readiness(
    tables: AccountBook, as_of: date, min_accounts: int = MIN_SCORED_ACCOUNTS
) -> DataFrame:
    """Return a single-row report with row counts, the score range, a sample and check results.

    ``passed`` is true if at least ``min_accounts`` accounts were scored. Independently, ``stale``
    is true if the web or product feed has no snapshot on or after ``as_of``.
    """
    scores_df = materialize(score_accounts(tables).select("account_id", "health_score"))
    sample_df = scores_df.orderBy("account_id").limit(SAMPLE_SIZE)
    row_count = F.count("*")
    metrics_df = combine_summaries(
        [
            tables.accounts.agg(row_count.alias("accounts")),
            tables.contacts.agg(
                row_count.alias("individuals"),
                F.count_if(is_filled("email")).alias("contact_point_emails"),
            ),
            tables.opportunities.agg(row_count.alias("sales_orders")),
            tables.cases.agg(row_count.alias("cases")),
            tables.web.selectExpr("max(snapshot_date) AS web_date"),
            tables.product.selectExpr("max(snapshot_date) AS product_date"),
            scores_df.selectExpr(
                "count(*) AS score_rows",
                "min(health_score) AS min_score",
                "max(health_score) AS max_score",
            ),
            sample_df.selectExpr("sort_array(collect_list(struct(*))) AS sample"),
        ]
    )
    is_fresh = (F.col("web_date") >= as_of) & (F.col("product_date") >= as_of)
    return metrics_df.select(
        "accounts",
        "individuals",
        "sales_orders",
        "cases",
        "contact_point_emails",
        "score_rows",
        "min_score",
        "max_score",
        F.col("sample.account_id").alias("sample_account_ids"),
        F.col("sample.health_score").alias("sample_scores"),
        (F.col("score_rows") >= min_accounts).alias("passed"),
        (~null_to_false(is_fresh)).alias("stale"),
    )
