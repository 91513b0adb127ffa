"""Apply and audit readers' account access grants.

These functions filter the data in a reader's extract. They do not enforce access control on the
stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.functions.lookups import matching_condition_names
from accountloom.governance.citations import CITABLE_TABLES, CitableTables
from accountloom.health.signals import deal_signals
from accountloom.operators.joins import skew_join, stack, with_match_flag

RESTRICTED_FIELDS = ("industry", "annual_revenue", "phone", "open_deal_amount")


def apply_account_grants(
    grants: DataFrame, accounts: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Return one row per reader and granted account, nulling out ungranted restricted fields."""
    permissions = grants.groupBy("reader_id", "account_id").agg(
        *(
            F.bool_or(F.array_contains("readable_fields", name)).alias(f"sees_{name}")
            for name in RESTRICTED_FIELDS
        )
    )
    deal_metrics = opportunities.groupBy("account_id").agg(*deal_signals())
    account_details = accounts.join(deal_metrics, "account_id", "left").fillna(
        {"open_deal_amount": 0}
    )
    return skew_join(permissions, account_details, "account_id").selectExpr(
        "reader_id",
        "account_id",
        "account_name",
        *(f"if(sees_{name}, {name}, NULL) AS {name}" for name in RESTRICTED_FIELDS),
    )


def audit_access(
    responses: DataFrame, grants: DataFrame, tables: CitableTables
) -> DataFrame:
    """Return each response's cited tables and its counts of accessed and denied accounts.

    Accessed accounts include the account asked about and the accounts of all cited records.
    """
    response_columns = ["response_id", "reader_id", "responded_at"]
    records = stack(
        tables[table.name].selectExpr(
            f"{table.key} AS record_id", "account_id", f"'{table.name}' AS source"
        )
        for table in CITABLE_TABLES
    )
    citations = responses.select(
        *response_columns, F.explode("citations.record_id").alias("record_id")
    )
    accesses = stack(
        [
            responses.select(*response_columns, "account_id"),
            skew_join(citations, records, "record_id"),
        ]
    )
    table_names = sorted(table.name for table in CITABLE_TABLES)
    per_account = accesses.groupBy(*response_columns, "account_id").agg(
        *(F.bool_or(F.col("source") == name).alias(name) for name in table_names)
    )
    return (
        with_match_flag(per_account, grants, ["reader_id", "account_id"], "is_granted")
        .groupBy(*response_columns)
        .agg(
            matching_condition_names(
                {name: F.bool_or(name) for name in table_names}
            ).alias("sources"),
            F.count("account_id").alias("accounts_touched"),
            F.expr(
                "count(account_id) FILTER (WHERE NOT is_granted) AS accounts_denied"
            ),
        )
        .withColumn("violation", F.col("accounts_denied") > 0)
    )
