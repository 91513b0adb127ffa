"""Jobs that apply access grants and audit the account assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountloom.functions.times import truncate_to_month
from accountloom.governance.access import audit_access, apply_account_grants
from accountloom.governance.citations import (
    CITABLE_TABLES,
    CitableTables,
    check_citations,
)
from accountloom.sources.raw import RawTables
from accountloom.sources.scratch import materialize
from accountloom.sources.store import Store


def reader_access_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return only the accounts and restricted fields that each reader's grants allow."""
    raw = RawTables(spark, input_dir)
    return apply_account_grants(
        raw["account_grants"], raw["crm_accounts"], raw["crm_opportunities"]
    )


def agent_access_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the sources of each assistant response, and flag access to denied accounts.

    The audit table keeps the first finding for each response, even if grants change later.
    """
    raw = RawTables(spark, input_dir)
    findings = audit_access(
        raw["agent_responses"], raw["account_grants"], _read_citable_tables(raw)
    )
    findings = materialize(findings)
    audit_table = Store(spark, output_dir).history(
        "access_audit", ["response_id"], "response_month"
    )
    audit_table.append(
        findings.withColumn("response_month", truncate_to_month("responded_at"))
    )
    return findings.drop("responded_at")


def agent_grounding_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate every value that the assistant cited against the referenced CRM record."""
    raw = RawTables(spark, input_dir)
    return check_citations(raw["agent_responses"], _read_citable_tables(raw))


def _read_citable_tables(raw: RawTables) -> CitableTables:
    return {table.name: raw[table.name] for table in CITABLE_TABLES}
