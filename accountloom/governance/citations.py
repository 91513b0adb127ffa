"""Validate the assistant's citations against CRM records."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.functions.lookups import recode
from accountloom.operators.joins import skew_join, stack

CitableTables = Mapping[str, DataFrame]
"""Citable DataFrames, keyed by table name."""


class CitableTable(NamedTuple):
    """A CRM table with its primary key and the fields that a response may cite."""

    name: str
    key: str
    fields: tuple[str, ...]


CITABLE_TABLES = (
    CitableTable(
        "crm_accounts",
        "account_id",
        ("industry", "annual_revenue", "number_of_employees"),
    ),
    CitableTable("crm_opportunities", "opportunity_id", ("stage_name", "amount")),
    CitableTable("crm_cases", "case_id", ("status",)),
)


def check_citations(responses: DataFrame, tables: CitableTables) -> DataFrame:
    """Return a ``verdict`` and the actual CRM value for each citation.

    A response without citations produces one ``uncited`` row with ``citation_no`` 0.
    """
    table_by_field = {
        field: table.name for table in CITABLE_TABLES for field in table.fields
    }
    citations = (
        responses.selectExpr(
            "response_id", "posexplode_outer(citations) AS (place, citation)"
        )
        .selectExpr(
            "response_id", "coalesce(place + 1, 0) AS citation_no", "citation.*"
        )
        .withColumn("table_name", recode("field_name", table_by_field, None))
    )
    records = stack(
        _build_citable_field_map(table, tables[table.name]) for table in CITABLE_TABLES
    )
    verdict = (
        F.when(F.col("citation_no") == 0, "uncited")
        .when(F.isnull("table_name"), "unknown_field")
        .when(F.isnull("facts"), "unknown_record")
        .when(F.equal_null("cited_value", "actual_value"), "grounded")
        .otherwise("mismatch")
    )
    return (
        skew_join(citations, records, ["record_id", "table_name"], "left")
        .withColumn("actual_value", F.try_element_at("facts", "field_name"))
        .select("response_id", "citation_no", verdict.alias("verdict"), "actual_value")
    )


def _build_citable_field_map(table: CitableTable, df: DataFrame) -> DataFrame:
    """Return each record with a map of its citable field names to string values."""
    entries = ", ".join(f"'{name}', string({name})" for name in table.fields)
    return df.selectExpr(
        f"{table.key} AS record_id",
        f"'{table.name}' AS table_name",
        f"map({entries}) AS facts",
    )
