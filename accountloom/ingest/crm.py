"""Load a CRM extract while enforcing referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.lookups import first_matching_condition_name
from accountloom.functions.text import is_blank
from accountloom.operators.joins import skew_join, stack
from accountloom.session import parallel_map
from accountloom.sources.store import Store


def load_crm(
    store: Store,
    accounts: DataFrame,
    contacts: DataFrame,
    opportunities: DataFrame,
    cases: DataFrame,
) -> DataFrame:
    """Load the four CRM objects, parents first, and return the outcome of every row.

    Accepted rows are written to ``crm/<object type>``; rejected rows are quarantined with all their
    columns. The ``reason`` is the first of ``missing_field``, ``unknown_account``,
    ``rejected_account`` and ``bad_contact`` that applies.
    """
    account_outcomes = _load(
        store, "account", accounts, {"missing_field": is_blank("account_name")}
    )

    def load_child(
        object_type: str,
        df: DataFrame,
        has_missing_field: Column,
        **extra_rules: Column,
    ) -> DataFrame:
        rejection_rules = {
            "missing_field": has_missing_field,
            "unknown_account": F.isnull("_account_accepted"),
            "rejected_account": ~F.col("_account_accepted"),
            **extra_rules,
        }
        return _load(
            store,
            object_type,
            _with_parent_status(df, account_outcomes, "account"),
            rejection_rules,
        )

    is_incomplete_opportunity = (
        is_blank("opportunity_name") | is_blank("stage_name") | F.isnull("close_date")
    )
    child_specs = [
        ("contact", contacts, is_blank("last_name")),
        ("opportunity", opportunities, is_incomplete_opportunity),
    ]
    contact_outcomes, opportunity_outcomes = parallel_map(
        store.spark, lambda spec: load_child(*spec), child_specs
    )
    case_outcomes = load_child(
        "case",
        _with_parent_status(cases, contact_outcomes, "contact"),
        has_missing_field=F.lit(False),
        bad_contact=F.expr("contact_id IS NOT NULL AND _contact_accepted IS NOT TRUE"),
    )
    return stack(
        [account_outcomes, contact_outcomes, opportunity_outcomes, case_outcomes]
    )


def count_load_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the ``loaded`` and ``total`` row counts per object type."""
    return outcomes.groupBy("object_type").agg(
        F.count_if("accepted").alias("loaded"), F.count("*").alias("total")
    )


def _with_parent_status(
    df: DataFrame, parent_outcomes: DataFrame, parent_type: str
) -> DataFrame:
    """Add ``_<parent_type>_accepted``, which is null if the foreign key matches no parent."""
    parent_status = parent_outcomes.selectExpr(
        f"record_id AS {parent_type}_id", f"accepted AS _{parent_type}_accepted"
    )
    joined = skew_join(df, parent_status, f"{parent_type}_id", "left")
    return joined.select(*df.columns, f"_{parent_type}_accepted")


def _load(
    store: Store, object_type: str, df: DataFrame, rejection_rules: Mapping[str, Column]
) -> DataFrame:
    columns = [name for name in df.columns if not name.startswith("_")]
    validated = df.withColumn("reason", first_matching_condition_name(rejection_rules))
    load_results = store.load(
        f"crm/{object_type}", validated, columns, evidence=columns
    )
    return stack(load_results).selectExpr(
        f"'{object_type}' AS object_type",
        f"{object_type}_id AS record_id",
        "reason IS NULL AS accepted",
        "reason",
    )
