"""Merge duplicate accounts and remap the foreign keys of their child records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.text import is_filled
from accountloom.operators.joins import skew_join

TEXT_FIELDS = ("account_name", "website", "industry", "phone")
NUMBER_FIELDS = ("number_of_employees", "annual_revenue")


def merge_accounts(accounts: DataFrame, id_map: DataFrame) -> DataFrame:
    """Merge accounts into one row per ``merged_id``, with the member count in ``merged_accounts``.

    Each field takes the first valid value in account ID order: non-blank for text fields,
    positive for numeric fields.
    """

    def pick_first_valid(name: str, is_valid: Column) -> Column:
        return F.min_by(name, F.when(is_valid, F.col("original_id"))).alias(name)

    members = accounts.join(id_map, "account_id").withColumnRenamed(
        "account_id", "original_id"
    )
    return members.groupBy(F.col("merged_id").alias("account_id")).agg(
        F.count("*").alias("merged_accounts"),
        *(pick_first_valid(name, is_filled(name)) for name in TEXT_FIELDS),
        *(pick_first_valid(name, F.col(name) > 0) for name in NUMBER_FIELDS),
    )


def remap_account_ids(child_records: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace each ``account_id`` with its merged ID, leaving unmapped IDs unchanged."""
    joined = skew_join(
        child_records, id_map.filter("merged_id <> account_id"), "account_id", "left"
    )
    remapped = joined.withColumn("account_id", F.coalesce("merged_id", "account_id"))
    return remapped.select(*child_records.columns)
