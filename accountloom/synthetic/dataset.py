"""Generate a complete set of raw tables from an account table, for demos and load tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.sources.schemas import FIRMOGRAPHIC, PRODUCT, RAW_TABLES, WEB
from accountloom.sources.scratch import materialize
from accountloom.synthetic import crm, feeds


def generate_raw_tables(
    accounts: DataFrame, seed: int, as_of: date
) -> dict[str, DataFrame]:
    """Return all full-refresh inputs by table name: the accounts and linked synthetic data.

    Child IDs are derived from parent IDs, so no step has to wait for another to assign them.
    """
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    timestamps = {
        "modified_at": as_of_ts,
        "created_at": as_of_ts,
        "received_at": as_of_ts,
        "snapshot_date": as_of_ts,
    }

    def conform_to_schema(name: str, df: DataFrame, row_id: Column) -> DataFrame:
        schema = RAW_TABLES[name]
        exprs = {**{column: df[column] for column in df.columns}, **timestamps}
        exprs[next(iter(schema))] = row_id
        return df.select(
            *(
                exprs.get(field, F.lit(None)).cast(schema[field]).alias(field)
                for field in schema
            )
        )

    def build_child_id(entity_type: str, *sequence_cols: str) -> Column:
        return F.concat_ws("-", "account_id", F.lit(entity_type), *sequence_cols)

    generated_contacts = crm.generate_contacts(accounts, seed)
    contacts = materialize(
        conform_to_schema(
            "crm_contacts", generated_contacts, build_child_id("contact", "contact_no")
        )
    )
    email_hash = F.xxhash64("user_email")
    table_specs = {
        "crm_opportunities": (
            crm.generate_opportunities(accounts, seed, as_of),
            build_child_id("deal", "opportunity_no"),
        ),
        "crm_cases": (
            crm.generate_cases(accounts, contacts, seed),
            build_child_id("case"),
        ),
        "crm_contact_updates": (contacts.filter("false"), F.lit(None)),
        WEB.name: (
            feeds.generate_web_analytics(contacts, accounts, seed, as_of),
            email_hash,
        ),
        PRODUCT.name: (
            feeds.generate_product_usage(contacts, accounts, seed, as_of),
            email_hash,
        ),
        FIRMOGRAPHIC.name: (
            feeds.generate_firmographics(accounts, seed),
            F.xxhash64("account_id"),
        ),
    }
    tables = {
        name: conform_to_schema(name, *spec) for name, spec in table_specs.items()
    }
    return {"crm_accounts": accounts, "crm_contacts": contacts, **tables}
