"""Jobs that select cohorts, draw samples and generate linked synthetic data from real tables."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from accountloom.dates import AS_OF
from accountloom.operators.joins import stack
from accountloom.operators.sampling import (
    assign_random_member,
    sample_exact,
    sample_per_group,
)
from accountloom.session import parallel_map
from accountloom.sources.files import CSV
from accountloom.sources.raw import RawTables
from accountloom.sources.scratch import materialize
from accountloom.sources.store import Store
from accountloom.synthetic import cohorts, crm, feeds
from accountloom.synthetic.dataset import generate_raw_tables

CRM_SEED = 42
FEED_SEED = 99


def cohort_web(spark: SparkSession, input_dir: str, seed: int = FEED_SEED) -> DataFrame:
    """Select the web tracking cohort, excluding two job titles and a random holdout of five."""
    cohort = cohorts.select_web_cohort(
        RawTables(spark, input_dir)["crm_contacts"], "contact_id", seed
    )
    return cohort.select("contact_id", "eligible", "selected")


def cohort_product(
    spark: SparkSession, input_dir: str, seed: int = FEED_SEED
) -> DataFrame:
    """Select the product cohort by job title, sampling one title at 50%."""
    cohort = cohorts.select_product_cohort(
        RawTables(spark, input_dir)["crm_contacts"], "contact_id", seed
    )
    return cohort.select("contact_id", "keep_pct", "selected")


def sample_accounts_exact(
    spark: SparkSession, input_dir: str, size: int = 18, seed: int = CRM_SEED
) -> DataFrame:
    """Draw a reproducible random sample of exactly ``size`` accounts."""
    sample = sample_exact(
        RawTables(spark, input_dir)["crm_accounts"], "account_id", size, seed
    )
    return sample.select("draw_no", "account_id", "account_name", "industry")


def sample_contacts_per_account(
    spark: SparkSession, input_dir: str, size: int = 2, seed: int = CRM_SEED
) -> DataFrame:
    """Sample ``size`` distinct contacts per account, so large accounts do not dominate a survey."""
    contacts = RawTables(spark, input_dir)["crm_contacts"].filter(
        "account_id IS NOT NULL"
    )
    sample = sample_per_group(contacts, "account_id", "contact_id", size, seed)
    return sample.select("account_id", "contact_id", "title", "email")


def sample_contact_per_case(
    spark: SparkSession, input_dir: str, seed: int = CRM_SEED
) -> DataFrame:
    """Sample one random contact from each support case's account."""
    raw = RawTables(spark, input_dir)
    cases = raw["crm_cases"].select("case_id", "account_id")
    sample = assign_random_member(
        cases, "case_id", raw["crm_contacts"], "account_id", "contact_id", seed
    )
    return sample.selectExpr(
        "case_id", "account_id", "candidates", "contact_id AS drawn_contact_id"
    )


def synth_contacts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = CRM_SEED,
) -> DataFrame:
    """Generate synthetic contacts linked to the account table."""
    contacts = crm.generate_contacts(RawTables(spark, input_dir)["crm_accounts"], seed)
    return Store(spark, output_dir).publish("synthetic/contacts", contacts)


def synth_opportunities(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = CRM_SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate synthetic opportunities linked to the account table."""
    deals = crm.generate_opportunities(
        RawTables(spark, input_dir)["crm_accounts"], seed, as_of
    )
    return Store(spark, output_dir).publish("synthetic/opportunities", deals)


def synth_cases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = CRM_SEED,
) -> DataFrame:
    """Generate synthetic support cases linked to the account and contact tables."""
    raw = RawTables(spark, input_dir)
    cases = crm.generate_cases(raw["crm_accounts"], raw["crm_contacts"], seed)
    return Store(spark, output_dir).publish("synthetic/cases", cases)


def synth_web_analytics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = FEED_SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write a synthetic web feed with known identities and partial coverage as CSV."""
    raw = RawTables(spark, input_dir)
    records = feeds.generate_web_analytics(
        raw["crm_contacts"], raw["crm_accounts"], seed, as_of
    )
    return _deliver(Store(spark, output_dir), "web_analytics", records)


def synth_product_usage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = FEED_SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write a synthetic product feed, with usage driven by company health, as CSV."""
    raw = RawTables(spark, input_dir)
    records = feeds.generate_product_usage(
        raw["crm_contacts"], raw["crm_accounts"], seed, as_of
    )
    return _deliver(Store(spark, output_dir), "product_usage", records)


def synth_firmographic(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = FEED_SEED,
) -> DataFrame:
    """Write synthetic vendor profiles with known name variants as CSV."""
    profiles = feeds.generate_firmographics(
        RawTables(spark, input_dir)["crm_accounts"], seed
    )
    return _deliver(Store(spark, output_dir), "firmographic_enrichment", profiles)


def synth_raw_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = CRM_SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate all full-refresh inputs from the account table and return their row counts.

    Each run writes a new directory, which other jobs can use as input. Its location is recorded
    only after all tables have been written.
    """
    store = Store(spark, output_dir)
    target = RawTables(spark, store.path(f"synthetic/raw/{uuid4().hex}"))
    tables = generate_raw_tables(
        RawTables(spark, input_dir)["crm_accounts"], seed, as_of
    )

    def write_and_count(name: str) -> DataFrame:
        tables[name].write.parquet(target.path(name))
        return target[name].selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count"
        )

    row_counts = stack(parallel_map(spark, write_and_count, tables))
    store.record("synthetic/raw", {"location": target.location, "seed": seed})
    return row_counts


def _deliver(store: Store, name: str, records: DataFrame) -> DataFrame:
    """Write the records as CSV and return them without rereading, as CSV turns '' into null."""
    records = materialize(records)
    store.table(f"synthetic/{name}", CSV).replace(records)
    return records
