"""Jobs that build and maintain the canonical model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from accountloom.model import checks, fields, profiles
from accountloom.model.mapping import MAPPINGS, SourceMapping, read_sources
from accountloom.model.specs import CUSTOM_MODELS, ModelSpec, publish_model
from accountloom.operators.groups import get_latest_records
from accountloom.operators.joins import stack
from accountloom.session import parallel_map
from accountloom.sources.raw import RawTables
from accountloom.sources.schemas import FEEDS, Feed
from accountloom.sources.store import Store


def raw_to_model_mapping(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    mappings: Sequence[SourceMapping] = MAPPINGS,
) -> DataFrame:
    """Map the seven raw tables to the model, with lineage, and profile every stored field."""
    sources = read_sources(RawTables(spark, input_dir), mappings)
    store = Store(spark, output_dir)

    def write_model(mapping: SourceMapping) -> tuple[ModelSpec, DataFrame]:
        model_df = mapping.apply(sources[mapping.source_object])
        return mapping.spec, store.publish(f"model/{mapping.spec.name}", model_df)

    return checks.profile_fields(parallel_map(spark, write_model, mappings))


def custom_models_deploy(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the three custom model tables if they do not exist, and report spec mismatches."""
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)

    def deploy(feed: Feed) -> DataFrame:
        latest_df = get_latest_records(raw[feed.name], feed.key)
        return publish_model(store, CUSTOM_MODELS[feed.name], latest_df).summary()

    outcomes = stack(parallel_map(spark, deploy, FEEDS))
    return outcomes.selectExpr("*", "size(mismatches) = 0 AS passed")


def model_row_checks(
    spark: SparkSession, input_dir: str, mappings: Sequence[SourceMapping] = MAPPINGS
) -> DataFrame:
    """Count the blank keys, duplicate keys and failed casts that each mapping would produce."""
    sources = read_sources(RawTables(spark, input_dir), mappings)
    return stack(
        checks.count_mapping_violations(mapping, sources[mapping.source_object])
        for mapping in mappings
    )


def contact_profile_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the extract and change feed into the stored profiles, keeping the latest version."""
    contacts, updates = RawTables(spark, input_dir).several(
        "crm_contacts", "crm_contact_updates"
    )
    table = profiles.contact_profiles(Store(spark, output_dir))
    return profiles.with_merge_outcome(
        profiles.merge_contacts(table, contacts, updates), contacts
    )


def contact_department(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive a standard department for every contact from the job title."""
    return fields.standardize_departments(RawTables(spark, input_dir)["crm_contacts"])


def opportunity_stage_probability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive each opportunity's standard win probability and weighted amount from its stage."""
    return fields.standardize_probabilities(
        RawTables(spark, input_dir)["crm_opportunities"]
    )


def contact_unique_emails(spark: SparkSession, input_dir: str) -> DataFrame:
    """Generate a first.last company email for every contact, numbering duplicates."""
    raw = RawTables(spark, input_dir)
    return fields.generate_company_emails(raw["crm_contacts"], raw["crm_accounts"])


def contacts_by_account(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collect the contact ids of each account into one list."""
    raw = RawTables(spark, input_dir)
    return fields.collect_contact_ids(raw["crm_accounts"], raw["crm_contacts"])


def contacts_by_account_paged(
    spark: SparkSession, input_dir: str, page_size: int = 200
) -> DataFrame:
    """Collect the contact ids of each account into pages, for accounts too large for one list."""
    raw = RawTables(spark, input_dir)
    return fields.paginate_contact_ids(
        raw["crm_accounts"], raw["crm_contacts"], page_size
    )
