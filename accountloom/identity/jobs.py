"""Jobs that resolve identities across sources and audit the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountloom.identity import audits, coverage
from accountloom.identity.incremental import get_id_changes, relink
from accountloom.identity.parties import (
    build_all_parties,
    build_email_contact_points,
    split_shared_mailboxes,
)
from accountloom.identity.points import (
    RULESETS,
    Ruleset,
    build_contact_points,
    resolve_contact_points,
)
from accountloom.identity.profiles import unified_profiles
from accountloom.identity.resolution import (
    resolve_by_exact_email,
    resolve_by_rules,
    with_party_count,
)
from accountloom.model.profiles import contact_profiles, merge_contacts
from accountloom.operators.joins import stack
from accountloom.session import parallel_map
from accountloom.sources.raw import RawTables
from accountloom.sources.scratch import materialize
from accountloom.sources.store import Store


def contact_points(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the email contact points of the CRM and both feeds, with IDs unique across sources."""
    points = build_email_contact_points(
        build_all_parties(*_read_people_tables(spark, input_dir))
    )
    return Store(spark, output_dir).publish("contact_points", points)


def shared_mailbox_filter(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return personal contact points and write shared mailboxes to a separate table."""
    points = build_email_contact_points(
        build_all_parties(*_read_people_tables(spark, input_dir))
    )
    personal_points, shared_points = split_shared_mailboxes(points)
    Store(spark, output_dir).publish("shared_mailbox_points", shared_points)
    return personal_points


def identity_resolution_exact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unify contacts, web visitors and product users by exact email.

    Reports the identity count and the matches per feed, and warns if a feed has no matches.
    """
    store = Store(spark, output_dir)
    parties = build_all_parties(*_read_people_tables(spark, input_dir))
    links = store.publish("exact_identity_links", resolve_by_exact_email(parties))
    audits.report_resolution(store, links)
    return links


def identity_resolution_ruleset(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve identities by transitive matching on normalized emails and phones.

    Shared mailboxes, placeholders and switchboard numbers are excluded from matching. If connected
    components does not converge, the job fails and publishes nothing.
    """
    links = with_party_count(
        resolve_by_rules(build_all_parties(*_read_people_tables(spark, input_dir)))
    )
    links = links.select("party_id", "unified_id", "party_count")
    return Store(spark, output_dir).publish("identity_links", links)


def contact_point_resolution(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rulesets: Sequence[Ruleset] = RULESETS,
) -> DataFrame:
    """Resolve identities under each ruleset, using all current and historical emails and phones.

    Publishes the contact points, plus each ruleset's links and matches per source. If connected
    components fails to converge for any ruleset, no links are published.
    """
    contacts, web, product = _read_people_tables(spark, input_dir)
    contact_versions = stack(
        [contacts, RawTables(spark, input_dir)["crm_contact_updates"]]
    )
    parties = materialize(build_all_parties(contact_versions, web, product))
    store = Store(spark, output_dir)
    points = store.publish("party_contact_points", build_contact_points(parties))
    ruleset_links = parallel_map(
        spark,
        lambda ruleset: resolve_contact_points(parties, points, ruleset),
        rulesets,
    )

    def publish_links(ruleset: Ruleset, links: DataFrame) -> DataFrame:
        stored_links = store.publish(f"point_links/{ruleset.name}", links)
        audits.report_resolution(
            store, stored_links, f"point_resolution/{ruleset.name}"
        )
        columns = ("party_id", "unified_id", "party_count", "point_count")
        return stored_links.select(F.lit(ruleset.name).alias("ruleset"), *columns)

    return stack(
        parallel_map(
            spark, lambda pair: publish_links(*pair), zip(rulesets, ruleset_links)
        )
    )


def identity_incremental_update(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored links from a batch and return the unified ID changes.

    The first run initializes the links from the CRM extract. Updates then pick up changed contacts,
    new contacts and new feed emails. The change table keeps each party's latest ID change, so
    reprocessing the same batch is idempotent for both tables.
    """
    contacts, web, product = _read_people_tables(spark, input_dir)
    store = Store(spark, output_dir)
    links_table = store.upserts("maintained_identity_links", ["party_id"])
    changes_table = store.upserts("identity_changes", ["party_id"])
    if not links_table.exists():
        links_table.replace(resolve_by_rules(build_all_parties(contacts, web, product)))

    updates = RawTables(spark, input_dir)["crm_contact_updates"]
    current_contacts = merge_contacts(contact_profiles(store), contacts, updates)
    updated_links = materialize(
        relink(links_table.read(), build_all_parties(current_contacts, web, product))
    )
    # Write ID changes first: once the links are updated, a rerun can no longer detect them.
    changes_table.upsert(get_id_changes(updated_links))
    links_table.upsert(updated_links.drop("old_unified_id"))
    return changes_table.read()


def unified_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each resolved identity's CRM, web and product records into one profile."""
    tables = _read_people_tables(spark, input_dir)
    profiles = unified_profiles(resolve_by_rules(build_all_parties(*tables)), *tables)
    return Store(spark, output_dir).publish("unified_profiles", profiles)


def identity_match_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each feed snapshot's CRM match rate, and alert on zero or falling rates."""
    store = Store(spark, output_dir)
    rates = store.publish(
        "match_rates", audits.match_rates(*_read_people_tables(spark, input_dir))
    )
    store.publish("match_rate_alerts", rates.filter("zero_matches OR rate_dropped"))
    return rates


def identity_overmerge_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """List resolved identities that contain multiple contacts, to detect false merges."""
    contacts, web, product = _read_people_tables(spark, input_dir)
    return audits.find_merged_contacts(
        resolve_by_rules(build_all_parties(contacts, web, product)), contacts
    )


def duplicate_contact_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find contacts in the same account whose names are equal or differ by a single typo."""
    return audits.find_duplicate_contacts(RawTables(spark, input_dir)["crm_contacts"])


def source_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many contacts the web and product feeds cover, including their overlap."""
    return coverage.summarize_coverage(*_read_people_tables(spark, input_dir))


def coverage_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the contacts missing from each feed and the feed emails that match no contact."""
    return coverage.find_coverage_gaps(*_read_people_tables(spark, input_dir))


def unknown_people_at_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find visitors and users who work at a known account but are missing from the CRM."""
    accounts = RawTables(spark, input_dir)["crm_accounts"]
    return coverage.find_unknown_people(
        accounts, *_read_people_tables(spark, input_dir)
    )


def _read_people_tables(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return RawTables(spark, input_dir).several(
        "crm_contacts", "web_analytics", "product_usage"
    )
