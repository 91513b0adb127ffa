"""Synthetic contacts, opportunities and cases for an account table of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.companies import website_host
from accountloom.functions.crm import (
    DEPARTMENT_BY_TITLE,
    PROBABILITY_BY_STAGE,
    department_for_title,
    is_open_deal,
    probability_for_stage,
)
from accountloom.functions.draws import Draws
from accountloom.functions.lookups import recode
from accountloom.functions.people import company_email, mailbox_name
from accountloom.operators.sampling import sample_per_group
from accountloom.synthetic import words

MAX_DEAL_NAME_LENGTH = 120

# Case field values. Listing a value twice doubles its sampling weight.
CASE_PRIORITIES = ("Low", "Medium", "Medium", "High", "High")
CASE_STATUSES = ("New", "Working", "Escalated", "Closed", "Closed")
CASE_ORIGINS = ("Web", "Phone", "Email")


def generate_contacts(accounts: DataFrame, seed: int) -> DataFrame:
    """Generate two (40%) or three contacts with distinct titles per account with a website host."""

    def generate_name(contact_no: Column) -> Column:
        draws = Draws(seed, "account_id", contact_no)
        return F.struct(
            draws.pick("first name", words.FIRST_NAMES).alias("first_name"),
            draws.pick("last name", words.LAST_NAMES).alias("last_name"),
        )

    account_draws = Draws(seed, "account_id")
    contact_draws = Draws(seed, "account_id", "contact_no")
    num_contacts = F.when(account_draws.chance("three contacts", 60), 3).otherwise(2)
    contacts_by_account = accounts.select(
        "account_id",
        website_host("website").alias("host"),
        account_draws.shuffled("titles", list(DEPARTMENT_BY_TITLE)).alias("titles"),
        F.transform(F.sequence(F.lit(1), num_contacts), generate_name).alias("names"),
    )
    contacts = (
        contacts_by_account.filter("host IS NOT NULL")
        .selectExpr("*", "posexplode(names) AS (place, name)")
        .selectExpr(
            "*",
            "place + 1 AS contact_no",
            "titles[place] AS title",
            "size(filter(names, (other, i) -> i <= place AND other = name)) AS holder_no",
        )
    )
    mailbox = mailbox_name("name.first_name", "name.last_name")
    phone = F.format_string(
        "(555) %d-%d",
        contact_draws.between("exchange", 200, 999),
        contact_draws.between("line", 1000, 9999),
    )
    return contacts.select(
        "account_id",
        "contact_no",
        "name.first_name",
        "name.last_name",
        "title",
        department_for_title("title").alias("department"),
        company_email(mailbox, "holder_no", "host").alias("email"),
        phone.alias("phone"),
    )


def generate_opportunities(accounts: DataFrame, seed: int, as_of: date) -> DataFrame:
    """Generate one (40%) or two opportunities per account, each in a random stage."""
    num_deals = F.when(Draws(seed, "account_id").chance("two deals", 60), 2).otherwise(
        1
    )
    draws = Draws(seed, "account_id", "opportunity_no")
    deals = accounts.withColumn(
        "opportunity_no", F.explode(F.sequence(F.lit(1), num_deals))
    )
    deals = deals.withColumn(
        "stage_name", draws.pick("stage", list(PROBABILITY_BY_STAGE))
    )
    deal_name = F.format_string(
        "%s - %s (%s)",
        F.coalesce("account_name", F.lit("")),
        _pick_by_industry(draws, "deal type", words.DEAL_TYPES, words.OTHER_DEAL_TYPES),
        F.substring_index("stage_name", "/", 1),
    )
    days_to_close = F.when(is_open_deal(), draws.between("close", -30, 90)).otherwise(
        draws.between("close", -180, -5)
    )
    return deals.select(
        "account_id",
        "opportunity_no",
        F.substring(deal_name, 1, MAX_DEAL_NAME_LENGTH).alias("opportunity_name"),
        "stage_name",
        (draws.between("amount", 50, 500).cast("bigint") * 1000).alias("amount"),
        F.date_add(F.lit(as_of), days_to_close).alias("close_date"),
        probability_for_stage("stage_name").alias("probability"),
    )


def generate_cases(accounts: DataFrame, contacts: DataFrame, seed: int) -> DataFrame:
    """Generate a case for about 72% of accounts, raised by a random account contact, if any."""
    draws = Draws(seed, "account_id")
    reporters = sample_per_group(contacts, "account_id", "contact_id", 1, seed)
    subject = _pick_by_industry(
        draws, "subject", words.CASE_SUBJECTS, words.OTHER_CASE_SUBJECTS
    )
    return (
        accounts.filter(draws.below("has case", 25) < 18)
        .join(reporters.select("account_id", "contact_id"), "account_id", "left")
        .select(
            "account_id",
            "contact_id",
            subject.alias("subject"),
            draws.pick("priority", CASE_PRIORITIES).alias("priority"),
            draws.pick("status", CASE_STATUSES).alias("status"),
            draws.pick("origin", CASE_ORIGINS).alias("origin"),
        )
    )


def _pick_by_industry(
    draws: Draws,
    salt: str,
    options: Mapping[str, Sequence[str]],
    defaults: Sequence[str],
) -> Column:
    candidates = recode("industry", options, defaults)
    return F.get(candidates, draws.below(salt, F.size(candidates)).cast("int"))
