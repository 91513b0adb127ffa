"""Synthetic feeds derived from CRM data, so every record has a known ground-truth identity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.companies import website_host
from accountloom.functions.draws import Draws
from accountloom.functions.text import is_filled
from accountloom.operators.groups import first_per_key
from accountloom.operators.joins import skew_join
from accountloom.operators.numbering import number_rows
from accountloom.synthetic import words
from accountloom.synthetic.cohorts import select_product_cohort, select_web_cohort

Range = tuple[int, int]

# Job titles that get more product page views and demo visits.
TECHNICAL_TITLES = (
    "CTO",
    "VP of Engineering",
    "Head of Data",
    "Data Engineer",
    "Solutions Architect",
    "IT Director",
)

# The funding stages that the vendor reports, earliest first.
FUNDING_STAGES = (
    "Seed",
    "Series A",
    "Series B",
    "Series C",
    "Growth",
    "Public",
    "Private",
)

HEALTHY_COMPANY_PERCENT = 70
VARIED_NAME_PERCENT = 20
FIRST_EXTERNAL_ID = 10_000


def generate_web_analytics(
    contacts: DataFrame, accounts: DataFrame, seed: int, as_of: date
) -> DataFrame:
    """Generate a web analytics record for each user in the web cohort."""
    users = select_web_cohort(
        _deduplicate_by_email(contacts), "user_email", seed
    ).filter("selected")
    draws = Draws(seed, "user_email")
    is_technical = F.col("title").isin(*TECHNICAL_TITLES)
    return _with_domain(users, accounts).select(
        "user_email",
        "company_domain",
        draws.between("page views", 20, 300).alias("page_views_30d"),
        _conditional_random_int(draws, "pages", is_technical, (5, 15), (1, 8)).alias(
            "product_pages_viewed"
        ),
        _conditional_random_int(draws, "demos", is_technical, (1, 5), (0, 2)).alias(
            "demo_page_visits"
        ),
        (draws.between("session length", 15, 120) / 10).alias("avg_session_minutes"),
        F.date_sub(F.lit(as_of), draws.between("last visit", 0, 30)).alias(
            "last_visit_date"
        ),
    )


def generate_product_usage(
    contacts: DataFrame, accounts: DataFrame, seed: int, as_of: date
) -> DataFrame:
    """Generate a record per user in the product cohort, with usage driven by company health."""
    users = select_product_cohort(
        _deduplicate_by_email(contacts), "contact_id", seed
    ).filter("selected")
    users = _with_domain(users, accounts).select("user_email", "company_domain")
    companies = users.groupBy("company_domain").agg(
        F.count("*").cast("int").alias("active_users")
    )
    companies = number_rows(companies, ["company_domain"], "company_no")

    draws = Draws(seed, "user_email")
    is_healthy = Draws(seed, "company_domain").chance(
        "healthy", HEALTHY_COMPANY_PERCENT
    )
    days_since_login = _conditional_random_int(
        draws, "last login", is_healthy, (0, 7), (14, 60)
    )
    return skew_join(users, companies, "company_domain").select(
        "user_email",
        "company_domain",
        F.expr(
            f"'EXT-' || (company_no - 1 + {FIRST_EXTERNAL_ID}) AS account_id_external"
        ),
        _conditional_random_int(
            draws, "adoption", is_healthy, (60, 95), (15, 45)
        ).alias("feature_adoption_score"),
        _conditional_random_int(
            draws, "calls", is_healthy, (500, 5000), (10, 300)
        ).alias("api_calls_30d"),
        "active_users",
        F.date_sub(F.lit(as_of), days_since_login).alias("last_login_date"),
        (draws.between("data volume", 5, 500) / 10).alias("data_volume_gb"),
    )


def generate_firmographics(accounts: DataFrame, seed: int) -> DataFrame:
    """Generate a vendor profile for each account with a name, a website host and employees.

    Some profiles use a variant of the account name.
    """
    draws = Draws(seed, "account_id")
    name_variants = F.expr(
        "array(account_name || ' Inc.', account_name || ' LLC',"
        " upper(account_name), replace(account_name, ' ', '  '))"
    )
    sampled_variant = F.get(name_variants, draws.between("variation", 0, 3))
    name_override = F.when(
        draws.chance("varied name", VARIED_NAME_PERCENT), sampled_variant
    )
    headcount = F.col("number_of_employees")
    revenue_per_employee = draws.between("revenue", 150_000, 250_000).cast("bigint")
    return (
        accounts.withColumn("domain", website_host("website"))
        .filter(
            "domain IS NOT NULL AND account_name IS NOT NULL AND number_of_employees > 0"
        )
        .select(
            "account_id",
            "domain",
            F.coalesce(name_override, "account_name").alias("company_name"),
            F.coalesce(
                F.try_add(headcount, draws.between("staff", -20, 50)), headcount
            ).alias("employee_count"),
            (headcount * revenue_per_employee).alias("annual_revenue_estimate"),
            draws.pick("funding", FUNDING_STAGES).alias("funding_stage"),
            draws.pick("stack", words.TECH_STACKS).alias("tech_stack_tags"),
        )
    )


def _deduplicate_by_email(contacts: DataFrame) -> DataFrame:
    """Keep the first contact by ID for each non-blank email, comparing emails exactly."""
    with_email = contacts.filter(is_filled("email")).withColumnRenamed(
        "email", "user_email"
    )
    return first_per_key(with_email, "user_email", ["contact_id"])


def _with_domain(users: DataFrame, accounts: DataFrame) -> DataFrame:
    domains = accounts.select(
        "account_id", website_host("website").alias("company_domain")
    )
    return skew_join(users, domains, "account_id", "left").fillna(
        {"company_domain": ""}
    )


def _conditional_random_int(
    draws: Draws, salt: str, condition: Column, true_range: Range, default_range: Range
) -> Column:
    """Draw an integer from ``true_range`` if the condition holds, else from ``default_range``."""
    value_if_true = F.when(condition, draws.between(salt, *true_range))
    return value_if_true.otherwise(draws.between(salt, *default_range))
