"""CRM reference data and expressions for industries, job titles, deal stages and case statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountloom.functions.lookups import recode
from accountloom.functions.text import ColumnOrName, as_column

# The most common account industries.
INDUSTRIES = (
    "Financial Services",
    "Healthcare",
    "Retail",
    "Manufacturing",
    "Technology",
)

# Standard job titles mapped to their departments.
DEPARTMENT_BY_TITLE = {
    "CTO": "Engineering",
    "VP of Engineering": "Engineering",
    "Solutions Architect": "Engineering",
    "Head of Data": "Data",
    "Director of Analytics": "Data",
    "Data Engineer": "Data",
    "Chief Data Officer": "Data",
    "VP of Sales": "Sales",
    "Head of Customer Success": "Customer Success",
    "Director of Product": "Product",
    "IT Director": "IT",
}
DEFAULT_DEPARTMENT = "General"

# Deal stages in pipeline order, mapped to their standard win probability in percent.
PROBABILITY_BY_STAGE = {
    "Prospecting": 10,
    "Qualification": 20,
    "Needs Analysis": 30,
    "Value Proposition": 50,
    "Proposal/Price Quote": 65,
    "Negotiation/Review": 80,
    "Closed Won": 100,
    "Closed Lost": 0,
}
DEFAULT_PROBABILITY = 50
WON_STAGE = "Closed Won"
CLOSED_STAGES = ("Closed Won", "Closed Lost")
LATE_STAGES = ("Proposal/Price Quote", "Negotiation/Review")


def department_for_title(title: ColumnOrName = "title") -> Column:
    """Map a job title to its standard department."""
    return recode(title, DEPARTMENT_BY_TITLE, DEFAULT_DEPARTMENT)


def probability_for_stage(stage: ColumnOrName = "stage_name") -> Column:
    """Map a deal stage to its standard win probability, in percent."""
    return recode(stage, PROBABILITY_BY_STAGE, DEFAULT_PROBABILITY)


def is_open_deal(stage: ColumnOrName = "stage_name") -> Column:
    """Filter condition for deals with a non-null stage that is not closed."""
    return ~as_column(stage).isin(*CLOSED_STAGES)


def is_open_case(status: ColumnOrName = "status") -> Column:
    """Filter condition for cases with a non-null status that is not closed, including escalated."""
    return as_column(status) != "Closed"


def is_escalated(status: ColumnOrName = "status") -> Column:
    """Filter condition for escalated cases."""
    return as_column(status) == "Escalated"


def industry_label(industry: ColumnOrName = "industry") -> Column:
    """Return the industry label for reports, replacing null with ``Unknown``."""
    return F.coalesce(industry, F.lit("Unknown"))
