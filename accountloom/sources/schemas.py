"""Schema definitions for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Fields = Mapping[str, str]
"""An ordered mapping of column names to Spark SQL types."""


def to_ddl(fields: Fields) -> str:
    """Convert fields to a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


@dataclass(frozen=True)
class Feed:
    """An external feed, defined by its table name, key column and payload fields."""

    name: str
    key: str
    fields: Fields

    @property
    def file_name(self) -> str:
        """The file name used for CSV uploads of this feed."""
        return f"{self.name}.csv"

    @property
    def delivered_fields(self) -> Fields:
        """The payload fields plus ingestion metadata columns."""
        return {
            "record_id": "bigint",
            **self.fields,
            "snapshot_date": "date",
            "received_at": "timestamp_ntz",
        }


WEB = Feed(
    "web_analytics",
    key="user_email",
    fields={
        "user_email": "string",
        "company_domain": "string",
        "page_views_30d": "int",
        "product_pages_viewed": "int",
        "demo_page_visits": "int",
        "avg_session_minutes": "double",
        "last_visit_date": "date",
    },
)
PRODUCT = Feed(
    "product_usage",
    key="user_email",
    fields={
        "user_email": "string",
        "company_domain": "string",
        "account_id_external": "string",
        "feature_adoption_score": "int",
        "api_calls_30d": "int",
        "active_users": "int",
        "last_login_date": "date",
        "data_volume_gb": "double",
    },
)
FIRMOGRAPHIC = Feed(
    "firmographic_enrichment",
    key="domain",
    fields={
        "company_name": "string",
        "domain": "string",
        "employee_count": "int",
        "annual_revenue_estimate": "bigint",
        "funding_stage": "string",
        "tech_stack_tags": "string",
    },
)
FEEDS = (WEB, PRODUCT, FIRMOGRAPHIC)

# Feed columns reported as a person's activity.
WEB_ACTIVITY_COLUMNS = ("page_views_30d", "demo_page_visits", "last_visit_date")
PRODUCT_ACTIVITY_COLUMNS = (
    "feature_adoption_score",
    "api_calls_30d",
    "last_login_date",
)

CONTACT_FIELDS = {
    "contact_id": "string",
    "account_id": "string",
    "first_name": "string",
    "last_name": "string",
    "title": "string",
    "email": "string",
    "phone": "string",
    "department": "string",
    "modified_at": "timestamp_ntz",
}

RAW_TABLES: Mapping[str, Fields] = {
    "crm_accounts": {
        "account_id": "string",
        "account_name": "string",
        "website": "string",
        "industry": "string",
        "number_of_employees": "int",
        "annual_revenue": "bigint",
        "description": "string",
        "phone": "string",
    },
    "crm_contacts": CONTACT_FIELDS,
    "crm_contact_updates": {
        "update_id": "bigint",
        **CONTACT_FIELDS,
        "received_at": "timestamp_ntz",
    },
    "crm_opportunities": {
        "opportunity_id": "string",
        "account_id": "string",
        "opportunity_name": "string",
        "stage_name": "string",
        "amount": "bigint",
        "close_date": "date",
        "probability": "int",
        "description": "string",
        "created_at": "timestamp_ntz",
    },
    "crm_cases": {
        "case_id": "string",
        "account_id": "string",
        "contact_id": "string",
        "subject": "string",
        "description": "string",
        "priority": "string",
        "status": "string",
        "origin": "string",
        "created_at": "timestamp_ntz",
    },
    **{feed.name: feed.delivered_fields for feed in FEEDS},
    "activity_events": {
        "event_id": "bigint",
        "user_email": "string",
        "company_domain": "string",
        "channel": "string",
        "event_type": "string",
        "page_path": "string",
        "feature": "string",
        "api_calls": "int",
        "event_time": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "upload_files": {
        "file_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "file_text": "string",
    },
    "account_grants": {
        "grant_id": "bigint",
        "reader_id": "bigint",
        "account_id": "string",
        "readable_fields": "array<string>",
    },
    "agent_responses": {
        "response_id": "bigint",
        "reader_id": "bigint",
        "agent_action": "string",
        "account_id": "string",
        "responded_at": "timestamp_ntz",
        "citations": "array<struct<record_id:string,field_name:string,cited_value:string>>",
    },
}
