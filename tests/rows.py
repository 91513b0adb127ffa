"""Factories for raw rows used in hand-computed test cases. All data is synthetic."""

from __future__ import annotations

from datetime import date

EARLIER_SNAPSHOT = {"snapshot_date": date(2025, 3, 1)}
"""Override that assigns a feed row to the snapshot preceding the default one."""


def account(account_id, name=None, website=None, **more):
    return {"account_id": account_id, "account_name": name, "website": website, **more}


def contact(contact_id, account_id=None, email=None, name=None, **more):
    name_fields = (
        dict(zip(("first_name", "last_name"), name.split("/"))) if name else {}
    )
    return {
        "contact_id": contact_id,
        "account_id": account_id,
        "email": email,
        **name_fields,
        **more,
    }


def case(account_id, status="Escalated", **more):
    return {"account_id": account_id, "status": status, **more}


def deal(account_id, stage="Qualification", probability=None, amount=None, **more):
    fields = {"stage_name": stage, "probability": probability, "amount": amount}
    return {"account_id": account_id, **fields, **more}


def visits(email, views=None, demos=None, **more):
    return {
        "user_email": email,
        "page_views_30d": views,
        "demo_page_visits": demos,
        **more,
    }


def usage(email, adoption=None, login=None, **more):
    fields = {"feature_adoption_score": adoption, "last_login_date": login}
    return {"user_email": email, **fields, **more}


def vendor(domain, name=None, **more):
    return {"domain": domain, "company_name": name, **more}


def view(event_id, email, page_path, event_time, **more):
    event = {
        "event_id": event_id,
        "user_email": email,
        "page_path": page_path,
        "event_time": event_time,
    }
    return {"event_type": "page_view", **event, **more}
