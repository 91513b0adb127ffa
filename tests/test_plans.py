"""Tests for the full refresh, the readiness check and the CLI."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from accountloom.dates import AS_OF
from accountloom.model.jobs import contact_profile_upsert
from accountloom.plans import jobs, refresh
from accountloom.plans.refresh import IncompleteRefreshError, Refresh
from accountloom.registry import summary
from accountloom.sources.raw import InputSchemaError, RawTables
from tests.rows import EARLIER_SNAPSHOT, account, case, contact, usage
from tests.support import write_tables


def test_full_refresh_excludes_rows_after_as_of_date(spark, raw_of):
    raw = raw_of(
        crm_accounts=[account("a")],
        crm_contacts=[contact("c", "a", "c@a.example")],
        product_usage=[
            usage("c@a.example", 50, **EARLIER_SNAPSHOT),
            usage("c@a.example", 100),
        ],
        crm_cases=[case("a", created_at=datetime(2025, 3, 2))],
    )
    assert (
        jobs.full_refresh(spark, raw.location, as_of=date(2025, 3, 1))
        .first()
        .health_score
        == 40
    )


def test_full_refresh_starts_new_run_when_input_changes(spark, tmp_path, store):
    input_dir = write_tables(tmp_path / "raw", crm_accounts=[{}])
    assert jobs.full_refresh(spark, input_dir, store.location).count() == 1
    write_tables(tmp_path / "raw", crm_accounts=[{}, {}])
    assert jobs.full_refresh(spark, input_dir, store.location).count() == 2


def test_full_refresh_writes_nothing_on_input_schema_mismatch(spark, tmp_path, store):
    input_dir = Path(write_tables(tmp_path / "raw"))
    (input_dir / "crm_cases.parquet").write_bytes(
        (input_dir / "crm_accounts.parquet").read_bytes()
    )
    with pytest.raises(InputSchemaError, match="crm_cases.case_id"):
        jobs.full_refresh(spark, str(input_dir), store.location)
    assert not Path(store.location).exists()


def test_verify_raises_on_missing_table(spark, small_dir, store):
    with pytest.raises(IncompleteRefreshError, match="model/account"):
        Refresh(RawTables(spark, small_dir), store, AS_OF).verify()
