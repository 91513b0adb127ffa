"""Tests for schema drift: input Parquet files that differ from the declared schema."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from accountloom.health.jobs import account_health_score
from accountloom.identity.jobs import contact_points
from accountloom.model.jobs import model_row_checks, raw_to_model_mapping
from accountloom.model.mapping import override_source_columns
from accountloom.plans.jobs import full_refresh, mapped_scores_publish
from accountloom.streaming.jobs import stream_score_refresh
from tests.rows import EARLIER_SNAPSHOT, account, contact, visits
from tests.support import write_tables

RENAMED_COLUMNS = {
    "crm_contacts": {"email": "mail"},
    "crm_opportunities": {"stage_name": "stage"},
    "web_analytics": {"snapshot_date": "day"},
}
MAPPINGS = override_source_columns(
    {
        "individual": {"contact_email": "mail"},
        "sales_order": {"status": "stage"},
        "web_analytics": {"snapshot_date": "day"},
    }
)


def rewrite_table(input_dir: str, table_name: str, transform) -> None:
    path = Path(input_dir, f"{table_name}.parquet")
    pq.write_table(transform(pq.read_table(path)), path)


def test_as_of_filter_applies_to_renamed_snapshot_column(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        crm_accounts=[account("a")],
        crm_contacts=[contact("c", "a", "c@a.example")],
        web_analytics=[
            visits("c@a.example", 250, **EARLIER_SNAPSHOT),
            visits("c@a.example", 500),
        ],
    )
    rewrite_table(
        input_dir,
        "web_analytics",
        lambda table: table.rename_columns(RENAMED_COLUMNS["web_analytics"]),
    )
    mappings = override_source_columns(
        {"web_analytics": RENAMED_COLUMNS["web_analytics"]}
    )
    result_df = full_refresh(
        spark, input_dir, as_of=EARLIER_SNAPSHOT["snapshot_date"], mappings=mappings
    )
    assert result_df.first().health_score == 25


def test_row_checks_count_unparseable_value_as_failed_cast(spark, tmp_path):
    input_dir = write_tables(tmp_path, crm_accounts=[{}] * 3)
    string_column = "annual_revenue", pa.array(["12", "twelve", None])
    rewrite_table(
        input_dir, "crm_accounts", lambda table: table.drop_columns("annual_revenue")
    )
    rewrite_table(
        input_dir, "crm_accounts", lambda table: table.append_column(*string_column)
    )
    result = model_row_checks(spark, input_dir).filter("model_name = 'account'").first()
    assert (result.row_count, result.failed_casts, result.passed) == (3, 1, False)
