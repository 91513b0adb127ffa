"""Tests that streaming output is independent of batch boundaries, batch order and restarts."""

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from accountloom.health.signals import AccountBook
from accountloom.sources.raw import RawTables
from accountloom.sources.tables import HistoryTable, UpsertTable
from accountloom.streaming import jobs
from accountloom.streaming.profiles import CompanyProfiles
from accountloom.streaming.runner import catch_up, start, stream_folder
from accountloom.streaming.scores import SCORE_STREAMS, LiveScores, tagged_changes
from accountloom.streaming.state import StateTable
from tests.support import arrow_table, to_multiset, read_reports

# Maps each job to its streaming source tables and the sink table used for fault injection.
STREAMS = {
    jobs.stream_profile_upsert: (
        ["firmographic_enrichment"],
        "store/streamed_company_profiles",
    ),
    jobs.stream_engagement_append: (["activity_events"], "store/event_history"),
    jobs.stream_activity_30d: (["activity_events"], "store/activity_counters"),
    jobs.stream_identity_links: (["activity_events"], "store/streamed_identity_links"),
    jobs.stream_escalation_alerts: (
        ["crm_cases", "activity_events"],
        "store/escalation_alerts",
    ),
    jobs.stream_score_refresh: (
        ["web_analytics", "product_usage", "crm_contact_updates"],
        "store/live_scores",
    ),
}


def write_file_atomically(input_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table's directory."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def inject_write_failures(monkeypatch, path_suffix: str) -> None:
    """Inject a failure just before a table's second write and another just after its retry."""
    call_counter = count(1)

    def wrap_with_failures(write):
        def wrapper(table, *args):
            call_number = (
                next(call_counter) if table.path.endswith(path_suffix) else None
            )
            result = write(table, *args) if call_number != 2 else None
            if call_number in (2, 3):
                raise RuntimeError("stopped on purpose")
            return result

        return wrapper

    for table_cls in (StateTable, UpsertTable):
        monkeypatch.setattr(table_cls, "upsert", wrap_with_failures(table_cls.upsert))
    monkeypatch.setattr(HistoryTable, "append", wrap_with_failures(HistoryTable.append))


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_empty_stream_can_be_resumed(spark, empty_dir, store, job):
    for _ in range(2):
        assert job(spark, empty_dir, store.location).isEmpty()


def test_single_file_is_split_into_multiple_micro_batches(spark, small_dir, store):
    jobs.stream_identity_links(spark, small_dir, store.location)
    rates = read_reports(store, "stream_match_rates")
    assert len(rates) >= 3
    assert all(
        rate["match_pct"] == 100 * rate["matched"] // rate["emails"] for rate in rates
    )


@pytest.mark.parametrize("is_folder", [True, False])
def test_catch_up_processes_only_new_rows(spark, tmp_path, store, is_folder):
    table_name = "firmographic_enrichment"
    batch_sizes = []
    consumer = SimpleNamespace(
        name="counter", apply=lambda df, _: batch_sizes.append(df.count()), read=list
    )
    rows = [{"record_id": record_id} for record_id in range(31)]
    for start_index, end_index in [(0, 30), (30, 31)]:
        if is_folder:
            write_file_atomically(tmp_path, table_name, rows[start_index:end_index])
        else:
            pq.write_table(
                arrow_table(table_name, rows[:end_index]),
                tmp_path / f"{table_name}.parquet",
            )
        catch_up(RawTables(spark, str(tmp_path)), [table_name], consumer, store)
    assert batch_sizes == ([30, 1] if is_folder else [10, 10, 10, 1])
    assert Path(store.path("replays")).exists() != is_folder


def test_running_stream_ingests_new_files(spark, tmp_path, store):
    table_name = "firmographic_enrichment"
    profiles = CompanyProfiles(store)
    write_file_atomically(
        tmp_path,
        table_name,
        [{"record_id": 5, "domain": "a.example", "company_name": "New"}],
    )
    stream_df = stream_folder(
        spark, str(tmp_path / f"{table_name}.parquet"), table_name
    )
    query = start(stream_df, profiles, store, processingTime="200 milliseconds")
    try:
        query.processAllAvailable()
        stale_record = {"record_id": 4, "domain": " A.example", "company_name": "Old"}
        write_file_atomically(
            tmp_path, table_name, [stale_record, {"record_id": 6, "domain": " "}]
        )
        # Wait twice: the first call may return after a listing that began before the file existed.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(profiles.read().select("domain", "company_name")) == to_multiset(
        [("a.example", "New")]
    )
    assert to_multiset(profiles.quarantine.read().select("record_id")) == to_multiset(
        [[6]]
    )


def test_only_affected_accounts_are_rescored(raw_of, store):
    raw = raw_of(
        crm_accounts=[
            {"account_id": name} for name in ("left", "joined", "visited", "quiet")
        ],
        crm_contacts=[
            {"contact_id": "mover", "account_id": "left", "email": "m@a.example"},
            {"contact_id": "visitor", "account_id": "visited", "email": "v@a.example"},
            {"contact_id": "sleeper", "account_id": "quiet", "email": "s@a.example"},
        ],
        crm_contact_updates=[{"contact_id": "mover", "account_id": "joined"}],
        web_analytics=[{"user_email": "v@a.example", "page_views_30d": 500}],
    )
    scores = LiveScores(store)
    scores.set_up(AccountBook.read(raw))
    scores.apply(tagged_changes(raw.several(*SCORE_STREAMS)), "first")
    snapshot_df = scores.snapshots.read().select("account_id", "health_score")
    assert to_multiset(snapshot_df) == to_multiset(
        [("left", 20), ("joined", 20), ("visited", 30)]
    )
    assert scores.read().count() == 4
