"""Streaming health scores, updated incrementally from web, product and contact changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.functions.text import is_filled
from accountloom.functions.times import to_calendar_date
from accountloom.health.score import SCORES, STANDARD_FORMULA
from accountloom.health.signals import (
    USER_METRIC_AGGREGATES,
    AccountBook,
    build_account_users,
    compute_crm_signals,
    with_user_signals,
)
from accountloom.model.profiles import CONTACT_VERSION_COLUMNS, versions_from_extract
from accountloom.operators.groups import FEED_VERSION_COLUMNS, latest_per_key
from accountloom.operators.joins import stack
from accountloom.session import parallel_map, run_concurrently
from accountloom.sources.schemas import PRODUCT, WEB, Feed
from accountloom.sources.scratch import materialize
from accountloom.sources.store import Store
from accountloom.streaming.state import StateTable

CONTACT_UPDATES = "crm_contact_updates"
SCORE_STREAMS = (WEB.name, PRODUCT.name, CONTACT_UPDATES)

_CONTACT_COLUMNS = ("contact_id", "account_id", "email", *CONTACT_VERSION_COLUMNS)
_BOOTSTRAP_LABEL = "set-up"


def tagged_changes(streams: Sequence[DataFrame]) -> DataFrame:
    """Tag and union the :data:`SCORE_STREAMS` so they share a checkpoint and each micro-batch."""
    named_streams = zip(SCORE_STREAMS, streams)
    return stack(df.withColumn("stream", F.lit(name)) for name, df in named_streams)


class LiveScores:
    """Rescores the accounts affected by each micro-batch of :func:`tagged_changes`.

    State holds the latest contact versions, with secondary indexes by email and account, and each
    user's latest feed records. All state is bucketed, so a batch reads only the affected buckets.
    Cases and opportunities are static; their signals are computed once, at bootstrap.
    """

    name = "live_scores"

    def __init__(self, store: Store) -> None:
        def open_state(
            name: str, keys: Sequence[str], version: Sequence[str] = ()
        ) -> StateTable:
            return StateTable(store, f"live_score_inputs/{name}", keys, version)

        self.spark = store.spark
        self.scores = StateTable(store, self.name, ["account_id"])
        self.snapshots = store.history(
            "live_score_history", ["batch", "account_id"], "score_date"
        )
        self.accounts = open_state("accounts", ["account_id"])
        self.contacts = open_state("contacts", ["contact_id"], CONTACT_VERSION_COLUMNS)
        self.by_email = open_state("contacts_by_email", ["email", "contact_id"])
        self.by_account = open_state(
            "contacts_by_account", ["account_id", "contact_id"]
        )
        self.web = open_state("web", ["user_email"], FEED_VERSION_COLUMNS)
        self.product = open_state("product", ["user_email"], FEED_VERSION_COLUMNS)

    def set_up(self, tables: AccountBook) -> None:
        """Bootstrap state and scores from the CRM tables only. No-op if scores already exist."""
        if self.scores.exists():
            return
        signals = compute_crm_signals(
            replace(tables, accounts=tables.accounts.select("account_id"))
        )
        contacts = versions_from_extract(tables.contacts).select(*_CONTACT_COLUMNS)
        accounts, *_ = run_concurrently(
            self.spark,
            lambda: self.accounts.upsert(signals, _BOOTSTRAP_LABEL),
            lambda: self.contacts.upsert(contacts, _BOOTSTRAP_LABEL),
            lambda: self._index(
                _build_index_entries(contacts, is_current=True), _BOOTSTRAP_LABEL
            ),
        )
        initial_signals = accounts.withColumns(
            dict.fromkeys(USER_METRIC_AGGREGATES, F.lit(None))
        )
        self.scores.upsert(_compute_scores(initial_signals), _BOOTSTRAP_LABEL)

    def apply(self, batch: DataFrame, load_id: str) -> None:
        """Upsert one micro-batch into state, then store new scores for the affected accounts."""

        def filter_stream(stream: str) -> DataFrame:
            return batch.filter(F.col("stream") == stream)

        def get_feed_records(feed: Feed) -> DataFrame:
            return (
                filter_stream(feed.name)
                .filter(is_filled(feed.key))
                .select(*feed.fields, *FEED_VERSION_COLUMNS)
            )

        contact_versions = filter_stream(CONTACT_UPDATES).select(*_CONTACT_COLUMNS)
        web, product, contact_updates, last_received_date = run_concurrently(
            self.spark,
            lambda: self.web.upsert(get_feed_records(WEB), load_id),
            lambda: self.product.upsert(get_feed_records(PRODUCT), load_id),
            lambda: self.contacts.upsert(contact_versions, load_id),
            lambda: batch.agg(to_calendar_date(F.max("received_at"))).first()[0],
        )
        emails = stack([web, product]).selectExpr("user_email AS email")
        affected_ids = self._touched_accounts(
            emails, contact_updates.select("contact_id"), load_id
        )
        updated_scores = self.scores.upsert(self._rescore(affected_ids), load_id)
        snapshot = updated_scores.withColumns(
            {
                "batch": F.lit(load_id),
                "score_date": F.lit(last_received_date).cast("date"),
            }
        )
        self.snapshots.append(snapshot, load_id)

    def read(self) -> DataFrame:
        """Return the current scores for all accounts."""
        return self.scores.read()

    def _touched_accounts(
        self, emails: DataFrame, contact_ids: DataFrame, load_id: str
    ) -> DataFrame:
        """Reindex updated contacts; return their old and new accounts and those matching emails."""
        old = self.contacts.look_up(contact_ids, before=load_id)
        new = self.contacts.look_up(contact_ids)
        entries = [
            _build_index_entries(old, is_current=False),
            _build_index_entries(new, is_current=True),
        ]
        index_updates = materialize(stack(entries))
        self._index(index_updates, load_id)
        email_matches = self.by_email.look_up(emails).filter("is_current")
        return materialize(
            stack([index_updates, email_matches]).select("account_id").distinct()
        )

    def _index(self, entries: DataFrame, load_id: str) -> None:
        def update_index(index: StateTable) -> None:
            valid_entries = entries.dropna(subset=index.keys)
            index.upsert(
                latest_per_key(valid_entries, index.keys, ["is_current"]), load_id
            )

        parallel_map(self.spark, update_index, [self.by_email, self.by_account])

    def _rescore(self, account_ids: DataFrame) -> DataFrame:
        contacts = materialize(
            self.by_account.look_up(account_ids).filter("is_current")
        )
        emails = contacts.selectExpr("email AS user_email").distinct()
        lookups = [
            (self.accounts, account_ids),
            (self.web, emails),
            (self.product, emails),
        ]
        accounts, *feeds = parallel_map(
            self.spark, lambda args: StateTable.look_up(*args), lookups
        )
        return _compute_scores(
            with_user_signals(accounts, build_account_users(contacts, *feeds))
        )


def _build_index_entries(contacts: DataFrame, is_current: bool) -> DataFrame:
    """Build index rows. Non-current rows are tombstones for a contact's former email or account."""
    return contacts.selectExpr(
        "contact_id", "account_id", "email", f"{is_current} AS is_current"
    )


def _compute_scores(signals: DataFrame) -> DataFrame:
    return signals.withColumns(STANDARD_FORMULA.scores()).select("account_id", *SCORES)
