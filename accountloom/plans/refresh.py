"""The full refresh: from raw tables to published identities, scores, segments and briefings."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.companies.vendor import vendor_links
from accountloom.dates import AS_OF
from accountloom.health.score import SCORE_TABLE_COLUMNS, score_accounts
from accountloom.health.segments import segment_members, segment_sizes
from accountloom.health.signals import AccountBook, filter_as_of
from accountloom.identity.audits import report_resolution
from accountloom.identity.parties import build_all_parties, build_contact_parties
from accountloom.identity.resolution import resolve_by_exact_email
from accountloom.insights.briefing import briefings
from accountloom.model.mapping import MAPPINGS, SourceMapping, read_sources
from accountloom.model.profiles import contact_profiles, merge_contacts
from accountloom.session import parallel_map
from accountloom.sources import filesystem
from accountloom.sources.raw import RawTables, enforce_schema
from accountloom.sources.store import Store
from accountloom.sources.tables import Snapshot, Table

_CONTACTS = "crm_contacts"
_UPDATES = "crm_contact_updates"
_ACCOUNT_GRAIN_TABLES = ("vendor_links", "health_scores", "account_briefings")


class IncompleteRefreshError(RuntimeError):
    """Raised when the published tables are missing or inconsistent."""


class Refresh:
    """A resumable refresh of a store from a set of raw tables.

    Every table write is tagged with the run id. Tables already written under that id are skipped,
    which lets an interrupted run resume. By default the id is derived from the date, the mappings
    and a fingerprint of the input files, so new input starts a new run.

    Only the first two stages read raw tables; the others build on the model. If ``as_of`` is set,
    later snapshots, cases and deals are excluded from the model.
    """

    def __init__(
        self,
        raw: RawTables,
        store: Store,
        as_of: date | None = None,
        mappings: Sequence[SourceMapping] = MAPPINGS,
        run_id: str | None = None,
    ) -> None:
        self.store = store
        self.as_of = as_of
        self.mappings = mappings
        self.sources = {**read_sources(raw, mappings), _UPDATES: raw.stored(_UPDATES)}
        for name in (_CONTACTS, _UPDATES):
            self.sources[name] = _to_profile_columns(
                self.sources[name], name, _get_contact_mapping(mappings)
            )
        input_fingerprint = filesystem.fingerprint(
            raw.spark, *map(raw.path, self.sources)
        )
        self.run_id = (
            run_id
            or f"{as_of or 'all'}-{crc32(repr([*mappings]).encode()):x}-{input_fingerprint}"
        )
        self.tables: dict[str, DataFrame] = {}
        self.row_counts: dict[str, int] = {}
        self.built: set[str] = set()

    def stages(self) -> Mapping[str, Callable[[], None]]:
        """Return the stages by name, in execution order."""
        return {
            "contact_profiles": self._merge_contacts,
            "model": self._map_to_model,
            "identity": self._resolve_people,
            "vendor_links": self._link_vendor,
            "scores": self._score,
            "segments": self._segment,
            "briefings": self._brief,
        }

    def run(self) -> DataFrame:
        """Run all stages, verify their tables and return the :meth:`overview`."""
        for name in self.stages():
            self.run_stage(name)
        self.verify()
        return self.overview()

    def run_stage(self, name: str) -> None:
        """Run one stage and record its outcome and row counts. Earlier stages must have run."""
        entry = {"run_id": self.run_id, "stage": name}
        try:
            self.stages()[name]()
        except Exception as error:
            self.store.record(
                "refresh", {**entry, "outcome": "failed", "error": str(error)}
            )
            raise
        stage_tables = [table for table in self.tables if table not in self.row_counts]
        counts = parallel_map(
            self.store.spark, lambda table: self.tables[table].count(), stage_tables
        )
        self.row_counts.update(zip(stage_tables, counts))
        outcome = (
            "completed" if self.built.intersection(stage_tables) else "already_done"
        )
        self.store.record(
            "refresh",
            *(
                {**entry, "outcome": outcome, "table": table, "row_count": count}
                for table, count in zip(stage_tables, counts)
            ),
        )

    def verify(self) -> None:
        """Raise if a required table is unpublished or an account-grain row count is wrong."""
        model_tables = [f"model/{mapping.spec.name}" for mapping in self.mappings]
        for name in (*model_tables, *_ACCOUNT_GRAIN_TABLES, "segment_members"):
            if not self.store.table(name).was_written_by(self.run_id):
                raise IncompleteRefreshError(
                    f"Run {self.run_id} has not published {name}"
                )
        account_count = self.row_counts["model/account"]
        for name in _ACCOUNT_GRAIN_TABLES:
            if (row_count := self.row_counts[name]) != account_count:
                raise IncompleteRefreshError(
                    f"{name} has {row_count} rows for {account_count} accounts"
                )

    def overview(self) -> DataFrame:
        """Return one summary row per account, built from the published tables."""
        contact_counts_df = (
            build_contact_parties(self.tables["contact_profiles"])
            .join(self.tables["exact_identity_links"], "party_id")
            .groupBy("account_id")
            .agg(
                F.count("*").alias("contacts"),
                F.count_distinct("unified_id").alias("people"),
            )
        )
        attribute_dfs = [
            contact_counts_df,
            self.tables["vendor_links"].selectExpr(
                "account_id", "linked AS firmographic_linked"
            ),
            self.tables["health_scores"].select("account_id", "health_score"),
            self.tables["segment_members"].select("account_id", "segment"),
            self.tables["account_briefings"].select("account_id", "open_deal_amount"),
        ]
        accounts_df = self.tables["model/account"].select("account_id")
        for attribute_df in attribute_dfs:
            accounts_df = accounts_df.join(attribute_df, "account_id", "left")
        return accounts_df.fillna(0, ["contacts", "people"])

    def _merge_contacts(self) -> None:
        table = contact_profiles(self.store)
        if not table.was_written_by(self.run_id):
            merge_contacts(
                table, self.sources[_CONTACTS], self.sources[_UPDATES], self.run_id
            )
            self.built.add("contact_profiles")
        self.tables["contact_profiles"] = table.read()

    def _map_to_model(self) -> None:
        def publish_model_table(mapping: SourceMapping) -> None:
            if mapping.source_object == _CONTACTS:
                model_df = _get_contact_mapping(MAPPINGS).apply(
                    self.tables["contact_profiles"]
                )
            else:
                source_df = self.sources[mapping.source_object]
                model_df = mapping.apply(
                    filter_as_of(source_df, self.as_of, mapping.source_of)
                )
            self._publish(f"model/{mapping.spec.name}", model_df)

        parallel_map(self.store.spark, publish_model_table, self.mappings)

    def _resolve_people(self) -> None:
        table_names = ("contact_profiles", "model/web_analytics", "model/product_usage")
        parties_df = build_all_parties(*(self.tables[name] for name in table_names))
        links_df = self._publish(
            "exact_identity_links", resolve_by_exact_email(parties_df)
        )
        report_resolution(self.store, links_df)

    def _link_vendor(self) -> None:
        accounts_df = self.tables["model/account"]
        vendor_df = self.tables["model/firmographic_enrichment"]
        self._publish("vendor_links", vendor_links(accounts_df, vendor_df))

    def _score(self) -> None:
        scores_df = self._publish(
            "account_signals", score_accounts(AccountBook.of_model(self.store))
        )
        snapshot = self.store.snapshots("health_scores", "score_date").day(
            self.as_of or AS_OF
        )
        self._publish("health_scores", scores_df.select(*SCORE_TABLE_COLUMNS), snapshot)

    def _segment(self) -> None:
        members_df = self._publish(
            "segment_members", segment_members(self.tables["account_signals"])
        )
        self.store.report("segment_sizes", segment_sizes(members_df))

    def _brief(self) -> None:
        accounts_df = self.tables["account_signals"].join(
            self.tables["vendor_links"], "account_id"
        )
        self._publish("account_briefings", briefings(accounts_df))

    def _publish(
        self, name: str, df: DataFrame, table: Table | Snapshot | None = None
    ) -> DataFrame:
        """Write ``df`` unless this run has already written the table, and return the stored data."""
        table = table or self.store.table(name)
        if table.was_written_by(self.run_id):
            self.tables[name] = table.read()
        else:
            self.tables[name] = table.replace(df, self.run_id)
            self.built.add(name)
        return self.tables[name]


def _get_contact_mapping(mappings: Sequence[SourceMapping]) -> SourceMapping:
    return next(mapping for mapping in mappings if mapping.source_object == _CONTACTS)


def _to_profile_columns(
    contacts_df: DataFrame, table_name: str, mapping: SourceMapping
) -> DataFrame:
    """Map contact columns renamed by the source back to the stored profile column names."""
    default_mapping = _get_contact_mapping(MAPPINGS)
    source_cols = {
        default_mapping.source_of(field): mapping.source_of(field)
        for field in mapping.spec.fields
    }
    mapped_cols = {
        target: contacts_df[source]
        for target, source in source_cols.items()
        if source in contacts_df.columns
    }
    return enforce_schema(contacts_df.withColumns(mapped_cols), table_name)
