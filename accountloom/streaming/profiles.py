"""Company profiles built from a stream of versioned vendor records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from accountloom.companies.vendor import VENDOR_FIELDS
from accountloom.functions.text import fold, is_blank, is_filled
from accountloom.operators.groups import FEED_VERSION_COLUMNS
from accountloom.session import run_concurrently
from accountloom.sources.store import Store


class CompanyProfiles:
    """Maintains the latest profile per domain and quarantines rows without a domain."""

    name = "streamed_company_profiles"

    def __init__(self, store: Store) -> None:
        self.profiles = store.upserts(self.name, ["domain"], FEED_VERSION_COLUMNS)
        self.quarantine = store.history(
            f"quarantine/{self.name}", ["record_id"], "snapshot_date"
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Upsert a micro-batch of vendor records."""
        valid_df = batch_df.filter(is_filled("domain")).select(
            fold("domain").alias("domain"), *VENDOR_FIELDS, *FEED_VERSION_COLUMNS
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.profiles.upsert(valid_df, load_id),
            lambda: self.quarantine.append(
                batch_df.filter(is_blank("domain")), load_id
            ),
        )

    def read(self) -> DataFrame:
        """Return the latest profile for each domain."""
        return self.profiles.read()
