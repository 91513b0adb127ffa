"""The mapping from the seven raw tables to the canonical model.

Source columns are mapped to model fields only here, so a renamed source column only requires a
mapping change. Jobs take the mappings as an argument; use :func:`override_source_columns` to
customise the defaults.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.model.specs import ENGAGEMENT, PROFILE, ModelSpec
from accountloom.operators.groups import FEED_VERSION_COLUMNS, get_latest_records
from accountloom.session import parallel_map
from accountloom.sources.raw import InputSchemaError, RawTables
from accountloom.sources.schemas import FIRMOGRAPHIC, PRODUCT, WEB, Feed


@dataclass(frozen=True)
class SourceMapping:
    """Maps one raw table to one model table.

    ``source_columns`` maps model fields to source columns where the names differ. If
    ``has_snapshots`` is set, the source is deduplicated to the latest record per key.
    """

    spec: ModelSpec
    source_system: str
    source_object: str
    source_columns: Mapping[str, str] = field(default_factory=dict)
    has_snapshots: bool = False

    def source_of(self, name: str) -> str:
        """Return the source column name for a model field."""
        return self.source_columns.get(name, name)

    def absent_columns(self, raw_df: DataFrame) -> list[str]:
        """Return the required source columns that are missing from the raw table."""
        required = [*self.spec.fields, *self._version]
        return [
            source
            for source in map(self.source_of, required)
            if source not in raw_df.columns
        ]

    def renamed(self, raw_df: DataFrame) -> DataFrame:
        """Copy source columns to their model names and deduplicate snapshots, without casting."""
        df = raw_df.withColumns(
            {name: raw_df[source] for name, source in self.source_columns.items()}
        )
        return get_latest_records(df, self.spec.key) if self.has_snapshots else df

    def apply(self, raw_df: DataFrame) -> DataFrame:
        """Build the model table and add source lineage columns.

        For snapshot sources, lineage includes the date and id of the selected record.
        """
        lineage = {
            "source_system": self.source_system,
            "source_object": self.source_object,
        }
        model_df = self.spec.shape(self.renamed(raw_df), *self._version)
        return model_df.withColumns(
            {name: F.lit(value) for name, value in lineage.items()}
        )

    @property
    def _version(self) -> Sequence[str]:
        return FEED_VERSION_COLUMNS if self.has_snapshots else ()


def _feed_mapping(feed: Feed, category: str, source_system: str) -> SourceMapping:
    spec = ModelSpec(feed.name, category, feed.key, feed.fields)
    return SourceMapping(spec, source_system, feed.name, has_snapshots=True)


ACCOUNT = ModelSpec(
    "account",
    PROFILE,
    key="account_id",
    fields={
        "account_id": "string",
        "account_name": "string",
        "website": "string",
        "industry": "string",
        "number_of_employees": "int",
        "annual_revenue": "bigint",
        "phone": "string",
    },
)
INDIVIDUAL = ModelSpec(
    "individual",
    PROFILE,
    key="individual_id",
    fields={
        "individual_id": "string",
        "first_name": "string",
        "last_name": "string",
        "contact_email": "string",
        "title": "string",
        "account_id": "string",
    },
)
SALES_ORDER = ModelSpec(
    "sales_order",
    ENGAGEMENT,
    key="sales_order_id",
    fields={
        "sales_order_id": "string",
        "name": "string",
        "status": "string",
        "total_amount": "bigint",
        "close_date": "date",
        "win_likelihood": "int",
        "account_id": "string",
    },
)
CASE = ModelSpec(
    "case",
    ENGAGEMENT,
    key="case_id",
    fields={
        "case_id": "string",
        "subject": "string",
        "priority": "string",
        "status": "string",
        "origin": "string",
        "account_id": "string",
        "individual_id": "string",
    },
)

MAPPINGS = (
    SourceMapping(ACCOUNT, "crm", "crm_accounts"),
    SourceMapping(
        INDIVIDUAL,
        "crm",
        "crm_contacts",
        {"individual_id": "contact_id", "contact_email": "email"},
    ),
    SourceMapping(
        SALES_ORDER,
        "crm",
        "crm_opportunities",
        {
            "sales_order_id": "opportunity_id",
            "name": "opportunity_name",
            "status": "stage_name",
            "total_amount": "amount",
            "win_likelihood": "probability",
        },
    ),
    SourceMapping(CASE, "crm", "crm_cases", {"individual_id": "contact_id"}),
    _feed_mapping(WEB, ENGAGEMENT, "web"),
    _feed_mapping(PRODUCT, ENGAGEMENT, "product"),
    _feed_mapping(FIRMOGRAPHIC, PROFILE, "vendor"),
)


def override_source_columns(
    source_columns: Mapping[str, Mapping[str, str]],
    mappings: Sequence[SourceMapping] = MAPPINGS,
) -> list[SourceMapping]:
    """Return copies of the mappings with source column overrides, keyed by model and field.

    For example, ``{"individual": {"contact_email": "mail"}}``.
    """
    fields = {
        mapping.spec.name: {*mapping.spec.fields, *FEED_VERSION_COLUMNS}
        for mapping in mappings
    }
    for model, overrides in source_columns.items():
        if unknown := overrides.keys() - fields.get(model, set()):
            raise ValueError(f"The model has no field {model}.{min(unknown)}")
    return [
        replace(
            mapping,
            source_columns={
                **mapping.source_columns,
                **source_columns.get(mapping.spec.name, {}),
            },
        )
        for mapping in mappings
    ]


def read_sources(
    raw: RawTables, mappings: Sequence[SourceMapping]
) -> dict[str, DataFrame]:
    """Read the source tables as is, keyed by name. Raise one error listing all missing columns."""
    names = [mapping.source_object for mapping in mappings]
    sources = dict(zip(names, parallel_map(raw.spark, raw.stored, names)))
    errors = [
        f"{mapping.source_object}.{column} is missing"
        for mapping in mappings
        for column in mapping.absent_columns(sources[mapping.source_object])
    ]
    if errors:
        raise InputSchemaError(errors)
    return sources


def with_standard_names(model: str, rows: DataFrame) -> DataFrame:
    """Rename model fields to the default source names that raw table transformations expect."""
    (default_mapping,) = (mapping for mapping in MAPPINGS if mapping.spec.name == model)
    fields = default_mapping.spec.fields
    return rows.select(*fields).toDF(*map(default_mapping.source_of, fields))
