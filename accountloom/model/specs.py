"""Model specs, and publishing of model tables with schema validation."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accountloom.functions.lookups import sql_constant
from accountloom.sources.schemas import FIRMOGRAPHIC, PRODUCT, WEB, Fields
from accountloom.sources.store import Store

log = logging.getLogger(__name__)

PROFILE = "Profile"
"""Category for tables of entity attributes; only the latest version of each key applies."""

ENGAGEMENT = "Engagement"
"""Category for tables of activity events; every record applies."""

# Maps Spark types to model types.
MODEL_TYPES = {
    "string": "Text",
    "int": "Number",
    "bigint": "Number",
    "double": "Number",
    "date": "Date",
}


@dataclass(frozen=True)
class ModelSpec:
    """The expected category, key and schema of a model table."""

    name: str
    category: str
    key: str | None
    fields: Fields

    @classmethod
    def of_stored(cls, name: str, schema: StructType) -> ModelSpec:
        """Reconstruct the spec from the schema of a table produced by :meth:`shape`."""
        category = schema[0].metadata.get("category")
        key = next(
            (field.name for field in schema if field.metadata.get("is_key")), None
        )
        fields = {field.name: field.dataType.simpleString() for field in schema}
        return cls(name, category, key, fields)

    def shape(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the spec's fields, then append ``extra_columns``. Failed casts are null.

        Category and key are set as column metadata, so they are persisted with the data.
        """
        columns = [
            F.col(name)
            .try_cast(data_type)
            .alias(
                name, metadata={"category": self.category, "is_key": name == self.key}
            )
            for name, data_type in self.fields.items()
        ]
        return df.select(*columns, *extra_columns)

    def mismatches(self, stored: ModelSpec) -> list[str]:
        """List mismatches between a stored table and this spec. Extra stored fields are allowed."""
        checks = [
            ("category", self.category, stored.category),
            ("key", self.key, stored.key),
            *(
                (f"field {name}", self.kind(name), stored.kind(name))
                for name in self.fields
            ),
        ]
        return [
            f"{label} should be {expected} but is {actual}"
            for label, expected, actual in checks
            if expected != actual
        ]

    def kind(self, name: str) -> str:
        """Return a field's model type (Text, Number or Date), or ``missing`` if it is absent."""
        data_type = self.fields.get(name, "missing")
        return MODEL_TYPES.get(data_type, data_type)


CUSTOM_MODELS = {
    WEB.name: ModelSpec("web_engagement", ENGAGEMENT, WEB.key, WEB.fields),
    PRODUCT.name: ModelSpec(
        "product_telemetry", ENGAGEMENT, PRODUCT.key, PRODUCT.fields
    ),
    FIRMOGRAPHIC.name: ModelSpec(
        "firmographic_data", PROFILE, FIRMOGRAPHIC.key, FIRMOGRAPHIC.fields
    ),
}
"""The custom model spec for each external feed."""


class PublishResult(NamedTuple):
    """The outcome of publishing a model table, and the resulting stored table."""

    model_name: str
    outcome: str
    mismatches: list[str]
    table: DataFrame

    def summary(self) -> DataFrame:
        """Return one row with the model name, outcome, mismatches and stored row count."""
        return self.table.selectExpr(
            f"{sql_constant(self.model_name)} AS model_name",
            f"{sql_constant(self.outcome)} AS outcome",
            f"cast({sql_constant(self.mismatches)} AS array<string>) AS mismatches",
            "count(*) AS row_count",
        )


def publish_model(store: Store, spec: ModelSpec, df: DataFrame) -> PublishResult:
    """Create a model table from ``df`` if it does not exist.

    The outcome is ``created`` for a new table, ``already_exists`` if the stored table matches the
    spec, and ``schema_mismatch`` otherwise. An existing table is never modified.
    """
    table = store.table(f"model/{spec.name}")
    if not table.exists():
        return PublishResult(spec.name, "created", [], table.replace(spec.shape(df)))
    stored = table.read()
    if mismatches := spec.mismatches(ModelSpec.of_stored(spec.name, stored.schema)):
        log.warning(
            "Model table %s does not meet its spec: %s",
            spec.name,
            "; ".join(mismatches),
        )
        return PublishResult(spec.name, "schema_mismatch", mismatches, stored)
    return PublishResult(spec.name, "already_exists", [], stored)
