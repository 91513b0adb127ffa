"""Registration of stored tables in the Spark SQL catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountloom.functions.lookups import sql_constant
from accountloom.sources.tables import Table


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a catalog schema at ``location`` if the schema does not already exist."""
    quoted_schema = _quote_identifier(schema)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted_schema} LOCATION {sql_constant(location)}"
    )


def register_table(table: Table, schema: str, name: str) -> DataFrame:
    """Register a Parquet table's current location as ``schema.name`` and read it by that name.

    The table is external, so the catalog never owns or deletes the files.
    """
    spark = table.spark
    (location,) = map(sql_constant, table.locations())
    qualified_name = f"{_quote_identifier(schema)}.{_quote_identifier(name)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} USING parquet LOCATION {location}"
    )
    spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
    return spark.table(qualified_name)


def list_table_names(spark: SparkSession, schema: str) -> list[str]:
    """Return the sorted table names in a schema, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(schema)}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
