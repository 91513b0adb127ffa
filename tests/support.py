"""Helpers to build inputs and compare results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from accountloom.registry import cross_check_sql
from accountloom.sources.schemas import RAW_TABLES
from accountloom.sources.store import Store

_CITATION = pa.struct(
    [(name, pa.string()) for name in ("record_id", "field_name", "cited_value")]
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    RAW_TABLES["agent_responses"]["citations"]: pa.list_(_CITATION),
}


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build a raw Arrow table with default ids, timestamps, snapshot date and channel; other omitted values are null."""
    fields = RAW_TABLES[name]
    id_column = next(iter(fields))
    make_id = "id{:03}".format if fields[id_column] == "string" else int
    defaults = {
        key: datetime(2025, 1, 1) for key in fields if fields[key] == "timestamp_ntz"
    }
    defaults.update(snapshot_date=date(2025, 3, 31), channel="web")
    records = [{id_column: make_id(i), **defaults, **row} for i, row in enumerate(rows)]
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in fields.items()]
    )
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables to the directory as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in RAW_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a raw table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    """Read the rows of all raw tables, keyed by table name."""
    return {name: read_rows(data_dir, name) for name in RAW_TABLES}


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset so comparisons ignore row order and floating-point noise."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows(result: DataFrame, *expected: Iterable) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    assert to_multiset(result) == to_multiset(expected)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL over the Parquet tables in the directory."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        if file.stem in sql:
            connection.register(file.stem, pq.read_table(file))
    return connection.sql(sql)


def assert_matches_sql(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the result has the same columns and rows as the named cross-check query."""
    expected = run_sql(data_dir, cross_check_sql(name))
    assert result.columns == expected.columns
    assert to_multiset(result) == to_multiset(
        expected.fetchall()
    ), f"{name} differs on {data_dir}"


def read_reports(store: Store, name: str) -> list[dict]:
    """Read all entries of the named report, oldest first."""
    files = sorted(
        Path(store.path(f"reports/{name}")).rglob("*.json"), key=lambda file: file.name
    )
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan; after an action on the DataFrame, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value
