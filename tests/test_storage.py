"""Tests for file formats, table types and the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from accountloom.sources import filesystem
from accountloom.sources.federation import FederatedTable
from accountloom.sources.files import CSV, JSON_ARRAY, JSON_LINES
from accountloom.sources.raw import InputSchemaError, RawTables
from accountloom.sources.scratch import (
    materialize,
    materialize_with_shuffle_cleanup,
    scratch_path,
)
from tests.odd_tables import TEXTS
from tests.support import to_multiset, physical_plan

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
EDGE_CASE_STRINGS = [
    *TEXTS,
    "\r\n",
    "\r",
    "\n",
    'a"\r\n"b',
    "ends\\",
    '""',
    "\ufeffmark",
    "nul\0",
]
EDGE_CASE_STRINGS += ["text", " "]


def inject_failure(df):
    """Return the DataFrame with a filter that raises an error when evaluated."""
    return df.filter(F.raise_error(F.lit("stopped on purpose")).isNull())


@pytest.mark.parametrize("first", ["plain", "cr\r\nlf", "lone\rcr"])
def test_csv_round_trip(spark, store, first):
    rows = [(text, text) for text in [first, *EDGE_CASE_STRINGS, None, ""]]
    df = spark.createDataFrame(rows, "text string, again string").coalesce(1)
    stored_df = store.table("t", CSV).replace(df)
    assert to_multiset(stored_df) == to_multiset(
        (text or None, text or None) for text, _ in rows
    )


def test_json_round_trip_distinguishes_null_from_empty_string(spark, store):
    rows = [(text,) for text in [*EDGE_CASE_STRINGS, None, ""]]
    stored_df = store.table("t", JSON_LINES).replace(
        spark.createDataFrame(rows, "text string")
    )
    assert to_multiset(stored_df) == to_multiset(rows)


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "feed.csv").write_text('tags,views,seen\n"a,b",3,2025-03-01\n')
    assert to_multiset(CSV.read(spark, str(tmp_path))) == to_multiset(
        [("a,b", 3, MARCH)]
    )


def test_json_array_files_are_read_as_records(spark, tmp_path):
    (tmp_path / "one.json").write_text('[\n  {"name": "a"},\n  {"name": "b"}\n]')
    assert to_multiset(
        JSON_ARRAY.read(spark, str(tmp_path), schema="name string")
    ) == to_multiset([["a"], ["b"]])


def test_failed_overwrite_preserves_previous_table_version(spark, store):
    store.publish("t", spark.range(3))
    with pytest.raises(Exception, match="stopped on purpose"):
        store.publish("t", inject_failure(spark.range(9)))
    assert store.table("t").read().count() == 3

    (previous_location,) = store.table("t").locations()
    store.publish("t", spark.range(2))
    assert store.table("t").read().count() == 2
    assert store.table("t").superseded() == [previous_location]


def test_export_overwrites_all_partitions(spark, store):
    export = store.export("t", CSV, partition_by=["part"])
    export.replace(spark.createDataFrame([(1, "a b"), (2, "c")], "id int, part string"))
    assert to_multiset(
        export.replace(spark.createDataFrame([(3, "a b")], "id int, part string"))
    ) == to_multiset([(3, "a b")])


def test_current_pointer_references_last_successful_export(spark, store):
    export = store.export("t", JSON_LINES)
    for df in (spark.range(5), spark.range(7, 9)):
        export.replace(df)
    with pytest.raises(Exception, match="stopped on purpose"):
        export.replace(inject_failure(spark.range(9)))
    export_dir = Path(store.location, "exports", "t")
    files = (export_dir / (export_dir / "CURRENT").read_text()).glob("*.json")
    assert sorted(line for file in files for line in file.read_text().split()) == [
        '{"id":7}',
        '{"id":8}',
    ]
    assert (
        filesystem.read_text(spark, f"{export_dir}/CURRENT")
        == Path(export.locations()[0]).name
    )


def test_reloading_extract_writes_only_new_and_updated_rows(spark, store):
    table = store.upserts("t", ["key"], ["version"])
    schema = "key string, version int"
    table.offer(
        spark.createDataFrame([("same", 1), ("older", 2), ("newer", 1)], schema)
    )
    extract = [("same", 1), ("older", 1), ("newer", 2), ("new", 1)]
    table.offer(spark.createDataFrame(extract, schema))
    assert spark.read.parquet(table.locations()[-1]).count() == 2
    assert to_multiset(table.read()) == to_multiset(
        [("same", 1), ("older", 2), ("newer", 2), ("new", 1)]
    )


def test_upsert_keeps_latest_version_after_compaction(spark, store):
    table = store.upserts("t", ["key"], ["version"])
    table.max_changes = 2
    batches = [
        [("a", 5, "x")],
        [("a", 4, "y"), ("b", 1, "x")],
        [("b", 2, None)],
        [("a", 1, "z")],
    ]
    for batch in batches * 2:
        table.upsert(
            spark.createDataFrame(batch, "key string, version int, value string")
        )
    reopened_table = store.upserts("t", ["key"], ["version"])
    assert to_multiset(reopened_table.read()) == to_multiset(
        [("a", 5, "x"), ("b", 2, None)]
    )
    assert len(table.locations()) <= 3


def test_upsert_is_idempotent_per_batch_label(spark, store):
    def make_batch(value):
        return spark.createDataFrame([("a", value)], "key string, value int")

    table = store.upserts("t", ["key"])
    table.max_changes = 1
    for value in (1, 2, 3):
        table.upsert(make_batch(value), f"batch-{value}")
    assert (
        to_multiset(table.upsert(make_batch(99), "batch-3"))
        == to_multiset(table.read())
        == to_multiset([("a", 3)])
    )


def test_overwriting_snapshot_preserves_other_dates(spark, store):
    df = spark.createDataFrame([(1, MARCH), (2, APRIL)], "id long, snapshot_date date")
    store.snapshots("t").replace(df, [MARCH, APRIL])
    store.snapshots("t").day(APRIL).replace(spark.range(7, 8))
    assert to_multiset(store.snapshots("t").read()) == to_multiset(
        [(1, MARCH), (7, APRIL)]
    )
    store.snapshots("t").day(MARCH).replace(spark.range(0))
    assert to_multiset(store.snapshots("t").read()) == to_multiset([(7, APRIL)])


def test_history_append_deduplicates_records(spark, store):
    def make_batch(*rows):
        return spark.createDataFrame(rows, "id int, day date")

    table = store.history("t", ["id"], "day")
    table.append(make_batch((1, MARCH), (1, MARCH), (2, APRIL)))
    table.append(make_batch((3, APRIL)), "resumed")
    appended_df = table.append(
        make_batch((1, MARCH), (3, APRIL), (4, MARCH)), "resumed"
    )
    assert to_multiset(appended_df) == to_multiset([(3, APRIL), (4, MARCH)])
    for _ in range(2):
        table.append(make_batch((5, None)))
    assert to_multiset(table.read().select("id")) == to_multiset(
        [[1], [2], [3], [4], [5]]
    )


def test_history_ignores_uncommitted_files_from_aborted_write(spark, store):
    df = spark.createDataFrame([(1, MARCH)], "id int, day date")
    uncommitted_path = store.path("t/_temporary/0/task_202503010000_0001_m_000000")
    df.withColumn("load_id", F.lit("killed")).write.partitionBy("day").parquet(
        uncommitted_path
    )
    table = store.history("t", ["id"], "day")
    table.append(df)
    assert table.read().count() == 1


def test_federated_cache_changes_only_on_refresh(spark, store, tmp_path):
    external_dir = tmp_path / "outside"
    spark.range(2).write.parquet(str(external_dir))
    table = FederatedTable.at(str(external_dir), store.table("cache"))
    assert table.cached().count() == 2

    spark.range(3).write.mode("append").parquet(str(external_dir))
    files = sorted(external_dir.iterdir())
    assert (table.cached().count(), table.live().count()) == (2, 5)
    assert (table.refresh().count(), table.cached().count()) == (5, 5)
    assert "GreaterThan(id,1)" in physical_plan(table.live().filter("id > 1"))
    assert sorted(external_dir.iterdir()) == files


def test_schema_validation_reports_all_mismatches(spark, raw_of, tmp_path):
    spark.range(1).selectExpr("'x' AS grant_id", "id AS reader_id").write.parquet(
        str(tmp_path / "account_grants.parquet")
    )
    raw_of().several("account_grants", "agent_responses")
    with pytest.raises(
        InputSchemaError, match="grant_id should be bigint.*account_id .* missing"
    ):
        RawTables(spark, str(tmp_path))["account_grants"]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_materialize_with_shuffle_cleanup_removes_shuffle_files(spark):
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dir = Path(block_manager.localDirsString()[0])
    existing_files = set(local_dir.rglob("shuffle_*"))
    materialized_df = materialize_with_shuffle_cleanup(spark.range(1000).repartition(4))
    assert set(local_dir.rglob("shuffle_*")) <= existing_files
    assert materialized_df.count() == 1000


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")
