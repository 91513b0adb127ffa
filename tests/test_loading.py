"""Tests for the tables written by the loading, model, monitoring and audit jobs."""

from dataclasses import replace

import pytest

from accountloom.activity import jobs as activity
from accountloom.model import jobs as model
from accountloom.model.checks import count_mapping_violations
from accountloom.model.mapping import MAPPINGS, SourceMapping
from accountloom.model.specs import ENGAGEMENT, PROFILE, ModelSpec, publish_model
from tests.support import to_multiset

SPEC = ModelSpec("visits", ENGAGEMENT, "email", {"email": "string", "views": "int"})


def test_load_writes_each_row_once(spark, store, written):
    validated_df = spark.range(10).selectExpr("id", "if(id < 3, 'bad', NULL) AS reason")
    store.load("t", validated_df, ["id"], evidence=["id"])
    assert sorted(df.count() for df in written) == [3, 7]


@pytest.mark.parametrize(
    ("change", "mismatch"),
    [
        ({"fields": {"email": "string"}}, None),
        ({"fields": {"email": "string", "views": "double"}}, None),
        (
            {"fields": {**SPEC.fields, "day": "date"}},
            "field day should be Date but is missing",
        ),
        ({"fields": {"email": "int"}}, "field email should be Number but is Text"),
        ({"key": None}, "key should be None but is email"),
        ({"category": PROFILE}, "category should be Profile but is Engagement"),
    ],
)
def test_publish_model_validates_existing_table_without_modifying_it(
    spark, store, change, mismatch
):
    df = spark.sql("SELECT 'a' AS email, 1 AS views")
    assert publish_model(store, SPEC, df).outcome == "created"
    republish_result = publish_model(store, replace(SPEC, **change), df.limit(0))
    assert republish_result.outcome == (
        "schema_mismatch" if mismatch else "already_exists"
    )
    assert republish_result.mismatches == ([mismatch] if mismatch else [])
    assert to_multiset(store.table("model/visits").read()) == to_multiset(df)


def test_model_tables_include_spec_and_lineage(spark, small_dir, store):
    model.raw_to_model_mapping(spark, small_dir, store.location)
    for mapping in MAPPINGS:
        model_df = store.table(f"model/{mapping.spec.name}").read()
        assert (
            mapping.spec.mismatches(
                ModelSpec.of_stored(mapping.spec.name, model_df.schema)
            )
            == []
        )
        assert model_df.first()[-2:] == (mapping.source_system, mapping.source_object)


def test_source_mapping_handles_renamed_column(spark):
    raw_df = spark.createDataFrame(
        [("a", "1"), ("a", "x"), (" ", None)], "Mail string, views string"
    )
    mapping = SourceMapping(SPEC, "web", "visits", {"email": "Mail"})
    assert to_multiset(mapping.apply(raw_df).select(*SPEC.fields)) == to_multiset(
        [("a", 1), ("a", None), (" ", None)]
    )
    assert to_multiset(count_mapping_violations(mapping, raw_df)) == to_multiset(
        [("visits", 3, 1, 1, 1, False)]
    )


def test_feed_monitor_writes_alerts_for_outage_and_low_volume_days(
    spark, medium_dir, store
):
    states_df = activity.feed_failure_monitor(spark, medium_dir, store.location)
    alerts_df = store.table("feed_alerts").read()
    assert {row.feed_state for row in alerts_df.collect()} == {"down", "low"}
    assert to_multiset(alerts_df) == to_multiset(states_df.filter("feed_state <> 'ok'"))
