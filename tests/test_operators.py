"""Tests for the generic operators, using brute-force reference results and skewed keys."""

from collections import Counter
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from accountloom.operators.components import (
    ConvergenceError,
    cluster_by_shared_keys,
    connected_components,
)
from accountloom.operators.flatten import flatten_children
from accountloom.operators.groups import first_per_key, with_group_totals
from accountloom.operators.joins import skew_join
from accountloom.operators.numbering import number_rows, number_within_groups
from accountloom.operators.sessions import sessionize
from tests import brute_force
from tests.support import to_multiset, physical_plan, settings

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Lower the thresholds so that Spark treats a few thousand rows as a large table.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


def mistyped(rng, text, num_edits, alphabet):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_skewed_partition_between_aggregations(spark, hot_rows, how):
    with settings(spark, SMALL_CLUSTER_CONF):
        counts_df = hot_rows.groupBy("key").count().filter("count < 9")
        result_df = (
            skew_join(hot_rows, counts_df, "key", how)
            .groupBy("key")
            .agg(F.max(F.struct("*")))
        )
        result_df.collect()
    assert "skew=true" in physical_plan(result_df)


def test_first_per_key_prunes_before_shuffle(hot_rows):
    first_df = first_per_key(hot_rows, "key", [F.desc("id")])
    assert "row_number(), 1, Partial" in physical_plan(first_df)
    assert first_df.filter("key = 0").first().id == 59_997


def test_group_totals_preserve_column_order_and_skip_null_keys(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "id int, key string")
    totals_df = with_group_totals(df, "key", F.count("*").alias("size"))
    assert to_multiset(totals_df) == to_multiset(
        [(1, "a", 2), (2, "a", 2), (3, None, None)]
    )


def test_flatten_children_distributes_skewed_parent_across_partitions(spark):
    parents_df = spark.range(4).toDF("key")
    child_dfs = {
        name: spark.range(size).selectExpr(
            "if(id < 3, id + 1, 0) AS key", f"id AS {name}"
        )
        for name, size in {"a": 60, "b": 40, "c": 2}.items()
    }
    with settings(spark, NO_COALESCING):
        flattened_df = flatten_children(parents_df, "key", child_dfs, piece_size=5)
        rows = flattened_df.withColumn("task", F.spark_partition_id()).collect()
    expected_df = reduce(
        lambda left, right: left.join(right, "key", "left"),
        child_dfs.values(),
        parents_df,
    )
    assert to_multiset(row[:-1] for row in rows) == to_multiset(expected_df)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5_000, numPartitions=5).selectExpr(
        "id", "pmod(hash(id), 7) AS grade"
    )
    with settings(spark, NO_COALESCING):
        numbered_df = number_rows(df, [F.desc("grade"), "id"], "place")
    assert len(numbered_df.inputFiles()) > 1
    sorted_rows = sorted(numbered_df.collect(), key=lambda row: (-row.grade, row.id))
    assert [row.place for row in sorted_rows] == list(range(1, 5_001))


def test_row_numbers_within_group_are_consecutive_across_partitions(spark, hot_rows):
    with settings(spark, NO_COALESCING):
        numbered_df = number_within_groups(hot_rows, ["key"], ["id"], "place")
    assert numbered_df.filter("place <> if(key = 0, id div 3 + 1, 1)").isEmpty()
    assert numbered_df.count() == 60_000


def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    edges = [
        *pairwise(f"chain{i:03}" for i in range(150)),
        *(("😀hub", f"￮leaf{i}") for i in range(100)),
        *((f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(130)),
        ("loop", "loop"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    assert to_multiset(components_df) == to_multiset(
        brute_force.find_components(edges).items()
    )


def test_connected_components_raises_when_not_converged(spark):
    chain_df = spark.range(500).selectExpr("id AS a", "id + 1 AS b")
    with pytest.raises(ConvergenceError):
        connected_components(chain_df, max_passes=2)


def test_clustering_ignores_keys_above_frequency_limit(spark):
    df = spark.createDataFrame(
        list(zip(range(1, 7), [*"aabbb", None], [None, "x", "x", None, None, None])),
        "id int, one string, other string",
    )

    def get_cluster_ids(max_key_frequency):
        clustered_df = cluster_by_shared_keys(
            df, "id", ["one", "other"], "cluster", max_key_frequency
        )
        return [row.cluster for row in clustered_df.orderBy("id").collect()]

    assert get_cluster_ids(None) == get_cluster_ids(3) == [1, 1, 1, 1, 1, 6]
    assert get_cluster_ids(2) == [1, 1, 1, 4, 5, 6]


def test_session_continues_when_inactivity_equals_gap(spark):
    start = datetime(2025, 3, 8, 23, 50)
    gap = timedelta(minutes=30)
    next_session_start = start + 9 * gap + timedelta(microseconds=1)
    timestamps = [start, *(start + step * gap for step in range(9)), next_session_start]
    rows = [("a", timestamp, 1) for timestamp in timestamps]
    events_df = spark.createDataFrame(rows, "k string, at timestamp_ntz, n int")
    assert to_multiset(
        sessionize(events_df, "k", "at", gap, {"n": F.sum})
    ) == to_multiset(
        [
            ("a", start, start + 8 * gap, 10),
            ("a", next_session_start, next_session_start, 1),
        ]
    )
