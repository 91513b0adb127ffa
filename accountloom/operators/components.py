"""Connected components, and clustering of rows that share keys.

Graphs are reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020) until no edges remain. This takes a logarithmic number of passes
regardless of graph topology, and the edge count never exceeds its initial value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.operators.groups import with_group_totals
from accountloom.operators.joins import skew_join, stack
from accountloom.sources.scratch import materialize

MAX_PASSES = 100


class ConvergenceError(RuntimeError):
    """Raised when the graph still has edges after the maximum number of passes."""


def connected_components(edges: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with the smallest node in its component.

    Returns ``(node, component)`` for every node that has an edge to another node.
    """
    edges = materialize(_deduplicate_edges(edges))
    leaders_by_pass: list[DataFrame] = []
    while not edges.isEmpty():
        if len(leaders_by_pass) == max_passes:
            raise ConvergenceError(
                f"{edges.count()} edges are left after {max_passes} passes"
            )
        leaders = materialize(_select_leaders(edges, seed=len(leaders_by_pass)))
        edges = materialize(_deduplicate_edges(_contract_edges(edges, leaders)))
        leaders_by_pass.append(leaders)
    return (
        _resolve_components(leaders_by_pass)
        if leaders_by_pass
        else edges.toDF("node", "component")
    )


def cluster_by_shared_keys(
    df: DataFrame,
    id_column: str,
    keys: Sequence[str],
    output_column: str,
    max_key_frequency: int | None = None,
) -> DataFrame:
    """Add ``output_column``, the smallest id reachable from each row through shared key values.

    Nulls and values that occur in more than ``max_key_frequency`` rows create no links. Rows that
    share a value are linked to their smallest id rather than pairwise, so a key adds at most one
    edge per row. List the key that links the most rows first: it is resolved by plain
    aggregation, and only the additional links from the other keys enter the graph.
    """
    is_within_limit = (
        F.lit(True) if max_key_frequency is None else F.count("*") <= max_key_frequency
    )

    def get_min_ids(members: DataFrame, key: str, member_column: str) -> DataFrame:
        # Nulling the key after the aggregate prevents pushdown of its null check, so the input
        # has the same plan on both sides of the join and is computed only once.
        join_key = F.when(
            is_within_limit & (F.min(member_column) < F.max(member_column)), F.col(key)
        )
        groups = members.groupBy(key).agg(
            join_key.alias("_key"), F.min(member_column).alias("_hub")
        )
        return groups.filter("_key IS NOT NULL").select(
            F.col("_key").alias(key), "_hub"
        )

    main_key, *other_keys = keys
    clustered = skew_join(df, get_min_ids(df, main_key, id_column), main_key, "left")
    clustered = clustered.select(
        *df.columns, F.coalesce("_hub", id_column).alias(output_column)
    )
    if not other_keys:
        return clustered

    clustered = materialize(clustered)
    edges = stack(
        skew_join(clustered, get_min_ids(clustered, key, output_column), key)
        .select(output_column, "_hub")
        .toDF("a", "b")
        for key in other_keys
    )
    merged = skew_join(
        clustered,
        connected_components(edges).toDF(output_column, "_component"),
        output_column,
        "left",
    )
    return merged.select(
        *df.columns, F.coalesce("_component", output_column).alias(output_column)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select a leader for each node using a random ordering of the nodes.

    The leader is the node's first neighbour, or that neighbour's first neighbour if it sorts
    earlier. The second hop contracts a whole star in one pass, regardless of its centre's rank.
    """
    candidates = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)"
    ).selectExpr(
        "node", f"(xxhash64({seed}, neighbour) AS place, neighbour AS node) AS offer"
    )
    first_hop = candidates.groupBy("node").agg(F.min("offer").alias("near"))
    second_hop = first_hop.selectExpr("node AS via", "near AS far")
    paths = skew_join(
        first_hop.withColumn("via", F.col("near.node")), second_hop, "via", "left"
    )
    return paths.select("node", F.least("near", "far")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    for endpoint in ("a", "b"):
        edges = skew_join(edges, leaders.toDF(endpoint, "leader"), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges


def _resolve_components(leaders_by_pass: Sequence[DataFrame]) -> DataFrame:
    """Propagate leaders back through all passes and label each component by its smallest node."""
    labels = leaders_by_pass[-1].toDF("node", "label")
    for leaders in reversed(leaders_by_pass[:-1]):
        propagated = skew_join(
            leaders, labels.toDF("leader", "label"), "leader", "left"
        )
        labels = materialize(
            propagated.select("node", F.coalesce("label", "leader").alias("label"))
        )
    components = with_group_totals(labels, "label", F.min("node").alias("component"))
    return components.select("node", "component")
