"""Seeded sampling that does not depend on the order or partitioning of the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountloom.functions.draws import Draws
from accountloom.operators.groups import first_per_key
from accountloom.operators.joins import skew_join
from accountloom.operators.numbering import number_rows


def sample_exact(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows, or all rows if there are fewer, and number them in ``draw_no``.

    ``key`` must be unique. Intended for small samples: each task keeps its top ``size`` rows by
    random sort key, and a single task merges them.
    """
    order = [Draws(seed, key).ticket("sample"), key]
    sample_df = df.orderBy(*order).limit(size)
    return sample_df.withColumn("draw_no", F.row_number().over(Window.orderBy(*order)))


def sample_per_group(
    df: DataFrame, group_col: str, key: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows per group without replacement. ``key`` must be unique."""
    return first_per_key(df, group_col, [Draws(seed, key).ticket("sample"), key], size)


def sample_holdout_keys(df: DataFrame, key: str, size: int, seed: int) -> list:
    """Return the keys of ``size`` random holdout rows, or an empty list if no rows would remain."""
    sampled_rows = (
        df.select(key).orderBy(Draws(seed, key).ticket("hold out"), key).take(size + 1)
    )
    return [row[key] for row in sampled_rows[:size]] if len(sampled_rows) > size else []


def assign_random_member(
    df: DataFrame,
    key: str,
    members_df: DataFrame,
    group_col: str,
    member_col: str,
    seed: int,
) -> DataFrame:
    """Assign each row a random member of its group, independently for each ``key``.

    Adds ``candidates``, the group size, and ``member_col``, which is null if the group is empty.
    Members are numbered so that each group is a contiguous range, and each row samples a number
    from that range. This avoids joining rows to all their candidates.
    """
    numbered_df = number_rows(
        members_df.select(group_col, member_col).dropna(),
        [group_col, member_col],
        "_number",
    )
    ranges_df = numbered_df.groupBy(group_col).agg(
        F.min("_number").alias("_first"), F.count("*").alias("candidates")
    )
    member_number = F.col("_first") + Draws(seed, key).below(
        "member", F.col("candidates")
    )
    assigned_df = skew_join(df, ranges_df, group_col, "left").withColumn(
        "_number", member_number
    )
    return (
        skew_join(assigned_df, numbered_df.drop(group_col), "_number", "left")
        .drop("_first", "_number")
        .fillna({"candidates": 0})
    )
