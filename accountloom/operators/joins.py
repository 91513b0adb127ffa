"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_key_list(keys: str | Sequence[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that a hot key is spread over many tasks.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from
    a shuffle and nothing downstream depends on the join's partitioning. Aggregating by the join
    key just before or after the join silently disables the splitting. Adding a hash of the key to
    the join condition forces dedicated shuffles for this join, so that splitting always applies.
    Spark still broadcasts a side that is small enough.

    The skewed side must be ``left`` unless the join is inner. If both sides have one row per
    key, use a plain join, which can reuse their partitioning.
    """
    keys = to_key_list(on)
    key_hash = F.xxhash64(*keys)
    hashed_left, hashed_right = (
        df.withColumn("_key_hash", key_hash) for df in (left, right)
    )
    return hashed_left.join(hashed_right, ["_key_hash", *keys], how).drop("_key_hash")


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true if ``lookup_df`` has a row with the same join key."""
    lookup_keys_df = (
        lookup_df.select(*to_key_list(on)).distinct().withColumn(flag_col, F.lit(True))
    )
    return skew_join(df, lookup_keys_df, on, "left").fillna({flag_col: False})


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def combine_summaries(summaries: Iterable[DataFrame]) -> DataFrame:
    """Combine several single-row summaries into one row with all their columns."""
    union_df = stack(summaries)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))
