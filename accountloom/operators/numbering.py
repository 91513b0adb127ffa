"""Distributed row numbering for whole tables or large groups, without a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.functions.text import ColumnOrName
from accountloom.operators.joins import skew_join
from accountloom.sources.scratch import materialize

# monotonically_increasing_id stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based bigint row number in the given ``order``.

    The order must have no ties. A distributed sort range-partitions the rows, and each row number
    is the row's position in its partition plus the sizes of all preceding partitions. Only the
    partition sizes are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_array = F.from_json(F.lit(str(list(offsets))), "array<bigint>")
    return sorted_df.withColumn(
        output_col,
        F.get(offset_array, partition_id) + F.col(output_col) % (1 << _ROW_BITS),
    )


def number_within_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based bigint row number in ``order`` within each non-null key."""
    numbered_df = number_rows(df, [*keys, *order], output_col)
    group_offsets_df = (
        numbered_df.groupBy(*keys)
        .agg(F.min(output_col).alias("_first"), F.max(output_col).alias("_last"))
        .filter("_last > _first")
        .drop("_last")
    )
    row_number = F.col(output_col) - F.coalesce("_first", output_col) + 1
    return (
        skew_join(numbered_df, group_offsets_df, keys, "left")
        .withColumn(output_col, row_number)
        .drop("_first")
    )
