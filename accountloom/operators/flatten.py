"""Salted joins for outputs that are far larger than their inputs.

Adaptive query execution (AQE) detects skew from input size, so a key with a few thousand rows on
each side, and millions of output rows, would run in a single task. These joins salt each side's
rows of a hot key into buckets. Every combination of one bucket per side forms a grid cell that is
joined independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.operators.joins import to_key_list, skew_join, stack
from accountloom.sources.scratch import materialize

PIECE_SIZE = 100
"""Target number of rows per salt bucket, for one key on one side of a join."""

_MIN_TASKS = 32


def grid_join(
    sides: Mapping[str, DataFrame],
    keys: str | Sequence[str],
    piece_size: int = PIECE_SIZE,
) -> DataFrame:
    """Inner join all sides on ``keys``. ``sides`` maps each id column name to its DataFrame."""
    grid = _JoinGrid(sides, to_key_list(keys), piece_size)
    salted_dfs = (grid.place(df, id_col) for id_col, df in sides.items())
    return reduce(lambda left, right: left.join(right, grid.keys), salted_dfs).drop(
        *grid.pieces
    )


def flatten_children(
    parent_df: DataFrame,
    key: str,
    children: Mapping[str, DataFrame],
    piece_size: int = PIECE_SIZE,
) -> DataFrame:
    """Left join every child DataFrame to ``parent_df`` on ``key``.

    ``children`` maps each child's id column name to its DataFrame.
    """
    grid = _JoinGrid(children, [key], piece_size)
    joined_df = grid.place(parent_df)
    for id_col, child_df in children.items():
        joined_df = joined_df.join(grid.place(child_df, id_col), grid.keys, "left")
    return joined_df.drop(*grid.pieces)


class _JoinGrid:
    def __init__(
        self, sides: Mapping[str, DataFrame], keys: list[str], piece_size: int
    ) -> None:
        self.pieces = {f"_piece_of_{id_col}": id_col for id_col in sides}
        self.join_keys, self.keys = keys, [*keys, *self.pieces]
        ids_df = stack(df.select(*keys, id_col) for id_col, df in sides.items())
        bucket_counts = [
            F.ceil(F.count(id_col) / piece_size).alias(f"_{id_col}_pieces")
            for id_col in sides
        ]
        counts_df = ids_df.groupBy(*keys).agg(*bucket_counts)
        max_buckets = F.array_max(F.array(counts_df.columns[len(keys) :]))
        self.large = materialize(counts_df.filter(max_buckets > 1))

    def place(self, df: DataFrame, own_id_col: str | None = None) -> DataFrame:
        """Hash each row to a bucket of its own side and replicate it across the others' buckets."""
        salted_df = skew_join(df, self.large, self.join_keys, "left")
        for salt_col, id_col in self.pieces.items():
            num_buckets = f"greatest(_{id_col}_pieces, 1)"
            hash_salt = f"pmod(xxhash64({id_col}), {num_buckets})"
            all_salts = f"explode(sequence(0, {num_buckets} - 1))"
            salted_df = salted_df.withColumn(
                salt_col, F.expr(hash_salt if id_col == own_id_col else all_salts)
            )
        # Without an explicit partition count Spark would coalesce the small cells again, and a
        # broadcast join would keep them in the task that produced them.
        num_partitions = max(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_TASKS
        )
        salted_df = salted_df.select(*df.columns, *self.pieces)
        return salted_df.repartition(num_partitions, *self.keys).hint("merge")
