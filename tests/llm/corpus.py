"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Two  words ",
    "12 345 ?!",
    "Ünïcödé ÜNÏCÖDÉ no break space",
    "日本語のテキスト 😀 \U0010ffff",
    "nul\0inside nul\0\0 nul",
    "<s> </s> <unk> <0x41> a▁b ▁",
    "line;\r\nbreaks\n\n" + " " * 37 + "indented",
    "=" * 300 + " " + "a" * 301,
    "echo " * 400,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "at band cell chains count counted cut digest draw excerpt key label place rank region rest"
    " score seed size text_hash times weight words"
).split()


def generate_random_words(count: int, seed: object) -> list[str]:
    """Generate seeded random words that are unlikely to form duplicate n-grams by chance."""
    rng = Random(str(seed))
    return [
        "".join(rng.choices("abcdefghij", k=rng.randint(3, 11))) for _ in range(count)
    ]


def replace_words_at(
    words: list[str], indices: Iterable[int], seed: object = 0
) -> list[str]:
    """Return a copy of ``words`` with new words substituted at the given indices."""
    indices = set(indices)
    return [f"new{seed}x{i}" if i in indices else word for i, word in enumerate(words)]


def documents(
    spark: SparkSession, texts: Iterable[str | list[str] | None]
) -> DataFrame:
    """Build a multi-partition DataFrame from texts or word lists, with IDs starting at 0."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    ids = pa.array(range(len(texts)), pa.int64())
    columns = {"doc_id": ids, "text": pa.array(texts, pa.string())}
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def add_duplicates_and_conflicting_columns(df: DataFrame) -> DataFrame:
    """Duplicate every row and add columns that collide with the operators' internal names."""
    return df.union(df).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
