"""Preprocessing pipeline that converts raw documents to token IDs for training.

Each stage processes the full output of the previous one. Results are materialized to shared
storage, so losing an executor recomputes at most part of one stage. Every stage except the last
returns the ``documents`` columns and passes through any extra input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountloom.llm.decontamination import drop_contaminated
from accountloom.llm.language import fit_language_model, filter_by_language_score
from accountloom.llm.near_duplicates import drop_near_duplicates
from accountloom.llm.passages import cut_repeated_passages
from accountloom.llm.piece_encoding import encode_documents
from accountloom.llm.piece_model import PieceModel
from accountloom.sources.raw import read_table
from accountloom.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Texts that are null or contain no letters are dropped. If no row has a ``lang`` label to train
    on, all documents are dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, and one copy of duplicate rows.

    Texts with a missing or shared ID are evaluated individually. Texts with no words are never
    treated as near-duplicates.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and recompute ``n_chars``.

    Documents made up entirely of such passages are dropped. Null and empty texts are unchanged.
    """
    return cut_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table. No-op if it is empty."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts as SentencePiece IDs and verify the round trip. Null is treated as empty."""
    return encode_documents(docs, PieceModel.load())


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
