"""Jobs that run the corpus operators on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountloom.llm.chat import format_conversations, turns_to_events
from accountloom.llm.decontamination import contamination_report
from accountloom.llm.language import fit_language_model, identify_languages
from accountloom.llm.licenses import scan_licenses
from accountloom.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from accountloom.llm.neighbours import nearest_neighbours
from accountloom.llm.passages import repeated_passages
from accountloom.llm.piece_encoding import encode_documents
from accountloom.llm.piece_model import PieceModel
from accountloom.llm.ppm import score_documents
from accountloom.llm.token_counts import count_tokens
from accountloom.sources.raw import read_table


def ppm_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with PPM models trained on six of seven folds."""
    return score_documents(
        read_table(spark, input_dir, "documents"), _is_held_out(folds=7)
    )


def token_counts(
    spark: SparkSession, input_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count every document's SentencePiece tokens and flag those too long for a context window."""
    return count_tokens(
        read_table(spark, input_dir, "documents"), PieceModel.load(model_path)
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents with a word-bigram Jaccard similarity of at least 0.8."""
    docs = read_table(spark, input_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, input_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def chat_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format every conversation as training text, with a loss mask over the assistant's turns."""
    return format_conversations(
        turns_to_events(read_table(spark, input_dir, "conversations"))
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language with a network trained on three of four folds."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", _is_held_out(folds=4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def passage_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return repeated_passages(read_table(spark, input_dir, "documents"))


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def piece_ids(
    spark: SparkSession, input_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to its text."""
    return encode_documents(
        read_table(spark, input_dir, "documents"), PieceModel.load(model_path)
    )


def license_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the licenses mentioned in each document and their most restrictive terms."""
    return scan_licenses(read_table(spark, input_dir, "documents"))


def _is_held_out(folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        2
    )
