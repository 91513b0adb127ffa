"""Language identification with a byte-level recurrent network.

Each text is split into segments, a bidirectional GRU predicts language probabilities for every
byte, and these are mean-pooled into document-level probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountloom.functions.lookups import recode
from accountloom.llm.batches import (
    as_bytes,
    limit_arrow_batch_size,
    iter_chunks,
    expand_run_lengths,
)
from accountloom.llm.gru import PADDING, Network, predict_label_probabilities, train

UNDETERMINED = "und"

MIN_SCORE = 0.4
"""Minimum probability for a document's language to count as identified."""

SAMPLE_PER_LANGUAGE = 1000
SAMPLE_SIZE = 20_000
EXCERPT_CHARACTERS = 512
"""Length of the single training excerpt taken from each sampled document."""

_SEGMENT_BYTES = 64
_SEGMENT_BATCH_SIZE = 256


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its languages, indexed by class label."""

    languages: Sequence[str]
    network: Network | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return mean-pooled probabilities of shape (texts, languages), zero for empty texts."""
        segments, text_indices = _segment_texts(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(segments), _SEGMENT_BATCH_SIZE):
            batch = slice(start, start + _SEGMENT_BATCH_SIZE)
            byte_probs = predict_label_probabilities(self.network, segments[batch])
            np.add.at(
                sums, text_indices[batch], byte_probs.sum(axis=0, dtype=np.float64).T
            )
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 0.5)


def fit_language_model(
    docs: DataFrame,
    per_language: int = SAMPLE_PER_LANGUAGE,
    sample_size: int = SAMPLE_SIZE,
    units: int = 16,
    steps: int = 200,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a sample of rows where both are non-null.

    Sampling is deterministic by ``doc_id``. It takes up to ``per_language`` documents per language
    and ``sample_size`` in total, excluding texts with no letters. If there are no training rows,
    the returned model has no languages.
    """
    sample = _sample_training_docs(docs, per_language, sample_size)
    if not sample.num_rows:
        return LanguageModel((), None)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    segments, text_indices = _segment_texts(sample["excerpt"].combine_chunks())
    network = train(segments, labels.indices.to_numpy()[text_indices], units, steps)
    return LanguageModel(labels.dictionary.to_pylist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each row's full ``text``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Duplicate rows are preserved, and existing
    columns with either name are overwritten.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return, unchanged, the rows whose identified language scores at least ``min_score``."""
    score = _predict_language(docs, model)["score"]
    return docs.filter((score > 0) & (score >= min_score))


def _sample_training_docs(
    docs: DataFrame, per_language: int, sample_size: int
) -> pa.Table:
    """Sample ``(lang, excerpt)`` rows by a hash of ``doc_id``, stratified by language."""
    labelled = docs.selectExpr(
        "string(lang)", "text", "xxhash64(doc_id) AS draw"
    ).dropna()
    counts = docs.groupBy(F.col("lang").cast("string")).count().dropna()
    counts = dict(counts.orderBy(F.desc("count"), "lang").limit(sample_size).collect())
    # Downsample before the shuffle so that a common language does not skew the ranking window.
    is_sampled = (
        F.pmod("draw", recode("lang", counts, None)) < 2 * per_language
        if counts
        else "false"
    )
    start = (
        F.pmod("draw", F.greatest(F.length("text") - EXCERPT_CHARACTERS + 1, F.lit(1)))
        + 1
    )
    excerpt = F.substring("text", start.cast("int"), F.lit(EXCERPT_CHARACTERS))
    lang_window = Window.partitionBy("lang").orderBy("draw", "excerpt")
    return (
        labelled.filter(is_sampled)
        .filter(_has_letter())
        .select("lang", "draw", excerpt.alias("excerpt"))
        .withColumn("place", F.row_number().over(lang_window))
        .filter(F.col("place") <= per_language)
        .orderBy("place", "lang")
        .limit(sample_size)
        .toArrow()
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    def predict(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        probs = np.concatenate([model.probabilities(chunk["text"]) for chunk in chunks])
        scores = probs.max(axis=1)
        lang_indices = np.where(scores > 0, probs.argmax(axis=1), len(model.languages))
        languages = pa.array([*model.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [languages, pa.array(scores)], ["lang_pred", "score"]
        )

    limit_arrow_batch_size(docs.sparkSession)
    valid_text = F.when(_has_letter(), docs["text"])
    return F.arrow_udf(predict, "lang_pred string, score double")(valid_text)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _segment_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as padded byte segments, with each segment's text index."""
    lowered = as_bytes(pc.utf8_lower(texts))
    lengths = np.array([len(text) for text in lowered], np.int64)
    text_indices, positions = expand_run_lengths(-(-lengths // _SEGMENT_BYTES))
    mask = (
        np.arange(_SEGMENT_BYTES)
        < (lengths[text_indices] - positions * _SEGMENT_BYTES)[:, None]
    )
    segments = np.full(mask.shape, PADDING, np.int16)
    segments[mask] = np.frombuffer(b"".join(lowered), np.uint8)
    return segments, text_indices
