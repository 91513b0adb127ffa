"""Score documents with prediction by partial matching (PPM) and a word-frequency baseline.

The model is PPM with escape method C and symbol exclusion (Cleary and Witten 1984; Moffat 1990),
pretrained on the corpus. Its trie of byte contexts is a table with one row per edge: a key packs a
context and the next symbol, nine bits per symbol, with the oldest symbol in the highest bits.
Dropping the lowest symbol gives the edge's node, and dropping the highest follows its suffix link.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountloom.llm.batches import sizes_to_offsets, select_id_and_text
from accountloom.llm.features import (
    DOCUMENT_KEY,
    HEAD_SIZE,
    count_features,
    sum_weights,
)
from accountloom.llm.words import split_words
from accountloom.sources.scratch import materialize

ORDER = 4
"""Default context length in bytes, before any backoff."""

MAX_ORDER = 6

_SYMBOL_BITS = 9
_BOUNDARY_SYMBOL = 256
"""Pads the context at the start of a text and serves as the end-of-text symbol."""
_ALPHABET_SIZE = 257
_END_TOKEN = 0


def score_documents(
    docs: DataFrame, held_out: Column, order: int = ORDER, head_size: int = HEAD_SIZE
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    A-Z is lowercased first. Returns ``doc_id``, ``held_out`` and:

    - ``score``: the PPM log10 probability of the text's bytes followed by the end-of-text symbol.
      ``bits_per_byte`` expresses this as a code length per predicted symbol.
    - ``base_score``: the log10 probability of the text's tokens under a unigram model with add-one
      smoothing. Tokens are words split on ASCII whitespace, plus one end token. ``n_tokens`` counts
      them, ``n_known`` counts those seen in training, and ``train_tokens`` is the training total.

    Null text is treated as empty, and null ``held_out`` as false. Duplicate rows all count in
    training but produce one output row. With no training data, all 257 symbols are equally likely.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    texts = select_id_and_text(
        docs, (~F.coalesce(held_out, F.lit(False))).alias("counted")
    )

    extract_ngrams = partial(_extract_ngrams, order=order)
    model = add_edge_probabilities(
        materialize(count_features(texts, extract_ngrams)), order
    )
    model = materialize(
        model.select("key", "count", F.log10("probability").alias("weight"))
    )
    ppm_scores = sum_weights(texts, extract_ngrams, model, head_size).select(
        *DOCUMENT_KEY,
        F.col("weight").alias("score"),
        (-F.col("weight") / np.log10(2) / F.col("n_features")).alias("bits_per_byte"),
    )

    held_out_flags = texts.select(
        "doc_id", F.hash("text").alias("text_hash"), ~F.col("counted")
    )
    combined = held_out_flags.toDF(*DOCUMENT_KEY, "held_out")
    for scores in (_score_baseline(texts, head_size), ppm_scores):
        combined = combined.unionByName(scores, allowMissingColumns=True)
    agg_exprs = [
        F.max(name).alias(name) for name in combined.columns if name not in DOCUMENT_KEY
    ]
    return combined.groupBy(*DOCUMENT_KEY).agg(*agg_exprs).drop("text_hash")


def add_edge_probabilities(edges: DataFrame, order: int) -> DataFrame:
    """Add the symbol's ``probability`` to each highest-order trie edge ``(key, count)``.

    A context with ``total`` observations of ``n_distinct`` symbols has escape probability
    ``n_distinct / (total + n_distinct)``. An escape backs off to the next shorter context,
    excluding the symbols that the longer context would have predicted. Edges with a zero count
    use this backoff. A node has at most 257 edges, and at most 257 suffix links point to an edge,
    so window partitions and rows per join key stay small regardless of context frequency.
    """
    context_window = Window.partitionBy(F.shiftright("key", _SYMBOL_BITS))
    is_seen = F.col("count") > 0
    total = F.sum("count").over(context_window)
    n_distinct = F.sum(is_seen.cast("int")).over(context_window)
    excluded_mass = F.sum(F.when(is_seen, F.col("shorter"))).over(context_window)
    probability = (
        F.when(is_seen, F.col("count") / (total + n_distinct))
        .when(
            n_distinct > 0,
            n_distinct / (total + n_distinct) * F.col("shorter") / (1 - excluded_mass),
        )
        .otherwise(F.col("shorter"))
    )

    level = None
    for depth in range(order + 1):
        counts = edges
        if depth < order:
            counts = (
                edges.groupBy(_last_symbols(depth + 1))
                .sum("count")
                .toDF("key", "count")
            )
        if level is None:
            counts = counts.withColumn("shorter", F.lit(1 / _ALPHABET_SIZE))
        else:
            links = level.select(
                F.col("key").alias("link"), F.col("probability").alias("shorter")
            )
            counts = counts.withColumn("link", _last_symbols(depth)).join(links, "link")
        level = counts.select("key", "count", probability.alias("probability"))
    return level


def _score_baseline(texts: DataFrame, head_size: int) -> DataFrame:
    counts = materialize(count_features(texts, _hash_tokens))
    total, vocab_size = counts.selectExpr(
        "nvl(sum(count), 0)", "count_if(count > 0)"
    ).first()
    weights = counts.withColumn(
        "weight", F.log10((F.col("count") + 1) / (total + vocab_size + 1))
    )
    return sum_weights(texts, _hash_tokens, weights, head_size).select(
        *DOCUMENT_KEY,
        F.col("n_features").alias("n_tokens"),
        F.col("n_counted").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.col("weight").alias("base_score"),
    )


def _last_symbols(count: int) -> Column:
    return F.col("key").bitwiseAND((1 << _SYMBOL_BITS * count) - 1)


def _extract_ngrams(
    texts: Sequence[bytes], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order edge key for each byte and end symbol, and the count per text."""
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    padding = bytes(order + 1)
    symbols = np.frombuffer(padding.join([b"", *texts, b""]).lower(), np.uint8).astype(
        np.int16
    )
    padding_indices = sizes_to_offsets(sizes + order)[:, None] + np.arange(order + 1)
    symbols[padding_indices] = _BOUNDARY_SYMBOL
    keys = np.zeros(len(symbols), np.int64)
    for lag in range(order, -1, -1):
        keys <<= _SYMBOL_BITS
        keys[lag:] |= symbols[: len(symbols) - lag]
    is_predicted = np.ones(len(symbols), bool)
    is_predicted[0] = is_predicted[padding_indices[:, 1:]] = False
    return keys[is_predicted], sizes


def _hash_tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return (
        np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN),
        words.counts + 1,
    )
