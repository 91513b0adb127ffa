"""Compare PPM and baseline scores with a per-symbol reference model and unigram counts."""

from collections import Counter, defaultdict
from math import log2, log10
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from accountloom.llm import jobs
from accountloom.llm.features import collect_frequent_rows
from accountloom.llm.ppm import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_duplicates_and_conflicting_columns,
    collect_by_doc_id,
    documents,
    generate_random_words,
)
from tests.support import read_rows

END_SYMBOL = 256


def get_context_symbol_pairs(text, order):
    symbols = [END_SYMBOL] * order + list((text or "").encode().lower()) + [END_SYMBOL]
    return [
        (tuple(symbols[i - order : i]), symbols[i]) for i in range(order, len(symbols))
    ]


def build_trie(texts, order):
    trie = defaultdict(Counter)
    for text in texts:
        for context, symbol in get_context_symbol_pairs(text, order):
            for start in range(order + 1):
                trie[context[start:]][symbol] += 1
    return trie


def probability(trie, context, symbol):
    escape_prob, excluded = 1.0, set()
    for start in range(len(context) + 1):
        if counts := trie.get(context[start:]):
            total = sum(
                count for other, count in counts.items() if other not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total
            excluded.update(counts)
    return escape_prob / (END_SYMBOL + 1 - len(excluded))


def tokenize(text):
    return [*(text or "").encode().lower().split(), END_SYMBOL]


def assert_scores(rows, texts, train_texts, order):
    trie = build_trie(train_texts, order)
    counts = Counter(t for text in train_texts for t in tokenize(text))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        row, token_counts = rows[doc_id], [counts[token] for token in tokenize(text)]
        denominator = counts.total() + len(counts) + 1
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(log10((count + 1) / denominator) for count in token_counts)
        )
        pairs = get_context_symbol_pairs(text, order)
        assert row.score == pytest.approx(
            sum(log10(probability(trie, *pair)) for pair in pairs)
        )


def test_reference_model_probabilities_sum_to_one():
    trie = build_trie(["abracadabra", "cadillac"], 2)
    for context in [(97, 98), (120, 97), (120, 120), (END_SYMBOL, END_SYMBOL)]:
        assert sum(
            probability(trie, context, s) for s in range(END_SYMBOL + 1)
        ) == pytest.approx(1)


def test_scores_match_reference_on_sample_documents(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    held_out = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    rows = collect_by_doc_id(jobs.ppm_scores(spark, small_dir))
    assert {doc_id for doc_id, row in rows.items() if row.held_out} == held_out
    assert_scores(
        rows, texts, [texts[doc_id] for doc_id in texts.keys() - held_out], order=4
    )


@pytest.mark.parametrize("order, head_size", [(0, 0), (6, 40)])
def test_scores_edge_cases_and_duplicates_across_head_sizes(spark, order, head_size):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[::-1],
        " ".join(generate_random_words(3000, 1)),
        "never seen: ¿Q?",
    ]
    docs = add_duplicates_and_conflicting_columns(documents(spark, texts))
    rows = collect_by_doc_id(
        score_documents(docs, F.col("doc_id") % 3 == 1, order, head_size)
    )
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3 != 1]
    assert_scores(rows, dict(enumerate(texts)), train_texts * 2, order)


def test_distribution_is_uniform_without_training_data(spark):
    (row,) = score_documents(documents(spark, ["abc"]), F.lit(True), order=1).collect()
    assert (row.train_tokens, row.base_score) == (0, 0)
    assert row.bits_per_byte == pytest.approx(log2(257))


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), F.lit(False)).isEmpty()


@pytest.mark.parametrize("limit, rows", [(0, 0), (5, 2), (52, 52)])
def test_collect_frequent_rows_respects_limit_with_ties(spark, limit, rows):
    counts_df = spark.range(52).selectExpr("if(id < 2, 1000, 7) AS count")
    assert collect_frequent_rows(counts_df, limit).num_rows == rows
