"""Test benchmark leak detection against substring search and the Hamming index against brute force."""

import re
import unicodedata

import numpy as np
import pytest

from accountloom.llm import jobs
from accountloom.llm.decontamination import (
    LeakRules,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from accountloom.llm.simhash import HammingIndex, WindowHasher
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_duplicates_and_conflicting_columns,
    collect_by_doc_id,
    documents,
    generate_random_words,
    replace_words_at,
)
from tests.support import to_multiset, read_rows


def items(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_sample_leaks_match_substring_search(spark, medium_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    benchmark_items = [
        normalize_text(row) for row in read_rows(medium_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_rows(medium_dir, "documents")
    }
    expected = {
        doc_id: sum(item in text for item in benchmark_items)
        for doc_id, text in texts.items()
    }
    rows = collect_by_doc_id(jobs.benchmark_leaks(spark, medium_dir))
    assert any(expected.values())
    assert {doc_id: row.n_items for doc_id, row in rows.items()} == expected


@pytest.mark.parametrize(
    "rules", [LeakRules(radius=0), LeakRules(index_entries=1_000_000)]
)
def test_detects_exact_copies_at_any_length_and_offset(spark, rules):
    benchmark_items = [
        generate_random_words(length, length)
        for length in [*range(2, 70), 140, 141, 211, 700]
    ]
    cases = [
        (item_id, offset)
        for item_id in range(len(benchmark_items))
        for offset in range(0, 48, 5)
    ]
    texts = [
        generate_random_words(offset, "lead")
        + benchmark_items[item_id]
        + ["end"] * (offset % 2)
        for item_id, offset in cases
    ]
    leaks_df = find_leaks(documents(spark, texts), items(spark, benchmark_items), rules)
    assert to_multiset(leaks_df) == to_multiset(
        (doc_id, item_id, offset, 1.0) for doc_id, (item_id, offset) in enumerate(cases)
    )


def test_detects_edited_copies_but_not_reordered_words(spark):
    benchmark_items = [generate_random_words(45, seed) for seed in range(100)]
    texts = [
        *(replace_words_at(words, [12, 30]) for words in benchmark_items),
        *map(sorted, benchmark_items),
    ]
    leaks = find_leaks(documents(spark, texts), items(spark, benchmark_items)).collect()
    assert len(leaks) >= 90
    assert all(row.doc_id == row.item_id and 0.7 < row.similarity < 1 for row in leaks)


def test_detects_unicode_variants(spark):
    # A synthetic question and the Unicode variants found in web pages and text extracted from print.
    item = "Who said \"it's fine\" in the café's well-known first-floor office?"
    variants = [
        item.translate(str.maketrans("\"'-", "”’–")),
        item.replace(" ", "\N{NO-BREAK SPACE}"),
        item.replace("fi", "\N{LATIN SMALL LIGATURE FI}"),
        unicodedata.normalize("NFD", item.upper()),
    ]
    leaks_df = find_leaks(documents(spark, variants), items(spark, [item]))
    assert to_multiset(leaks_df) == to_multiset(
        (doc_id, 0, 0, 1.0) for doc_id in range(len(variants))
    )


def test_handles_edge_cases_and_duplicate_rows(spark):
    item = ["Ärger", *generate_random_words(20, "item")]
    contaminated_texts = [
        [f"{word.upper()}!!" for word in item],
        generate_random_words(200_000, "long") + item,
    ]
    docs_df = add_duplicates_and_conflicting_columns(
        documents(spark, [*contaminated_texts, *EDGE_CASE_TEXTS])
    )
    benchmark_df = add_duplicates_and_conflicting_columns(
        items(spark, [None, "", "one", item, item])
    )
    report_df = contamination_report(docs_df, benchmark_df)
    clean_rows = [(i + 2, False, 0, None, 0.0) for i in range(len(EDGE_CASE_TEXTS))]
    assert to_multiset(report_df) == to_multiset(
        [(0, True, 2, 3, 1.0), (1, True, 2, 3, 1.0), *clean_rows]
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        docs_df.filter("doc_id >= 2")
    )


def test_detects_leak_with_null_doc_id(spark):
    item = " ".join(generate_random_words(20, "item"))
    clean_rows = [(None, "nothing to see"), (None, None), (1, "nor here")]
    docs_df = spark.createDataFrame(
        [(None, f"it says {item}"), *clean_rows], "doc_id long, text string"
    )
    assert to_multiset(drop_contaminated(docs_df, items(spark, [item]))) == to_multiset(
        clean_rows
    )
    report_df = contamination_report(docs_df, items(spark, [item]))
    assert to_multiset(report_df.select("doc_id", "contaminated")) == to_multiset(
        [(None, True), (1, False)]
    )


def test_handles_empty_tables(spark):
    assert contamination_report(documents(spark, []), items(spark, ["a b c"])).isEmpty()
    assert drop_contaminated(documents(spark, ["a b c"]), items(spark, [])).count() == 1


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = np.packbits(rng.random(3000 * 64) < radius / 64).view(np.uint64)
    queries = np.repeat(fingerprints, 10) ^ flip_masks
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)


def test_window_fingerprints_are_correct_when_prefix_sums_overflow():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 40_000, np.uint64)
    weights = rng.integers(1, 17, 40_000)
    starts = np.arange(0, 39_000, 997)
    for start, fingerprint in zip(
        starts, WindowHasher(hashes, weights).fingerprints(starts, 30)
    ):
        weighted_hashes = list(
            zip(hashes[start : start + 30].tolist(), weights[start : start + 30])
        )
        bit_sums = [
            sum(w if h >> bit & 1 else -w for h, w in weighted_hashes)
            for bit in range(64)
        ]
        assert fingerprint == sum(
            1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0
        )
