"""Test near-duplicate grouping against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from accountloom.llm import jobs
from accountloom.llm.crowds import partition_candidate_group
from accountloom.llm.lsh_forest import ROOT_DEPTH, ForestConfig, compute_signatures
from accountloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_duplicates_and_conflicting_columns,
    documents,
    generate_random_words,
    replace_words_at,
)
from tests.support import to_multiset, read_rows


def brute_force_duplicate_groups(texts: dict, shingle_size: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (
            (" ".join(text) if isinstance(text, list) else text or "")
            .encode()
            .lower()
            .split()
        )
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (a, len(shingle_sets[a]), min(groups[a]), a == min(groups[a]))
        for a in shingle_sets
    ]


def test_sample_groups_match_brute_force(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    assert to_multiset(jobs.near_duplicates(spark, small_dir)) == to_multiset(
        brute_force_duplicate_groups(texts, 2)
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = generate_random_words(104, 1)
    sliding_window_words = generate_random_words(400, 2)
    long_text = generate_random_words(150_000, 3)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        words,
        words[:84],
        words[-83:],
        *(sliding_window_words[start : start + 100] for start in range(300, 0, -10)),
        long_text,
        replace_words_at(long_text, range(0, len(long_text), 100)),
        long_text[:1000],
    ]
    expected = brute_force_duplicate_groups(dict(enumerate(texts)), 5)
    base_id = 2 * len(EDGE_CASE_TEXTS)
    assert [row[2] for row in expected[base_id : base_id + 3]] == [
        base_id,
        base_id,
        base_id + 2,
    ]
    assert to_multiset(
        near_duplicate_groups(
            add_duplicates_and_conflicting_columns(documents(spark, texts))
        )
    ) == to_multiset(expected)


def test_large_candidate_group_near_threshold_matches_brute_force(spark):
    rng = Random(4)
    base_words = generate_random_words(120, 4)
    texts = [
        replace_words_at(
            base_words, rng.sample(range(120), rng.choice([0, 1, 2, 2, 3, 4])), seed
        )
        for seed in range(400)
    ]
    forest = ForestConfig(region_size=8, neighbours=1, block_weight=40_000)
    groups_df = near_duplicate_groups(documents(spark, texts), forest=forest)
    assert to_multiset(groups_df) == to_multiset(
        brute_force_duplicate_groups(dict(enumerate(texts)), 5)
    )


@pytest.mark.parametrize("size", [2, 5])
def test_groups_with_shared_boilerplate_match_brute_force(spark, size):
    rng = Random(7)
    boilerplate = generate_random_words(200, 7)
    texts = [
        boilerplate + generate_random_words(rng.randint(15, 60), ("own", i))
        for i in range(300)
    ]
    texts += [replace_words_at(words, [100, 205]) for words in texts[:20]]
    forest = ForestConfig(region_size=8, neighbours=1, block_weight=40_000)
    groups_df = near_duplicate_groups(
        add_duplicates_and_conflicting_columns(documents(spark, texts)),
        SimilarityConfig(size),
        forest,
    )
    assert to_multiset(groups_df) == to_multiset(
        brute_force_duplicate_groups(dict(enumerate(texts)), size)
    )


def compute_regions(spark, shingle_sets: list[set[int]]) -> list[set[int]]:
    rows = [
        (doc_id, len(shingles), shingle)
        for doc_id, shingles in enumerate(shingle_sets)
        for shingle in shingles
    ]
    shingles_df = spark.createDataFrame(
        rows, "doc_id long, n_shingles long, shingle long"
    )
    regions = [set() for _ in shingle_sets]
    for row in partition_candidate_group(shingles_df, 80).collect():
        regions[row.doc_id].add(row.region)
    return regions


def test_every_similar_pair_shares_a_region_after_partitioning(spark):
    rng = Random(8)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(400)]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    regions = compute_regions(spark, shingle_sets)
    assert len(similar_pairs) > 100 and all(
        regions[a] & regions[b] for a, b in similar_pairs
    )


def test_documents_sharing_only_boilerplate_are_not_compared(spark):
    shingle_sets = [
        {*range(100), *range(1000 * i, 1000 * i + 13)} for i in range(1, 300)
    ]
    shingle_sets.append(shingle_sets[0] - {5})
    regions = compute_regions(spark, shingle_sets)
    assert [doc_id for doc_id, doc_regions in enumerate(regions) if doc_regions] == [
        0,
        len(shingle_sets) - 1,
    ]


def test_large_group_splits_into_small_cells_with_replicated_pivot(spark):
    regions_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "200L AS n_shingles", "20000L AS size", "7L AS pivot"
    )
    cells = (
        ForestConfig()
        .pivot_cells(regions_df)
        .groupBy("cell")
        .agg(F.collect_set("doc_id"))
        .collect()
    )
    assert all(7 in members and len(members) < 300 for _, members in cells)
    assert sum(len(members) - 1 for _, members in cells) == 19_999


def test_large_region_splits_into_small_cells_with_linear_total_size(spark):
    regions_df = (
        spark.range(20_000)
        .selectExpr(
            "id AS doc_id",
            "200L AS n_shingles",
            "1L AS region",
            "if(id < 3, id, 3) AS label",
        )
        .withColumn("size", F.lit(20_000))
    )
    cell_sizes = dict(
        ForestConfig().remaining_cells(regions_df).groupBy("cell").count().collect()
    ).values()
    assert max(cell_sizes) < 300 and 20_000 <= sum(cell_sizes) < 21_000


def test_root_collision_rate_follows_jaccard_similarity():
    words = generate_random_words(450, 5)
    shingle_sets = SimilarityConfig(1).sets(
        [" ".join(part).encode() for part in (words[:405], words[45:])]
    )
    roots, _ = compute_signatures(shingle_sets, trees=3000)
    assert np.mean(roots[0] == roots[1]) == pytest.approx(0.8**ROOT_DEPTH, abs=0.03)


def test_keeps_one_complete_row_per_group(spark):
    words = generate_random_words(200, 6)
    docs_df = add_duplicates_and_conflicting_columns(
        documents(
            spark, [words, None, replace_words_at(words, [7]), words, "other", None]
        )
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        docs_df.filter("doc_id NOT IN (2, 3)").distinct()
    )


def test_deduplicates_by_text_when_ids_are_null_or_shared(spark):
    words = generate_random_words(200, 9)
    original = " ".join(words)
    edited = " ".join(replace_words_at(words, [7]))
    unique_texts = [" ".join(generate_random_words(30, ("own", i))) for i in range(6)]
    unique_rows = [(1, original), *zip([2, 3, 4, 4, None, None], unique_texts)]
    duplicate_rows = [
        (2, original),
        (3, edited),
        (None, edited),
        (None, unique_texts[-1]),
    ]
    docs_df = spark.createDataFrame(
        [*duplicate_rows, *unique_rows], "doc_id long, text string"
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(unique_rows)


def test_retained_row_is_independent_of_input_order(spark):
    rows = [(1, "one text", {"crawl": crawl}) for crawl in range(5)]
    schema = "doc_id int, text string, `row.tags` map<string, int>"
    forward_result, reversed_result = (
        drop_near_duplicates(
            spark.createDataFrame(ordered_rows, schema).coalesce(1)
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result and len(forward_result) == 1


def test_handles_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
