"""Test passage deduplication against an index of all word 50-grams and chaining against brute force."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accountloom.llm import jobs
from accountloom.llm.chaining import compute_chain_scores, find_collinear_chains
from accountloom.llm.passages import (
    PassageRules,
    _remove_passages,
    _prune_chains,
    cut_repeated_passages,
    repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_duplicates_and_conflicting_columns,
    collect_by_doc_id,
    documents,
    generate_random_words,
    replace_words_at,
)
from tests.support import to_multiset, read_rows

PASSAGE = generate_random_words(120, "passage")


def around(words, seed):
    return [
        *generate_random_words(70, f"before {seed}"),
        *words,
        *generate_random_words(60, f"after {seed}"),
    ]


def get_removed_positions(row) -> set[int]:
    return {
        passage.first_word + offset
        for passage in row.passages
        for offset in range(passage.n_words)
    }


def find_repeated_ngram_positions(texts: dict, ngram_size: int) -> dict[int, set[int]]:
    first_doc_by_ngram = {}
    positions = {doc_id: set() for doc_id in texts}
    for doc_id, text in sorted(texts.items()):
        words = text.encode().lower().split()
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    hash(tuple(words[start : start + ngram_size])), doc_id
                )
                < doc_id
            ):
                positions[doc_id].update(range(start, start + ngram_size))
    return positions


def test_removes_exact_repeats_from_sample_and_preserves_unrelated_text(
    spark, medium_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")}
    exact_positions, related_positions = (
        find_repeated_ngram_positions(texts, ngram_size) for ngram_size in (50, 8)
    )
    rows = collect_by_doc_id(jobs.passage_repeats(spark, medium_dir))
    assert rows.keys() == texts.keys() and any(exact_positions.values())
    for doc_id, row in rows.items():
        removed = get_removed_positions(row)
        assert exact_positions[doc_id] <= removed and len(removed) == row.removed_words
        assert len(removed & related_positions[doc_id]) >= 0.6 * len(removed)
        words = texts[doc_id].split()
        assert row.text.split() == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert row.has_repeats or row.text == texts[doc_id]


def test_removes_exact_and_edited_passages_and_keeps_first_occurrence(spark):
    edited = [
        *replace_words_at(PASSAGE[:70], [30, 60]),
        "two",
        "more",
        *PASSAGE[70:90],
        *PASSAGE[93:],
    ]
    passages = [
        PASSAGE,
        PASSAGE,
        edited,
        PASSAGE[10:60],
        PASSAGE[11:60],
        [*map(str.upper, PASSAGE)],
    ]
    texts = [around(words, seed) for seed, words in enumerate(passages)]
    rows = collect_by_doc_id(repeated_passages(documents(spark, texts)))
    assert [rows[doc_id].removed_words for doc_id in range(6)] == [
        0,
        120,
        len(edited),
        50,
        0,
        120,
    ]
    assert rows[2].text == " ".join(around([], 2))
    assert to_multiset(rows[2].passages) == to_multiset(
        [(70, len(edited), 0, 115 / 122)]
    )


def apply_edits_at(words, positions, edit_type):
    if edit_type == "replaced":
        return replace_words_at(words, positions)
    if edit_type == "deleted":
        return [word for i, word in enumerate(words) if i not in positions]
    return [
        output_word
        for i, word in enumerate(words)
        for output_word in [f"more{i}"] * (i in positions) + [word]
    ]


def test_removes_passages_with_up_to_20_percent_of_words_edited(spark):
    # The passages and their edits are synthetic.
    rng, texts, cases = Random(3), [], []
    edit_types = ("replaced", "inserted", "deleted")
    for case in product((50, 60, 100), (5, 10, 15, 20), edit_types, range(6)):
        length, percent, edit_type, trial = case
        n_edits = length * percent // 100
        words = generate_random_words(length + n_edits * (edit_type == "deleted"), case)
        evenly_spaced_positions = [3 + i * length // n_edits for i in range(n_edits)]
        positions = (
            rng.sample(range(1, len(words) - 1), n_edits)
            if trial
            else evenly_spaced_positions
        )
        texts += [
            around(words, case),
            around(apply_edits_at(words, positions, edit_type), ("copy", case)),
        ]
        cases.append(case)
    rows = collect_by_doc_id(repeated_passages(documents(spark, texts)))
    assert [
        case for i, case in enumerate(cases) if rows[2 * i + 1].removed_words < 50
    ] == []
    for doc_id in range(0, len(texts), 2):
        assert not rows[doc_id].has_repeats
        assert get_removed_positions(rows[doc_id + 1]) <= set(
            range(70, len(texts[doc_id + 1]) - 60)
        )


def test_keeps_passage_with_25_percent_of_words_edited(spark):
    edited = replace_words_at(PASSAGE, [i for i in range(120) if i % 8 > 5])
    rows = collect_by_doc_id(
        repeated_passages(documents(spark, [around(PASSAGE, 0), around(edited, 1)]))
    )
    assert not rows[1].has_repeats


def make_match_chain(source_words, *matches):
    packed_matches = np.array(matches, np.int32).tobytes()
    return {
        "source_id": 0,
        "matches": packed_matches,
        "excerpt": " ".join(source_words).encode(),
    }


def test_prunes_short_phrases_and_short_repeated_word_runs():
    # The texts are synthetic.
    cases = [
        (around(PASSAGE[:30], 1), make_match_chain(around(PASSAGE[:30], 0), (70, 70))),
        (["la"] * 400, make_match_chain(around(["la"] * 16, 0), (200, 70))),
        (around(PASSAGE[:50], 1), make_match_chain(around(PASSAGE[:50], 0), (70, 70))),
    ]
    texts = [" ".join(words).encode() for words, _ in cases]
    retained_chains = _prune_chains(
        texts, pa.array([[chain] for _, chain in cases]), PassageRules()
    )
    assert [len(doc_chains) for doc_chains in retained_chains] == [0, 0, 1]


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_chain_pruning_does_not_change_removed_passages(percent):
    # The texts and their edits are synthetic.
    rng = Random(5)
    rules = PassageRules(min_identity_percent=percent)
    texts = []
    chains = []
    for _ in range(600):
        vocabulary = PASSAGE[: rng.choice([3, 20, 120])]
        source_words = rng.choices(vocabulary, k=rng.randrange(40, 70))
        words = list(source_words)
        for _ in range(rng.randrange(16)):
            position = rng.randrange(1, len(words))
            words[position : position + rng.randrange(2)] = [
                f"new{position}"
            ] * rng.randrange(2)
        prefix = generate_random_words(rng.randrange(3), "before")
        texts.append(" ".join(prefix + words).encode())
        chains.append(
            [
                make_match_chain(
                    source_words + ["end"] * rng.randrange(12), (len(prefix), 0)
                )
            ]
        )
    expected = [
        _remove_passages(text, doc_chains, rules)
        for text, doc_chains in zip(texts, chains)
    ]
    retained_chains = _prune_chains(texts, pa.array(chains), rules)
    assert [
        _remove_passages(text, doc_chains, rules)
        for text, doc_chains in zip(texts, retained_chains)
    ] == expected
    assert any(passages for _, _, passages in expected) and not all(retained_chains)


def test_removes_reordered_and_duplicated_passages(spark):
    other_passage = generate_random_words(80, "other")
    texts = [
        PASSAGE + other_passage,
        around(other_passage, 1) + PASSAGE + ["between"] + PASSAGE,
    ]
    row = collect_by_doc_id(repeated_passages(documents(spark, texts)))[1]
    assert row.text.split() == [*around([], 1), "between"]


def test_detects_passage_despite_earlier_partial_matches(spark):
    passages = [PASSAGE[:45], PASSAGE[10:55], PASSAGE[:55]] * 2
    rows = collect_by_doc_id(
        repeated_passages(documents(spark, map(around, passages, range(6))))
    )
    assert [rows[doc_id].removed_words for doc_id in range(6)] == [0, 0, 0, 0, 0, 55]


def test_detects_all_exact_repeats_in_shuffled_and_repeated_lines(spark):
    rng = Random(2)
    lines = [generate_random_words(size, size) for size in (1, 2, 5, 9, 14, 23, 31)]

    def generate_text(seed):
        parts = [rng.choice(lines) * rng.choice([1, 1, 2, 5, 30]) for _ in range(6)]
        return " ".join(sum(parts, generate_random_words(seed % 3, f"own {seed}")))

    texts = dict(enumerate(map(generate_text, range(150))))
    rows = collect_by_doc_id(repeated_passages(documents(spark, texts.values())))
    for doc_id, positions in find_repeated_ngram_positions(texts, 50).items():
        assert positions <= get_removed_positions(rows[doc_id])


def test_deduplicates_passage_across_thousands_of_documents(spark):
    texts = [[f"only{seed}", *PASSAGE[:60], f"here{seed}"] for seed in range(3000)]
    counts_df = (
        repeated_passages(documents(spark, texts)).groupBy("removed_words").count()
    )
    assert to_multiset(counts_df) == to_multiset([(0, 1), (60, 2999)])


def test_preserves_edge_case_and_duplicate_rows_and_drops_copied_documents(spark):
    long_text = generate_random_words(150_000, "long")
    docs_df = add_duplicates_and_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_text, EDGE_CASE_TEXTS[-1], long_text])
    )
    assert to_multiset(cut_repeated_passages(docs_df)) == to_multiset(
        docs_df.filter(f"doc_id <= {len(EDGE_CASE_TEXTS)}")
    )


def test_processes_texts_independently_when_ids_are_null_or_shared(spark):
    first_text, second_text = (" ".join(around(PASSAGE, seed)) for seed in range(2))
    unchanged_rows = [
        (doc_id, text)
        for doc_id in (0, 1, None)
        for text in (f"日本語😀{doc_id} " * 400, "x" + "é" * 3000, None)
    ]
    rows = [
        (*row, note)
        for note, row in enumerate([(1, second_text), (0, first_text), *unchanged_rows])
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, note int")
    assert to_multiset(cut_repeated_passages(docs_df)) == to_multiset(
        [(1, " ".join(around([], 1)), 0), *rows[1:]]
    )


@pytest.mark.parametrize("operator", [repeated_passages, cut_repeated_passages])
def test_handles_empty_table(spark, operator):
    assert operator(documents(spark, [])).isEmpty()


@settings(deadline=None, database=None)
@given(st.sets(st.tuples(st.integers(0, 60), st.integers(0, 60)), max_size=40))
def test_fenwick_tree_chain_scores_match_brute_force(match_set):
    matches, best_scores = sorted(match_set), []
    for x, y in matches:
        predecessors = [
            (score, a, b)
            for score, (a, b) in zip(best_scores, matches)
            if a < x and b < y
        ]
        best_scores.append(
            25 + max([0, *(score - (x - a) - (y - b) for score, a, b in predecessors)])
        )
    assert compute_chain_scores(matches, reward=25)[0] == best_scores
    assert sorted(sum(find_collinear_chains(matches, 25), [])) == list(
        range(len(matches))
    )
