"""Test token counting, encoding and decoding against the SentencePiece library."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accountloom.llm import jobs
from accountloom.llm.piece_encoding import decode_documents, encode_documents
from accountloom.llm.piece_lattice import PieceLattice, build_suffix_array
from accountloom.llm.piece_model import PieceModel
from accountloom.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_duplicates_and_conflicting_columns,
    documents,
    generate_random_words,
)
from tests.support import to_multiset, read_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(generate_random_words(5000, 1)),
    "".join(generate_random_words(2000, 2)),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library(model):
    return model.processor()


@pytest.fixture(scope="module")
def lattice(model):
    return PieceLattice(model)


def test_sample_token_ids_and_counts_match_sentencepiece(spark, medium_dir, library):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")}
    expected_ids = {doc_id: library.encode(text) for doc_id, text in texts.items()}
    assert to_multiset(jobs.piece_ids(spark, medium_dir)) == to_multiset(
        (doc_id, token_ids, len(token_ids), True)
        for doc_id, token_ids in expected_ids.items()
    )
    assert to_multiset(jobs.token_counts(spark, medium_dir)) == to_multiset(
        (doc_id, len(texts[doc_id].encode()), len(token_ids), len(token_ids) > 4096)
        for doc_id, token_ids in expected_ids.items()
    )


@pytest.mark.parametrize("head_size", [0, 3, 100_000])
def test_counts_tokens_in_edge_cases_and_duplicates_for_any_head_size(
    spark, model, library, head_size
):
    counts_df = count_tokens(
        add_duplicates_and_conflicting_columns(documents(spark, TEXTS)),
        model,
        limit=1,
        head_size=head_size,
    )
    expected_counts = [
        (len((text or "").encode()), len(library.encode(text or ""))) for text in TEXTS
    ]
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, *counts, counts[1] > 1)
        for doc_id, counts in enumerate(expected_counts)
    )


def test_encoding_and_decoding_match_sentencepiece_on_edge_cases_and_duplicates(
    spark, model, library
):
    encoded_df = encode_documents(
        add_duplicates_and_conflicting_columns(documents(spark, TEXTS)), model
    )
    expected_ids = [library.encode(text or "") for text in TEXTS]
    expected_encoded = [
        (doc_id, token_ids, len(token_ids), "▁" not in (TEXTS[doc_id] or ""))
        for doc_id, token_ids in enumerate(expected_ids)
    ]
    assert to_multiset(encoded_df) == to_multiset(expected_encoded * 2)
    expected_decoded = list(enumerate(map(library.decode, expected_ids)))
    assert to_multiset(decode_documents(encoded_df, model)) == to_multiset(
        expected_decoded * 2
    )


def test_decodes_special_and_invalid_token_ids(spark, model, library):
    word_id, lead_byte_id = library.piece_to_id(["▁word", "<0xE2>"])
    rows = list(
        enumerate(
            [
                [1, word_id, word_id, 2],
                [word_id, lead_byte_id, word_id],
                [0],
                [None, -5, 10**6],
            ]
        )
    )
    encoded_df = spark.createDataFrame(
        [*rows, (4, None)], "doc_id long, ids array<int>"
    )
    expected = [
        *(library.decode(token_ids) for _, token_ids in rows[:3]),
        " ⁇ " * 3,
        "",
    ]
    assert to_multiset(decode_documents(encoded_df, model)) == to_multiset(
        enumerate(expected)
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_tables_without_text(spark, model, texts):
    for operator in (count_tokens, encode_documents):
        counts_df = operator(documents(spark, texts), model).select("n_tokens")
        assert to_multiset(counts_df) == to_multiset([[0]] * len(texts))


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text("aeinst =-*.\r\n") | st.text(), max_size=30))
def test_segmentation_matches_sentencepiece_on_arbitrary_text(lattice, library, texts):
    texts = [text.replace("▁", " ") for text in texts if text]
    token_ids, offsets = lattice.segment([" " + text for text in texts])
    segmented = [part.tolist() for part in np.split(token_ids, offsets[1:])[:-1]]
    assert segmented == [library.encode(text) for text in texts]


def test_segmentation_matches_sentencepiece_on_all_pieces_and_space_runs(
    lattice, library
):
    pieces = lattice.pieces[1:]
    texts = [
        *map("".join, zip(pieces, pieces[::-1])),
        *(" " * n_spaces + "a" for n_spaces in range(70)),
    ]
    token_ids, _ = lattice.segment([" " + text for text in texts])
    assert token_ids.tolist() == [
        token_id for expected_ids in library.encode(texts) for token_id in expected_ids
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3) | st.integers(1, 4000), min_size=1, max_size=200))
def test_suffix_array_sorts_suffixes(symbols):
    prefixes = [
        symbols[start : start + 40]
        for start in build_suffix_array(np.array(symbols), 40)
    ]
    assert prefixes == sorted(
        symbols[start : start + 40] for start in range(len(symbols))
    )


def test_rejects_non_bpe_model(model, tmp_path):
    # Synthetic file: the real model with appended trainer settings that set the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(model.content + b"\x12\x02\x18\x01")
    with pytest.raises(ValueError, match="BPE"):
        PieceModel.load(str(tmp_path / "unigram.model"))
