"""Test license scanning against substring search and on documents with injected notices."""

import re

import pytest

from accountloom.llm import jobs
from accountloom.llm.license_templates import LICENSES, License
from accountloom.llm.licenses import BandingConfig, find_notices, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_duplicates_and_conflicting_columns,
    collect_by_doc_id,
    documents,
    generate_random_words,
    replace_words_at,
)
from tests.support import to_multiset, physical_plan, read_rows

LICENSE_TEXTS = [(name, text) for name, _, texts in LICENSES for text in texts]


def plain(text: str) -> str:
    return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])


def test_sample_licenses_match_substring_search(spark, medium_dir):
    texts = {
        row["doc_id"]: plain(row["text"]) for row in read_rows(medium_dir, "documents")
    }
    templates = [(name, plain(template)) for name, template in LICENSE_TEXTS]
    expected = {
        doc_id: sorted({name for name, template in templates if template in text})
        for doc_id, text in texts.items()
    }
    findings_df = jobs.license_findings(spark, medium_dir)
    assert len({name for names in expected.values() for name in names}) == 5
    assert {
        doc_id: row.licenses for doc_id, row in collect_by_doc_id(findings_df).items()
    } == expected
    assert not any(
        node in physical_plan(findings_df) for node in ("Python", "Arrow", "Pandas")
    )


def test_each_template_matches_its_license_at_any_offset(spark):
    cases = [
        (name, text, offset)
        for name, text in LICENSE_TEXTS
        for offset in (0, 1, 6, 7, 8, 9)
    ]
    texts = [
        [*generate_random_words(offset, 0), text, *["end"] * (offset % 3)]
        for _, text, offset in cases
    ]
    scanned_df = scan_licenses(documents(spark, texts))
    findings_df = scanned_df.select("doc_id", "licenses", "notices.containment")
    assert to_multiset(findings_df) == to_multiset(
        (doc_id, [name], [1.0]) for doc_id, (name, *_) in enumerate(cases)
    )


def test_containment_is_exact_and_requires_shingle_proximity(spark):
    words = generate_random_words(32, "a made-up license")
    split_notice = [*words[:18], *generate_random_words(50, 1), *words[14:]]
    texts = [
        replace_words_at(words, positions)
        for positions in ([10], [10, 20], [5, 15, 25])
    ]
    docs_df = documents(
        spark, [*texts, [*words[:9], "added", *words[9:]], split_notice]
    )
    notices_df = find_notices(
        docs_df, [License("Own", "permissive", (" ".join(words),))]
    )
    assert to_multiset(notices_df.select("doc_id", "containment")) == to_multiset(
        [(0, 0.9), (1, 0.8), (3, 28 / 30)]
    )


def test_handles_edge_cases_and_duplicates_and_reports_strictest_usage(spark):
    multi_license_text = [
        "# RELEASED UNDER\n# THE MIT LICENSE",
        *generate_random_words(100_000, 2),
        "cc by-nc 4.0",
    ]
    rows = collect_by_doc_id(
        scan_licenses(
            add_duplicates_and_conflicting_columns(
                documents(spark, [multi_license_text, *EDGE_CASE_TEXTS])
            )
        )
    )
    assert rows.pop(0)[1:3] == (["CC-BY-NC-4.0", "MIT"], "noncommercial")
    assert to_multiset(rows.values()) == to_multiset(
        (i + 1, [], None, []) for i in range(len(EDGE_CASE_TEXTS))
    )


def test_handles_no_documents_or_no_licenses(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert (
        scan_licenses(documents(spark, ["All rights reserved"]), []).first().licenses
        == []
    )


@pytest.mark.parametrize("piece, window, rows", [(3, 4, 2), (8, 12, 3)])
def test_band_count_is_minimal_for_target_miss_probability(piece, window, rows):
    bands = BandingConfig(piece, window, rows).bands
    band_miss_prob = 1 - (piece / window) ** rows
    assert band_miss_prob**bands <= 1e-6 < band_miss_prob ** (bands - 1)
