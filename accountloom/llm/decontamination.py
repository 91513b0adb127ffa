"""Detect benchmark contamination in documents.

Benchmark items are grouped into size classes. For each class, a window slightly shorter than its
items slides over every document, with a stride that guarantees one window falls entirely inside any
copy of an item. A window is a candidate if its SimHash is within a Hamming radius of an item
window. Candidates are verified by the weighted Jaccard similarity between the word bigrams of the
item and those of the aligned passage in the document.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.llm.batches import (
    as_bytes,
    iter_chunks,
    select_id_and_text,
    map_batches,
    expand_run_lengths,
)
from accountloom.llm.simhash import MAX_WEIGHT, HammingIndex, WindowHasher
from accountloom.llm.words import PUNCTUATION_TABLE, TokenizedTexts, split_words
from accountloom.operators.joins import skew_join, stack
from accountloom.sources.scratch import materialize

# Minimum item length in words for each size class; each is about 1.5 times the previous one.
_SIZE_CLASS_LENGTHS = (2, 3, 4, 6, 9, 13, 19, 28, 42, 63, 94, 141, 211)
_WORDS_PER_BATCH = 1 << 13
_BYTES_PER_WINDOW = 8

# Non-ASCII punctuation and spaces, such as curly quotes, dashes and the ideographic full stop.
_SEPARATOR_CHARS = "".join(
    c for c in map(chr, range(128, 1 << 16)) if unicodedata.category(c)[0] in "PZ"
)
_SEPARATOR = re.compile(f"[{_SEPARATOR_CHARS}]")


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for matching a passage to an item. Exact copies are found under any settings."""

    radius: int = 11
    min_similarity: float = 0.5
    index_entries: int = 16_000_000
    """Index size budget per task. A larger benchmark is searched in multiple passes."""


class _SizeClass(NamedTuple):
    size: int
    stride: int
    index: HammingIndex
    items: np.ndarray
    """The item that each indexed window belongs to."""
    offsets: np.ndarray


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the best match per document and item as ``(doc_id, item_id, first_word, similarity)``.

    Text is tokenized on whitespace and punctuation. Words are case-folded and Unicode-normalized,
    so typographic differences do not affect matching, and bigrams are weighted by length.

    Null items, items with fewer than two words, and null or empty documents never match. Duplicate
    rows in either input count once, ties resolve to the earliest position, extra columns are
    ignored, and an empty input produces no rows.
    """
    items = benchmark.selectExpr("item_id", "text", "xxhash64(text) AS key").dropna(
        subset="text"
    )
    texts = materialize(items.select("key", "text").distinct())
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _BYTES_PER_WINDOW)).first()[0] or 0
    )
    n_entries = (
        total_bytes
        // _BYTES_PER_WINDOW
        * HammingIndex.entries_per_fingerprint(rules.radius)
    )
    n_passes = n_entries // rules.index_entries + 1

    def run_search_pass(pass_id: int) -> DataFrame:
        shard = texts.filter(F.pmod("key", F.lit(n_passes)) == pass_id).toArrow()
        return materialize(_search(select_id_and_text(docs), shard, rules))

    matches = stack(map(run_search_pass, range(n_passes))).distinct()
    matches_with_ids = skew_join(
        matches, items.select("key", "item_id").distinct(), "key"
    )
    return matches_with_ids.select("doc_id", "item_id", "first_word", "similarity")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Report the ``contaminated`` flag, ``n_items`` and best-matching item for each ``doc_id``.

    ``item_id`` is null and ``similarity`` is 0 for a clean document. Rows without an id are
    reported together, under a null id. See :func:`find_leaks`.
    """
    best_item = F.min(F.struct(-F.col("similarity"), "item_id"))["item_id"]
    leaks_by_doc = find_leaks(docs, benchmark, rules).groupBy("doc_id")
    summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"),
        best_item.alias("item_id"),
        F.max("similarity").alias("best"),
    )
    ids = select_id_and_text(docs).selectExpr("doc_id AS id").distinct()
    return ids.join(summary, F.expr("id <=> doc_id"), "left").selectExpr(
        "id AS doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "item_id",
        "nvl(best, 0) AS similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id are keyed by text hash.
    """
    join_key = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))
    leaks = find_leaks(docs.select(join_key.alias("doc_id"), "text"), benchmark, rules)
    contaminated_ids = materialize(leaks.select("doc_id").distinct())
    return docs.join(
        contaminated_ids, join_key == contaminated_ids["doc_id"], "left_anti"
    )


class _ItemIndex:
    """SimHash index of benchmark item windows, grouped by size class."""

    def __init__(self, texts: Sequence[bytes], radius: int) -> None:
        self.words = _tokenize(texts)
        self.classes = []
        class_ids = np.searchsorted(_SIZE_CLASS_LENGTHS, self.words.counts, "right") - 1
        for class_id in np.unique(class_ids[class_ids >= 0]):
            stride = _SIZE_CLASS_LENGTHS[class_id] // 5 + 1
            size = _SIZE_CLASS_LENGTHS[class_id] - stride + 1
            items, offsets = expand_run_lengths(
                (self.words.counts - size + 1) * (class_ids == class_id)
            )
            (fingerprints,) = _compute_fingerprints(
                self.words, [(self.words.bounds[items] + offsets, size)]
            )
            index = HammingIndex(fingerprints, radius)
            self.classes.append(_SizeClass(size, stride, index, items, offsets))

    def candidates(self, words: TokenizedTexts) -> set[tuple[int, int, int]]:
        """Return candidate matches as (document index, item index, starting word offset)."""
        locations, windows = [], []
        for size, stride, *_ in self.classes:
            doc_indices, steps = expand_run_lengths(
                np.maximum((words.counts - size) // stride + 1, 0)
            )
            locations.append((doc_indices, steps * stride))
            windows.append((words.bounds[doc_indices] + steps * stride, size))
        matches = set()
        fingerprints_by_class = _compute_fingerprints(words, windows)
        for size_class, (doc_indices, starts), fingerprints in zip(
            self.classes, locations, fingerprints_by_class
        ):
            for offset in range(0, len(fingerprints), _WORDS_PER_BATCH):
                queries, hits = size_class.index.search(
                    fingerprints[offset : offset + _WORDS_PER_BATCH]
                )
                columns = (
                    doc_indices[offset + queries],
                    size_class.items[hits],
                    starts[offset + queries] - size_class.offsets[hits],
                )
                matches.update(zip(*(column.tolist() for column in columns)))
        return matches

    def similarity(
        self, words: TokenizedTexts, doc_idx: int, item_idx: int, start: int
    ) -> float:
        """Return the weighted Jaccard similarity of an item and an equally long span at ``start``."""
        item_start, item_stop = self.words.bounds[item_idx : item_idx + 2]
        doc_start, doc_stop = words.bounds[doc_idx : doc_idx + 2]
        stop = min(doc_start + start + item_stop - item_start, doc_stop)
        doc_bigrams = _get_weighted_bigrams(words, doc_start + max(start, 0), stop)
        item_bigrams = _get_weighted_bigrams(self.words, item_start, item_stop)
        return sum(bigram[2] for bigram in doc_bigrams & item_bigrams) / sum(
            bigram[2] for bigram in doc_bigrams | item_bigrams
        )


def _search(texts: DataFrame, items: pa.Table, rules: LeakRules) -> DataFrame:
    keys = items["key"].to_numpy()
    item_texts = as_bytes(items["text"])

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for chunk in iter_chunks(batches):
            index = index or _ItemIndex(item_texts, rules.radius)
            words = _tokenize(as_bytes(chunk["text"]))
            best_matches = {}
            for doc_idx, item_idx, start in sorted(index.candidates(words)):
                best_similarity = best_matches.get((doc_idx, item_idx), (0,))[-1]
                similarity = (
                    index.similarity(words, doc_idx, item_idx, start)
                    if best_similarity < 1
                    else 0
                )
                if similarity > best_similarity and similarity >= rules.min_similarity:
                    best_matches[doc_idx, item_idx] = (
                        doc_idx,
                        item_idx,
                        max(start, 0),
                        similarity,
                    )
            if best_matches:
                doc_indices, item_indices, starts, similarities = map(
                    np.array, zip(*best_matches.values())
                )
                columns = [
                    chunk["doc_id"].take(doc_indices),
                    keys[item_indices],
                    starts,
                    similarities,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "key", "first_word", "similarity"]
                )

    return map_batches(
        texts,
        search_partition,
        "doc_id long, key long, first_word long, similarity double",
    )


def _tokenize(texts: Sequence[bytes]) -> TokenizedTexts:
    return split_words(
        [text if text.isascii() else _normalize_text(text) for text in texts],
        PUNCTUATION_TABLE,
    )


def _normalize_text(text: bytes) -> bytes:
    normalized = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    return _SEPARATOR.sub(" ", normalized).encode()


def _get_word_weights(words: TokenizedTexts, span: slice) -> np.ndarray:
    return np.minimum(words.ends[span] - words.starts[span], MAX_WEIGHT)


def _compute_fingerprints(
    words: TokenizedTexts, windows: Sequence[tuple[np.ndarray, int]]
) -> list[np.ndarray]:
    """Compute SimHash fingerprints for each (ascending start offsets, window size) pair."""
    results = [np.empty(len(starts), np.uint64) for starts, _ in windows]
    for offset in range(0, len(words.hashes), _WORDS_PER_BATCH):
        span = slice(offset, offset + _WORDS_PER_BATCH + _SIZE_CLASS_LENGTHS[-1])
        hasher = WindowHasher(words.hashes[span], _get_word_weights(words, span))
        for fingerprints, (starts, size) in zip(results, windows):
            batch_slice = slice(
                *np.searchsorted(starts, [offset, offset + _WORDS_PER_BATCH])
            )
            fingerprints[batch_slice] = hasher.fingerprints(
                starts[batch_slice] - offset, size
            )
    return results


def _get_weighted_bigrams(
    words: TokenizedTexts, start: int, stop: int
) -> set[tuple[int, int, int]]:
    hashes = words.hashes[start:stop].tolist()
    weights = _get_word_weights(words, slice(start, stop))
    return set(zip(hashes, hashes[1:], (weights[:-1] + weights[1:]).tolist()))
