"""Vectorised pruning of alignments that cannot meet the length and identity thresholds.

Most chains come from a phrase that two texts share by chance. An upper bound on the score prunes
these without aligning them, and never prunes an alignment that contains a qualifying passage.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from accountloom.llm.batches import sizes_to_offsets

_SLOTS_PER_WORD = 32


class Spans(NamedTuple):
    """Spans of a flat word hash array. Span ``i`` has ``sizes[i]`` hashes from ``starts[i]``."""

    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def only(self, indices: np.ndarray) -> Spans:
        """Return the spans at ``indices``, packed into a contiguous array."""
        sizes = self.sizes[indices]
        offsets = sizes_to_offsets(sizes)
        positions = np.arange(offsets[-1]) + np.repeat(
            self.starts[indices] - offsets[:-1], sizes
        )
        return Spans(self.hashes.take(positions), offsets[:-1], sizes)


def find_alignment_candidates(
    texts: Spans, sources: Spans, min_words: int, min_percent: int
) -> np.ndarray:
    """Return the indices of the text-source pairs that may contain a qualifying alignment."""
    candidates = np.flatnonzero((texts.sizes >= min_words) & (sources.sizes > 0))
    # Insertions can make a passage longer in the text than in its source.
    min_matched = max(min_words * min_percent // 100, 1)
    for queries, targets, min_length in (
        (texts, sources, min_words),
        (sources, texts, min_matched),
    ):
        candidates = candidates[
            _may_meet_min_identity(
                queries.only(candidates),
                targets.only(candidates),
                min_length,
                min_percent,
            )
        ]
    return candidates


def _may_meet_min_identity(
    queries: Spans, targets: Spans, min_words: int, min_percent: int
) -> np.ndarray:
    """Flag queries that may reach ``min_percent`` identity over ``min_words`` or more words.

    The match reward and edit penalty are set so that exactly ``min_percent`` identity scores zero.
    Each bigram gets an upper bound on its score: two matches if the target contains the bigram,
    two edits if it contains neither word, and at least one edit otherwise.
    """
    is_candidate = np.zeros(len(queries.sizes), bool)
    min_bigrams = min_words - 1
    if len(queries.hashes) <= min_bigrams:
        return is_candidate
    has_unigram, has_bigram = _flag_shared_ngrams(queries, targets)
    reward, penalty = 100 - min_percent, min_percent
    match_levels = (has_unigram | np.roll(has_unigram, 1)).astype(np.uint8) + (
        has_bigram & has_unigram
    )
    scores = np.array(
        [-2 * penalty, max(reward - penalty, 2 * (reward - penalty)), 2 * reward]
    ).take(match_levels)
    # The boundary penalty exceeds any span's score, so no qualifying range crosses spans.
    scores[queries.starts] = -400 * (queries.sizes.max() + 1)
    prefix_sums = scores.cumsum()
    best_scores = prefix_sums[min_bigrams:] - np.minimum.accumulate(
        prefix_sums[: len(prefix_sums) - min_bigrams]
    )
    # Bigrams count each interior word twice, but the first and last words only once.
    ends = np.flatnonzero(best_scores >= -2 * reward) + min_bigrams
    is_candidate[np.searchsorted(queries.starts, ends, "right") - 1] = True
    return is_candidate


def _flag_shared_ngrams(queries: Spans, targets: Spans) -> list[np.ndarray]:
    """Flag whether each query word, and the bigram ending at it, occurs in the target span.

    Each target span has its own single-hash Bloom filter, so false positives are possible but
    false negatives are not.
    """
    filter_sizes = 1 << np.log2(_SLOTS_PER_WORD * targets.sizes).astype(np.int64)
    offsets = sizes_to_offsets(filter_sizes)

    def hash_to_slots(spans: Spans) -> list[np.ndarray]:
        masks = np.repeat(filter_sizes - 1, spans.sizes)
        base_offsets = np.repeat(offsets[:-1], spans.sizes)
        unigrams = spans.hashes.view(np.int64)
        bigrams = (unigrams >> 32) + np.roll(unigrams, 1)
        return [(hashes & masks) + base_offsets for hashes in (unigrams, bigrams)]

    flags = []
    for target_slots, query_slots in zip(
        hash_to_slots(targets), hash_to_slots(queries)
    ):
        bitmap = np.zeros(offsets[-1], bool)
        bitmap[target_slots] = True
        flags.append(bitmap.take(query_slots))
    return flags
