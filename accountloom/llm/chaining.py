"""Seed chaining and chain-guided alignment of two texts.

A match ``(x, y)`` means that the same seed starts at word ``x`` of a text and word ``y`` of its
source.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import accumulate, pairwise
from typing import NamedTuple

Match = tuple[int, int]


class AlignedSpan(NamedTuple):
    """Words ``start`` to ``stop`` of a text, aligned with words of its source."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    matched: int
    edits: int = 0

    @classmethod
    def exact(cls, start: int, source_start: int, length: int) -> AlignedSpan:
        """Create a span for an exact match of ``length`` words."""
        return cls(start, start + length, source_start, source_start + length, length)

    @property
    def identity(self) -> float:
        """The fraction of matching words in the alignment."""
        return self.matched / (self.matched + self.edits)


class PrefixMaximum:
    """A Fenwick tree for prefix maximum queries in logarithmic time."""

    def __init__(self, size: int, lowest: tuple[int, int]) -> None:
        self.nodes = [lowest] * (size + 1)

    def offer(self, position: int, entry: tuple[int, int]) -> None:
        """Update the tree with ``entry`` at the zero-based ``position``."""
        nodes, index = self.nodes, position + 1
        while index < len(nodes) and nodes[index] < entry:
            nodes[index] = entry
            index += index & -index

    def below(self, position: int) -> tuple[int, int]:
        """Return the maximum entry before ``position``, or ``lowest`` if there is none."""
        nodes = self.nodes
        best = nodes[0]
        while position:
            if nodes[position] > best:
                best = nodes[position]
            position &= position - 1
        return best


def compute_chain_scores(
    matches: Sequence[Match], reward: int
) -> tuple[list[int], list[int]]:
    """Return the best score of a chain ending at each match, and its predecessor's index or -1.

    A chain's positions increase in both texts. It scores ``reward`` per match, with a penalty of 1
    per word advanced in either text. The gap penalty separates into one term per endpoint, so
    finding the best predecessor is a prefix maximum query and the total time is ``O(n log n)``.
    """
    ranks = {y: rank for rank, y in enumerate(sorted({y for _, y in matches}))}
    tree = PrefixMaximum(len(ranks), lowest=(-1, -1))
    scores = [reward] * len(matches)
    predecessors = [-1] * len(matches)
    for x, neg_y, index in sorted(
        (x, -y, index) for index, (x, y) in enumerate(matches)
    ):
        rank, diagonal_sum = ranks[-neg_y], x - neg_y
        best, predecessor = tree.below(rank)
        if best > diagonal_sum:
            scores[index], predecessors[index] = (
                reward + best - diagonal_sum,
                predecessor,
            )
        tree.offer(rank, (scores[index] + diagonal_sum, index))
    return scores, predecessors


def find_collinear_chains(
    matches: Sequence[Match], max_gap: int
) -> Iterator[list[int]]:
    """Partition sorted matches into chains of ascending indices, highest score first.

    The reward for one match offsets a gap of ``max_gap`` words in both texts. A longer gap ends
    the chain.
    """
    is_chainable = [
        a < x and b < y and x - a + y - b < 2 * max_gap
        for (a, b), (x, y) in pairwise(matches)
    ]
    if matches and all(is_chainable):
        yield list(range(len(matches)))
        return
    if len(matches) == 2:
        yield from ([0], [1])
        return
    scores, predecessors = compute_chain_scores(matches, reward=2 * max_gap)
    visited = {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain, diagonal_sum = [], sum(matches[index])
        while (
            index not in visited and diagonal_sum - sum(matches[index]) <= 2 * max_gap
        ):
            visited.add(index)
            chain.append(index)
            index, diagonal_sum = predecessors[index], sum(matches[index])
        if chain:
            yield chain[::-1]


def extend_matches(
    words: Sequence[bytes], source: Sequence[bytes], chain: Sequence[Match]
) -> list[AlignedSpan]:
    """Extend each seed match of a chain in both directions to a maximal exact match."""
    runs: list[AlignedSpan] = []
    for x, y in chain:
        shift = x - y
        if (
            runs
            and x < runs[-1].stop
            and shift == runs[-1].start - runs[-1].source_start
        ):
            continue
        min_start = max(shift, 0)
        max_stop = min(len(words), len(source) + shift)
        start = stop = x
        while stop < max_stop and words[stop] == source[stop - shift]:
            stop += 1
        while (
            min_start < start < stop and words[start - 1] == source[start - 1 - shift]
        ):
            start -= 1
        if start < stop:
            runs.append(AlignedSpan.exact(start, start - shift, stop - start))
    return runs


def align_runs(
    words: Sequence[bytes], source: Sequence[bytes], runs: Sequence[AlignedSpan]
) -> Iterator[AlignedSpan]:
    """Yield the exact-match runs that align a source excerpt with a text, in order.

    Overlapping input runs are trimmed. The gaps between them, and the flanks out to the ends of
    the excerpt, are aligned separately.
    """
    if not runs:
        return
    cursor = max(runs[0].start - runs[0].source_start, 0)
    source_cursor = 0
    for run in runs:
        overlap = max(cursor - run.start, source_cursor - run.source_start, 0)
        if overlap < run.matched:
            x = run.start + overlap
            y = run.source_start + overlap
            gap = words[cursor:x], source[source_cursor:y]
            yield from _find_runs_in_gap(
                *gap, cursor, source_cursor, from_end=run is runs[0]
            )
            yield AlignedSpan.exact(x, y, run.matched - overlap)
            cursor, source_cursor = run.stop, run.source_stop
    flank = words[cursor : cursor + len(source) - source_cursor]
    yield from _find_runs_in_gap(flank, source[source_cursor:], cursor, source_cursor)


def merge_runs_into_spans(
    runs: Iterable[AlignedSpan], min_percent: int
) -> list[AlignedSpan]:
    """Merge runs across gaps into maximal spans with at least ``min_percent`` identity.

    The match reward and edit penalty are set so that exactly ``min_percent`` identity scores zero.
    The spans are the maximal scoring subsequences (Ruzzo and Tompa, ISMB 1999), so none has a
    prefix or suffix with a negative score.
    """
    # Per span: the cumulative score before and after it, and its first and last runs with
    # cumulative counts.
    stack: list[tuple[int, int, AlignedSpan, AlignedSpan]] = []
    matched = edits = 0
    last = None

    def compute_score() -> int:
        return matched * (100 - min_percent) - edits * min_percent

    for run in runs:
        if last:
            edits += max(run.start - last.stop, run.source_start - last.source_stop)
        start_score, first = compute_score(), run._replace(matched=matched, edits=edits)
        matched += run.matched
        end_score, last = compute_score(), run._replace(matched=matched, edits=edits)
        for index in reversed(range(len(stack))):
            prev_start_score, prev_end_score, prev_first, _ = stack[index]
            if prev_end_score > end_score:
                break
            if prev_start_score <= start_score:
                start_score, first = prev_start_score, prev_first
                del stack[index:]
        stack.append((start_score, end_score, first, last))
    return [
        first._replace(
            stop=last.stop,
            source_stop=last.source_stop,
            matched=last.matched - first.matched,
            edits=last.edits - first.edits,
        )
        for _, _, first, last in stack
    ]


def find_long_spans(
    runs: Sequence[AlignedSpan], min_words: int, min_percent: int
) -> list[AlignedSpan]:
    """Return the spans with at least ``min_words`` words and ``min_percent`` identity.

    Each span starts and ends on a matching word. Most come from :func:`merge_runs_into_spans`. The
    remaining runs are searched for spans that reach ``min_words`` only by including a prefix or
    suffix with a negative score.
    """
    if 100 * sum(run.matched for run in runs) < min_words * min_percent:
        return []
    merged_spans = merge_runs_into_spans(runs, min_percent)
    long_spans = [span for span in merged_spans if span.stop - span.start >= min_words]
    starts = [run.start for run in runs]
    boundaries = [
        0,
        *(
            bisect_left(starts, endpoint)
            for span in long_spans
            for endpoint in span[:2]
        ),
        len(runs),
    ]
    pending = [
        runs[first:stop] for first, stop in zip(boundaries[::2], boundaries[1::2])
    ]
    while pending:
        segment = pending.pop()
        if best_slice := _find_best_span(segment, min_words, min_percent):
            span_runs = segment[best_slice]
            combined = span_runs[0]._replace(
                stop=span_runs[-1].stop, source_stop=span_runs[-1].source_stop
            )
            matched = sum(run.matched for run in span_runs)
            edits = sum(_count_gap_edits(span_runs))
            long_spans.append(combined._replace(matched=matched, edits=edits))
            pending += [segment[: best_slice.start], segment[best_slice.stop :]]
    return long_spans


def _find_best_span(
    runs: Sequence[AlignedSpan], min_words: int, min_percent: int
) -> slice | None:
    """Return the highest-scoring slice of ``runs`` that meets both thresholds, or ``None``."""
    cum_rewards = [0, *accumulate(run.matched * (100 - min_percent) for run in runs)]
    cum_penalties = [
        0,
        *accumulate(edits * min_percent for edits in _count_gap_edits(runs)),
    ]
    best_score = -1
    best_slice = None
    first = 0
    next_start = 0
    for last, run in enumerate(runs):
        while next_start <= last and run.stop - runs[next_start].start >= min_words:
            if (
                cum_rewards[next_start] - cum_penalties[next_start]
                < cum_rewards[first] - cum_penalties[first]
            ):
                first = next_start
            next_start += 1
        score = (
            cum_rewards[last + 1]
            - cum_rewards[first]
            - (cum_penalties[last] - cum_penalties[first])
        )
        if next_start and score > best_score:
            best_score = score
            best_slice = slice(first, last + 1)
    return best_slice


def _count_gap_edits(runs: Sequence[AlignedSpan]) -> Iterator[int]:
    """Count the edits between each pair of consecutive runs."""
    return (
        max(b.start - a.stop, b.source_start - a.source_stop) for a, b in pairwise(runs)
    )


def _find_runs_in_gap(
    words: Sequence[bytes],
    source: Sequence[bytes],
    start: int,
    source_start: int,
    from_end: bool = False,
) -> list[AlignedSpan]:
    """Find the exact-match runs in a gap, including single words.

    Ties are broken towards the start of the gap, or towards its end if ``from_end`` is set.
    """
    if set(words).isdisjoint(source):
        return []
    step = -1 if from_end else 1
    blocks = SequenceMatcher(
        None, words[::step], source[::step], False
    ).get_matching_blocks()[:-1]
    if from_end:
        blocks = [
            (len(words) - x - size, len(source) - y - size, size)
            for x, y, size in blocks
        ]
    return [
        AlignedSpan.exact(start + x, source_start + y, size)
        for x, y, size in blocks[::step]
    ]
