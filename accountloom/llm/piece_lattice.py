"""Vectorized BPE segmentation of pre-tokens using a suffix array.

The pre-tokens are concatenated and indexed. A binary search for each piece finds the range of its
occurrences, and each occurrence is an edge in a lattice over the text. The edges are sorted by
position and relaxed in that order.

The highest-scoring path would suit a unigram model, but it does not reproduce BPE. A sequence of
pieces is the BPE segmentation if and only if running BPE on each adjacent pair in isolation yields
that same pair. An edge is therefore accepted if it is compatible in this sense with the incoming
edge at its start, and each position has exactly one accepted incoming edge.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa

from accountloom.llm.batches import (
    sizes_to_offsets,
    find_run_starts,
    expand_run_lengths,
)
from accountloom.llm.piece_model import PieceModel

_OOV_SYMBOL = 0
"""Placeholder piece for an out-of-vocabulary character. It is never merged."""
_OOV_TEXT = "\ud800"
_PAIR_CACHE_SIZE = 1 << 18
_SHARED_PLACES = 256
"""Maximum span offset for vectorized relaxation. Too few spans are longer for it to pay off."""


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` symbols, which must be positive.

    Uses prefix doubling, except that each pass packs as many ranks as fit into one sort key.
    """
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_len = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_len))
        keys = np.zeros(len(symbols), np.int64)
        for offset in range(0, ranks_per_key * prefix_len, prefix_len):
            keys <<= rank_bits
            keys[: len(ranks[offset:])] |= ranks[offset:]
        order = np.argsort(keys)
        prefix_len = prefix_len * ranks_per_key
        if prefix_len >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) > 0)


class PieceLattice:
    """Per-task lookup tables and caches for segmenting text with one model."""

    def __init__(self, model: PieceModel) -> None:
        processor = model.processor()
        vocab = model.text_pieces()
        self.scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in vocab.items()
        }
        alphabet = [_OOV_TEXT, *sorted(set("".join(vocab)))]
        self.pieces = [_OOV_TEXT, *sorted({*vocab, *alphabet[1:]})]
        self.ids = np.array([vocab.get(piece, -1) for piece in self.pieces], np.int32)
        self.lengths = np.array([len(piece) for piece in self.pieces], np.int32)
        byte_pieces = [f"<0x{byte:02X}>" for byte in range(256)]
        self.byte_ids = np.array(processor.piece_to_id(byte_pieces), np.int32)

        self.symbols = np.ones(0x110000, np.uint16)
        self.symbols[[ord(char) for char in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.depth = int(self.lengths.max())
        char_mask = np.arange(self.depth) < self.lengths[:, None]
        # Pad each piece to get the lower and upper bounds of the suffixes that start with it.
        search_bounds = np.zeros((2, *char_mask.shape), ">u2")
        search_bounds[1] = 0xFFFF
        search_bounds[:, char_mask] = self._symbols_of("".join(self.pieces))
        self.least, self.greatest = search_bounds.view(f"S{2 * self.depth}")[..., 0]

        self._histories: dict[int, list[tuple[str, str, float]]] = {}
        self._verdict = lru_cache(_PAIR_CACHE_SIZE)(self._merge_side_by_side)

    def segment(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and the offsets that delimit each word."""
        text = " ".join(["", *words, ""])
        separators = sizes_to_offsets([len(word) + 1 for word in words])
        symbols = self._symbols_of(text)
        symbols[separators] = self.symbols[ord(_OOV_TEXT)]
        starts, pieces = self._relax(*self._edges(symbols), len(symbols))

        utf8 = np.frombuffer(text.encode(), np.uint8)
        char_offsets = np.append(np.flatnonzero(utf8 & 0xC0 != 0x80), len(utf8))
        char_widths = np.diff(char_offsets)
        char_widths[separators] = 0
        token_counts = np.where(self.ids[pieces] < 0, char_widths[starts], 1)
        edge_indices, byte_offsets = expand_run_lengths(token_counts)
        ids = self.ids[pieces[edge_indices]]
        fallback_indices = np.flatnonzero(ids < 0)
        first_bytes = char_offsets[starts[edge_indices[fallback_indices]]]
        ids[fallback_indices] = self.byte_ids[
            utf8[first_bytes + byte_offsets[fallback_indices]]
        ]
        return ids, sizes_to_offsets(token_counts)[np.searchsorted(starts, separators)]

    def _symbols_of(self, text: str) -> np.ndarray:
        return self.symbols[
            np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        ]

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece index of every piece occurrence."""
        suffix_array = build_suffix_array(symbols, self.depth).astype(np.int32)
        buffer = symbols.astype(">u2").tobytes() + bytes(2 * self.depth)
        suffixes = np.ndarray(len(symbols), self.least.dtype, buffer, strides=(2,))[
            suffix_array
        ]
        lower = np.searchsorted(suffixes, self.least, "left")
        upper = np.searchsorted(suffixes, self.greatest, "right")
        present = np.flatnonzero(upper > lower).astype(np.int32)
        starts = np.concatenate(
            [suffix_array[lower[piece] : upper[piece]] for piece in present]
        )
        return starts, np.repeat(present, (upper - lower)[present])

    def _relax(
        self, starts: np.ndarray, pieces: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece index of each edge on the BPE path, in order."""
        ends = starts + self.lengths[pieces]
        # Positions that no edge crosses split the text into independent spans that can all be
        # relaxed at once. Offsets are relative to the start of the span.
        max_ends = np.zeros(size + 1, np.int32)
        positions = np.arange(size + 1, dtype=np.int32)
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) == positions
        end_offsets = ends - np.maximum.accumulate(positions * is_boundary)[starts]
        order = np.argsort(
            end_offsets.astype(np.min_scalar_type(end_offsets.max())), kind="stable"
        )
        order, remaining = np.split(
            order, [np.count_nonzero(end_offsets <= _SHARED_PLACES)]
        )

        incoming = np.full(size + 1, _OOV_SYMBOL, np.int32)
        for first, stop in pairwise([*find_run_starts(end_offsets[order]), len(order)]):
            edges = order[first:stop]
            edge_starts = starts[edges]
            candidates = pieces[edges]
            predecessors = np.where(
                is_boundary[edge_starts], _OOV_SYMBOL, incoming[edge_starts]
            )
            is_compatible = self._stay_apart(predecessors, candidates)
            incoming[ends[edges[is_compatible]]] = candidates[is_compatible]
        for edges in np.array_split(remaining, len(remaining) // _PAIR_CACHE_SIZE + 1):
            for start, end, piece in zip(
                *(arr[edges].tolist() for arr in (starts, ends, pieces))
            ):
                if self._verdict(incoming.item(start) * len(self.pieces) + piece):
                    incoming[end] = piece

        is_on_path = is_boundary.copy()
        cursors = np.flatnonzero(is_boundary)[1:]
        while len(cursors):
            cursors = cursors - self.lengths[incoming[cursors]]
            cursors = cursors[~is_boundary[cursors]]
            is_on_path[cursors] = True
        path = np.flatnonzero(is_on_path)
        return path[:-1], incoming[path[1:]]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(
            left.astype(np.int64) * len(self.pieces) + right
        ).dictionary_encode()
        is_compatible = np.fromiter(
            map(self._verdict, pairs.dictionary.to_numpy().tolist()), bool
        )
        return is_compatible[pairs.indices.to_numpy()]

    def _merge_side_by_side(self, pair_key: int) -> bool:
        """Return whether BPE yields both pieces with no merge across their boundary."""
        left, right = divmod(pair_key, len(self.pieces))
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self.scores.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return head == self.pieces[right]
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)

    def _history(self, piece: int) -> list[tuple[str, str, float]]:
        """Return the first part, last part and next merge score at each BPE step of a piece."""
        if piece not in self._histories:
            parts = list(self.pieces[piece])
            steps = []
            best_score = 0.0
            while best_score > -inf:
                scores = [self.scores.get(a + b, -inf) for a, b in pairwise(parts)] or [
                    -inf
                ]
                best_score = max(scores)
                steps.append((parts[0], parts[-1], best_score))
                index = scores.index(best_score)
                parts[index : index + 2] = ["".join(parts[index : index + 2])]
            self._histories[piece] = steps
        return self._histories[piece]
