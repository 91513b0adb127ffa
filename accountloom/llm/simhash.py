"""SimHash fingerprints of word windows, and exact search within a Hamming radius."""

from __future__ import annotations

import numpy as np

from accountloom.llm.batches import sizes_to_offsets, expand_run_lengths

MAX_WEIGHT = 16
"""Maximum weight of a word. The weights in a window must sum to less than 65,536."""

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16


class WindowHasher:
    """Computes the SimHash (Charikar, STOC 2002) of any weighted word window in constant time."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray) -> None:
        votes = np.zeros((len(hashes) + 1, 64), np.uint16)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        np.multiply(bits, weights.astype(np.uint16)[:, None], out=votes[1:])
        # Pack four counters into each uint64. Overflows cancel when prefix sums are subtracted.
        self.votes = np.cumsum(votes.view(np.uint64), axis=0)
        self.weights = sizes_to_offsets(weights)

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return each window's fingerprint, setting the bits with a strict weighted majority."""
        votes = self.votes.take(starts + size, axis=0) - self.votes.take(starts, axis=0)
        half_weights = (
            (self.weights[starts + size] - self.weights[starts]) // 2
        ).astype(np.uint16)
        return np.packbits(votes.view(np.uint16) > half_weights[:, None]).view(
            np.uint64
        )


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

    Two fingerprints within the radius differ by at most ``radius // 4`` bits in at least one of
    their four blocks. Each block has a table that indexes a fingerprint under every value within
    that distance of its block value, so four lookups find all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self.fingerprints = fingerprints
        self.radius = radius
        masks = _bit_flip_masks(radius)
        self.tables = []
        for block in _split_blocks(fingerprints):
            values = (block[:, None] ^ masks).ravel()
            entries = (np.argsort(values, kind="stable") // len(masks)).astype(np.int32)
            self.tables.append(
                (
                    sizes_to_offsets(np.bincount(values, minlength=_BLOCK_VALUES)),
                    entries,
                )
            )

    @staticmethod
    def entries_per_fingerprint(radius: int) -> int:
        """Return the number of table entries stored per fingerprint."""
        return _BLOCKS * len(_bit_flip_masks(radius))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, fingerprint) pairs within the radius, as two index arrays."""
        pairs = []
        for block, (offsets, entries) in zip(
            _split_blocks(queries).astype(np.intp), self.tables
        ):
            bucket_starts = offsets[block]
            query_ids, positions = expand_run_lengths(
                offsets[block + 1] - bucket_starts
            )
            candidates = entries[bucket_starts[query_ids] + positions]
            is_match = (
                np.bitwise_count(queries[query_ids] ^ self.fingerprints[candidates])
                <= self.radius
            )
            pairs.append(query_ids[is_match] << 32 | candidates[is_match])
        return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


def _bit_flip_masks(radius: int) -> np.ndarray:
    values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    return values[np.bitwise_count(values) <= radius // _BLOCKS]
