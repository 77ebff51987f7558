"""Vectorized multi-pattern search for short strings, using hashes stored in flat arrays."""

from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np

from reachbook.llm.arrays import offsets_from

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_POSITIONS_PER_STEP = 1 << 20
_HITS_PER_STEP = 1 << 15


def ngram_hashes(
    symbols: np.ndarray, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested length with the hashes of the n-grams starting at every position."""
    hashes = np.zeros(len(symbols) + 1, np.uint32)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = hashes[:-1] + symbols[length - 1 :]
        hashes *= _HASH_MULTIPLIER
        if length in lengths:
            yield length, hashes


class NgramTable:
    """Hash index of n-grams, using about 20 bytes each. Collisions cause rare false positives."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._lengths = set(np.unique(lengths).tolist())
        hashes = np.zeros(len(starts), np.uint32)
        for length, position_hashes in ngram_hashes(symbols, self._lengths):
            hashes[lengths == length] = position_hashes[starts[lengths == length]]
        self._numbers = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._numbers]
        self._shift = 32 - min(max(len(starts).bit_length() + 3, 19), 26)
        self._occupied = np.zeros(1 << 32 - self._shift, bool)
        self._occupied[hashes >> self._shift] = True

    def places(self, text: np.ndarray) -> np.ndarray:
        """Return the positions in ``text`` where an indexed n-gram starts."""
        return np.concatenate(
            [np.zeros(0, int), *(positions for positions, _, _ in self._find(text))]
        )

    def hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in batches of (start positions, n-gram indices)."""
        for positions, lower_bounds, counts in self._find(text):
            offsets = offsets_from(counts)
            boundaries = np.flatnonzero(
                np.diff(offsets[:-1] // _HITS_PER_STEP, prepend=-1, append=-1)
            )
            for start, end in pairwise(boundaries):
                batch = slice(start, end)
                index_shifts = np.repeat(
                    lower_bounds[batch] - offsets[batch], counts[batch]
                )
                ngram_indices = self._numbers[
                    np.arange(offsets[start], offsets[end]) + index_shifts
                ]
                yield np.repeat(positions[batch], counts[batch]), ngram_indices

    def _find(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for _, hashes in ngram_hashes(text, self._lengths):
            for start in range(0, len(hashes), _POSITIONS_PER_STEP):
                slots = hashes[start : start + _POSITIONS_PER_STEP] >> self._shift
                positions = start + np.flatnonzero(self._occupied.take(slots))
                lower_bounds = np.searchsorted(self._hashes, hashes[positions])
                counts = (
                    np.searchsorted(self._hashes, hashes[positions], "right")
                    - lower_bounds
                )
                yield positions[counts > 0], lower_bounds[counts > 0], counts[
                    counts > 0
                ]
