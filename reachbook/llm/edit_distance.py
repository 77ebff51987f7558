"""Bit-parallel edit distance for approximate substring matching (Myers, JACM 1999).

Each column of the dynamic programming (DP) matrix is stored as two bit vectors marking its +1 and
-1 vertical deltas. A single pattern of any length uses Python's arbitrary-precision integers.
Batches of patterns are vectorized with NumPy, using one machine word per 64 characters.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_WORD_BITS = 64
# Symbols are matched in radix digits of this many bits, keeping tables small for any alphabet.
_DIGIT_BITS = 6
_SYMBOLS_PER_STEP = 1 << 18
# Minimum batch size, per machine word of pattern length, at which vectorization pays off.
_MIN_VECTORIZED_SIZE = 16


class Spans(NamedTuple):
    """Slices of a shared ``symbols`` array. Symbol 0 never occurs in a pattern or matches one."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def one(self, index: int) -> list[int]:
        """Return the symbols of the span at ``index``."""
        return self.symbols[self.starts[index] : self.ends[index]].tolist()

    def columns(self, indices: np.ndarray) -> np.ndarray:
        """Return the selected spans as the columns of a zero-padded matrix."""
        starts = self.starts[indices]
        ends = self.ends[indices]
        positions = starts + np.arange((ends - starts).max())[:, None]
        return self.symbols.take(positions, mode="clip") * (positions < ends)


def infix_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` to any substring of ``text``."""
    return min(_last_row(pattern, text, skipping_costs=0))


def levenshtein_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the edit distance between a non-empty ``pattern`` and the entire ``text``."""
    return list(_last_row(pattern, text, skipping_costs=1))[-1]


def infix_distances(patterns: Spans, texts: Spans) -> np.ndarray:
    """Compute ``infix_distance`` for each pattern and its corresponding text."""
    lengths = patterns.ends - patterns.starts
    distances = np.zeros(len(lengths), int)
    by_length = np.argsort(lengths)
    word_counts, group_starts = np.unique(
        -(-lengths[by_length] // _WORD_BITS), return_index=True
    )
    for num_words, group in zip(
        word_counts.tolist(), np.split(by_length, group_starts[1:])
    ):
        batch_size = -(-_SYMBOLS_PER_STEP // (num_words * _WORD_BITS))
        for batch in np.split(group, range(batch_size, len(group), batch_size)):
            if len(batch) < _MIN_VECTORIZED_SIZE * num_words:
                distances[batch] = [
                    infix_distance(patterns.one(i), texts.one(i)) for i in batch
                ]
            else:
                match_masks = _matches(
                    patterns.columns(batch), texts.columns(batch), num_words
                )
                distances[batch] = _min_distances_vectorized(
                    match_masks, lengths[batch], num_words
                )
    return distances


def pack_symbols(symbols: np.ndarray) -> np.ndarray:
    """Pack the low bytes of the eight symbols before each position into a little-endian uint64."""
    padded = np.pad(symbols.astype(np.uint8), 8)
    return np.ndarray(len(symbols) + 9, "<u8", padded, strides=[1])


def within_one_edit(
    patterns: np.ndarray, texts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Check if packed texts start with packed patterns of up to seven symbols, allowing one edit."""
    length_mask = (1 << 8 * lengths.astype(np.uint64)) - 1
    diff = (patterns ^ texts) & length_mask
    prefix_bits = np.bitwise_count(diff - 1 & ~diff) // 8 * 8
    from_mismatch = length_mask >> prefix_bits << prefix_bits
    after_mismatch = from_mismatch & from_mismatch << 8
    insert_diff = (patterns ^ texts >> 8) & from_mismatch
    delete_diff = (patterns ^ texts << 8) & after_mismatch
    return (diff & after_mismatch == 0) | (insert_diff == 0) | (delete_diff == 0)


def _last_row(pattern: Sequence, text: Sequence, skipping_costs: int) -> Iterator[int]:
    masks = {}
    for pos, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << pos
    distance = len(pattern)
    last_bit = len(pattern) - 1
    all_ones = (1 << len(pattern)) - 1
    v_pos, v_neg = all_ones, 0
    yield distance
    for character in text:
        v_pos, v_neg, h_pos, h_neg = _advance_column(
            masks.get(character, 0), v_pos, v_neg, skipping_costs, 0
        )
        v_pos, v_neg = v_pos & all_ones, v_neg & all_ones
        yield (distance := distance + (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1))


def _matches(
    patterns: np.ndarray, texts: np.ndarray, num_words: int
) -> Iterator[np.ndarray]:
    """For each text position, yield multi-word bitmasks of the matching pattern positions."""
    radix, tables = 1 << _DIGIT_BITS, {}
    offsets = radix * np.arange(patterns.shape[1])
    for shift in range(
        0, int(max(patterns.max(), texts.max(initial=0))).bit_length(), _DIGIT_BITS
    ):
        tables[shift] = np.zeros((num_words, radix * len(offsets)), np.uint64)
        for pos, slots in enumerate(offsets + (patterns >> shift & radix - 1)):
            tables[shift][pos // _WORD_BITS][slots] |= np.uint64(1 << pos % _WORD_BITS)
    for symbols in texts:
        masks = ~np.uint64(0)
        for shift, table in tables.items():
            masks = masks & table.take(offsets + (symbols >> shift & radix - 1), axis=1)
        yield masks


def _min_distances_vectorized(
    match_masks: Iterator[np.ndarray], lengths: np.ndarray, num_words: int
) -> np.ndarray:
    v_pos = [~np.uint64(0)] * num_words
    v_neg = [np.uint64(0)] * num_words
    distance = min_distance = lengths.astype(np.uint64)
    last_bit = (distance - 1) % _WORD_BITS
    for masks in match_masks:
        h_pos = h_neg = np.uint64(0)
        for word, match in enumerate(masks):
            carry = h_pos >> _WORD_BITS - 1, h_neg >> _WORD_BITS - 1
            v_pos[word], v_neg[word], h_pos, h_neg = _advance_column(
                match, v_pos[word], v_neg[word], *carry
            )
        distance = distance + (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = np.minimum(min_distance, distance)
    return min_distance


def _advance_column(match, v_pos, v_neg, carry_pos, carry_neg):
    """Return the next DP column's vertical and horizontal +1/-1 delta bit vectors.

    ``carry_pos`` and ``carry_neg`` indicate a +1 or -1 horizontal delta in the row above.
    """
    x_v, match = match | v_neg, match | carry_neg
    x_h = (((match & v_pos) + v_pos) ^ v_pos) | match
    h_pos, h_neg = v_neg | ~(x_h | v_pos), v_pos & x_h
    shifted_h_pos = h_pos << 1 | carry_pos
    return (
        h_neg << 1 | carry_neg | ~(x_v | shifted_h_pos),
        shifted_h_pos & x_v,
        h_pos,
        h_neg,
    )
