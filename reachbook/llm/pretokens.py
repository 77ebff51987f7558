r"""Pre-tokenization for a byte-level tokenizer. Merges never cross pre-token boundaries.

The boundaries match those of the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but each depends only on nearby characters, so they are computed with vectorized operations.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reachbook.llm.arrays import split_texts, to_utf8_buffer
from reachbook.llm.characters import SPACE, byte_classes

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def pre_tokenize(texts: pa.Array, special_tokens: Collection[str] = ()) -> pa.ListArray:
    """Split each text into pre-tokens. Special tokens stay intact and act as hard boundaries."""
    data, offsets = to_utf8_buffer(texts)
    special_spans = _find_occurrences(special_tokens, data, offsets)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[offsets] = is_hard_boundary[special_spans] = True

    classes = byte_classes(data)
    is_start = is_hard_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    _split_off_last_spaces(is_start, data, classes, is_hard_boundary)
    _split_off_contractions(is_start, data, is_hard_boundary)
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    return split_texts(data, offsets, is_start)


def _find_occurrences(
    tokens: Collection[str], data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the start and end offsets of the leftmost-longest token matches within each text."""
    longest_first = sorted(tokens, key=len, reverse=True)
    pattern = re.compile("|".join(map(re.escape, longest_first)).encode())
    text_spans = pairwise(offsets.tolist()) if tokens else ()
    spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _split_off_last_spaces(
    is_start: np.ndarray,
    data: np.ndarray,
    classes: np.ndarray,
    is_hard_boundary: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word. Attach it to the word if it is a space."""
    last_spaces = np.flatnonzero(
        (classes == SPACE) & is_start[1:] & ~is_hard_boundary[1:]
    )
    is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation_byte
    is_start[last_spaces] = True


def _split_off_contractions(
    is_start: np.ndarray, data: np.ndarray, is_hard_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_start[apostrophes]]
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
