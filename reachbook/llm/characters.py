"""Classify UTF-8 bytes as letters, numbers or whitespace, and extract words from them."""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from reachbook.llm.arrays import to_list_array, offsets_from, strings, to_utf8_buffer

OTHER, LETTER, NUMBER, SPACE = range(4)
_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def translate(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Compute ``lookup_table[data]`` for bytes without upcasting them to an index dtype."""
    padded_table = lookup_table.astype(np.uint8).tobytes().ljust(256, b"\0")
    return np.frombuffer(bytearray(data).translate(padded_table), np.uint8)


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to. Requires valid UTF-8."""
    classes = translate(data, _classify(np.arange(128)))
    multibyte_indices = np.flatnonzero(data >= 0x80)
    char_codes = code_points(data[multibyte_indices].tobytes().decode())
    unique_codes, inverse_indices = np.unique(char_codes, return_inverse=True)
    byte_lengths = 2 + (char_codes >= 0x800) + (char_codes >= 0x10000)
    classes[multibyte_indices] = np.repeat(
        _classify(unique_codes)[inverse_indices], byte_lengths
    )
    return classes


def extract_lowercase_words(texts: pa.Array, made_of: Collection[int]) -> pa.ListArray:
    """Extract each text's lowercased words: maximal runs of the ``made_of`` character classes."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    word_mask = translate(byte_classes(data), np.isin(range(4), list(made_of))).view(
        bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[offsets] = False
    first_indices = np.flatnonzero(word_mask & ~continues_word[:-1])
    last_indices = np.flatnonzero(word_mask & ~continues_word[1:])
    words = strings(data[word_mask], offsets_from(last_indices + 1 - first_indices))
    return to_list_array(words, np.searchsorted(first_indices, offsets))


def _classify(char_codes: np.ndarray) -> np.ndarray:
    """Classify code points with the ``tokenizers`` regex engine.

    Other engines may classify recently added Unicode characters differently.
    """
    text = "".join(map(chr, char_codes.tolist()))
    classes = np.full(len(char_codes), OTHER, np.uint8)
    for char_class, pattern in _PATTERNS.items():
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            text
        )
        classes[np.isin(char_codes, code_points(matching_chars))] = char_class
    return classes
