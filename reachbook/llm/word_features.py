"""Feature hashing for whole words and their character n-grams."""

import numpy as np
import pyarrow as pa

from reachbook.llm.arrays import offsets_from, to_python_list, parent_indices
from reachbook.llm.characters import LETTER, code_points, extract_lowercase_words

# The hash space is large enough that a harmless word rarely collides with an offensive one.
SLOT_BITS = 26
# N-grams include the spaces around a word, to distinguish prefixes and suffixes from its interior.
GRAM_LENGTH = 5
HASH_BASE = 0x9E3779B97F4A7C15


class WordFeatures:
    """Hashed word and character n-gram features for a batch of texts.

    For each word occurrence, ``rows`` holds its text index and ``words`` its vocabulary index.
    Features are computed once per distinct word: ``slots`` holds each feature's hash bucket and
    ``owns`` the vocabulary index of its word. The first ``distinct`` features are the whole words.
    """

    def __init__(self, texts: pa.Array):
        words = extract_lowercase_words(texts, made_of=[LETTER])
        encoded = words.flatten().dictionary_encode()
        self.rows = parent_indices(words)
        self.words = encoded.indices.to_numpy()
        self.distinct = len(encoded.dictionary)

        char_codes = code_points(
            " ".join(["", *to_python_list(encoded.dictionary), ""])
        )
        boundaries = np.flatnonzero(char_codes == ord(" "))
        # A word that fits in a single n-gram gets only its whole-word feature.
        ngram_counts = np.diff(boundaries) + 2 - GRAM_LENGTH
        ngram_counts[ngram_counts < 2] = 0
        starts = np.arange(ngram_counts.sum()) + np.repeat(
            (boundaries - offsets_from(ngram_counts))[:-1], ngram_counts
        )
        self.owns = np.append(
            np.arange(self.distinct), np.repeat(np.arange(self.distinct), ngram_counts)
        )
        self.slots = _hash_to_slots(
            char_codes,
            np.append(boundaries[:-1], starts),
            np.append(boundaries[1:] + 1, starts + GRAM_LENGTH),
        )


def _hash_to_slots(
    char_codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the top bits of each span's polynomial hash, weighting char n by ``HASH_BASE ** n``."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(char_codes), base, np.uint64))
        for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(char_codes * powers))
    hashes = (
        (prefix_sums[ends] - prefix_sums[starts])
        * inverse_powers[starts]
        * np.uint64(HASH_BASE)
    )
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
