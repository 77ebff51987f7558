"""Word shingle (n-gram) sets and their exact intersection sizes."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from reachbook.llm.arrays import list_offsets, to_python_list
from reachbook.llm.characters import LETTER, NUMBER, OTHER, extract_lowercase_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Texts are split on whitespace and lowercased. A text shorter than one shingle, including an
    empty text, produces a single shingle of all its words.
    """
    words = extract_lowercase_words(texts, made_of=(LETTER, NUMBER, OTHER))
    encoded = words.flatten().dictionary_encode()
    vocabulary = to_python_list(encoded.dictionary.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[encoded.indices.to_numpy()]
    spans = pairwise(list_offsets(words).tolist())
    return [
        _hash_shingles(hashes[start:end], words_per_shingle) for start, end in spans
    ]


def count_shared_shingles(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by ``left`` and ``right``.

    Multiplies binary incidence matrices over the shingles that occur in more than one set, one chunk
    of columns at a time. Near-duplicates yield few such columns, regardless of how many there are.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    counts = np.zeros((len(left), len(right)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    chunk_size = _MATRIX_CELLS // len(sets)
    for first_column in range(0, num_columns, chunk_size):
        start, end = np.searchsorted(columns, [first_column, first_column + chunk_size])
        matrix = np.zeros(
            (len(sets), min(chunk_size, num_columns - first_column)), np.float32
        )
        matrix[set_ids[start:end], columns[start:end] - first_column] = 1
        counts += (matrix[left] @ matrix[right].T).astype(np.int64)
    return counts


def _hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    size = min(size, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - size + 1, np.uint64)
    for offset in range(size):
        hashes = (hashes ^ hashes >> np.uint64(29)) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + len(hashes)
        ]
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]
