"""Helpers for working with Arrow string and list arrays as flat NumPy arrays with offsets."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, from 0 to the total length."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 ``data`` and ``offsets`` without copying the data."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_offsets(list_array: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in ``list_array.flatten()``, plus the final end offset."""
    offsets = list_array.offsets.to_numpy()
    return offsets - offsets[0]


def offsets_from(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(list_array: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each value in ``list_array.flatten()``."""
    return np.repeat(np.arange(len(list_array)), np.diff(list_offsets(list_array)))


def split_texts(
    data: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray
) -> pa.ListArray:
    """Split texts at ``start_mask``, which must mark each segment start and all ``offsets``."""
    boundaries = np.flatnonzero(start_mask)
    return to_list_array(
        strings(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, breaking runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def flat_map_distinct(
    list_array: pa.ListArray, func: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map the values of each list, evaluating ``func`` on distinct values only."""
    encoded = list_array.flatten().dictionary_encode()
    mapped = func(encoded.dictionary).take(encoded.indices)
    return to_list_array(
        mapped.flatten(), list_offsets(mapped)[list_offsets(list_array)]
    )


def to_python_list(values: pa.Array) -> list:
    """Convert an array to a Python list, several times faster than ``to_pylist`` for strings."""
    return values.to_numpy(zero_copy_only=False).tolist()


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts."""
    return np.unique(keys, return_counts=True)
