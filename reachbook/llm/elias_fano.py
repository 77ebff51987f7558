"""Elias-Fano encoding of sorted integers with random access (Vigna, WSDM 2013).

Each value's low bits are stored verbatim. Its high bits are stored in unary: value ``i`` sets bit
``high + i`` of a bit vector. Reading value ``i`` selects the ``i``-th set bit, scanning from a
position sampled every ``SELECT_STEP`` set bits. For ``n`` values up to ``u``, the encoding takes at
most about ``2.2 + log2(u / n)`` bits per value.

Layout (little-endian): header (count, low-bit width, bit vector size in bytes; uint32 each), select
samples (uint32), low bits, bit vector.
"""

import struct

import numpy as np

SELECT_STEP = 256
_HEADER = "<3I"


def encode_ascending(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing sequence of non-negative integers."""
    values = np.asarray(values, np.int64)
    low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    set_bits = (values >> low_width) + np.arange(len(values))
    unary = np.zeros(set_bits[-1] + 1, bool)
    unary[set_bits] = True
    high = np.packbits(unary, bitorder="little").tobytes()
    low = np.packbits(
        values[:, None] >> np.arange(low_width) & 1, bitorder="little"
    ).tobytes()
    samples = set_bits[::SELECT_STEP].astype("<u4").tobytes()
    return (
        struct.pack(_HEADER, len(values), low_width, len(high)) + samples + low + high
    )


class EliasFano:
    """Random-access reader for ``encode_ascending`` output that avoids decoding the full sequence."""

    def __init__(self, encoded: bytes):
        self._count, self._width, high_bytes = struct.unpack_from(_HEADER, encoded)
        body = np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER))
        sample_bytes = 4 * -(-self._count // SELECT_STEP)
        self._samples = np.append(body[:sample_bytes].view("<u4"), 8 * high_bytes)
        self._low = body[sample_bytes:-high_bytes]
        self._high = body[-high_bytes:]

    def __len__(self) -> int:
        return self._count

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values from index ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start < stop <= self._count:
            raise IndexError(f"no values {start} to {stop} among {self._count}")
        first_sample = start // SELECT_STEP
        last_sample = -(-stop // SELECT_STEP)
        start_bit = self._samples[first_sample]
        stop_bit = self._samples[last_sample]
        set_bits = start_bit + np.flatnonzero(_bits(self._high, start_bit, stop_bit))
        high = set_bits[start - first_sample * SELECT_STEP :][
            : stop - start
        ] - np.arange(start, stop)
        low_bits = _bits(self._low, start * self._width, stop * self._width)
        low = low_bits.reshape(stop - start, self._width) @ (
            1 << np.arange(self._width)
        )
        return high << self._width | low


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return unpacked[start % 8 :][: stop - start]
