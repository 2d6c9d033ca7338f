"""Elias-Fano encoding of a non-decreasing sequence, in about 2 + log2(mean gap) bits per value.

Each value's low bits are stored verbatim. Its high bits `h` set bit `h + i` of a bit vector, where
`i` is its index, so reading a value is a select query for the `i`th set bit. A directory of every
256th set bit costs an eighth of a bit per value and lets a select skip to the right block.
"""

import struct

import numpy as np

# Value count, size of the high bit vector in bytes, and low bits per value.
_HEADER = "<IIB"
_DIRECTORY_TYPE = np.dtype("<u4")
_ONES_PER_ENTRY = 256


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of fewer than 2^30 unsigned values."""
    values = np.asarray(values, "<u8")
    if np.any(values[1:] < values[:-1]):
        raise ValueError("the values must not descend")
    count = len(values)
    width = max((int(values.max(initial=0)) // max(count, 1)).bit_length() - 1, 0)
    low = np.unpackbits(
        values.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
    )
    set_bits = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    high = np.zeros(set_bits.max(initial=-1) + 1, bool)
    high[set_bits] = True
    high, low = (
        np.packbits(bits, bitorder="little").tobytes()
        for bits in (high, low[:, :width])
    )
    directory = set_bits[::_ONES_PER_ENTRY].astype(_DIRECTORY_TYPE).tobytes()
    return struct.pack(_HEADER, count, len(high), width) + directory + high + low


class EliasFano:
    """Random-access reader for the sequence encoded at offset `start`; decodes on demand."""

    def __init__(self, buffer: bytes, start: int = 0):
        self._count, high_bytes, self._width = struct.unpack_from(
            _HEADER, buffer, start
        )
        num_entries = -(-self._count // _ONES_PER_ENTRY)
        start += struct.calcsize(_HEADER)
        self._directory = np.frombuffer(buffer, _DIRECTORY_TYPE, num_entries, start)
        start += self._directory.nbytes
        self._high = np.frombuffer(buffer, np.uint8, high_bytes, start)
        start += high_bytes
        self._low = np.frombuffer(
            buffer, np.uint8, -(-self._count * self._width // 8), start
        )
        self.end = start + len(self._low)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.values(index, index + 1)[0])

    def values(self, first: int, stop: int) -> np.ndarray:
        """Decode the values in the index range [`first`, `stop`)."""
        if not 0 <= first <= stop <= self._count:
            raise IndexError(
                f"{first} to {stop} is outside a sequence of {self._count} values"
            )
        if first == stop:
            return np.empty(0, np.uint64)
        high = (self._select(first, stop) - np.arange(first, stop)).astype(np.uint64)
        low = _unpack_bits(self._low, first * self._width, stop * self._width)
        weights = np.uint64(1) << np.arange(self._width, dtype=np.uint64)
        return (
            high << np.uint64(self._width)
            | low.reshape(stop - first, self._width) @ weights
        )

    def _select(self, first: int, stop: int) -> np.ndarray:
        """Return the positions of the high bit vector's set bits with rank in [`first`, `stop`)."""
        first_entry, offset = divmod(first, _ONES_PER_ENTRY)
        end_entry = -(-stop // _ONES_PER_ENTRY)
        start = int(self._directory[first_entry])
        end = (
            int(self._directory[end_entry])
            if end_entry < len(self._directory)
            else 8 * len(self._high)
        )
        set_bits = start + np.flatnonzero(_unpack_bits(self._high, start, end))
        return set_bits[offset : offset + stop - first]


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return unpacked[start % 8 :][: stop - start]
