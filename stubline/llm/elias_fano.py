"""Elias-Fano encoding of sorted integers, with random access to the encoded values.

``n`` values below ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of each value are
bit-packed directly. For the high bits, value ``i`` sets bit ``high + i`` of a bit vector, so
finding the ``i``-th set bit (select) recovers them. The position of every 256th set bit is stored,
so a select scans only a few dozen bytes.

Layout (little-endian): count, low bit width and bit vector size in bytes as uint32; the select
samples as uint32; the bit vector; the low bits.
"""

import struct

import numpy as np

_HEADER = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SAMPLE_INTERVAL = 256


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def _unpack_bits(data: np.ndarray) -> np.ndarray:
    return np.unpackbits(data, bitorder="little")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing array of unsigned 64-bit ``values``."""
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("Elias-Fano coding needs ascending values")
    count = len(values)
    low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    bit_positions = (values >> low_width).astype(np.int64) + np.arange(count)
    high = _pack_bits(np.bincount(bit_positions))
    low = _pack_bits((values[:, None] >> np.arange(low_width, dtype=np.uint64)) & 1)
    samples = bit_positions[::_SAMPLE_INTERVAL].astype("<u4").tobytes()
    return struct.pack(_HEADER, count, low_width, len(high)) + samples + high + low


class EliasFano:
    """Zero-copy reader for the sequence encoded in the first ``nbytes`` bytes of ``data``."""

    def __init__(self, data: bytes | memoryview):
        self._count, self._width, high_bytes = struct.unpack_from(_HEADER, data)
        sample_bytes = 4 * -(-self._count // _SAMPLE_INTERVAL)
        sizes = [
            _HEADER_BYTES,
            sample_bytes,
            high_bytes,
            -(-self._count * self._width // 8),
        ]
        sections = np.split(np.frombuffer(data, np.uint8), np.cumsum(sizes))
        self._samples = sections[1].view("<u4")
        self._high = sections[2]
        self._low = sections[3]
        self.nbytes = sum(sizes)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._count:
            raise IndexError(index)
        return int(self.values(index, index + 1)[0])

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of the set bits with ranks ``start`` to ``stop - 1``."""
        block = start // _SAMPLE_INTERVAL
        next_block = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self._samples[block])
        end_byte = (
            int(self._samples[next_block]) // 8 + 1
            if next_block < len(self._samples)
            else None
        )
        bit_positions = start_bit + np.flatnonzero(
            _unpack_bits(self._high[start_bit // 8 : end_byte])[start_bit % 8 :]
        )
        return bit_positions[
            start - block * _SAMPLE_INTERVAL : stop - block * _SAMPLE_INTERVAL
        ]

    def values(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, reading only the bytes needed."""
        stop = self._count if stop is None else min(stop, self._count)
        if start >= stop:
            return np.empty(0, np.uint64)
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        start_bit = start * self._width
        end_bit = stop * self._width
        bits = _unpack_bits(self._low[start_bit // 8 : -(-end_bit // 8)])[
            start_bit % 8 :
        ][: end_bit - start_bit]
        low = bits.reshape(stop - start, self._width) << np.arange(
            self._width, dtype=np.uint64
        )
        return (high << self._width) | low.sum(axis=1)
