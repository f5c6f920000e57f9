"""Elias-Fano encoding of ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each.

The format consists of these consecutive little-endian sections:

- header: the count, the first value, the number of blocks and the bit width of the low parts;
- low parts: the bit-packed low bits of each value's offset from the first value;
- high parts: unary-coded in 256-bit blocks, where value ``i`` sets bit ``high part + i``;
- rank index: the 32-bit count of set bits before each block, so ``select`` can seek to a block.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER_FORMAT = "<IqIB"
_BLOCK_BITS = 256
_SELECT_BATCH_SIZE = 8_192


def encode(values: np.ndarray) -> bytes:
    """Encode signed 64-bit integers sorted in ascending order. Duplicates are allowed."""
    values = np.asarray(values, np.int64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values must be in ascending order")
    if not len(values):
        return struct.pack(_HEADER_FORMAT, 0, 0, 0, 0)
    offsets = values.view(np.uint64) - values[:1].view(np.uint64)
    low_width = max((int(offsets[-1]) // len(offsets)).bit_length() - 1, 0)
    all_bits = np.unpackbits(offsets.astype("<u8").view(np.uint8), bitorder="little")
    high_positions = (offsets >> np.uint64(low_width)).astype(np.int64) + np.arange(
        len(offsets)
    )
    n_blocks = high_positions[-1] // _BLOCK_BITS + 1
    high_bits = np.zeros(n_blocks * _BLOCK_BITS, bool)
    high_bits[high_positions] = True
    sections = (
        np.packbits(all_bits.reshape(-1, 64)[:, :low_width], bitorder="little"),
        np.packbits(high_bits, bitorder="little"),
        np.searchsorted(high_positions, np.arange(n_blocks) * _BLOCK_BITS).astype(
            "<u4"
        ),
    )
    header = struct.pack(_HEADER_FORMAT, len(values), values[0], n_blocks, low_width)
    return header + b"".join(section.tobytes() for section in sections)


class EliasFano:
    """Random access to an Elias-Fano encoded sequence without decoding it in full."""

    def __init__(self, encoded: bytes):
        self._count, self._first, n_blocks, self._width = struct.unpack_from(
            _HEADER_FORMAT, encoded
        )
        body = np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        low_end = -(-self._count * self._width // 8)
        high_end = low_end + n_blocks * _BLOCK_BITS // 8
        self._low = body[:low_end]
        self._high = body[low_end:high_end].reshape(n_blocks, _BLOCK_BITS // 8)
        self._ones_before = body[high_end:].view("<u4")

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"there are only {self._count} values")
        batches = np.array_split(indices, len(indices) // _SELECT_BATCH_SIZE + 1)
        offsets = np.concatenate(
            [self._high_parts(batch) | self._low_parts(batch) for batch in batches]
        )
        return offsets.view(np.int64) + self._first

    def _high_parts(self, indices: np.ndarray) -> np.ndarray:
        block = (
            np.searchsorted(self._ones_before, indices.astype("<u4"), side="right") - 1
        )
        cumulative_ones = np.unpackbits(
            self._high[block], axis=1, bitorder="little"
        ).cumsum(1, np.uint16)
        bit_offset = (
            cumulative_ones > (indices - self._ones_before[block])[:, None]
        ).argmax(1)
        return (block * _BLOCK_BITS + bit_offset - indices).astype(
            np.uint64
        ) << np.uint64(self._width)

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        bit_positions = indices[:, None] * self._width + np.arange(self._width)
        bits = ((self._low[bit_positions >> 3] >> (bit_positions & 7)) & 1).astype(
            np.uint64
        )
        return (bits << np.arange(self._width, dtype=np.uint64)).sum(1, dtype=np.uint64)
