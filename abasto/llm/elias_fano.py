"""Elias-Fano encoding of a non-decreasing sequence, with random access via select.

``n`` values below ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of the values are packed contiguously.
Value ``i`` sets bit ``i + (its high bits)`` of a second array, so the position of the ``i``-th set bit recovers the
high bits. See Vigna, "Quasi-Succinct Indices" (2013).
"""

import struct
from dataclasses import dataclass

import numpy as np

_HEADER = struct.Struct("<IIB")  # value count, high-bit block count, low bits per value
_BLOCK_BYTES = 32

# Lookup table: entry [byte, k] is the position of the k-th set bit in that byte.
_SELECT_IN_BYTE = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    axis=1,
    kind="stable",
)


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    ones_before: (
        np.ndarray
    )  # for each block of ``high``, the number of set bits in all preceding blocks
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned 64-bit values."""
        values = values.astype(np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max(0, (max_value // max(count, 1)).bit_length() - 1)
        all_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(count, 64)
        low = np.packbits(all_bits[:, :low_width], bitorder="little")

        n_blocks = (count + (max_value >> low_width)) // (8 * _BLOCK_BYTES) + 1
        high_bits = np.zeros((n_blocks, 8 * _BLOCK_BYTES), bool)
        high_bits.ravel()[
            (values >> low_width).astype(np.int64) + np.arange(count)
        ] = True
        popcounts = high_bits.sum(axis=1)
        high = np.packbits(high_bits, axis=1, bitorder="little")
        return cls(
            count,
            low_width,
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
            high,
            low,
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "EliasFano":
        count, n_blocks, low_width = _HEADER.unpack_from(content)
        body = np.frombuffer(content, np.uint8, offset=_HEADER.size)
        ones_before, high, low = np.split(
            body, [4 * n_blocks, (4 + _BLOCK_BYTES) * n_blocks]
        )
        return cls(
            count,
            low_width,
            ones_before.view("<u4"),
            high.reshape(n_blocks, _BLOCK_BYTES),
            low,
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, len(self.high), self.low_width)
        return b"".join(
            [
                header,
                self.ones_before.tobytes(),
                self.high.tobytes(),
                self.low.tobytes(),
            ]
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``. Each lookup reads one block of high bits and the value's low bits."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"the sequence has {self.count} values")
        values = (self._set_bit(indices) - indices).astype(np.uint64) << self.low_width
        for bit in range(self.low_width):
            bit_pos = indices * self.low_width + bit
            values |= (self.low[bit_pos >> 3] >> (bit_pos & 7) & 1).astype(
                np.uint64
            ) << bit
        return values

    def _set_bit(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each rank by locating its block, then its byte, then its bit."""
        block = np.searchsorted(self.ones_before, ranks, "right") - 1
        block_bytes = self.high[block]
        rank_in_block = ranks - self.ones_before[block]
        popcounts = np.bitwise_count(block_bytes)
        cum_popcounts = np.cumsum(popcounts, axis=1, dtype=np.int16)
        byte = np.count_nonzero(cum_popcounts <= rank_in_block[:, None], axis=1)
        byte_idx = np.arange(len(ranks)), byte
        bit = _SELECT_IN_BYTE[
            block_bytes[byte_idx],
            rank_in_block - cum_popcounts[byte_idx] + popcounts[byte_idx],
        ]
        return (block * _BLOCK_BYTES + byte) * 8 + bit
