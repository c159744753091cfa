"""Vectorised rolling hashes, span hashes and sliding-window minima."""

from functools import lru_cache

import numpy as np

from abasto.llm.arrays import lengths_to_bounds, parent_indices, concat_ranges

# Windows per chunk, sized so that the working arrays fit in the CPU cache.
CHUNK_SIZE = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash modulo 2**64 of each window of ``width`` unsigned values, using prefix sums."""
    powers, inverses = _powers(CHUNK_SIZE + width)
    hashes = np.empty(max(0, len(values) - width + 1), np.uint64)
    for start in range(0, len(hashes), CHUNK_SIZE):
        chunk = values[start : start + CHUNK_SIZE + width - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes[start : start + CHUNK_SIZE] = (
            prefix_sums[width:] - prefix_sums[:-width]
        ) * inverses[: len(prefix_sums) - width]
    return hashes


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span in full, in 8-byte blocks. Optimised for many short spans, such as words."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes at each offset, mixing in the remaining length to make the hash position-dependent."""
        return _mix_bits(
            _mix_bits(
                uint64_view[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            )
            + remaining.astype(np.uint64)
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) >> 3
    span_idx = long_spans[parent_indices(n_extra_blocks)]
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    hashes[long_spans] += np.add.reduceat(
        hash_blocks(
            starts[span_idx] + block_offsets, lengths[span_idx] - block_offsets
        ),
        lengths_to_bounds(n_extra_blocks)[:-1],
    )
    return hashes


def rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered = covered + shift
    return values


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(_BASE)
    return values ^ values >> 32


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``base**(i + 1)`` and ``base**-i`` modulo 2**64 for each ``i`` in ``range(count)``."""
    powers, inverses = (
        np.cumprod(np.full(count, factor, np.uint64))
        for factor in (_BASE, pow(_BASE, -1, 1 << 64))
    )
    return powers, inverses * np.uint64(_BASE)
