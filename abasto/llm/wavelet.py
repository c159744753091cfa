"""A wavelet tree for batched range successor queries.

Each level's nodes are stored in one bit vector, with all left children before all right children, so descending a level
takes one rank query. The index uses two bits per value per level.
See Claude, Navarro and Ordóñez, "The wavelet matrix" (2015).
"""

import numpy as np

NOT_FOUND = -1

_LOW_BIT_MASKS = np.array([(1 << bit) - 1 for bit in range(32)], np.uint32)


class WaveletTree:
    """An index over a sequence of integers in the range [0, 2**31)."""

    def __init__(self, values: np.ndarray):
        self._levels: list[_Level] = []
        for bit in reversed(range(int(values.max(initial=1)).bit_length())):
            is_set = values & (1 << bit) != 0
            self._levels.append(_Level(1 << bit, is_set))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def successors(
        self, spans: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return the minimum of ``values[spans[0, i]:spans[1, i]]`` within ``[lower[i], upper[i])``, or ``NOT_FOUND``.

        Each query follows the bits of ``lower``. When it descends left, it saves the right child as a fallback and also
        descends toward that subtree's minimum. If the main span becomes empty, the latest fallback gives the successor.
        """
        spans = np.where(lower >> len(self._levels) == 0, spans, 0)
        fallback_spans = np.zeros_like(spans)
        result = np.full_like(lower, NOT_FOUND)
        for level in self._levels:
            fallback_idx = np.flatnonzero(result != NOT_FOUND)
            left, right = level.children(fallback_spans[:, fallback_idx])
            is_left_empty = left[0] == left[1]
            fallback_spans[:, fallback_idx] = np.where(is_left_empty, right, left)
            result[fallback_idx[is_left_empty]] += level.weight

            left, right = level.children(spans)
            right_start = (lower | level.weight) & -level.weight
            goes_left = right_start > lower
            update_idx = np.flatnonzero(
                goes_left & (right_start < upper) & (right[0] < right[1])
            )
            fallback_spans[:, update_idx], result[update_idx] = (
                right[:, update_idx],
                right_start[update_idx],
            )
            spans = np.where(goes_left, left, right)
        result = np.where(spans[0] < spans[1], lower, result)
        return np.where(result < upper, result, NOT_FOUND)


class _Level:
    """Bit vector of each value's ``weight`` bit, packed into 32-bit words with prefix popcounts for rank queries."""

    def __init__(self, weight: int, is_set: np.ndarray):
        packed = np.packbits(is_set, bitorder="little")
        self.weight = weight
        self._cells = np.append(packed, np.zeros(4 + -len(packed) % 4, np.uint8)).view(
            "<u4"
        )
        popcounts = np.bitwise_count(self._cells)
        self._before = np.cumsum(popcounts, dtype=np.int32) - popcounts
        self._n_clear = len(is_set) - int(self._before[-1])

    def children(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each span to its left (bit clear) and right (bit set) child spans on the next level."""
        word_idx = spans >> 5
        rank = self._before.take(word_idx) + np.bitwise_count(
            self._cells.take(word_idx) & _LOW_BIT_MASKS.take(spans & 31)
        )
        return spans - rank, rank + self._n_clear
