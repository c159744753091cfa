"""Internal pattern matching for dyadic blocks: find a block's next occurrence within a window of the same sequence.

A dyadic block has length ``2**k`` and starts at a multiple of its length. The suffixes that begin with a block form a
contiguous range of the suffix array, so finding its next occurrence is a range successor query, answered by a wavelet
tree over that array.
"""

from dataclasses import dataclass

import numpy as np

from abasto.llm.wavelet import WaveletTree


@dataclass(frozen=True)
class Blocks:
    """Blocks of equal ``length``, sorted by ``starts``. ``spans`` holds their suffix array ranges, shape ``(2, n)``."""

    length: int
    starts: np.ndarray
    spans: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Blocks":
        return Blocks(self.length, self.starts[index], self.spans[:, index])


class BlockIndex:
    """Index of a sequence's ``repeated`` dyadic blocks, shortest first. The sequence must end with a unique symbol."""

    def __init__(self, symbols: np.ndarray):
        suffix_array, self.repeated = build_suffix_array(symbols)
        self._tree = WaveletTree(suffix_array)

    def next_occurrences(
        self, blocks: Blocks, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return each block's first start position in ``[lower, upper)``, or a negative value if there is none."""
        return self._tree.successors(blocks.spans, lower, upper)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[Blocks]]:
    """Build the suffix array by prefix doubling, and return it with the dyadic blocks that occur more than once.

    After each round, suffixes are sorted by their first ``length`` symbols, and ``rank`` holds the start index of each
    suffix's group. That group is the suffix array range of the block that the suffix starts with. Only groups with more
    than one suffix are sorted again.
    """
    active = np.arange(len(symbols), dtype=np.int32)
    suffix_array = active.copy()
    rank = np.empty_like(active)
    keys, length, repeated = symbols, 1, []
    while len(active):
        order = np.argsort(keys).astype(np.int32)
        suffixes = suffix_array[active] = suffix_array[active[order]]
        group_starts, sizes = _group_starts_and_sizes(keys[order])
        rank[suffixes] = np.repeat(active[group_starts], sizes)
        sizes = np.repeat(sizes, sizes)

        aligned = np.flatnonzero((sizes > 1) & (suffixes & (length - 1) == 0))
        aligned = aligned[np.argsort(suffixes[aligned])]
        starts = suffixes[aligned]
        repeated.append(
            Blocks(
                length, starts, np.stack([rank[starts], rank[starts] + sizes[aligned]])
            )
        )

        active = active[sizes > 1]
        suffixes = suffixes[sizes > 1]
        keys = rank[suffixes].astype(np.int64) << 32 | rank[suffixes + length]
        length *= 2
    return suffix_array, repeated


def _group_starts_and_sizes(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each group of consecutive equal keys."""
    bounds = np.flatnonzero(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1], [True]])
    ).astype(np.int32)
    return bounds[:-1], np.diff(bounds)
