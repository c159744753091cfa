"""Word shingle sets for a batch of texts, and their exact intersection sizes.

ASCII letters are lowercased. A text shorter than the shingle width yields one shingle, and a text with no words yields none.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from abasto.llm.arrays import lengths_to_bounds, parent_indices, concat_ranges
from abasto.llm.rolling import rolling_hashes
from abasto.llm.words import Words

# Maximum size of a text-by-shingle incidence matrix in a single multiplication.
_MAX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets in CSR layout: the distinct shingles of text ``t`` are ``members[bounds[t]:bounds[t + 1]]``."""

    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def hashed(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of 64-bit shingle hashes, which are stable across batches."""
        words = Words.of(texts, lower_case=True)
        padded = _pad_texts(words.hashes(), words.bounds, width)
        n_words = np.diff(words.bounds)
        return cls._of_windows(rolling_hashes(padded, width), n_words, width)

    @classmethod
    def exact(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of collision-free shingle ids, which are only comparable within this batch."""
        words = Words.of(texts, lower_case=True)
        ids = _pad_texts(words.numbers() + 1, words.bounds, width)
        n_words = np.diff(words.bounds)
        covered = 1
        while covered < width:
            shift = min(covered, width - covered)
            ids = _ranks(ids[:-shift].astype(np.int64) << 32 | ids[shift:])
            covered = covered + shift
        return cls._of_windows(ids, n_words, width)

    @classmethod
    def _of_windows(
        cls, windows: np.ndarray, n_words: np.ndarray, width: int
    ) -> "ShingleSets":
        counts = np.maximum(n_words - width + 1, n_words > 0)
        members = windows[
            concat_ranges(lengths_to_bounds(n_words + width - 1)[:-1], counts)
        ]
        bounds = lengths_to_bounds(counts)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            members[start:end].sort()
        is_first = np.ones(len(members) + 1, bool)
        is_first[1:-1] = members[1:] != members[:-1]
        is_first[bounds] = True
        return cls(
            members[is_first[:-1]],
            bounds - np.searchsorted(np.flatnonzero(~is_first), bounds),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> "ShingleSets":
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return ShingleSets(
            self.members[concat_ranges(self.bounds[indices], sizes)],
            lengths_to_bounds(sizes),
        )

    def overlaps(self, other: "ShingleSets") -> np.ndarray:
        """Return pairwise intersection sizes with the sets in ``other``, computed by multiplying incidence matrices."""
        shared = np.intersect1d(
            _deduplicate_sorted(self.members),
            _deduplicate_sorted(other.members),
            assume_unique=True,
        )
        counts = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        chunk_size = max(1, _MAX_CELLS // max(*counts.shape, 1))
        for start in range(0, len(shared), chunk_size):
            shingles = shared[start : start + chunk_size]
            counts += (self._incidence(shingles) @ other._incidence(shingles).T).astype(
                np.int64
            )
        return counts

    def _incidence(self, shingles: np.ndarray) -> np.ndarray:
        column_idx = np.searchsorted(shingles, self.members)
        is_present = shingles.take(column_idx, mode="clip") == self.members
        matrix = np.zeros((len(self.sizes), len(shingles)), np.float32)
        matrix[parent_indices(self.sizes)[is_present], column_idx[is_present]] = 1
        return matrix


def _pad_texts(words: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Append ``width - 1`` zeros to each text, so that a short text still fills one shingle."""
    return np.insert(words, np.repeat(bounds[1:], width - 1), 0)


def _ranks(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    values, ranks = values[order], np.zeros(len(values), np.int32)
    ranks[order[1:]] = np.cumsum(values[1:] != values[:-1], dtype=np.int32)
    return ranks


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])
