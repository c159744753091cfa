"""Vectorized whitespace tokenization for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from abasto.llm.arrays import (
    IS_BLANK,
    to_binary_array,
    flatten_bytes,
    starts_in_chunk,
    chunk_slices,
)
from abasto.llm.rolling import CHUNK_SIZE, span_hashes


@dataclass(frozen=True)
class Words:
    """The words of a batch: runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.

    Word ``i`` is ``letters[edges[i]:edges[i + 1]]`` and begins at byte offset ``starts[i]`` in the batch. Text ``t``
    contains the words from ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    letters: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool = False) -> "Words":
        """Split ``texts`` into words. ``lower_case`` lowercases ASCII letters only."""
        data, text_bounds = flatten_bytes(texts)
        word_bytes = bytearray()
        starts = bytearray()
        word_offsets = bytearray()
        for chunk in chunk_slices(len(data)):
            chunk_data = data[chunk]
            text_starts = starts_in_chunk(text_bounds, chunk)
            is_word_byte = (chunk_data != ord(" ")) & (
                (chunk_data < ord("\t")) | (chunk_data > ord("\r"))
            )
            is_word_start = is_word_byte & np.append(
                IS_BLANK[data[chunk.start - 1]], ~is_word_byte[:-1]
            )
            is_word_start[text_starts] = is_word_byte[text_starts]
            starts += (
                (chunk.start + np.flatnonzero(is_word_start)).astype(np.int32).tobytes()
            )
            word_offsets += (
                (len(word_bytes) + np.flatnonzero(is_word_start[is_word_byte]))
                .astype(np.int32)
                .tobytes()
            )
            word_bytes += (
                chunk_data[is_word_byte].tobytes().lower()
                if lower_case
                else chunk_data[is_word_byte].tobytes()
            )
        word_offsets += np.int32(len(word_bytes)).tobytes()
        starts = np.frombuffer(starts, np.int32)
        word_offsets = np.frombuffer(word_offsets, np.int32)
        bounds = np.searchsorted(starts, text_bounds.astype(np.int32))
        return cls(np.frombuffer(word_bytes, np.uint8), word_offsets, starts, bounds)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based ids, which are valid only within this batch."""
        return (
            to_binary_array(self.letters, self.edges)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        hashes = np.empty(len(self.starts), np.uint64)
        for start in range(0, len(hashes), CHUNK_SIZE):
            word_offsets = self.edges[start : start + CHUNK_SIZE + 1]
            word_bytes = self.letters[word_offsets[0] : word_offsets[-1]]
            relative_offsets = word_offsets - word_offsets[0]
            hashes[start : start + CHUNK_SIZE] = span_hashes(
                word_bytes, relative_offsets[:-1], relative_offsets[1:]
            )
        return hashes
