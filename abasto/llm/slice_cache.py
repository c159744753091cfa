"""A cache of token ids for text slices, to avoid re-encoding repeated slices."""

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from abasto.llm.arrays import to_list, to_binary_array, flatten_bytes, take_items

# Token ids are serialised as little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")

# About 100 MB in total, enough for over a million typical words.
_SLOTS = 1 << 23
_MAX_ENTRY_BYTES = 64 << 20


class SliceCache:
    """A direct-mapped cache around ``encode``, which maps slices to their packed token ids.

    Each slice hashes to a slot that points to an entry, and a lookup is a hit only if the entry's bytes match. A miss
    overwrites the slot and a full cache is cleared, so results never depend on the cache contents.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._clear()

    def ids(
        self, data: np.ndarray, bounds: np.ndarray, split_points: Iterable[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text bounds for texts sliced at ``split_points``, which must include each text's start.

        Split points arrive in sorted chunks, so only the output ids take memory proportional to the text length.
        """
        id_buffer = bytearray()
        id_bounds = np.zeros_like(bounds)
        slice_bounds = bounds[:0]
        for chunk in chain(split_points, [bounds[-1:]]):
            slice_bounds = np.append(slice_bounds[-1:], chunk)
            if len(slice_bounds) > 1:
                slices = to_binary_array(data, slice_bounds).dictionary_encode()
                packed, packed_bounds = flatten_bytes(self._look_up(slices.dictionary))
                ids, slice_id_bounds = take_items(
                    packed.view(ID), packed_bounds // ID.itemsize, slices.indices
                )
                id_buffer += ids.tobytes()
                id_bounds += slice_id_bounds[np.searchsorted(slice_bounds[:-1], bounds)]
        return np.frombuffer(id_buffer, ID), id_bounds

    def _look_up(self, slices: pa.Array) -> pa.Array:
        if self._texts.nbytes + self._ids.nbytes > _MAX_ENTRY_BYTES:
            self._clear()
        slots = (
            np.fromiter(map(xxh3_64_intdigest, to_list(slices)), np.uint64, len(slices))
            % _SLOTS
        )
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._texts.take(entries), slices))
        uncached_slices = slices.take(misses)
        self._ids.extend(self._encode(uncached_slices))
        self._slots[slots[misses]] = entries[misses] = self._texts.extend(
            uncached_slices
        )
        return self._ids.take(entries)

    def _clear(self) -> None:
        self._slots, self._texts, self._ids = (
            np.zeros(_SLOTS, np.int32),
            _EntryStore(),
            _EntryStore(),
        )


class _EntryStore:
    """Append-only byte strings in data and offset buffers. Entry 0 is an empty sentinel, since slices are never empty."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = bytearray(np.zeros(2, np.int64))

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._bounds)

    def extend(self, items: pa.Array) -> np.ndarray:
        """Append the items and return their indices."""
        (data, bounds), first_index = flatten_bytes(items), len(self._bounds) // 8 - 1
        self._bounds += (bounds[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()
        return first_index + np.arange(len(items))

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._bounds) // 8 - 1, buffers
        ).take(indices)
