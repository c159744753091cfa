"""Ragged arrays stored as flat values and offsets (``bounds``): item ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Lookup table for ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
IS_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BLANK = re.compile(rb"\s")

# Vectorised code uses tens of bytes of memory per input byte, so tasks process text in chunks of about this size.
WORKING_BYTES = 1 << 20


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the item that each flat value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one flat array."""
    bounds = lengths_to_bounds(lengths)
    flat = np.repeat(starts - bounds[:-1], lengths)
    flat += np.arange(bounds[-1])
    return flat


def take_items(
    values: np.ndarray, bounds: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the items at ``indices`` as a new ragged array."""
    data, byte_bounds = flatten_bytes(to_binary_array(values, bounds).take(indices))
    return data.view(values.dtype), byte_bounds // values.itemsize


def chunk_items(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield item ranges ``[start, end)`` of at most ``size`` values each. An oversized item gets its own chunk."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(bounds, int(bounds[start]) + size, "right")) - 1,
        )
        yield start, end
        start = end


def chunk_slices(length: int) -> Iterator[slice]:
    """Split ``length`` flat values into slices of at most ``WORKING_BYTES`` values, ignoring item boundaries."""
    for start in range(0, length, WORKING_BYTES):
        yield slice(start, min(start + WORKING_BYTES, length))


def bounds_in_chunk(bounds: np.ndarray, chunk: slice) -> np.ndarray:
    """Return the bounds clipped to ``chunk`` and relative to its start. Items outside the chunk become empty."""
    return np.clip(bounds, chunk.start, chunk.stop) - chunk.start


def starts_in_chunk(bounds: np.ndarray, chunk: slice) -> np.ndarray:
    """Return the chunk-relative offsets of the items that start within ``chunk``."""
    return bounds[(bounds >= chunk.start) & (bounds < chunk.stop)] - chunk.start


def chunk_text(text: bytes) -> Iterator[bytes]:
    """Yield chunks of about ``WORKING_BYTES`` bytes, splitting only before whitespace."""
    start = 0
    while whitespace := _BLANK.search(text, start + WORKING_BYTES):
        yield text[start : whitespace.start()]
        start = whitespace.start()
    yield text[start:]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of an Arrow string or binary array, without copying the bytes."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_binary(texts.type) or pa.types.is_large_string(
        texts.type
    )
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds.astype(np.int64) - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap a ragged array as an Arrow binary array with one element per item, without copying the values."""
    offsets = pa.py_buffer(np.multiply(bounds, values.itemsize, dtype=np.int64))
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, data]
    )


def to_list(texts: pa.Array | pa.ChunkedArray) -> list:
    """Convert an Arrow string or binary array to a list. Several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode the values as integer codes in ``[0, len(values))``, one code per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Compute ``np.isin`` by binary search. The second array must be sorted."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans ``[start, end)`` and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given spans from ``text``. The spans must be sorted and non-overlapping."""
    return b"".join(
        text[start:end]
        for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
    )
