"""External-memory suffix array construction for a collection of strings, column by column with sequential I/O.

Round ``j`` inserts the ``j``-byte suffix of every string. The Burrows-Wheeler transform (BWT) of the shorter suffixes
gives the insert position: the rank of ``c + s`` among suffixes starting with ``c`` equals the rank of the row of ``s``
among rows whose BWT byte is ``c``. Its longest common prefix (LCP) with an adjacent suffix ``c + t`` is one more than
the minimum LCP between the rows of ``s`` and ``t``. Each round therefore scans the previous round's file and writes the
next, without ever comparing suffixes. See Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP construction for very
large collections of strings" (2016).

The cost is the collection size times the longest string length, which suits many short strings. Multiple collections
are processed together: each is one block of the round's file, and only one block is in memory at a time.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from abasto.llm.tasks import resolve_file_system

# BWT sentinel for a suffix with no preceding byte. This byte never occurs in valid UTF-8.
_START_MARKER = 0xFF


class SuffixIndex(NamedTuple):
    """One row per suffix, in sorted order. Empty suffixes come first, and ties are ordered by string index."""

    string: np.ndarray
    offset: np.ndarray
    common_prefix: (
        np.ndarray
    )  # LCP with the previous row, capped at the requested limit
    transform: np.ndarray  # BWT: the byte preceding the suffix


class RoundFiles:
    """Temporary files that are written by one round and read by the next."""

    def __init__(self, filesystem: FileSystem, folder: str):
        self._files = filesystem
        self._folder = folder
        self.count = 0

    def write(self, blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Eagerly write the blocks to a new file. Return an iterator that reads them back and then deletes the file."""
        self.count += 1
        path, layout = f"{self._folder}/{self.count}", []
        with self._files.open_output_stream(path, compression=None) as stream:
            for block in blocks:
                stream.write(block.data)
                layout.append((block.nbytes, block.dtype))
        return self._consume(path, layout)

    def _consume(
        self, path: str, layout: list[tuple[int, np.dtype]]
    ) -> Iterator[np.ndarray]:
        with self._files.open_input_stream(path, compression=None) as stream:
            for n_bytes, dtype in layout:
                yield np.frombuffer(stream.read_buffer(n_bytes), dtype)
        self._files.delete_file(path)


@contextmanager
def round_files(parent: str) -> Iterator[RoundFiles]:
    """Yield a :class:`RoundFiles` in a new temporary directory under ``parent``. Delete only that directory on exit."""
    filesystem, path = resolve_file_system(parent)
    folder = f"{path}/bwt-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    try:
        yield RoundFiles(filesystem, folder)
    finally:
        filesystem.delete_dir(folder)


def build_indexes(
    collections: Iterable[tuple[np.ndarray, np.ndarray]],
    prefix_limit: int,
    files: RoundFiles,
) -> Iterator[SuffixIndex]:
    """Build a suffix index for each collection, given as its bytes (which must not contain 0xFF) and string bounds.

    LCP values are capped at ``prefix_limit``. Each round writes one file, regardless of the number of collections.
    """
    builders = [
        _IndexBuilder(data, bounds, prefix_limit) for data, bounds in collections
    ]
    blocks = files.write(builder.first_rows() for builder in builders)
    while not all(builder.is_done for builder in builders):
        blocks = files.write(
            builder.next_rows(rows)
            for builder, rows in zip(builders, blocks, strict=True)
        )
    return (builder.index(rows) for builder, rows in zip(builders, blocks, strict=True))


class _IndexBuilder:
    """The state of one collection between rounds. Each row is packed as ``lcp * 256 + bwt_byte``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, prefix_limit: int):
        self._lengths = np.diff(bounds)
        self._limit = prefix_limit
        self._column = 0
        # Prefix each string with the start marker, so that column j of every string is at ``last - j``.
        self._marked, self._last = np.insert(data, bounds[:-1], _START_MARKER), bounds[
            1:
        ] + np.arange(len(self._lengths))
        # The strings with suffixes left to insert, ordered by their latest suffix, and the rows of those suffixes.
        self._strings = self._newest = np.flatnonzero(self._lengths)

    @property
    def is_done(self) -> bool:
        return not len(self._strings)

    def first_rows(self) -> np.ndarray:
        return self._marked[self._last].astype(
            np.uint16 if self._limit < 255 else np.uint32
        )

    def next_rows(self, rows: np.ndarray) -> np.ndarray:
        if self.is_done:
            return rows
        self._column += 1
        order, positions, prev_lcp, next_lcp = _extend_suffixes(
            rows, self._newest, len(self._lengths)
        )
        string_ids = self._strings[order]
        new_rows = (
            np.minimum(prev_lcp, self._limit) << 8
            | self._marked[self._last[string_ids] - self._column]
        )
        is_active = self._lengths[string_ids] > self._column
        self._strings, self._newest = string_ids[is_active], positions[is_active]
        return _insert_rows(
            rows, positions, new_rows, np.minimum(next_lcp, self._limit)
        )

    def index(self, rows: np.ndarray) -> SuffixIndex:
        bwt = rows.astype(np.uint8)
        return SuffixIndex(*_recover_suffix_array(bwt, self._lengths), rows >> 8, bwt)


def _extend_suffixes(
    rows: np.ndarray, active_positions: np.ndarray, n_strings: int
) -> tuple[np.ndarray, ...]:
    """Extend the suffixes at ``active_positions`` to the left by one byte.

    Returns the sort order of the extended suffixes, their row positions, and their LCP with the previous and next rows.
    """
    bwt = rows.astype(np.uint8)
    # After the empty suffixes, row i of the next round extends row source_rows[i] of this round.
    source_rows = np.argsort(bwt, kind="stable")
    is_active = np.zeros(len(rows), bool)
    is_active[active_positions] = True
    ranks = np.flatnonzero(is_active.take(source_rows, mode="clip"))

    curr = source_rows[ranks]
    pred = source_rows.take(ranks - 1, mode="clip")
    succ = source_rows.take(ranks + 1, mode="clip")
    has_pred = (pred < curr) & (bwt[pred] == bwt[curr])
    has_succ = (succ > curr) & (bwt[succ] == bwt[curr])

    # Minimum LCP over (pred, curr] and (curr, succ]. Reverse order keeps the reduceat ranges between them empty.
    order = np.argsort(bwt[active_positions], kind="stable")
    bounds = np.empty((len(curr), 3), np.intp)
    bounds[::-1][order] = (
        np.column_stack(
            [np.where(has_pred, pred, curr), curr, np.where(has_succ, succ, curr)]
        )
        + 1
    )
    min_lcp = (
        np.minimum.reduceat(np.append(rows, rows[:1]), bounds.ravel()).reshape(-1, 3)[
            ::-1
        ][order]
        >> 8
    )
    return (
        order,
        ranks + n_strings,
        (min_lcp[:, 0] + 1) * has_pred,
        (min_lcp[:, 1] + 1) * has_succ,
    )


def _insert_rows(
    rows: np.ndarray, positions: np.ndarray, new_rows: np.ndarray, next_lcp: np.ndarray
) -> np.ndarray:
    """Insert ``new_rows`` at ``positions`` and update the LCP of the row following each one."""
    merged = np.zeros(len(rows) + len(positions) + 1, rows.dtype)
    is_existing = np.ones(len(merged) - 1, bool)
    is_existing[positions] = False
    merged[:-1][is_existing] = rows
    merged[positions + 1] = next_lcp << 8 | merged[positions + 1] & 0xFF
    merged[positions] = new_rows
    return merged[:-1]


def _recover_suffix_array(
    bwt: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's string index and offset by following the LF mapping from every string's empty suffix."""
    lf_mapping = np.empty(len(bwt), np.intp)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt)) + len(lengths)
    string_ids, offsets = np.empty((2, len(bwt)), np.int32)
    active_ids = rows = np.arange(len(lengths))
    for column in range(lengths.max(initial=0) + 1):
        string_ids[rows], offsets[rows] = active_ids, lengths[active_ids] - column
        is_active = lengths[active_ids] > column
        active_ids = active_ids[is_active]
        rows = lf_mapping[rows[is_active]]
    return string_ids, offsets
