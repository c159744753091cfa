"""Byte-level exact substring deduplication using suffix arrays built column by column.

Column-wise construction (:mod:`abasto.llm.bwt`) needs one round per byte of the longest string and rewrites the whole
collection in each. The corpus is therefore first partitioned into many small collections of short strings, without
losing any repeats: a window's *anchor* is its minimizer (the smallest n-gram hash in it), identical windows have the same
anchor, and consecutive windows that share an anchor form one piece. Spark shuffles the pieces by anchor
(:mod:`abasto.llm.repeats`), and tasks build the Burrows-Wheeler transform, LCP array and suffix array of each collection.
A window is repeated if the suffixes that start with its bytes account for at least two occurrences.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from abasto.llm.arrays import (
    to_list,
    to_binary_array,
    lengths_to_bounds,
    bounds_in_chunk,
    factorize,
    flatten_bytes,
    merge_spans,
    parent_indices,
    concat_ranges,
    chunk_slices,
    chunk_items,
    remove_spans,
)
from abasto.llm.bwt import SuffixIndex, build_indexes, round_files
from abasto.llm.corpus import to_utf8_bytes
from abasto.llm.repeats import (
    SITE_SCHEMA,
    RepeatMatcher,
    Windows,
    compute_span_digests,
    to_span_lists,
    spans_of,
    with_repeats,
    drop_singleton_anchors,
)
from abasto.llm.rolling import CHUNK_SIZE, rolling_hashes, rolling_minima
from abasto.llm.tasks import Columns, map_partitions, settle, split_batches
from abasto.sources.files import Location
from abasto.sources.scratch import get_checkpoint_dir

# Maximum windows per string in a collection. A string then has about twice as many columns.
_BAND_WINDOWS = 34
# This byte never occurs in valid UTF-8.
_CORE_MARK = 0xFE
# Number of collections that share the construction's scratch files. Each collection fits in the CPU cache.
_COLLECTIONS_PER_FILE = 32


class _Collection(NamedTuple):
    data: np.ndarray
    bounds: np.ndarray
    window: int  # window length in these shortened strings
    piece: np.ndarray  # index of each string's source piece
    start: np.ndarray  # offset of each string within its source piece


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = False,
    collection_pieces: int = 1536,
    work_folder: str | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs at another position, in any document.

    Returns ``doc_id``, ``n_bytes``, the ``removed`` byte spans ``[start, end)`` and the ``kept`` bytes. All occurrences
    are removed, and matches never cross document boundaries. With ``whole_characters``, spans are expanded to character
    boundaries so the output is valid UTF-8. Scratch files are written under ``work_folder``, which defaults to the shared
    checkpoint directory.

    A null or empty text has nothing to remove. See :mod:`abasto.llm` for other input edge cases; in particular, a
    duplicated row does not count as a repeat of itself.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = docs.sparkSession
    texts = to_utf8_bytes(docs)
    folder = str(Location(spark, work_folder or get_checkpoint_dir(spark)))

    sites = settle(
        map_partitions(
            texts, partial(_extract_sites, min_bytes), f"{SITE_SCHEMA}, reach int"
        ),
        "sites",
    )
    find_ranges = partial(_find_repeated_ranges, min_bytes, collection_pieces, folder)
    matcher = RepeatMatcher(
        find_ranges,
        partial(_build_windows, min_bytes),
        collection_pieces,
        None,
        _COLLECTIONS_PER_FILE,
    )
    texts_with_repeats = with_repeats(
        texts, settle(drop_singleton_anchors(sites), "shared-sites"), matcher
    )

    @arrow_udf("removed array<struct<start: long, end: long>>, kept binary")
    def remove_repeats(contents: pa.Array, repeats: pa.Array) -> pa.Array:
        contents, spans = to_list(contents), list(map(spans_of, repeats))
        if whole_characters:
            spans = [
                _expand_to_char_boundaries(text, *span)
                for text, span in zip(contents, spans)
            ]
        deduped_texts = [
            None if text is None else remove_spans(text, *span)
            for text, span in zip(contents, spans)
        ]
        return pa.record_batch(
            {
                "removed": to_span_lists(spans),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        ).to_struct_array()

    # Pass null for texts without repeats, so their bytes are not serialised from the JVM to Python.
    result = remove_repeats(when(col("repeats").isNotNull(), col("bytes")), "repeats")
    return texts_with_repeats.withColumn("result", result).selectExpr(
        "doc_id",
        "CAST(octet_length(bytes) AS long) AS n_bytes",
        "result.removed",
        "nvl(result.kept, bytes) AS kept",
    )


def _extract_sites(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield sites for the windows starting in each chunk of a batch, collapsing consecutive duplicates as in "====="."""
    for batch in split_batches(batches):
        data, bounds = flatten_bytes(batch["bytes"])
        for chunk in chunk_slices(len(data)):
            extended_chunk = slice(chunk.start, chunk.stop + window - 1)
            anchors, text_idx, starts, ends = _split_runs_by_anchor(
                window, data[extended_chunk], bounds_in_chunk(bounds, extended_chunk)
            )
            digests, is_first = compute_span_digests(
                data[extended_chunk], starts, ends
            ), np.ones(len(starts), bool)
            is_first[1:] = np.diff([text_idx, anchors, digests]).any(axis=0)
            reach = starts[np.roll(is_first, -1)] - starts[is_first]
            anchors, digests, text_idx, starts, ends = (
                values[is_first]
                for values in (anchors, digests, text_idx, starts, ends)
            )
            yield anchors, digests, batch["doc_id"].take(
                text_idx
            ), chunk.start + starts - bounds[text_idx], ends - starts, reach


def _split_runs_by_anchor(
    window: int, data: np.ndarray, bounds: np.ndarray
) -> list[np.ndarray]:
    """Split each text's windows into runs with the same leftmost minimizer position. Windows within a run are distinct.

    Returns the anchor, text index, and start and end byte offsets of each run.
    """
    ngram_size = _anchor_gram_bytes(window)
    window_ends = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds] = is_boundary[window_ends] = True

    start_chunks = [np.empty(0, np.int64)]
    anchor_chunks = [np.empty(0, np.uint64)]
    prev_minimizer = np.uint64(0)
    for offset in range(0, len(data) - window + 1, CHUNK_SIZE):
        hashes = rolling_hashes(
            data[offset : offset + CHUNK_SIZE + window - 1], ngram_size
        )
        minimizers = rolling_minima(hashes, window - ngram_size + 1)
        # A run also ends at the window that starts with its minimizer, even if an identical n-gram follows.
        is_boundary[offset + 1 : offset + 1 + len(minimizers)] |= (
            hashes[: len(minimizers)] == minimizers
        )
        run_starts = np.flatnonzero(
            (minimizers != np.append(prev_minimizer, minimizers[:-1]))
            | is_boundary[offset : offset + len(minimizers)]
        )
        start_chunks.append(offset + run_starts)
        anchor_chunks.append(minimizers[run_starts])
        prev_minimizer = minimizers[-1]

    starts = np.concatenate(start_chunks)
    anchors = np.concatenate(anchor_chunks).view(np.int64)
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    ends = (
        np.minimum(np.append(starts, len(data))[1:], window_ends[text_idx]) + window - 1
    )
    return [
        values[starts < window_ends[text_idx]]
        for values in (anchors, text_idx, starts, ends)
    ]


def _find_repeated_ranges(
    window: int, size: int, folder: str, pieces: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range from the first to the last repeated window of each piece.

    Pieces are indexed in collections of about ``size``, and an anchor is never split across collections.
    """
    anchor_bounds = lengths_to_bounds(
        np.unique(pieces["anchor"], return_counts=True)[1]
    )
    chunks = [
        pieces[anchor_bounds[start] : anchor_bounds[end]]
        for start, end in chunk_items(anchor_bounds, size)
    ]
    collections = [
        _build_collection(*flatten_bytes(chunk["bytes"]), window) for chunk in chunks
    ]
    max_window = max(collection.window for collection in collections)
    with round_files(folder) as files:
        indexes = build_indexes(
            ((collection.data, collection.bounds) for collection in collections),
            max_window,
            files,
        )
        starts, ends = np.hstack(
            list(
                map(
                    _extract_repeated_ranges,
                    indexes,
                    collections,
                    chunks,
                    [window] * len(chunks),
                )
            )
        )
    return starts, ends


def _extract_repeated_ranges(
    index: SuffixIndex, strings: _Collection, pieces: pa.RecordBatch, window: int
) -> np.ndarray:
    """Return the repeated range of each piece in one collection, as a row of starts and a row of ends."""
    has_full_window = (
        index.offset + strings.window <= np.diff(strings.bounds)[index.string]
    )
    string_idx = index.string[has_full_window]
    offset = index.offset[has_full_window]
    piece_idx = strings.piece[string_idx]
    piece_offset = strings.start[string_idx] + offset
    lcp_interval = np.cumsum(index.common_prefix[has_full_window] < strings.window)
    is_repeated = (
        np.bincount(lcp_interval, pieces["copies"].to_numpy()[piece_idx])[lcp_interval]
        > 1
    )

    starts = np.diff(flatten_bytes(pieces["bytes"])[1])
    ends = np.zeros(len(pieces), np.int64)
    np.minimum.at(starts, piece_idx[is_repeated], piece_offset[is_repeated])
    np.maximum.at(ends, piece_idx[is_repeated], piece_offset[is_repeated] + window)
    return np.stack([starts, ends])


def _build_collection(data: np.ndarray, bounds: np.ndarray, window: int) -> _Collection:
    """Encode the pieces as short strings, since construction cost is quadratic in string length.

    Identical windows start at the same distance before their anchor, so each piece is split into bands by that distance.
    All windows in a band share a common substring, the core, which is dictionary-encoded as a marker byte followed by
    its id. Two windows are equal after encoding if and only if they were equal before.
    """
    ngram_size = _anchor_gram_bytes(window)
    band_width = min(_BAND_WINDOWS, window)
    hashes = rolling_hashes(data, ngram_size)
    anchor_offsets = np.array(
        [
            start + hashes[start : end - ngram_size + 1].argmin()
            for start, end in pairwise(bounds)
        ]
    )
    min_band = (anchor_offsets - (bounds[1:] - window)) // band_width
    max_band = (anchor_offsets - bounds[:-1]) // band_width
    piece_idx = parent_indices(max_band - min_band + 1)
    band = concat_ranges(min_band, max_band - min_band + 1)

    core_starts = anchor_offsets[piece_idx] - band * band_width
    core_ends = core_starts + window - band_width + 1
    cores = sliding_window_view(data, window - band_width + 1)[core_starts]
    core_ids = factorize(
        to_binary_array(cores.ravel(), cores.shape[1] * np.arange(len(piece_idx) + 1))
    )
    digits = [
        core_ids >> shift & 0x7F for shift in range(0, len(piece_idx).bit_length(), 7)
    ]
    tags = np.column_stack([np.full(len(piece_idx), _CORE_MARK), *digits]).astype(
        np.uint8
    )

    # Each string concatenates three segments: the bytes before the core, the core's tag, and the bytes after the core.
    starts = np.maximum(core_starts - band_width + 1, bounds[piece_idx])
    ends = np.minimum(core_starts + window, bounds[piece_idx + 1])
    segment_starts = np.column_stack(
        [starts, len(data) + tags.shape[1] * np.arange(len(piece_idx)), core_ends]
    )
    segment_lengths = np.column_stack(
        [core_starts - starts, np.full(len(piece_idx), tags.shape[1]), ends - core_ends]
    )
    encoded = np.append(data, tags)[
        concat_ranges(segment_starts.ravel(), segment_lengths.ravel())
    ]
    encoded_window = band_width - 1 + tags.shape[1]
    return _Collection(
        encoded,
        lengths_to_bounds(segment_lengths.sum(axis=1)),
        encoded_window,
        piece_idx,
        starts - bounds[piece_idx],
    )


def _anchor_gram_bytes(window: int) -> int:
    """Return the minimizer n-gram size. Longer n-grams produce more pieces; shorter ones produce more false candidates."""
    return -(-window // 3)


def _build_windows(window: int, strings: pa.RecordBatch) -> Windows:
    bounds = flatten_bytes(strings["bytes"])[1]
    counts = np.diff(bounds) - window + 1
    starts = concat_ranges(bounds[:-1], counts)
    return Windows(parent_indices(counts), starts, starts + window)


def _expand_to_char_boundaries(
    text: bytes | None, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the spans to the nearest UTF-8 character boundaries."""
    if text is None:
        return starts, ends
    is_continuation = np.frombuffer(text + b" ", np.uint8) & 0xC0 == 0x80
    while is_continuation[starts].any() or is_continuation[ends].any():
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return merge_spans(starts, ends)
