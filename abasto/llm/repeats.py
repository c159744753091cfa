"""Group candidate duplicate spans of a corpus into bounded-size batches for matching.

Both substring deduplication operators describe their candidates as *sites*: occurrences of a short substring (a
``piece``), located by byte ``start`` and ``length`` and keyed by an ``anchor`` that identical windows share. This module
shuffles the pieces by anchor, runs a matcher on each group, and joins the matches back to the texts. A contiguous run of
identical pieces may be collapsed into the first, whose ``reach`` is then the offset to the start of the last.

Skew is handled in two ways. Identical pieces are deduplicated by anchor and 64-bit digest, and shuffled once with their
count in ``copies``. If an anchor is still skewed, because many texts differ around one common passage, its pieces are
split into single windows, each re-keyed with a new anchor: a second digest, independent of the first.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from abasto.llm.arrays import flatten_bytes, merge_spans, parent_indices, chunk_slices
from abasto.llm.corpus import hint_shuffle_hash
from abasto.llm.tasks import (
    Columns,
    map_partitions,
    map_text_batches,
    map_grouped_batches,
    settle,
    split_batches,
)
from abasto.operators.joins import skew_join

SITE_SCHEMA = "anchor long, digest long, doc_id long, start int, length int"

_PIECE_KEY = ["anchor", "digest"]
# The exact count is not needed, only whether a piece occurs more than once.
_COPIES_EXPR = "IF(reach > 0, 2, 1)"
_SPANS_PER_CHUNK = 1 << 14
_SKEW_THRESHOLD_BATCHES = 8


class Windows(NamedTuple):
    """All windows in a batch of pieces, with offsets into the batch's concatenated bytes."""

    piece: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Only windows with the same alignment are compared. A window in several sites has a different alignment in each.
    alignment: np.ndarray | int = 0


@dataclass(frozen=True)
class RepeatMatcher:
    """Strategy for finding repeats in a batch of pieces with ``anchor``, ``copies`` and ``bytes`` columns."""

    # Returns each piece's repeated byte range as ``[start, end)``. An end of 0 means no repeat.
    repeated_part: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    windows: Callable[[pa.RecordBatch], Windows]
    # Target number of pieces per batch. An anchor with several times as many is treated as skewed.
    batch_pieces: int
    # Converts texts to the form that site offsets refer to, if it differs from the stored form.
    normalise: Callable[[pa.Array], pa.Array] | None = None
    # Number of batches passed to each ``repeated_part`` call.
    batches_per_call: int = 1


def compute_span_digests(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    hash_fn: Callable = xxh3_64_intdigest,
) -> np.ndarray:
    """Return the 64-bit digest of each byte span."""
    return np.fromiter(
        map(hash_fn, _iter_span_views(data, starts, ends)), np.uint64, len(starts)
    ).view(np.int64)


def drop_singleton_anchors(sites: DataFrame) -> DataFrame:
    """Drop sites whose anchor occurs only once, since they cannot have a duplicate."""
    shared_anchors = (
        sites.groupBy("anchor")
        .agg(expr(f"sum({_COPIES_EXPR}) AS n"))
        .filter("n > 1")
        .select("anchor")
    )
    return skew_join(sites, shared_anchors, ["anchor"], "left_semi")


def with_repeats(
    texts: DataFrame, sites: DataFrame, matcher: RepeatMatcher
) -> DataFrame:
    """Add a ``repeats`` column of the packed spans matched at each text's sites. Unpack it with :func:`spans_of`."""
    spans = _find_repeated_spans(
        texts, sites.withColumn("copies", expr(_COPIES_EXPR)), matcher
    )
    packed = spans.groupBy("doc_id").agg(
        expr("collect_list(shiftleft(CAST(start AS long), 32) | end) AS repeats")
    )
    merged = map_partitions(
        packed,
        lambda batches: map(_merge_repeats, batches),
        "doc_id long, repeats array<long>",
    )
    return texts.join(hint_shuffle_hash(settle(merged, "repeats")), "doc_id", "left")


def spans_of(repeats: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a text's ``repeats`` into start and end offsets."""
    packed = repeats.values.to_numpy() if repeats.is_valid else np.empty(0, np.int64)
    return packed >> 32, packed & 0xFFFFFFFF


def to_span_lists(spans: list[tuple[np.ndarray, np.ndarray]]) -> pa.ListArray:
    """Convert each text's start and end offsets to a list of ``struct<start, end>``."""
    starts, ends = (np.concatenate(arrays) for arrays in zip(*spans))
    bounds = np.cumsum([0, *(len(text_starts) for text_starts, _ in spans)])
    return pa.ListArray.from_arrays(
        bounds, pa.record_batch({"start": starts, "end": ends}).to_struct_array()
    )


def _find_repeated_spans(
    texts: DataFrame, sites: DataFrame, matcher: RepeatMatcher
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of the repeated range of each site that has one."""
    representative_site = F.min("doc_id").alias("doc_id"), min_by(
        "start", "doc_id"
    ).alias("start")
    pieces = sites.groupBy(*_PIECE_KEY, "length").agg(
        F.sum("copies").alias("copies"), *representative_site
    )
    pieces = settle(pieces, "distinct-pieces")
    skewed_anchors = (
        pieces.groupBy("anchor")
        .count()
        .filter(col("count") > _SKEW_THRESHOLD_BATCHES * matcher.batch_pieces)
    )
    skewed_anchors = settle(skewed_anchors.select("anchor"), "crowded-anchors")

    matches = _match_pieces(
        _with_piece_bytes(
            skew_join(pieces, skewed_anchors, ["anchor"], "left_anti"), texts, matcher
        ),
        matcher,
    )
    if not skewed_anchors.isEmpty():
        skewed_pieces = _with_piece_bytes(
            skew_join(pieces, skewed_anchors, ["anchor"], "left_semi"), texts, matcher
        )
        matches = matches.unionByName(
            _match_per_window(skewed_pieces, replace(matcher, normalise=None))
        )
    matched_sites = skew_join(sites, settle(matches, "repeated-parts"), _PIECE_KEY)
    return matched_sites.selectExpr(
        "doc_id", "start + part_start AS start", "start + reach + part_end AS end"
    )


def _match_pieces(pieces: DataFrame, matcher: RepeatMatcher) -> DataFrame:
    def match_batch(rows: pa.RecordBatch) -> Columns:
        starts, ends = matcher.repeated_part(rows)
        matched = np.flatnonzero(ends)
        return (
            rows["anchor"].take(matched),
            rows["digest"].take(matched),
            starts[matched],
            ends[matched],
        )

    schema = "anchor long, digest long, part_start int, part_end int"
    return map_grouped_batches(
        pieces,
        "anchor",
        matcher.batch_pieces * matcher.batches_per_call,
        match_batch,
        schema,
    )


def _match_per_window(pieces: DataFrame, matcher: RepeatMatcher) -> DataFrame:
    """Match skewed pieces as texts with one site per window, so that each anchor has only one distinct piece."""
    texts = settle(
        pieces.withColumn("doc_id", monotonically_increasing_id()), "crowded-pieces"
    )

    def extract_window_sites(rows: pa.RecordBatch) -> Columns:
        data, bounds = flatten_bytes(rows["bytes"])
        piece_idx, starts, ends, alignment = matcher.windows(rows)
        digest, (doc_id, copies) = (
            compute_span_digests(data, starts, ends),
            rows.select(["doc_id", "copies"]).take(piece_idx).columns,
        )
        anchor = compute_span_digests(data, starts, ends, xxh64_intdigest) ^ alignment
        return anchor, digest, doc_id, starts - bounds[piece_idx], ends - starts, copies

    sites = settle(
        map_text_batches(texts, extract_window_sites, f"{SITE_SCHEMA}, copies long"),
        "window-sites",
    )
    shared_anchors = (
        sites.groupBy("anchor")
        .agg(F.sum("copies").alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    sites = skew_join(sites, shared_anchors, ["anchor"], "left_semi").withColumn(
        "reach", lit(0)
    )
    spans = _find_repeated_spans(texts.select("doc_id", "bytes"), sites, matcher)
    repeated_ranges = spans.groupBy("doc_id").agg(
        F.min("start").alias("part_start"), F.max("end").alias("part_end")
    )
    return texts.join(repeated_ranges, "doc_id").select(
        *_PIECE_KEY, "part_start", "part_end"
    )


def _with_piece_bytes(
    pieces: DataFrame, texts: DataFrame, matcher: RepeatMatcher
) -> DataFrame:
    """Return each piece's ``anchor``, ``digest``, ``copies`` and ``bytes``, sending each text once for all its pieces."""
    piece_struct = struct(*_PIECE_KEY, "copies", "start", "length")
    pieces_by_doc = pieces.groupBy("doc_id").agg(
        collect_list(piece_struct).alias("wanted")
    )

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in split_batches(batches):
            data, bounds = flatten_bytes(
                matcher.normalise(rows["bytes"]) if matcher.normalise else rows["bytes"]
            )
            *passthrough_columns, start, length = rows["wanted"].flatten().flatten()
            starts = (
                bounds[parent_indices(rows["wanted"].value_lengths().to_numpy())]
                + start.to_numpy()
            )
            ends = starts + length.to_numpy()
            for offset in range(0, len(starts), _SPANS_PER_CHUNK):
                chunk = slice(offset, offset + _SPANS_PER_CHUNK)
                yield *(column[chunk] for column in passthrough_columns), list(
                    map(bytes, _iter_span_views(data, starts[chunk], ends[chunk]))
                )

    source_texts = settle(
        texts.join(hint_shuffle_hash(pieces_by_doc), "doc_id").select(
            "bytes", "wanted"
        ),
        "texts-with-pieces",
    )
    return map_partitions(
        source_texts,
        extract_pieces,
        "anchor long, digest long, copies long, bytes binary",
    )


def _merge_repeats(rows: pa.RecordBatch) -> Columns:
    merged = (merge_spans(*spans_of(repeats)) for repeats in rows["repeats"])
    return rows["doc_id"], [starts << 32 | ends for starts, ends in merged]


def _iter_span_views(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[memoryview]:
    spans = (
        map(slice, starts[chunk].tolist(), ends[chunk].tolist())
        for chunk in chunk_slices(len(starts))
    )
    return map(data.data.__getitem__, chain.from_iterable(spans))
