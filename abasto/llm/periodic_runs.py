"""Detect and collapse periodic runs in text, such as the repetition loops of generated text.

A *run* is a maximal span of words with smallest period ``q``, meaning that words ``q`` positions apart are equal.
If ``b <= q < 2b`` for a power of two ``b`` and the run covers three periods, it contains a dyadic block of length ``b``
that recurs ``q`` words later. Each block is therefore looked up in :mod:`abasto.llm.block_index` for occurrences ``b``
to ``2b`` words ahead. These form one arithmetic progression, of which at most four terms are candidate periods.
Adjacent blocks with the same candidate period are chained, and the chain is extended word by word.
See Kociumaka, Radoszewski, Rytter and Waleń, "Internal Pattern Matching Queries in a Text and Applications" (2015).

Words are compared exactly, and no text is shuffled. Each task indexes about 1 MB of text at a time, or a single longer
text, using memory linear in that size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from abasto.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    merge_spans,
)
from abasto.llm.block_index import BlockIndex, Blocks
from abasto.llm.corpus import to_utf8_bytes
from abasto.llm.rolling import CHUNK_SIZE
from abasto.llm.tasks import Columns, map_text_batches
from abasto.llm.words import Words

_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def collapse_runs(
    docs: DataFrame, min_periods: int = 4, min_words: int = 6
) -> DataFrame:
    """Collapse each run of at least ``min_periods`` periods and ``min_words`` words to its first period.

    Returns ``doc_id``, ``n_words``, the detected ``runs`` and the collapsed ``text``. Runs use 0-based word offsets and
    are sorted by start, then period; they may overlap and nest. A word is removed, along with its leading whitespace,
    if it lies past the first period of any run that contains it. A null or blank text has no words and no runs.
    See :mod:`abasto.llm` for how other irregular rows are handled.
    """
    if min_periods < 3:
        raise ValueError("a run must have at least three periods")
    return map_text_batches(
        to_utf8_bytes(docs),
        partial(_collapse_batch, min_periods=min_periods, min_words=min_words),
        _SCHEMA,
    )


def find_runs(symbols: np.ndarray, min_periods: int, min_length: int) -> np.ndarray:
    """Return the run starts, ends and periods as a (3, n) array. The first and last symbols must be unique."""
    index = BlockIndex(symbols)
    runs = np.empty((3, 0), np.int64)
    for blocks in index.repeated:
        # Skip blocks deep inside a known run: they recur only at multiples of that run's period.
        blocks = blocks[
            ~_is_within_runs(runs, blocks.starts, blocks.starts + 3 * blocks.length)
        ]
        blocks_per_chunk = max(1, CHUNK_SIZE // blocks.length)
        candidates = [
            _candidates(symbols, index, blocks[i : i + blocks_per_chunk])
            for i in range(0, len(blocks.starts), blocks_per_chunk)
        ]
        if candidates:
            starts, ends, periods = new_runs = _chain_and_extend_blocks(
                symbols, *np.hstack(candidates), blocks.length
            )
            is_long_enough = ends - starts >= np.maximum(
                min_length, min_periods * periods
            )
            # Drop spans inside a run with a shorter period, since they have that shorter period too.
            runs = np.hstack(
                [
                    runs,
                    new_runs[:, is_long_enough & ~_is_within_runs(runs, starts, ends)],
                ]
            )
            runs = runs[:, np.lexsort((runs[2], runs[0]))]
    return runs


def _candidates(symbols: np.ndarray, index: BlockIndex, blocks: Blocks) -> np.ndarray:
    """Return block starts and recurrence distances as a (2, n) array. The distances include every run's period."""
    length = blocks.length
    first = index.next_occurrences(
        blocks, blocks.starts + length, blocks.starts + 2 * length
    )
    blocks, first = blocks[first >= 0], first[first >= 0]
    second = index.next_occurrences(blocks, first + 1, blocks.starts + 2 * length)
    pairs = [(blocks.starts, first)]
    blocks, first, second = blocks[second >= 0], first[second >= 0], second[second >= 0]
    if len(second):
        pairs.append((blocks.starts, second))
        pairs += [
            _find_aligned_occurrences(
                symbols, index, blocks, first, second - first, direction
            )
            for direction in (1, -1)
        ]
    starts, occurrences = np.hstack(pairs).astype(np.int64)
    return np.stack([starts, occurrences - starts])


def _find_aligned_occurrences(
    symbols: np.ndarray,
    index: BlockIndex,
    blocks: Blocks,
    first: np.ndarray,
    step: np.ndarray,
    direction: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the occurrence in each progression where the period ``step`` breaks at the same offset as for the block.

    A run with a longer period repeats that break, either to the right of the block (``direction`` 1) or its left (-1).
    """
    length = blocks.length
    edge_offset = length if direction == 1 else -1
    block_extent, first_extent = (
        _match_lengths(
            symbols, start + edge_offset, -direction * step, direction, 3 * length
        )
        for start in (blocks.starts, first)
    )
    aligned = np.clip(
        first + direction * (first_extent - block_extent),
        first,
        blocks.starts + 2 * length - 1,
    )
    is_match = index.next_occurrences(blocks, aligned, aligned + 1) >= 0
    return blocks.starts[is_match], aligned[is_match]


def _chain_and_extend_blocks(
    symbols: np.ndarray, starts: np.ndarray, periods: np.ndarray, length: int
) -> np.ndarray:
    """Chain adjacent blocks that recur at the same distance, then extend each chain into its neighbouring blocks."""
    keys = np.unique(periods << 32 | starts)
    start_keys, end_keys = merge_spans(keys, keys + length)
    periods = start_keys >> 32
    starts = start_keys & 0xFFFFFFFF
    ends = end_keys & 0xFFFFFFFF
    left_extent = _match_lengths(symbols, starts - 1, periods, -1, length)
    right_extent = _match_lengths(symbols, ends, periods, 1, length)
    return np.stack([starts - left_extent, ends + right_extent + periods, periods])


def _match_lengths(
    symbols: np.ndarray,
    starts: np.ndarray,
    shifts: np.ndarray,
    direction: int,
    limit: int,
) -> np.ndarray:
    """Count the consecutive positions from each start, up to ``limit``, where ``symbols[i] == symbols[i + shift]``."""
    lengths = np.full(len(starts), limit)
    active = np.arange(len(starts))
    for offset in range(0, limit, CHUNK_SIZE):
        positions = starts[active, None] + direction * np.arange(
            offset, min(offset + CHUNK_SIZE, limit)
        )
        is_mismatch = symbols.take(positions, mode="clip") != symbols.take(
            positions + shifts[active, None], mode="clip"
        )
        has_mismatch = is_mismatch.any(axis=1)
        lengths[active[has_mismatch]] = offset + is_mismatch[has_mismatch].argmax(
            axis=1
        )
        active = active[~has_mismatch]
    return lengths


def _is_within_runs(
    runs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each span is contained in one of ``runs``, which must be sorted by start."""
    max_ends = np.maximum.accumulate(np.append(0, runs[1]))
    return max_ends[np.searchsorted(runs[0], starts, "right")] >= ends


def _collapse_batch(batch: pa.RecordBatch, min_periods: int, min_words: int) -> Columns:
    symbols, bounds, word_ends = _to_symbol_sequence(batch["bytes"])
    starts, ends, periods = find_runs(symbols, min_periods, min_words)
    text_indices = np.searchsorted(bounds + np.arange(len(bounds)), starts) - 1
    starts = starts - text_indices - 1
    ends = ends - text_indices - 1
    runs = pa.StructArray.from_arrays(
        [starts - bounds[text_indices], ends - starts, periods],
        ["start", "length", "period"],
    )
    runs = pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(bounds))).astype(np.int32), runs
    )
    removed_starts, removed_ends = merge_spans(starts + periods, ends)
    collapsed = _remove_batch_spans(
        batch["bytes"], word_ends[removed_starts - 1], word_ends[removed_ends - 1]
    )
    return batch["doc_id"], np.diff(bounds), runs, collapsed


def _to_symbol_sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode words as symbols that no two texts share, with unique sentinels around each text.

    Returns the symbols, the word bounds of each text and the end byte offset of each word.
    """
    words = Words.of(texts)
    text_prefixes = np.repeat(np.arange(len(texts)) << 32, np.diff(words.bounds))
    symbols = np.insert(
        text_prefixes | words.numbers(), words.bounds, -1 - np.arange(len(words.bounds))
    )
    return symbols, words.bounds, (words.starts + np.diff(words.edges)).astype(np.int32)


def _remove_batch_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte spans from the texts. Spans use batch-level offsets, must be sorted and must not cross texts."""
    data, bounds = flatten_bytes(texts)
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    cumulative_removed = lengths_to_bounds(ends - starts)[
        np.searchsorted(ends, bounds, "right")
    ]
    return to_binary_array(data[keep_mask], bounds - cumulative_removed)
