"""Best-fit packing of documents into training sequences, using the minimum bin slack heuristic.

The packing plan depends only on the histogram of piece lengths, which has at most ``capacity`` entries regardless of
corpus size. A single global plan therefore covers all pieces, avoiding the half-empty sequences that per-shard packing
leaves in each shard. Spark then ranks the pieces of each length and joins them to the plan's slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    pmod,
    struct,
    when,
    xxhash64,
)

from abasto.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
)
from abasto.llm.corpus import to_utf8_bytes
from abasto.llm.tasks import Columns, map_text_batches, settle
from abasto.llm.tokenizing import broadcast_tokenizer
from abasto.operators.ordering import with_row_number

# Pieces of each length are ranked in at least this many hash buckets, each with up to about a million pieces.
_MIN_LANES = 64
_PIECES_PER_LANE = 1 << 20

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split those longer than ``capacity`` tokens into pieces.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32). Only a
    document's first piece may be shorter than ``capacity``. A null or empty text yields one piece containing
    ``end_id``. See :mod:`abasto.llm` for how other malformed rows are handled.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, bounds = tokenizer().encode(batch["bytes"], end_id)
        n_tokens = np.diff(bounds)
        n_pieces = -(-n_tokens // capacity)
        doc_idx = parent_indices(n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        ends = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        return (
            batch["doc_id"].take(doc_idx),
            piece_idx,
            ends - lengths,
            lengths,
            to_binary_array(token_ids, lengths_to_bounds(lengths)),
        )

    return map_text_batches(
        to_utf8_bytes(docs),
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` (zero-based, contiguous) and an ``offset`` within that sequence.

    Requires ``doc_id``, ``piece`` and ``length``. Existing ``sequence_id`` and ``offset`` columns are replaced, and all
    others pass through. Ties between pieces of equal length are broken by ID, so the result does not depend on
    partitioning. Raises ``ValueError`` if any length is null or outside ``1..capacity``.
    """
    pieces = settle(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    n_buckets = max(_MIN_LANES, max(histogram.values(), default=0) // _PIECES_PER_LANE)
    rows = pieces.select("length", "doc_id", "piece", struct("*").alias("row"))
    ranked = with_row_number(
        rows,
        ["length"],
        pmod(xxhash64("doc_id", "piece"), n_buckets),
        ["doc_id", "piece"],
        "rank",
    )

    # Each pattern exhausts a length or more than halves its count, so the plan size depends only on the capacity.
    plan = np.array(list(_slots(histogram, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=list(_SLOT_COLUMNS))
    )
    return ranked.join(
        broadcast(slots),
        expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
    ).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * slot_length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` and ``pieces`` (needed to build attention masks).

    Each piece records its ``offset`` in the sequence and its ``start`` position in the source document's token IDs.
    """
    sorted_parts = array_sort(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "transform(parts, p -> struct(p.doc_id, p.start, p.offset, p.length)) AS pieces",
        )
    )


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(length counts, repeats)`` patterns, greedily filling each sequence as fully as possible.

    Each sequence starts with the longest remaining piece, so that hard-to-place pieces are not left until the end. A
    pattern remains optimal while enough of its pieces remain, so all its repeats are subtracted at once.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining := +remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter([longest, *solve_subset_sum(remaining, capacity - longest)])
        remaining[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        remaining.subtract(
            {length: count * repeats for length, count in pattern.items()}
        )
        yield pattern, repeats


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> list[int]:
    """Return the lengths with the largest sum not exceeding ``capacity``, breaking ties in favour of earlier ones."""
    mask = (1 << capacity + 1) - 1
    # Bit s of reachable_sums[i] is set if a subset of the first i items sums to s.
    items, reachable_sums = [], [1]
    for length, count in length_counts.items():
        for _ in range(min(count, capacity // length)):
            items.append(length)
            reachable_sums.append(
                (reachable_sums[-1] | reachable_sums[-1] << length) & mask
            )
        if reachable_sums[-1] >> capacity:
            break
    selected = []
    target = reachable_sums[-1].bit_length() - 1
    for length, sums_without_item in zip(
        reversed(items), reversed(reachable_sums[:-1])
    ):
        if not sums_without_item >> target & 1:
            selected.append(length)
            target -= length
    return selected


def _slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOT_COLUMNS`` row per pattern and length, with the rank range of the pieces assigned to it."""
    next_rank = dict.fromkeys(histogram, 1)
    sequence_id = 0
    for pattern, repeats in minimum_slack_patterns(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += length * count
        sequence_id += repeats
