"""Byte-level BPE encoding and decoding, using a rank file in the ``.tiktoken`` format.

:mod:`abasto.llm.pretokenizer` splits a batch of texts into slices (pre-tokens). Each distinct slice is encoded once and
cached, and cache misses are merged in a vectorized batch. Neither encoding nor decoding requires a shuffle, and both
process long texts and long words in chunks.
"""

from array import array
from base64 import b64decode
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache
from heapq import heappop, heappush
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from abasto.llm.arrays import (
    to_list,
    to_binary_array,
    lengths_to_bounds,
    bounds_in_chunk,
    flatten_bytes,
    parent_indices,
    chunk_slices,
    chunk_items,
    take_items,
)
from abasto.llm.corpus import to_utf8_bytes
from abasto.llm.pretokenizer import find_slice_starts
from abasto.llm.slice_cache import ID, SliceCache
from abasto.llm.tasks import Columns, map_partitions, map_text_batches

# Vectorized merging takes one pass per merge, which is quadratic in the slice length, so longer slices use a heap.
_SHORT_SLICE_BYTES = 48
# The heap-based merge processes this many new bytes at a time, and re-encodes the last few tokens before them.
_HEAP_THRESHOLD_BYTES = 1 << 12
_REENCODED_TOKENS = 8
_IDS_PER_CHUNK = 1 << 19
_NO_MERGE = (1 << 31) - 1


def encode(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, the token ``ids`` and their starting byte ``offsets``.

    Special tokens are not supported. A null or empty text produces no ids; other malformed rows are handled as
    described in :mod:`abasto.llm`.
    """
    get_vocabulary = _broadcast_vocabulary(docs.sparkSession, ranks_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], *_encode_with_offsets(get_vocabulary(), batch["bytes"])

    return map_text_batches(
        to_utf8_bytes(docs),
        encode_batch,
        "doc_id long, ids array<int>, offsets array<int>",
    )


def decode(tokens: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Replace the ``ids`` column, and ``offsets`` if present, with the ``decoded`` bytes.

    The result is null if the ids are null or out of vocabulary, or if a token does not start at its stored offset, for
    example because ids were dropped or came from a different vocabulary. Other columns are passed through.
    """
    get_vocabulary = _broadcast_vocabulary(tokens.sparkSession, ranks_path)
    other_fields = [
        field
        for field in tokens.schema
        if field.name not in ("ids", "offsets", "decoded")
    ]
    other_names = [field.name for field in other_fields]
    has_offsets = "offsets" in tokens.columns

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in chunk_items(
                batch["ids"].offsets.to_numpy(), _IDS_PER_CHUNK
            ):
                chunk = batch.slice(start, end - start)
                decoded = get_vocabulary().decode(
                    chunk["ids"], chunk["offsets"] if has_offsets else None
                )
                yield *chunk.select(other_names).columns, decoded

    return map_partitions(
        tokens,
        decode_batches,
        StructType([*other_fields, StructField("decoded", BinaryType())]),
    )


def round_trip(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Encode and decode each document, returning ``doc_id``, the ``ids`` from :func:`encode` and the ``decoded`` bytes.

    Running both steps in one pass halves the number of Python workers and avoids sending the ids back to them.
    """
    get_vocabulary = _broadcast_vocabulary(docs.sparkSession, ranks_path)

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = _encode_with_offsets(get_vocabulary(), batch["bytes"])
        return batch["doc_id"], ids, get_vocabulary().decode(ids, offsets)

    return map_text_batches(
        to_utf8_bytes(docs),
        round_trip_batch,
        "doc_id long, ids array<int>, decoded binary",
    )


class Vocabulary:
    """A BPE vocabulary of ranked byte strings. The lowest-ranked adjacent pair merges first, the leftmost on a tie."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        # Unused ranks, and a sentinel after the last rank, map to empty bytes.
        tokens_by_rank = [b""] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens_by_rank[rank] = token
        self._spelling = np.frombuffer(b"".join(tokens_by_rank), np.uint8)
        self._lengths = np.array(list(map(len, tokens_by_rank)), np.int32)
        self._cache = SliceCache(self._merge)

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._cache.ids(data, bounds, find_slice_starts(data, bounds))

    def offsets(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the byte offset of each token relative to the start of its text."""
        starts = np.zeros(len(ids) + 1, np.int32)
        np.cumsum(self._lengths[ids], dtype=np.int32, out=starts[1:])
        starts[:-1] -= np.repeat(starts[bounds[:-1]], np.diff(bounds))
        return starts[:-1]

    def decode(
        self, id_lists: pa.ListArray, offset_lists: pa.ListArray | None
    ) -> pa.Array:
        n_ids, all_ids = _flatten_lists(id_lists)
        n_offsets, all_offsets = (
            (n_ids, []) if offset_lists is None else _flatten_lists(offset_lists)
        )
        bounds = lengths_to_bounds(n_ids)
        shifts = lengths_to_bounds(n_offsets - n_ids)
        unk_id = len(self._lengths) - 1
        is_valid = np.array(id_lists.is_valid()) & (n_offsets == n_ids)
        decoded = bytearray()
        byte_bounds = np.zeros_like(bounds)
        for chunk in chunk_slices(len(all_ids)):
            ids = np.where(all_ids[chunk] < 0, unk_id, all_ids[chunk])
            chunk_bounds = bounds_in_chunk(bounds, chunk)
            data, starts = take_items(
                self._spelling,
                lengths_to_bounds(self._lengths),
                np.minimum(ids, unk_id),
            )
            row_idx = parent_indices(np.diff(chunk_bounds))
            is_bad_token = starts[1:] == starts[:-1]
            byte_bounds += starts[chunk_bounds]
            if len(all_offsets):
                offsets = all_offsets.take(
                    np.arange(chunk.start, chunk.stop) + shifts[row_idx], mode="clip"
                )
                is_bad_token |= (
                    byte_bounds[row_idx] + offsets != len(decoded) + starts[:-1]
                )
            is_valid[row_idx[is_bad_token]] = False
            decoded += data.tobytes()
        return pc.if_else(
            is_valid,
            to_binary_array(np.frombuffer(decoded, np.uint8), byte_bounds),
            None,
        )

    def _merge(self, uncached_slices: pa.Array) -> pa.Array:
        slices = to_list(uncached_slices)
        ranks = self._ranks
        short_slices = [
            text
            for text in slices
            if len(text) <= _SHORT_SLICE_BYTES and text not in ranks
        ]
        ids_by_slice = dict(zip(short_slices, self._merge_side_by_side(short_slices)))
        packed_ids = [
            ids_by_slice.get(text) or np.array(self._merge_one(text), ID).tobytes()
            for text in slices
        ]
        return pa.array(packed_ids, pa.large_binary())

    def _merge_side_by_side(self, slices: list[bytes]) -> list[bytes]:
        """Encode slices in a vectorized batch. Each pass applies every slice's best merge and emits finished slices."""
        data, bounds = flatten_bytes(pa.array(slices, pa.binary()))
        ids = self._byte_ids[data]
        lengths = np.diff(bounds)
        slice_idx = np.arange(len(slices))
        # The rank of the token formed by merging each id with the next one in its slice.
        ranks = self._pair_ranks(ids, np.roll(ids, -1))
        packed_ids = np.empty(len(slices), object)
        while len(slice_idx):
            bounds = lengths_to_bounds(lengths)
            ranks[bounds[1:] - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), bounds[:-1]
            )
            has_merge = best_merges >> 32 != _NO_MERGE
            keep = np.repeat(has_merge, lengths)
            finished = to_binary_array(
                ids[~keep].astype(ID), lengths_to_bounds(lengths[~has_merge])
            )
            packed_ids[slice_idx[~has_merge]] = finished.to_numpy(zero_copy_only=False)

            merge_pos = best_merges[has_merge] & 0xFFFFFFFF
            ids[merge_pos] = ranks[merge_pos]
            keep[merge_pos + 1] = False
            ids = ids[keep]
            ranks = ranks[keep]
            lengths = lengths[has_merge] - 1
            slice_idx = slice_idx[has_merge]
            merge_pos += lengths_to_bounds(lengths)[:-1] - bounds[:-1][has_merge]
            for left in (merge_pos - 1, merge_pos):
                ranks[left] = self._pair_ranks(
                    ids[left], ids.take(left + 1, mode="wrap")
                )
        return packed_ids.tolist()

    def _merge_one(self, text: bytes) -> Sequence[int]:
        """Encode one slice in chunks, backtracking until the token pair at each chunk boundary is stable.

        The result matches encoding the whole slice if every adjacent token pair re-encodes to itself, because the first
        merge across a boundary would also occur when encoding that pair in isolation.
        """
        if text in self._ranks:
            return [self._ranks[text]]
        ids = array("I")
        token_len = self._lengths.item
        merge = lru_cache(maxsize=4)(self._merge_by_heap)
        for chunk_start in range(0, len(text), _HEAP_THRESHOLD_BYTES):
            pos = chunk_start
            for attempt in count():
                pos -= sum(
                    token_len(ids.pop())
                    for _ in range(min(len(ids), _REENCODED_TOKENS << attempt))
                )
                new_ids = merge(text[pos : chunk_start + _HEAP_THRESHOLD_BYTES])
                if not ids or merge(
                    text[pos - token_len(ids[-1]) : pos + token_len(new_ids[0])]
                ) == [ids[-1], new_ids[0]]:
                    break
            ids.extend(new_ids)
        return ids

    def _merge_by_heap(self, text: bytes) -> list[int]:
        ranks = self._ranks
        # Tokens form a linked list: the token starting at i ends at ends[i], which is 0 if it was merged away.
        ends = list(range(1, len(text) + 1))
        prev_starts = list(range(-1, len(text)))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < len(text):
                end = ends[ends[start]]
                if (rank := ranks.get(text[start:end])) is not None:
                    heappush(heap, (rank, start, end))

        for start in range(len(text)):
            push_candidate(start)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if 0 < middle < end and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [ranks[text[start:end]] for start, end in enumerate(ends) if end]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, ranks = self._pairs
        lookup_keys = left << 32 | right
        idx = np.searchsorted(keys, lookup_keys)
        return np.where(keys[idx] == lookup_keys, ranks[idx], _NO_MERGE)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys and merged ranks of all mergeable token pairs, ending with a sentinel that never matches."""
        ranks = self._ranks
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged_ranks = np.array(
            [*sorted(pairs), (_NO_MERGE << 32, _NO_MERGE)], np.int64
        ).T.copy()
        return keys, merged_ranks


def _encode_with_offsets(vocabulary: Vocabulary, texts: pa.Array) -> list[pa.ListArray]:
    ids, bounds = vocabulary.encode(*flatten_bytes(texts))
    return [
        pa.ListArray.from_arrays(bounds, flat.view(np.int32))
        for flat in (ids, vocabulary.offsets(ids, bounds))
    ]


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list lengths and flattened values, treating null lists as empty and null values as -1."""
    return (
        lists.value_lengths().fill_null(0).to_numpy(),
        lists.flatten().fill_null(-1).to_numpy(),
    )


def _broadcast_vocabulary(
    spark: SparkSession, path: str | Path
) -> Callable[[], Vocabulary]:
    broadcast_content = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: load_vocabulary(broadcast_content.value)


@lru_cache(maxsize=1)
def load_vocabulary(content: bytes) -> Vocabulary:
    """Parse lines of Base64 token and rank. Each process caches the latest vocabulary, keeping its slice cache warm."""
    fields = content.split()
    return Vocabulary(
        {b64decode(token): int(rank) for token, rank in zip(fields[0::2], fields[1::2])}
    )
