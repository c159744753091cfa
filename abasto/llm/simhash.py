"""Near-duplicate detection using 64-bit SimHash fingerprints and pigeonhole blocking.

Each fingerprint is split into blocks. If two fingerprints differ in at most ``d`` bits, at most ``d`` blocks differ and
the rest match. For each choice of ``d`` blocks to mask out, fingerprints are bucketed by the remaining bits, and pairs in
a bucket are verified by Hamming distance. See Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007).

Fingerprints are deduplicated first, so bucket size is bounded by the masked bits rather than the corpus size: with the
defaults, a bucket has a 48-bit key and at most 2**16 members. It emits at most one edge per member, never all pairs.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit
from xxhash import xxh64_intdigest

from abasto.llm.arrays import to_list, chunk_text
from abasto.llm.components import find_connected_components
from abasto.llm.corpus import to_utf8_bytes
from abasto.llm.tasks import Columns, map_text_batches, map_grouped_batches, settle
from abasto.operators.joins import skew_join

_SEED = 42
_SHINGLES_PER_CHUNK = (1 << 16) - 1
_MEMBERS_PER_CHUNK = 1 << 16


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, blocks: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in the near-duplicate cluster.

    Clusters are the connected components of fingerprints within ``max_distance`` bits of each other. Increasing
    ``blocks`` gives more, smaller buckets. Texts with no words, including nulls, have fingerprint 0 and are clustered
    like any other. See :mod:`abasto.llm` for how other input edge cases are handled.
    """
    if not 0 <= max_distance < blocks <= 64:
        raise ValueError("max_distance must be below blocks, and blocks at most 64")
    doc_fingerprints = settle(fingerprints(docs, shingle_words), "simhashes")
    nodes = settle(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-simhashes",
    )
    roots = find_connected_components(
        _build_similarity_edges(nodes, max_distance, blocks)
    )
    components = nodes.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS component_id"
    )
    return skew_join(doc_fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint`` of the full text as a signed 64-bit integer."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        packed = b"".join(
            _simhash(text, shingle_words) for text in to_list(batch["bytes"])
        )
        return batch["doc_id"], np.frombuffer(packed, "<i8")

    return map_text_batches(
        to_utf8_bytes(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )


def block_masks(max_distance: int, blocks: int) -> list[int]:
    """Return a signed 64-bit mask of the retained bits for each choice of ``max_distance`` blocks to ignore."""
    bounds = [64 * block // blocks for block in range(blocks + 1)]
    block_bits = [(1 << end) - (1 << start) for start, end in zip(bounds, bounds[1:])]
    masks = [
        sum(retained) for retained in combinations(block_bits, blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _simhash(text: bytes, shingle_words: int) -> bytes:
    """Set each bit that is set in over half the shingle hashes. A text under ``shingle_words`` words is one shingle."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        n_shingles += len(hashes)
        for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """For each chunk of the text, yield an iterator over the shingles that end in that chunk."""
    words, n_words = [], 0
    for chunk in chunk_text(text):
        chunk_words = chunk.lower().split()
        words, n_words = words[
            max(0, len(words) - width + 1) :
        ] + chunk_words, n_words + len(chunk_words)
        yield map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
    if 0 < n_words < width:
        yield iter([b" ".join(words)])


def _build_similarity_edges(
    nodes: DataFrame, max_distance: int, blocks: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all near-duplicate pairs."""
    masks = explode(
        array(*(lit(mask).cast("long") for mask in block_masks(max_distance, blocks)))
    )
    members = nodes.select("*", masks.alias("mask")).selectExpr(
        "xxhash64(mask, fingerprint & mask) AS bucket", "fingerprint", "node"
    )

    def build_edges(batch: pa.RecordBatch) -> Columns:
        bucket, fingerprint, node = (column.to_numpy() for column in batch.columns)
        roots = _self_join_buckets(bucket, fingerprint.view(np.uint64), max_distance)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return node[non_roots], node[roots[non_roots]]

    return map_grouped_batches(
        members, "bucket", _MEMBERS_PER_CHUNK, build_edges, "a long, b long"
    )


def _self_join_buckets(
    bucket: np.ndarray, fingerprint: np.ndarray, max_distance: int
) -> np.ndarray:
    """Self-join sorted buckets and union near-duplicate pairs. Return the smallest row index in each row's component."""
    parent = np.arange(len(bucket))
    candidates, offset = parent[:-1].copy(), 1
    while len(
        candidates := candidates[bucket[candidates] == bucket[candidates + offset]]
    ):
        matches = candidates[
            np.bitwise_count(fingerprint[candidates] ^ fingerprint[candidates + offset])
            <= max_distance
        ]
        while len(matches := matches[parent[matches] != parent[matches + offset]]):
            left_roots = parent[matches]
            right_roots = parent[matches + offset]
            np.minimum.at(
                parent,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
        offset += 1
        candidates = candidates[candidates + offset < len(bucket)]
    return parent
