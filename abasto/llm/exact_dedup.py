"""Exact deduplication using composable polynomial fingerprints, with every match verified.

The fingerprint of the bytes ``b`` is ``sum(b[i] * base**i)`` modulo a prime, so the fingerprint of ``x + y`` is that of
``x`` plus ``base**len(x)`` times that of ``y``. The chunks of a large document can therefore be hashed in separate
tasks, shifted by their byte offset, and summed in any order.

Documents with equal fingerprints are then compared chunk by chunk with their group's canonical document, using a salted
join. Only these candidates' texts are shuffled, no task holds an entire group, and a hash collision causes an extra
pass rather than data loss.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
)
from pyspark.sql.types import StructType

from abasto.llm.arrays import flatten_bytes
from abasto.llm.corpus import hint_shuffle_hash, to_utf8_bytes
from abasto.llm.groups import bloom_prefilter, with_group_aggregates
from abasto.llm.tasks import Columns, map_text_batches, settle

# Two (base, prime) pairs below 2**31. A fingerprint packs both residues into one long.
POLYNOMIALS = ((911_382_323, 2_147_483_647), (972_663_749, 2_147_483_629))

# Up to this size, the dot product of a chunk's bytes and the powers fits in 63 bits.
_MAX_CHUNK_BYTES = 1 << 24
_FINGERPRINT_COLUMNS = ["n_bytes", "fingerprint"]

Polynomials = Sequence[tuple[int, int]]


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 1 << 16,
    polynomials: Polynomials = POLYNOMIALS,
    **metrics: Column,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the largest id with the same text), ``group_size`` and ``kept`` per document.

    ``metrics`` are additional columns, computed from the ``bytes`` column in the same scan as the fingerprint.

    Null and empty texts are treated as equal. Other malformed rows are handled as described in :mod:`abasto.llm`.
    """
    texts = to_utf8_bytes(docs)
    hashed = settle(
        fingerprints(texts.withColumns(metrics), chunk_bytes, polynomials),
        "fingerprints",
    )
    verified = hashed.selectExpr("doc_id", "doc_id AS keep_id").limit(0)
    unresolved = hashed.drop(*metrics)
    while not unresolved.isEmpty():
        grouped = with_group_aggregates(
            unresolved,
            _FINGERPRINT_COLUMNS,
            "doc_id",
            "max(doc_id) AS keep_id",
            "count(*) AS n",
            having="n > 1",
        )
        candidates = settle(grouped.drop("n"), "suspected-copies")
        unresolved = settle(
            _find_hash_collisions(texts, candidates, chunk_bytes), "collisions"
        )
        verified = verified.unionByName(
            candidates.join(unresolved, "doc_id", "left_anti").select(
                "doc_id", "keep_id"
            )
        )

    with_group_size = with_group_aggregates(
        verified, ["keep_id"], "doc_id", "count(*) AS count"
    )
    return hashed.join(with_group_size, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(count, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        *metrics,
    )


def fingerprints(
    texts: DataFrame, chunk_bytes: int = 1 << 16, polynomials: Polynomials = POLYNOMIALS
) -> DataFrame:
    """Replace ``bytes`` with ``n_bytes`` and ``fingerprint``. The result does not depend on ``chunk_bytes``."""
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be between 1 and {_MAX_CHUNK_BYTES}")
    other_fields = texts.drop("bytes").schema

    def hash_chunks(batch: pa.RecordBatch) -> Columns:
        data, bounds = flatten_bytes(batch["bytes"])
        chunks = np.split(data.astype(np.int64), bounds[1:-1])
        offsets = batch["start"].to_pylist()
        residues = []
        for base, prime in polynomials:
            powers = _modular_powers(base, prime, chunk_bytes)
            hashes = (int(powers[: len(chunk)].dot(chunk)) for chunk in chunks)
            residues.append(
                [
                    value * pow(base, offset, prime) % prime
                    for value, offset in zip(hashes, offsets)
                ]
            )
        return *batch.select(other_fields.names).columns, np.diff(bounds), *residues

    schema = StructType(
        [*other_fields, *StructType.fromDDL("n_bytes long, high long, low long")]
    )
    is_large = octet_length("bytes") > chunk_bytes
    small_df = map_text_batches(
        texts.filter(~is_large).withColumn("start", lit(0)), hash_chunks, schema
    )
    chunks_df = _split_into_chunks(texts.filter(is_large), chunk_bytes).repartition(
        "doc_id", "start"
    )
    sums = (
        pmod(F.sum(name), prime).alias(name)
        for name, (_, prime) in zip(("high", "low"), polynomials)
    )
    large_df = (
        map_text_batches(chunks_df, hash_chunks, schema)
        .groupBy(other_fields.names)
        .agg(F.sum("n_bytes").alias("n_bytes"), *sums)
    )
    return small_df.unionByName(large_df).selectExpr(
        *other_fields.names, "n_bytes", "shiftleft(high, 31) | low AS fingerprint"
    )


def _find_hash_collisions(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the candidates that differ in any chunk from their ``keep_id`` document, which has the same length."""
    candidate_texts = bloom_prefilter(texts, candidates, "doc_id").join(
        hint_shuffle_hash(candidates), "doc_id"
    )
    chunks = settle(
        _split_into_chunks(candidate_texts, chunk_bytes), "suspected-chunks"
    )
    pairs = with_group_aggregates(
        chunks, ["keep_id", "start"], "doc_id", "max_by(bytes, doc_id) AS expected"
    )
    return (
        pairs.filter("bytes <> expected")
        .select("doc_id", *_FINGERPRINT_COLUMNS)
        .distinct()
    )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode texts into one row per chunk, with its ``bytes`` and ``start`` offset. An empty text yields one row."""
    starts = sequence(
        lit(0), greatest(octet_length("bytes") - 1, lit(0)), lit(chunk_bytes)
    )
    chunk = substring("bytes", col("start") + 1, lit(chunk_bytes))
    return texts.withColumn("start", explode(starts)).withColumn("bytes", chunk)


@lru_cache(maxsize=4)
def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(base, len(powers), prime) % prime)
    return powers
