"""Read and write a corpus as binary files of token ids, in ascending ``doc_id`` order.

A folder contains shards and a Parquet ``manifest`` with one row per shard. The shard layout is::

    token ids    concatenated for all documents: little-endian, unsigned, 16 bits if they fit, else 32
    boundaries   the start offset of each document and the end offset of the last, Elias-Fano encoded
    doc ids      as deltas from the first doc id, Elias-Fano encoded
    footer       the first doc id, the sizes of the three sections, the bytes per token id, and a magic number

At a thousand tokens per document, a boundary takes about 12 bits, compared with 64 in a plain offset table. Tasks write
shards under unique names, and the manifest, which is written last, lists only the shards of successful tasks. Failed or
retried tasks therefore cannot change what readers see.
"""

import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id

from abasto.llm.arrays import to_binary_array, lengths_to_bounds, chunk_items
from abasto.llm.corpus import to_utf8_bytes
from abasto.llm.elias_fano import EliasFano
from abasto.llm.slice_cache import ID
from abasto.llm.tasks import (
    Columns,
    resolve_file_system,
    map_partitions,
    settle,
    split_batches,
)
from abasto.llm.tokenizing import broadcast_tokenizer
from abasto.operators.ordering import with_preceding_aggregates
from abasto.sources.files import Location

_MAGIC = b"EFTOKEN1"
_FOOTER = struct.Struct("<qQQQB8s")
_SHARD_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)

_MAX_SHARD_DOCS = 1 << 20
_DOCS_PER_READ = 1 << 14
_IDS_PER_READ = 1 << 20

# Doc ids, their concatenated token ids, and each document's token offsets.
_EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    shard_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize the documents into a new or empty ``folder`` shared by all executors, and return its manifest.

    Every document ends with ``end_id``, which is the only token of a null or empty text. A shard is closed soon after
    it reaches ``shard_tokens`` and never splits a document. See :mod:`abasto.llm` for how other edge cases are handled.
    """
    spark = docs_df.sparkSession
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    target.make_folder()
    get_tokenizer, folder = broadcast_tokenizer(spark, tokenizer_path), str(target)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bytes_per_id = 2 if max(get_tokenizer().max_id, end_id) < 1 << 16 else 4
        fs, path = resolve_file_system(folder)
        encoded_batches = (
            (
                batch["doc_id"].to_numpy().copy(),
                *get_tokenizer().encode(batch["bytes"], end_id),
            )
            for batch in split_batches(batches)
        )
        for first_batch in encoded_batches:
            file_name = f"shard-{first_batch[0][0]}-{uuid.uuid4().hex}.tokens"
            with fs.open_output_stream(f"{path}/{file_name}") as stream:
                shard_stats = _write_shard(
                    stream,
                    chain([first_batch], encoded_batches),
                    bytes_per_id,
                    shard_tokens,
                )
            yield [[value] for value in (file_name, *shard_stats)]

    sorted_df = (
        to_utf8_bytes(docs_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    written_df = map_partitions(sorted_df, write_shards, _SHARD_SCHEMA)
    shards_df = settle(
        written_df.withColumns({"corpus": lit(0), "range": spark_partition_id()}),
        "shards",
    )
    manifest_df = with_preceding_aggregates(
        shards_df,
        ["corpus"],
        col("range"),
        ["first_doc_id"],
        sums={"start": col("n_tokens")},
    )
    manifest_df.drop("corpus", "range").hint("rebalance").write.parquet(
        str(target / "unfinished-manifest")
    )
    (target / "unfinished-manifest").rename(target / "manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, with one row per shard. ``start`` is the total token count of all preceding shards."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    folder = str(Location(spark, folder))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = resolve_file_system(folder)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{shard['file']}") as file:
                for doc_ids, token_ids, bounds in ShardReader(file).documents():
                    packed_ids = to_binary_array(
                        token_ids.astype(ID), bounds - bounds[0]
                    )
                    yield doc_ids, shard["start"] + bounds[:-1], np.diff(
                        bounds
                    ), packed_ids

    manifest_df = read_manifest(spark, folder).select("file", "start")
    shards_df = manifest_df.repartition(max(1, manifest_df.count()))
    return map_partitions(
        shards_df, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class ShardReader:
    """Random-access reader for an open shard. Only its two Elias-Fano sequences are held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER.size, max(0, file.size() - _FOOTER.size))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        (
            self._first_doc_id,
            token_ids_size,
            boundaries_size,
            doc_ids_size,
            bytes_per_id,
            _,
        ) = _FOOTER.unpack(footer)
        self._file = file
        self._id = np.dtype(f"<u{bytes_per_id}")
        self._boundaries = EliasFano.from_bytes(
            file.read_at(boundaries_size, token_ids_size)
        )
        self._distances = EliasFano.from_bytes(
            file.read_at(doc_ids_size, token_ids_size + boundaries_size)
        )

    def __len__(self) -> int:
        return self._distances.count

    def ids_of(self, doc_id: int) -> np.ndarray:
        index = bisect_left(
            range(len(self)), doc_id, key=lambda i: self._doc_ids([i])[0]
        )
        if index == len(self) or self._doc_ids([index])[0] != doc_id:
            raise KeyError(doc_id)
        return self._read(*self._boundaries.select([index, index + 1]))

    def documents(self) -> Iterator[_EncodedBatch]:
        """Yield all documents in batches. Token offsets are relative to the start of the shard."""
        for first_index in range(0, len(self), _DOCS_PER_READ):
            indices = np.arange(
                first_index, min(first_index + _DOCS_PER_READ, len(self)) + 1
            )
            bounds = self._boundaries.select(indices).astype(np.int64)
            for start, end in chunk_items(bounds, _IDS_PER_READ):
                yield self._doc_ids(indices[start:end]), self._read(
                    bounds[start], bounds[end]
                ), bounds[start : end + 1]

    def _doc_ids(self, indices: np.ndarray | list[int]) -> np.ndarray:
        return self._distances.select(indices).view(np.int64) + self._first_doc_id

    def _read(self, start: int, end: int) -> np.ndarray:
        bytes_per_id = self._id.itemsize
        return np.frombuffer(
            self._file.read_at(
                int(end - start) * bytes_per_id, int(start) * bytes_per_id
            ),
            self._id,
        )


def _write_shard(
    stream: pa.NativeFile,
    encoded_batches: Iterable[_EncodedBatch],
    bytes_per_id: int,
    shard_tokens: int,
) -> tuple[int, int, int, int]:
    """Write batches until the shard is full. Return its first and last doc id, document count and token count."""
    doc_id_chunks = []
    length_chunks = []
    n_docs = 0
    n_tokens = 0
    for doc_ids, token_ids, bounds in encoded_batches:
        stream.write(token_ids.astype(f"<u{bytes_per_id}").tobytes())
        doc_id_chunks.append(doc_ids)
        length_chunks.append(np.diff(bounds))
        n_docs = n_docs + len(doc_ids)
        n_tokens = n_tokens + len(token_ids)
        if n_tokens >= shard_tokens or n_docs >= _MAX_SHARD_DOCS:
            break
    doc_ids = np.concatenate(doc_id_chunks)
    boundaries = EliasFano.encode(
        lengths_to_bounds(np.concatenate(length_chunks))
    ).to_bytes()
    doc_id_deltas = EliasFano.encode((doc_ids - doc_ids[0]).view(np.uint64)).to_bytes()
    footer = _FOOTER.pack(
        doc_ids[0],
        n_tokens * bytes_per_id,
        len(boundaries),
        len(doc_id_deltas),
        bytes_per_id,
        _MAGIC,
    )
    stream.write(boundaries + doc_id_deltas + footer)
    return int(doc_ids[0]), int(doc_ids[-1]), n_docs, n_tokens
