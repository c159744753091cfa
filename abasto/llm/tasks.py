"""Helpers for running Python code in Spark tasks and materializing intermediate results."""

import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from abasto.llm.arrays import WORKING_BYTES, flatten_bytes, chunk_items
from abasto.sources.files import Location
from abasto.sources.scratch import (
    materialize,
    new_scratch_path,
    create_scratch_folder,
    scratch_scope,
)

Columns = Sequence[np.ndarray | pa.Array | list]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if (
        package_dir.is_dir()
    ):  # Otherwise it was imported from an archive that Spark already ships.
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        target = Location(spark, f"{new_scratch_path(spark, 'library')}.zip")
        target.create(buffer.getvalue())
        spark.sparkContext.addPyFile(str(target))
    _contexts_with_library.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields the columns of ``schema`` as arrays of any compatible type."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    texts_df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to small batches of a DataFrame with a ``bytes`` column, without splitting any text."""
    return map_partitions(
        texts_df, lambda batches: map(func, split_batches(batches)), schema
    )


def map_grouped_batches(
    df: DataFrame,
    key: str,
    batch_size: int,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of about ``batch_size`` rows, sorted by an integer ``key``, without splitting a group.

    This is a grouped map for millions of small groups. The caller must limit the number of rows per key.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = None
        for batch in batches:
            pending = batch if pending is None else pa.concat_batches([pending, batch])
            keys = pending[key].to_numpy()
            while len(keys) > batch_size and (
                end := np.searchsorted(keys, keys[batch_size - 1], "right")
            ) < len(keys):
                yield func(pending.slice(0, end))
                pending, keys = pending.slice(end), keys[end:]
        if pending:
            yield func(pending)

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``WORKING_BYTES`` in the ``bytes`` column. An oversized text gets its own batch."""
    for batch in batches:
        for start, end in chunk_items(flatten_bytes(batch["bytes"])[1], WORKING_BYTES):
            yield batch.slice(start, end - start)


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder and delete the shuffle files that are no longer needed."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, label)


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``step`` like :func:`settle`, then delete the intermediate tables it created."""
    output_path = f"{create_scratch_folder(spark, label)}/rows"
    with scratch_scope():
        df = step()
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(output_path)
    return spark.read.schema(df.schema).parquet(output_path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a qualified Hadoop URI, e.g. ``hdfs://host/x`` or ``s3a://bucket/x``."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def resolve_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name
