"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, is computed only once, and gives the planner accurate size statistics.
Cleanup only ever deletes directories that this module created during the current run.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from abasto.sources.files import Location

# Environment variable used as a fallback when a local session was started without ``spark.checkpoint.dir``.
CHECKPOINT_DIR_ENV_VAR = "ABASTO_CHECKPOINT_DIR"


class _ScratchFolder(Location):
    """A temporary directory and the only deletable location. Its path is always a new, randomly generated one."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, new_scratch_path(spark, f"scratch/{label}"))

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


_scoped_folders: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. The library never picks one by itself."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] == "local":
        checkpoint_dir = os.environ.get(CHECKPOINT_DIR_ENV_VAR)
    if not checkpoint_dir:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/abasto/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage, using ``spark`` or their own session.

    The files are deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.
    """
    spark = spark or rows.sparkSession
    folder = _ScratchFolder(spark, label)
    rows.write.parquet(str(folder))
    _register_cleanup(folder)
    return spark.read.schema(rows.schema).parquet(str(folder))


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary directory with the same lifetime as a table from :func:`materialize`."""
    folder = _ScratchFolder(spark, label)
    folder.make_folder()
    _register_cleanup(folder)
    return str(folder)


def _register_cleanup(folder: _ScratchFolder) -> None:
    tracked_folders = _scoped_folders.get()
    if tracked_folders is None:
        folder.remove_on_exit()
    else:
        tracked_folders.append(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits."""
    tracked_folders: list[_ScratchFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, in the caller's scratch scope and job group, and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
