"""Versioned table store with atomic multi-table commits.

Each write attempt puts its tables in a separate directory, then commits by renaming a small manifest into
``versions/``. Readers only follow manifests, so files left by a failed attempt are never visible, and nothing is ever
overwritten. A store supports one writer at a time::

    <root>/versions/00000002.json
    <root>/data/00000002-<attempt>/<table>.parquet/
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from abasto.sources.files import Location
from abasto.sources.scratch import run_concurrently

logger = logging.getLogger(__name__)

# At this many increments, a table's next change is compacted with its recent small ones. Large ones are not rewritten.
MAX_INCREMENTS = 16

_JSON_TIME = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Replace:
    """Overwrite a table, optionally partitioning it by ``split_by``.

    The partition column is a copy named ``<split_by>_folder``. The original column stays in the data files, so that
    partition discovery cannot turn ``007`` into a number or an empty string into null.
    """

    rows: DataFrame
    split_by: str | None = None


@dataclass(frozen=True)
class JsonDocuments:
    """Write a table as JSON Lines, overwriting it unless ``append`` is set."""

    rows: DataFrame
    keep_nulls: bool = True
    append: bool = False


@dataclass(frozen=True)
class Append:
    """Append rows to a table, optionally clustered by the ``cluster_by`` column for efficient point lookups."""

    rows: DataFrame
    cluster_by: str | None = None


@dataclass(frozen=True)
class Upsert:
    """Upsert rows, replacing all existing rows with the same non-null ``keys``. Only the new rows are written.

    ``scope`` lists all keys to replace, and is needed when some of them are deleted without replacement rows.
    """

    rows: DataFrame
    keys: Sequence[str]
    scope: DataFrame | None = None
    cluster_by: str | None = None


TableChange = DataFrame | Replace | JsonDocuments | Append | Upsert


@dataclass(frozen=True)
class Version:
    """A point-in-time snapshot of a store's tables. Version 0 is the empty store."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: Mapping[str, dict] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def get(self, name: str) -> DataFrame | None:
        return self.read(name) if name in self else None

    def read_split(self, name: str) -> DataFrame:
        """Read a partitioned table with its ``<split_by>_folder`` column, so filters and joins can prune partitions."""
        metadata = self.tables[name]
        schema = StructType.fromJson(metadata["schema"]).add(
            f"{metadata['split_by']}_folder", "string"
        )
        return self.spark.read.schema(schema).parquet(
            f"{self.root}/{metadata['increments'][0]['rows']}"
        )

    def read_folder(self, name: str, value: str) -> DataFrame:
        """Read the rows whose ``split_by`` column equals ``value``, scanning only that partition."""
        column = self.tables[name]["split_by"]
        partition_filter = col(f"{column}_folder").eqNullSafe(value or None)
        return (
            self.read_split(name)
            .filter(partition_filter & (col(column) == value))
            .drop(f"{column}_folder")
        )

    def read(self, name: str) -> DataFrame:
        """Union the table's increments, excluding rows superseded by a later upsert (merge-on-read)."""
        df = reduce(DataFrame.unionByName, self._increments(name, "rows")).alias("kept")
        if scopes := self._increments(name, "scope"):
            join_conditions = [
                col(f"kept.{key}") == col(f"later.{key}")
                for key in self.tables[name]["keys"]
            ]
            join_conditions.append(col("kept._increment") < col("later._increment"))
            df = df.join(
                reduce(DataFrame.unionByName, scopes).alias("later"),
                join_conditions,
                "left_anti",
            )
        return df.drop("_increment")

    def merged_with(
        self, name: str, start_index: int, change: Append | Upsert
    ) -> Append | Upsert:
        """Compact the table's increments from ``start_index`` on, followed by ``change``, into a single change."""
        metadata = self.tables[name]
        tail_version = replace(
            self,
            tables={
                name: metadata | {"increments": metadata["increments"][start_index:]}
            },
        )
        df, scopes, keys = (
            tail_version.read(name),
            tail_version._increments(name, "scope"),
            metadata.get("keys"),
        )
        if isinstance(change, Upsert):
            scopes, keys = [*scopes, change.scope or change.rows], list(change.keys)
            df = df.join(scopes[-1], keys, "left_anti")
        df = change.rows.unionByName(df, allowMissingColumns=True)
        if not scopes:
            return Append(df, change.cluster_by)
        merged_scope = reduce(
            DataFrame.union, (scope.select(*keys) for scope in scopes)
        ).distinct()
        return Upsert(df, keys, merged_scope, change.cluster_by)

    def _increments(self, name: str, path_key: str) -> list[DataFrame]:
        metadata = self.tables[name]
        schema = StructType.fromJson(metadata["schema"])
        load = partial(
            self.spark.read.load, format=metadata["format"], schema=schema, **_JSON_TIME
        )
        return [
            load(f"{self.root}/{paths[path_key]}").select(
                *schema.names, lit(index).alias("_increment")
            )
            for index, paths in enumerate(metadata["increments"])
            if path_key in paths
        ]


class VersionedStore:
    """A directory of versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifests = Location(spark, f"{self.root}/versions")

    def numbers(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        return sorted(
            int(name.removesuffix(".json"))
            for name in self._manifests.names()
            if name.endswith(".json")
        )

    def version(self, number: int) -> Version:
        return Version(
            self.spark,
            self.root,
            number,
            **json.loads(self._manifest(number).read_text()),
        )

    def latest(self) -> Version:
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else Version(self.spark, self.root)

    def publish(
        self, base: Version, changes: Mapping[str, TableChange], **notes: object
    ) -> Version:
        """Write ``changes`` concurrently and commit the version after ``base``. Unchanged tables carry over."""
        number = base.number + 1
        attempt_id = f"{number:08d}-{uuid.uuid4().hex}"
        entries = run_concurrently(
            self.spark,
            *(
                partial(self._write, base, attempt_id, *item)
                for item in changes.items()
            ),
        )
        manifest = {
            "tables": {**base.tables, **dict(zip(changes, entries))},
            "notes": {**base.notes, **notes},
        }
        staged_manifest = Location(
            self.spark, f"{self.root}/data/{attempt_id}/manifest"
        )
        staged_manifest.create(json.dumps(manifest))
        self._manifests.make_folder()
        staged_manifest.rename(self._manifest(number))
        logger.info(
            "published version %d of %s: %s", number, self.root, ", ".join(changes)
        )
        return Version(self.spark, self.root, number, **manifest)

    def _manifest(self, number: int) -> Location:
        return self._manifests / f"{number:08d}.json"

    def _write(
        self, base: Version, attempt_id: str, name: str, change: TableChange
    ) -> dict:
        """Write one table's change and return its manifest entry."""
        prior_increments = base.tables[name]["increments"] if name in base else []
        if isinstance(change, DataFrame):
            change = Replace(change)
        elif (
            isinstance(change, Append | Upsert)
            and len(prior_increments) >= MAX_INCREMENTS
        ):
            prior_increments = self._without_small_tail(prior_increments)
            change = base.merged_with(name, len(prior_increments), change)

        df = change.rows
        file_format = "json" if isinstance(change, JsonDocuments) else "parquet"
        paths = {"rows": f"data/{attempt_id}/{name}.{file_format}"}
        entry = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "increments": [paths],
        }
        writer = df.write
        if isinstance(change, Append | Upsert) and change.cluster_by:
            writer = _clustered_writer(df, change.cluster_by)
        match change:
            case Replace(split_by=str(column)):
                entry["split_by"] = column
                writer = df.withColumn(
                    f"{column}_folder", col(column)
                ).write.partitionBy(f"{column}_folder")
            case JsonDocuments(keep_nulls=keep_nulls, append=append):
                writer = writer.options(ignoreNullFields=not keep_nulls, **_JSON_TIME)
                entry["increments"] = [*prior_increments, paths] if append else [paths]
            case Append() if prior_increments:
                entry.update(
                    keys=base.tables[name].get("keys"),
                    increments=[*prior_increments, paths],
                )
            case Upsert(keys=keys, scope=scope) if prior_increments:
                entry.update(keys=list(keys), increments=[*prior_increments, paths])
                paths["scope"] = (
                    paths["rows"]
                    if scope is None
                    else f"data/{attempt_id}/{name}.scope"
                )
                if scope is not None:
                    scope.select(*keys).write.parquet(f"{self.root}/{paths['scope']}")
        writer.save(f"{self.root}/{paths['rows']}", file_format)
        return entry

    def _without_small_tail(self, increments: list[dict]) -> list[dict]:
        """Return the leading increments to exclude from compaction.

        An increment is rewritten only once the newer ones total at least half its size, bounding write amplification.
        """
        sizes = [
            Location(self.spark, f"{self.root}/{paths['rows']}").size()
            for paths in increments
        ]
        compacted_size = sizes.pop()
        while sizes and sizes[-1] <= 2 * compacted_size:
            compacted_size += sizes.pop()
        return increments[: len(sizes)]


def _clustered_writer(rows: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer that clusters rows by ``column`` and adds Bloom filters so readers can skip row groups."""
    bloom_options = {
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    return (
        rows.hint("rebalance", column)
        .sortWithinPartitions(column)
        .write.options(**bloom_options)
    )
