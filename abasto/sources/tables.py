"""Access to a run's business tables, read with their declared schemas."""

from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType, DataType, StructType

from abasto.sources.files import Location
from abasto.sources.flags import restore_flags
from abasto.sources.schemas import OPTIONAL_TABLES, SCHEMAS
from abasto.sources.store import VersionedStore, Version


@dataclass(frozen=True)
class OneTenant:
    """A source restricted to one tenant's rows. For a snapshot, only that tenant's partitions are read."""

    source: str | Mapping[str, str | DataFrame]
    tenant: str


# A directory of ``<table>.parquet``, the output directory of an upstream job, or a path or DataFrame per table.
Source = str | Mapping[str, str | DataFrame] | OneTenant


class SchemaError(ValueError):
    """Raised when a table is missing a declared column or stores it with a different type."""


def customer_id_or_null() -> Column:
    """Return the ``customer_id`` of a call or cart, treating an empty string as null."""
    return expr("nullif(customer_id, '') AS customer_id")


class Tables:
    """Looks up tables by name: ``tables["carts"]``.

    ``calls`` overrides the ``tool_calls`` table, and tables in ``changed`` take precedence over those in the source.
    An upstream job's output directory is read at its latest version, falling back to that job's source for the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        calls: str | DataFrame | None = None,
        changed: Version | None = None,
    ):
        self.spark = spark
        source, self.tenant = (
            (source.source, source.tenant)
            if isinstance(source, OneTenant)
            else (source, None)
        )
        self._source = source
        self._versions = [changed] if changed else []
        self._folder = (
            None if isinstance(source, Mapping) else self._follow(str(source))
        )
        self._given = dict(source) if self._folder is None else {}
        if calls is not None:
            self._given["tool_calls"] = calls
        self._loaded: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._loaded:
            resolved = self._find(name)
            df = (
                resolved
                if isinstance(resolved, DataFrame)
                else self.spark.read.schema(SCHEMAS[name]).parquet(resolved)
            )
            self._loaded[name] = self.in_scope(df)
        return self._loaded[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """Return a copy with the table ``name`` replaced by ``df``."""
        updated = copy(self)
        updated._loaded = self._loaded | {name: df}
        return updated

    def in_scope(self, df: DataFrame) -> DataFrame:
        """Filter to the tenant of a :class:`OneTenant`, if any. Chat events have no tenant until they are routed."""
        if self.tenant is not None and "tenant" in df.columns:
            return df.filter(col("tenant") == self.tenant)
        if self.tenant is not None and "cart_id" in df.columns:
            return df.join(self["carts"], "cart_id", "left_semi")
        return df

    def notes_for(self, version: Version) -> dict[str, str | None]:
        """Return the metadata for the version after ``version``: the source of its unchanged tables, and its tenant."""
        if version.notes.get("is_snapshot"):
            raise ValueError(
                f"{version.root} holds snapshots, which never change; give it as the source instead"
            )
        if version.number and version.notes.get("tenant") != self.tenant:
            raise ValueError(
                f"{version.root} was written for other tenants than this run sees"
            )
        source = (
            None
            if isinstance(self._source, Mapping)
            else str(Location(self.spark, self._source))
        )
        return {"source": version.notes.get("source") or source, "tenant": self.tenant}

    def checked(self, name: str) -> DataFrame:
        """Return the table after validating that its files contain every declared column with the declared type."""
        resolved = self._find(name)
        stored_df = (
            resolved
            if isinstance(resolved, DataFrame)
            else self.spark.read.parquet(resolved, mergeSchema=True)
        )
        if mismatches := _diff_schemas(
            StructType.fromDDL(SCHEMAS[name]), stored_df.schema, name
        ):
            raise SchemaError("; ".join(mismatches))
        return self[name]

    def path(self, name: str) -> str:
        """Return the path of an unchanged table, for reading it as a stream."""
        resolved = self._find(name)
        if isinstance(resolved, DataFrame):
            raise ValueError(f"{name} has no folder of its own to stream from")
        return resolved

    def calls(self, tools: str | Sequence[str], *arguments: str | Column) -> DataFrame:
        """Return the deduplicated calls to the given tools: ``call_id``, ``tenant`` and the requested arguments."""
        return deduplicate_calls(self["tool_calls"], tools, *arguments)

    def published(self, name: str) -> DataFrame | None:
        """Return the table as last published by an upstream job, or None if it was never published."""
        version = next((version for version in self._versions if name in version), None)
        if version is None:
            return None
        use_tenant_partition = (
            self.tenant is not None and version.tables[name].get("split_by") == "tenant"
        )
        df = (
            version.read_folder(name, self.tenant)
            if use_tenant_partition
            else version.read(name)
        )
        return (
            restore_flags(df, StructType.fromDDL(SCHEMAS[name]))
            if version.notes.get("is_snapshot")
            else df
        )

    def logged(self, name: str) -> list[DataFrame]:
        """Return one DataFrame per store that has the log ``name``. Each store holds only the rows appended to it."""
        versions_by_root = {
            str(Location(self.spark, version.root)): version
            for version in reversed(self._versions)
        }
        return [
            version.read(name)
            for version in versions_by_root.values()
            if name in version
        ]

    def _follow(self, directory: str) -> str:
        """Follow the lineage to the original tables, pinning each store's latest version, and return their directory."""
        visited = set()
        while (
            directory not in visited
            and (version := VersionedStore(self.spark, directory).latest()).number
        ):
            visited.add(directory)
            self._versions.append(version)
            self.tenant = (
                version.notes.get("tenant") if self.tenant is None else self.tenant
            )
            directory = version.notes.get("source") or directory
        return directory

    def _find(self, name: str) -> str | DataFrame:
        if (published_df := self.published(name)) is not None:
            return published_df
        if name in self._given:
            provided = self._given[name]
            return provided if isinstance(provided, DataFrame) else str(provided)
        path = self._folder and f"{self._folder}/{name}.parquet"
        if name in OPTIONAL_TABLES and not (
            path and Location(self.spark, path).exists()
        ):
            return empty_table(self.spark, SCHEMAS[name])
        if path is None:
            raise KeyError(f"no location was given for the table {name}")
        return path


def deduplicate_calls(
    tool_calls: DataFrame, tools: str | Sequence[str], *arguments: str | Column
) -> DataFrame:
    """Deduplicate calls, pruning columns before the shuffle. Rows that share a ``call_id`` are copies of one call."""
    tool_names = [tools] if isinstance(tools, str) else list(tools)
    return (
        tool_calls.filter(col("tool").isin(tool_names))
        .select("call_id", "tenant", *arguments)
        .distinct()
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
        for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def _diff_schemas(expected: DataType, actual: DataType, field_path: str) -> list[str]:
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return _diff_schemas(expected.elementType, actual.elementType, field_path)
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        mismatches = []
        for field in expected:
            if field.name in actual.names:
                mismatches += _diff_schemas(
                    field.dataType,
                    actual[field.name].dataType,
                    f"{field_path}.{field.name}",
                )
            else:
                mismatches.append(f"{field_path}.{field.name} is missing")
        return mismatches
    return (
        []
        if expected == actual
        else [f"{field_path} is {actual.simpleString()}, not {expected.simpleString()}"]
    )
