"""Skew-tolerant joins and join prefilters."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from abasto.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024
MAX_PUSHED_VALUES = 2000
# The Bloom filter allocates one 64-bit cell per value, up to this limit. Each value sets a few bits in a single cell.
MAX_FILTER_CELLS = BROADCAST_LIMIT_BYTES // 8
_BITS_PER_VALUE = 4


def key_hash(keys: Sequence[str]) -> Column:
    """Hash ``keys`` into a leading sort key that speeds up sorting without changing how rows are grouped.

    Spark sorts on an eight-byte prefix of the first key and compares full rows only on a tie. Zero-padded codes always tie.
    """
    return expr(f"xxhash64({', '.join(keys)})")


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution can always split a partition skewed by a hot or null key.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream relies
    on the join's partitioning. Joining to an aggregate on its grouping keys, or grouping by the join keys afterwards,
    silently disables this. Adding a hash of the keys to the join keys forces dedicated shuffles. Spark still
    broadcasts a side that is below its size threshold.
    """
    left, right = (
        side.withColumn("_key_hash", key_hash(keys)) for side in (rows, table)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def exploded_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join exploded inputs like :func:`skew_join`, but always with a sort-merge join rather than a broadcast.

    Spark estimates an exploded input at its size before the explode, and would broadcast far more data than expected.

    Exploded rows have duplicate keys, and a multi-key sort compares every key on each tie. The inputs are therefore
    merged on the hash alone, which Spark radix-sorts, and the keys are compared once per candidate pair.
    """
    keys_not_null = reduce(and_, map(isnotnull, keys))
    left, right = (
        side.filter(keys_not_null).withColumn("_key_hash", key_hash(keys))
        for side in (rows, table)
    )
    right_aliases = {key: f"_twin_{key}" for key in keys}
    # The coalesce stops the optimizer from turning the equality back into a join key, and thus a sort key.
    is_match = coalesce(
        reduce(and_, (col(key) == col(alias) for key, alias in right_aliases.items())),
        lit(False),
    )
    pairs = left.hint("merge").join(
        right.withColumnsRenamed(right_aliases), "_key_hash"
    )
    return pairs.filter(is_match).drop("_key_hash", *right_aliases.values())


def repartition_before_explode(
    rows: DataFrame, keys: Sequence[str], min_partitions: int = 1
) -> DataFrame:
    """Repartition by ``keys`` with an explicit count, so Spark does not coalesce partitions by their pre-explode size.

    Callers that can estimate the downstream work can raise the count with ``min_partitions``.
    """
    return rows.repartition(
        max(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            min_partitions,
        ),
        *keys,
    )


def estimate_size_bytes(table: DataFrame) -> int:
    """Estimate a table's size from its plan statistics, which are based on the underlying file sizes."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast."""
    return estimate_size_bytes(table) <= BROADCAST_LIMIT_BYTES


def join_settings(
    rows: DataFrame,
    settings: DataFrame,
    keys: Sequence[str] = ("tenant",),
    how: str = "left",
) -> DataFrame:
    """Join per-tenant settings, using a broadcast join if they are small and a skew join otherwise."""
    if is_broadcastable(settings):
        return rows.join(broadcast(settings), list(keys), how)
    return skew_join(rows, settings, keys, how)


def prefilter_by_values(
    table: DataFrame, values_df: DataFrame, *columns: str
) -> DataFrame:
    """Keep rows where any of ``columns`` may be in ``values_df``; see :func:`build_membership_predicate`."""
    return table.filter(
        reduce(or_, map(build_membership_predicate(values_df), columns))
    )


def split_by_membership(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose ``keys`` may be in ``table`` and those definitely not.

    :func:`build_membership_predicate` scans ``table`` several times, so it should be materialized.
    """
    might_match = build_membership_predicate(
        table.select(key_hash(keys).alias("_key_hash"))
    )("_key_hash")
    hashed = rows.withColumn("_key_hash", key_hash(keys))
    return hashed.filter(might_match).drop("_key_hash"), hashed.filter(
        ~might_match
    ).drop("_key_hash")


def build_membership_predicate(values_df: DataFrame) -> Callable[[str], Column]:
    """Build a predicate that matches every value of a one-column table, with rare false positives.

    The tested column must have the same type. Unlike a semi-join, a predicate is pushed below joins and unions, so
    rejected rows are never shuffled. Small value sets are also pushed into the scan to skip files and row groups. Larger
    sets would touch most files anyway and use a Bloom filter, whose false positive rate rises beyond a few million values.
    """
    values = collect_pushdown_values(values_df)
    if values is None:
        return _build_bloom_filter(values_df.toDF("value").dropna())
    return lambda column: col(column).isin(values)


def collect_pushdown_values(values_df: DataFrame) -> list | None:
    """Collect the distinct non-null values of a one-column table, or return None if there are too many to push down."""
    values = [
        value for (value,) in values_df.dropna().distinct().take(MAX_PUSHED_VALUES + 1)
    ]
    return values if len(values) <= MAX_PUSHED_VALUES else None


def _build_bloom_filter(values_df: DataFrame) -> Callable[[str], Column]:
    n_cells = min(values_df.count(), MAX_FILTER_CELLS)

    def cell_index(column: str) -> Column:
        return pmod(xxhash64(column), n_cells).cast("int")

    def bit_mask(column: str) -> Column:
        """Return the value's bit mask. ``shiftleft`` uses only the low six bits of the hash, so no modulo is needed."""
        return expr(
            " | ".join(
                f"shiftleft(1L, hash({seed}, {column}))"
                for seed in range(_BITS_PER_VALUE)
            )
        )

    empty_cells = values_df.sparkSession.range(n_cells).selectExpr(
        "int(id) AS cell", "0L AS bits"
    )
    cells = (
        empty_cells.union(values_df.select(cell_index("value"), bit_mask("value")))
        .groupBy("cell")
        .agg(bit_or("bits").alias("bits"))
    )
    bitmap_df = cells.selectExpr(
        "sort_array(collect_list(struct(cell, bits))).bits AS cells"
    )
    bitmap = materialize(bitmap_df, "bloom-filter").scalar()
    return (
        lambda column: bit_mask(column).bitwiseAND(
            bitwise_not(get(bitmap, cell_index(column)))
        )
        == 0
    )
