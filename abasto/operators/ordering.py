"""Skew-tolerant ranking and running aggregates that avoid sending all rows of a key to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    greatest,
    lit,
    nvl,
    pmod,
    row_number,
    sort_array,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from abasto.operators.joins import estimate_size_bytes, key_hash, skew_join

ROWS_PER_BLOCK = 1 << 20
# Maximum depth of the binary search that assigns blocks. This caps the block count; past the cap, blocks get larger.
_SEARCH_STEPS = 14
_LEAST = -(1 << 63)


def balanced_block_id(
    rows: DataFrame, keys: Sequence[str], *order_by: str
) -> Column | None:
    """Return a block id for :func:`with_preceding_aggregates`, or None if all rows fit in one block.

    ``order_by`` holds integer expressions, sorted nulls first. Boundaries are sampled by hash, so blocks have about
    ``ROWS_PER_BLOCK`` rows whether ids are consecutive, sparse or random, and small keys are rarely split.
    """
    if estimate_size_bytes(rows) <= ROWS_PER_BLOCK:
        return None
    sort_cols = (nvl(F.expr(expr).cast("long"), lit(_LEAST)) for expr in order_by)
    return _sampled_range_id(
        rows, array(*([key_hash(keys)] if keys else []), *sort_cols), ROWS_PER_BLOCK
    )


def balanced_range_id(rows: DataFrame, place: Column, size: int) -> Column:
    """Return a range id, non-decreasing in the struct or array sort key ``place``, with about ``size`` rows per id."""
    range_id = _sampled_range_id(rows, place, size)
    return lit(0) if range_id is None else range_id


def _sampled_range_id(rows: DataFrame, place: Column, size: int) -> Column | None:
    """Count the boundaries at or below ``place``, sampling one in ``size`` rows by hash; None if none is sampled."""
    sample = rows.select(place.alias("place")).filter(
        pmod(xxhash64("place"), size) == 0
    )
    bounds = (
        sample.orderBy(xxhash64("place"))
        .select(to_json("place"))
        .take((1 << _SEARCH_STEPS) - 1)
    )
    if not bounds:
        return None
    bounds_json = f"[{','.join(bound for (bound,) in bounds)}]"
    sorted_bounds = sort_array(
        from_json(lit(bounds_json), ArrayType(sample.schema["place"].dataType))
    )
    return aggregate(
        lit([1 << step for step in reversed(range(len(bounds).bit_length()))]),
        lit(0),
        lambda acc, step: when(
            get(sorted_bounds, acc + step - 1) <= place, acc + step
        ).otherwise(acc),
    )


def sort_aggregate(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy().agg()`` with a leading key hash, to speed up sort-based aggregates of strings, structs or arrays."""
    return (
        rows.groupBy(key_hash(keys).alias("_key_hash"), *keys)
        .agg(*aggregates)
        .drop("_key_hash")
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked from 1.

    With a literal limit, Spark keeps only that many rows per key in each task before the shuffle.
    """
    window = Window.partitionBy(key_hash(keys), *keys).orderBy(*order_by)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def top_n_or_all_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    unlimited_keys: DataFrame,
    rank_col: str = "position",
) -> DataFrame:
    """Apply :func:`top_n_per_key`, but keep all rows for ``unlimited_keys``. ``order_by`` must have no ties.

    Only those keys are ranked in full, so all other keys still benefit from the pre-shuffle limit.
    """
    top_rows = top_n_per_key(rows, keys, order_by, limit, rank_col)
    if unlimited_keys.isEmpty():
        return top_rows
    window = Window.partitionBy(key_hash(keys), *keys).orderBy(*order_by)
    fully_ranked = skew_join(
        rows, unlimited_keys.select(*keys), keys, "left_semi"
    ).withColumn(rank_col, row_number().over(window))
    return top_rows.unionByName(fully_ranked.filter(col(rank_col) > limit))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block_id: Column | None,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums (initially 0) and maxima (initially null) over the preceding rows of each non-null key.

    ``block_id`` splits the rows into ranges and must be non-decreasing in ``order_by``. Each block is aggregated
    independently and combined with the totals of the preceding blocks, so a key is spread over one task per block.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.max, value) for name, value in maxima.items()}
    block_keys = list(keys) if block_id is None else [*keys, "_block"]
    rows = rows if block_id is None else rows.withColumn("_block", block_id)
    row_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block = rows.withColumns(
        {
            name: agg_fn(value).over(row_window)
            for name, (agg_fn, value) in aggregates.items()
        }
    )
    if block_id is None:
        return within_block.withColumns(
            {name: F.expr(f"coalesce({name}, 0)") for name in sums}
        )

    block_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = (
        rows.groupBy(*block_keys)
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        .select(
            *block_keys,
            *(
                agg_fn(name).over(block_window).alias(f"_{name}")
                for name, (agg_fn, _) in aggregates.items()
            ),
        )
        .dropna(how="all", subset=[f"_{name}" for name in aggregates])
    )
    return (
        within_block.join(preceding_totals, block_keys, "left")
        .withColumns(
            {
                name: F.expr(f"coalesce({name}, 0) + coalesce(_{name}, 0)")
                for name in sums
            }
            | {name: greatest(name, f"_{name}") for name in maxima}
        )
        .drop("_block", *(f"_{name}" for name in aggregates))
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    block_id: Column | None,
    order_by: Sequence[Column | str],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number per key, computed block by block with :func:`with_preceding_aggregates`."""
    return with_preceding_aggregates(
        rows, keys, block_id, order_by, sums={name: lit(1)}
    ).withColumn(name, col(name) + 1)
