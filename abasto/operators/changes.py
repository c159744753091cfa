"""Set-based helpers for insert-if-absent and partial updates on immutable tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    when,
)

from abasto.operators.joins import skew_join


class Revision(NamedTuple):
    """An updated table and a report of the changes."""

    table: DataFrame
    report: DataFrame


def append_array_entries(
    table: DataFrame, additions: DataFrame, keys: Sequence[str], **entries: Column
) -> DataFrame:
    """Append to the array columns of ``table``. Each keyword maps an array column to an expression over ``additions``."""
    new_entries = additions.groupBy(*keys).agg(
        *(
            sort_array(collect_list(entry)).alias(f"_{name}")
            for name, entry in entries.items()
        )
    )
    return (
        table.join(new_entries, list(keys), "left")
        .withColumns(
            {
                name: expr(f"concat({name}, coalesce(_{name}, array()))")
                for name in entries
            }
        )
        .select(table.columns)
    )


def apply_patches(
    table: DataFrame,
    patches: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    updated_at: Column,
    applied_patches: DataFrame | None = None,
) -> DataFrame:
    """Update each field to the non-null patch value with the highest ``call_id``, and set ``updated_at`` on patched rows.

    Patches are combined by partial aggregation, so many patches for one row do not cause skew. ``applied_patches`` holds
    earlier patches with their ``rows_affected``; a field is unchanged if one of those still has the highest ``call_id``.
    """
    patches = patches.select(*keys, "call_id", *fields, lit(True).alias("is_new"))
    if applied_patches is not None:
        previous_patches = applied_patches.filter("rows_affected > 0").withColumn(
            "is_new", lit(False)
        )
        patches = patches.union(previous_patches.select(patches.columns))
    latest_values = patches.groupBy(*keys).agg(
        bool_or("is_new").alias("_is_patched"),
        *(
            expr(
                f"max_by(IF(is_new, {name}, NULL), nvl2({name}, call_id, NULL)) AS _{name}"
            )
            for name in fields
        ),
    )
    updates = {name: coalesce(f"_{name}", name) for name in fields}
    updates["updated_at"] = when(col("_is_patched"), updated_at).otherwise(
        col("updated_at")
    )
    return (
        table.join(latest_values, list(keys), "left")
        .withColumns(updates)
        .select(table.columns)
    )


def with_match_flag(
    df: DataFrame, table: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether each row's key exists in ``table``, which must be unique on ``keys``."""
    existing_keys = table.select(*keys, lit(True).alias(flag_col))
    return skew_join(df, existing_keys, keys, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )
