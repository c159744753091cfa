"""Helpers for skewed document groups, which may contain much of the corpus or only a tiny fraction of it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# One salt per bit of a long, so that a group's salts fit in a single bitmask.
_NUM_SALTS = 64
# Maximum number of 64-bit rows in a Bloom filter, regardless of the number of keys.
_BLOOM_FILTER_ROWS = 1 << 20


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    *aggregates: str,
    having: str = "true",
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, keeping only the groups that satisfy ``having``.

    A window function would sort an entire group in one task. This uses partial aggregation instead, and joins the
    results back on a salt derived from ``salt_column``. Aggregates are replicated only for the salts present in their
    group, so small groups incur no extra cost.
    """
    salted = df.withColumn("_salt", pmod(F.hash(salt_column), _NUM_SALTS))
    agg_df = (
        salted.groupBy(*keys)
        .agg(expr("bit_or(1L << _salt) AS _salts"), *map(expr, aggregates))
        .filter(having)
    )
    explode_salts = f"explode(filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1))"
    replicated = agg_df.withColumn("_salt", expr(explode_salts)).hint("shuffle_hash")
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt", "_salts")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` may be in ``keys_df``, so that a subsequent join shuffles less data.

    The keys are broadcast as a Bloom filter of bounded size. There are no false negatives, but the false positive rate
    rises beyond roughly ten million keys.
    """
    key_hash = xxhash64(key)
    bucket = pmod(key_hash, _BLOOM_FILTER_ROWS).alias("_cell")
    mask = (
        _bit_mask(key_hash, 32)
        .bitwiseOR(_bit_mask(key_hash, 40))
        .bitwiseOR(_bit_mask(key_hash, 48))
    )
    bloom_filter = keys_df.groupBy(bucket).agg(bit_or(mask).alias("_bits"))
    probed = df.select("*", bucket).join(broadcast(bloom_filter), "_cell")
    return probed.filter(col("_bits").bitwiseAND(mask) == mask).drop("_cell", "_bits")


def _bit_mask(key_hash: Column, offset: int) -> Column:
    """Return a long with a single bit set, selected by the six bits of ``key_hash`` starting at ``offset``."""
    return call_function(
        "shiftleft",
        lit(1).cast("long"),
        shiftright(key_hash, offset).bitwiseAND(63).cast("int"),
    )
