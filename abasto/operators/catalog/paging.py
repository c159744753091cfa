"""Paginate ranked matches without sorting all of a search's results in a single task.

Shallow pages use a top-k, which Spark applies before the shuffle. Deep pages use range-based selection: matches are
*counted* per sort-key range, the cumulative counts give each range's offset, and only the ranges that overlap a
requested page are ranked. Out-of-range pages are detected from the total count and need no ranking.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
)

from abasto.operators.joins import key_hash, skew_join
from abasto.operators.ordering import balanced_range_id, top_n_per_key
from abasto.settings import PAGE_SIZE
from abasto.sources.scratch import materialize

# Requests beyond this page are rare.
SHALLOW_PAGE_LIMIT = 20
MATCHES_PER_RANGE = 1024

_SEARCH_KEYS = ["search_id"]
_RANGE_KEYS = ["search_id", "range"]


def paginate(
    requests: DataFrame,
    matches: DataFrame,
    order_by: Sequence[str],
    total_agg: Column,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the matches on each request's ``page``, with ``position``, ``total`` and ``has_more``.

    Requests and matches are joined on ``search_id``. The ``order_by`` expressions sort ascending, nulls first, and must
    not produce ties. ``total_agg`` is an aggregate that gives the number of matches to include for each search.
    """
    totals = matches.groupBy("search_id").agg(total_agg.alias("total"))
    valid_requests = skew_join(requests, totals, _SEARCH_KEYS).filter(
        f"(page - 1L) * {page_size:d} < total"
    )
    valid_requests = materialize(valid_requests, "answerable-requests")
    shallow_requests, deep_requests = (
        valid_requests.filter(f"page {op} {SHALLOW_PAGE_LIMIT}") for op in ("<=", ">")
    )

    ranked = top_n_per_key(
        _filter_requested_matches(shallow_requests, matches),
        _SEARCH_KEYS,
        list(map(expr, order_by)),
        SHALLOW_PAGE_LIMIT * page_size,
    )
    if not deep_requests.isEmpty():
        deep_ranked = rank_requested_ranges(
            deep_requests,
            materialize(
                _filter_requested_matches(deep_requests, matches), "deep-matches"
            ),
            order_by,
            page_size,
        )
        ranked = ranked.unionByName(
            deep_ranked.filter(col("position") > SHALLOW_PAGE_LIMIT * page_size)
        )
    return join_page_matches(valid_requests, ranked, page_size)


def join_page_matches(
    requests: DataFrame, ranked: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Join each request to the matches whose ``position`` is on its ``page``. One input must provide ``total``."""
    return (
        skew_join(
            requests,
            ranked.withColumn("page", _page_number("position", page_size)),
            ["search_id", "page"],
        )
        .filter("position <= total")
        .withColumn("has_more", expr(f"page * {page_size:d}L < total"))
    )


def group_by_page(pages: DataFrame, key: str) -> GroupedData:
    """Repartition page rows by the request ``key`` before grouping, so no partial aggregation precedes the shuffle.

    The input is partitioned by product, so a page's rows are spread across partitions. Spark's map-side aggregation
    would combine very few of them and shuffle each one as a single-element array.
    """
    return pages.repartition(key).groupBy(key)


def rank_requested_ranges(
    requests: DataFrame,
    matches: DataFrame,
    order_by: Sequence[str],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the matches in ranges that overlap a requested ``page``, with their ``position`` in the whole search."""
    sort_key = struct(key_hash(_SEARCH_KEYS), *map(expr, order_by))
    ranged_matches = matches.withColumn(
        "range", balanced_range_id(matches, sort_key, MATCHES_PER_RANGE)
    )
    preceding_window = (
        Window.partitionBy("search_id")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_pages = (
        ranged_matches.groupBy(*_RANGE_KEYS)
        .count()
        .withColumn("n_before", coalesce(F.sum("count").over(preceding_window), lit(0)))
        .repartition(*_RANGE_KEYS)
        .withColumn(
            "page",
            explode(
                sequence(
                    _page_number("n_before + 1", page_size),
                    _page_number("n_before + count", page_size),
                )
            ),
        )
    )
    requested_pages = requests.select("search_id", "page").distinct()
    requested_ranges = (
        range_pages.join(requested_pages, requested_pages.columns, "left_semi")
        .select(*_RANGE_KEYS, "n_before")
        .distinct()
    )
    position = col("n_before") + row_number().over(
        Window.partitionBy(*_RANGE_KEYS).orderBy(*map(expr, order_by))
    )
    selected_matches = skew_join(
        ranged_matches, materialize(requested_ranges, "wanted-ranges"), _RANGE_KEYS
    )
    return selected_matches.select(
        *matches.columns, position.cast("int").alias("position")
    )


def _filter_requested_matches(requests: DataFrame, matches: DataFrame) -> DataFrame:
    return skew_join(
        matches, requests.select("search_id").distinct(), _SEARCH_KEYS, "left_semi"
    )


def _page_number(position_expr: str, page_size: int) -> Column:
    return expr(f"CAST(({position_expr} - 1) DIV {page_size:d} + 1 AS int)")
