"""Match and rank searches within tiles to avoid shuffling the matches.

A *tile* pairs a batch of one store's searches with a slice of its assortment, both of bounded size. A typical store
fits in one tile. A store with many searches has several batches, one with many products has several slices, and each
batch is paired with each slice. Products and searches are shuffled once, by tile. Within a tile they are exploded by
entry, joined and ranked, and only the matches that could appear on a requested page are emitted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from abasto.operators.catalog.paging import join_page_matches, paginate
from abasto.operators.catalog.shelves import (
    SECTION,
    is_crowded_agg,
    assign_store_sections,
)
from abasto.operators.joins import repartition_before_explode, key_hash, skew_join
from abasto.operators.ordering import sort_aggregate
from abasto.settings import PAGE_SIZE
from abasto.sources.schemas import STORE_KEY
from abasto.sources.scratch import materialize

SEARCHES_PER_TILE = 4096
PRODUCTS_PER_TILE = 4096
# Counts search and product rows before they are exploded.
ROWS_PER_TASK = 1 << 15

# Columns that a match must retain for ranking. Grouping by these, or a superset of them, needs no shuffle.
SEARCH_IN_TILE = ["tile", "search_id", "n_slices", "first_page", "last_page"]
_TILE = ["batch", "slice", *SECTION]


def get_distinct_searches(requests: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``search_id`` with its defining ``columns`` and requested ``first_page`` and ``last_page``."""
    page = col("page") if "page" in requests.columns else lit(1)
    page_bounds = F.min(page).alias("first_page"), F.max(page).alias("last_page")
    return materialize(
        requests.groupBy("search_id", *columns).agg(*page_bounds), "searches"
    )


class Tiling:
    """Partitions the output of :func:`get_distinct_searches` and the ``stock`` of its stores into tiles."""

    def __init__(self, searches: DataFrame, stock: DataFrame):
        search_counts = (
            searches.groupBy("profile_id", *STORE_KEY).count().groupBy(*STORE_KEY)
        )
        search_counts = search_counts.agg(
            is_crowded_agg(),
            F.sum("count").alias("n_searches"),
            F.max("count").alias("busiest"),
        )
        store_stats = search_counts.join(
            stock.groupBy(*STORE_KEY).agg(count("*").alias("n_products")), STORE_KEY
        ).selectExpr(
            *STORE_KEY,
            "is_crowded",
            "n_searches",
            "n_products",
            f"ceil(IF(is_crowded, busiest, n_searches) / {SEARCHES_PER_TILE}) AS n_batches",
            f"ceil(n_products / {PRODUCTS_PER_TILE}) AS n_slices",
        )
        store_stats = materialize(store_stats, "store-tiles")
        (n_rows,) = store_stats.selectExpr(
            "coalesce(sum(n_searches * n_slices + n_products * n_batches), 0)"
        ).first()
        self.searches = searches
        self._stores = store_stats.drop("n_searches", "n_products")
        self._n_tasks = n_rows // ROWS_PER_TASK + 1

    def pairs(self, assortment: DataFrame, probes: DataFrame) -> DataFrame:
        """Join ``assortment`` to ``probes`` within each section, returning one row per pair and shared ``entry``.

        Both inputs must have an ``entries`` array. ``probes`` may have any number of rows per search.
        """
        product_cols, probe_cols = (
            [name for name in df.columns if name not in ("entries", *STORE_KEY)]
            for df in (assortment, probes)
        )
        assortment, probes = assign_store_sections(assortment, probes, self._stores)
        shared_cols = [*SECTION, "n_slices", "entries"]
        assortment = assortment.select(
            *shared_cols,
            struct(*product_cols).alias("product"),
            expr("pmod(xxhash64(sku), n_slices) AS slice"),
            expr("explode(sequence(0, n_batches - 1)) AS batch"),
        )
        probes = probes.select(
            *shared_cols,
            struct(*probe_cols).alias("probe"),
            expr("pmod(xxhash64(search_id), n_batches) AS batch"),
            expr("explode(sequence(0, n_slices - 1)) AS slice"),
        )
        combined = assortment.unionByName(probes, allowMissingColumns=True).withColumn(
            "tile", key_hash(_TILE)
        )
        exploded = repartition_before_explode(
            combined, ["tile"], self._n_tasks
        ).withColumn("entry", explode_outer("entries"))
        # Joining on the entry would shuffle both sides again, whereas grouping reuses the partitioning by tile.
        collect_aggs = (collect_list(side).alias(side) for side in ("product", "probe"))
        return (
            sort_aggregate(
                exploded, ["entry", "tile", "n_slices", *_TILE], *collect_aggs
            )
            .select("tile", "n_slices", "tenant", "entry", "product", inline("probe"))
            .select("*", inline("product"))
            .drop("product")
        )

    def pages(
        self,
        requests: DataFrame,
        matches: DataFrame,
        order_by: Sequence[str],
        is_prime: str = "true",
    ) -> DataFrame:
        """Like :func:`paginate`, for ``matches`` derived from :meth:`pairs` that retain the ``SEARCH_IN_TILE`` columns.

        If any of a search's matches satisfy ``is_prime``, only those are included. ``order_by`` must sort them first.
        """
        n_preferred = count(when(expr(is_prime), 1))
        n_matches = count("*")
        rank_window = Window.partitionBy(
            key_hash(SEARCH_IN_TILE), *SEARCH_IN_TILE
        ).orderBy(*map(expr, order_by))
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        total = when(
            n_preferred.over(full_window) > 0, n_preferred.over(full_window)
        ).otherwise(n_matches.over(full_window))
        top_matches = (
            matches.withColumns(
                {"position": row_number().over(rank_window), "total": total}
            )
            .filter(f"position <= least(total, last_page * {PAGE_SIZE}L)")
            .filter(f"n_slices > 1 OR position > (first_page - 1L) * {PAGE_SIZE}")
        )
        top_matches = materialize(
            top_matches.drop("tile", "first_page", "last_page"), "leading-matches"
        )
        single_slice_pages = join_page_matches(
            requests, top_matches.filter("n_slices = 1").drop("n_slices")
        )

        # Re-rank the top matches across slices. The first row of each slice carries that slice's total.
        multi_slice_matches = top_matches.filter("n_slices > 1").withColumn(
            "share", expr("IF(position = 1, total, NULL)")
        )
        multi_slice_pages = paginate(
            skew_join(
                requests, self._stores.filter("n_slices > 1"), STORE_KEY, "left_semi"
            ),
            multi_slice_matches.drop("n_slices", "position", "total"),
            order_by,
            expr(f"coalesce(sum(IF({is_prime}, share, NULL)), sum(share))"),
        )
        return single_slice_pages.unionByName(multi_slice_pages.drop("share"))
