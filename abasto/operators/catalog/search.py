"""Personalised product and promotion search over batches of requests.

Requests with the same text and context are deduplicated into one *search*, which is matched and ranked once. Prices,
images and promotion labels are joined only to the rows that appear on a page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    count,
    count_if,
    expr,
    floor,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from abasto.functions.text import collect_sorted
from abasto.operators.catalog.contexts import CONTEXT_KEYS, resolve_customer_contexts
from abasto.operators.catalog.index import SearchIndex, get_index_for_requests
from abasto.operators.catalog.matching import find_candidates
from abasto.operators.catalog.paging import group_by_page
from abasto.operators.catalog.products import with_list_price
from abasto.operators.catalog.shelves import OFFERED
from abasto.operators.catalog.tiles import SEARCH_IN_TILE, Tiling, get_distinct_searches
from abasto.operators.joins import join_settings, skew_join
from abasto.operators.promotions.labels import Labeller
from abasto.settings import DEFAULT_LIST
from abasto.sources.schemas import CUSTOMER_KEY, PRODUCT_KEY
from abasto.sources.scratch import materialize, run_concurrently
from abasto.sources.tables import Tables

# Match quality of a page: at least one product matches every token, no product does, or the page is empty.
EXACT_MATCH = "exacta"
SIMILAR_MATCH = "similar"
NO_MATCH = "ninguna"


class ProductSearch:
    """Product search for a DataFrame of requests with ``tenant``, ``customer_id``, ``store`` and ``input_text``.

    Known customers use their route's store, their price list and their portfolio, falling back to the requested store
    only if no route has one. Unknown customers use the requested store and the company's base list. Products and stock
    are read from the stored ``index`` if given, otherwise from ``tables``, and are limited to the stores with requests.
    """

    def __init__(
        self,
        requests: DataFrame,
        tables: Tables,
        default_list: str = DEFAULT_LIST,
        index: SearchIndex | None = None,
    ):
        contexts = resolve_customer_contexts(
            tables["customer_master"], tables["companies"], default_list
        ).selectExpr(
            *CUSTOMER_KEY, "store AS route_store", "profile_id", "catalog_list"
        )
        base_lists = tables["companies"].select("tenant", "base_list")
        resolved_requests = (
            join_settings(
                skew_join(requests, contexts, CUSTOMER_KEY, "left"), base_lists
            )
            .withColumns(
                {
                    "store": coalesce("route_store", "store"),
                    "list_id": coalesce("catalog_list", "base_list"),
                    "query": expr("lower(coalesce(input_text, ''))"),
                }
            )
            .withColumn("search_id", _fingerprint("query", *CONTEXT_KEYS))
            .drop("route_store", "catalog_list", "base_list", "input_text")
        )
        self.requests = materialize(resolved_requests, "search-requests")
        self._index, self._tiling = _prepare_index_and_tiling(
            self.requests, "query", tables, index
        )
        self._companies = tables["companies"]

    def token_matches(self) -> DataFrame:
        """Return one row per request and product that contains at least one query token."""
        return skew_join(
            self.requests, self._candidates(by_sound=False), ["search_id", "tenant"]
        )

    def sound_matches(self) -> DataFrame:
        """Return one row per request and product that matches the query phonetically."""
        return skew_join(
            self.requests, self._candidates(by_token=False), ["search_id", "tenant"]
        )

    def outcomes(self) -> DataFrame:
        """Flag each request with ``is_unmet`` (no token match) and ``is_rescued`` (only phonetic matches)."""
        max_hits = (
            self._candidates().groupBy("search_id").agg(F.max("hits").alias("best"))
        )
        return skew_join(self.requests, max_hits, ["search_id"], "left").selectExpr(
            "*", "coalesce(best, 0) = 0 AS is_unmet", "best <=> 0 AS is_rescued"
        )

    def pages(self) -> DataFrame:
        """Return the products on each request's integer ``page``. Phonetic matches are used only if no token matches."""
        matches = self._candidates().drop("tenant", "n_tokens")
        pages = self._tiling.pages(
            self.requests,
            matches,
            ["-hits", "-score", "name", "sku"],
            is_prime="hits > 0",
        )
        return _with_product_details(pages, self._index, self._companies)

    def _candidates(self, **match_options: bool) -> DataFrame:
        return find_candidates(self._tiling, self._index, **match_options)


def get_promotion_pages(
    requests: DataFrame,
    tables: Tables,
    labeller: Labeller,
    default_list: str = DEFAULT_LIST,
    index: SearchIndex | None = None,
) -> DataFrame:
    """Return each request's integer ``page`` of promotion-labelled products in its own ``store``, ordered by name."""
    contexts = resolve_customer_contexts(
        tables["customer_master"], tables["companies"], default_list
    ).selectExpr(*CUSTOMER_KEY, "catalog_list AS list_id", "profile_id")
    requests = skew_join(requests, contexts, CUSTOMER_KEY).withColumn(
        "search_id", _fingerprint("store", *CUSTOMER_KEY)
    )
    requests = materialize(requests, "promotion-requests")
    index, tiling = _prepare_index_and_tiling(requests, "customer_id", tables, index)
    assortment = skew_join(
        index.stock,
        index.products.select(*PRODUCT_KEY, "name", "lists", "profiles"),
        PRODUCT_KEY,
    )
    promoted_skus = (
        labeller.labelled_skus(tiling.searches)
        .withColumnRenamed("skus", "entries")
        .drop("customer_id")
    )
    matches = tiling.pairs(
        assortment.withColumn("entries", array("sku")), promoted_skus
    ).filter(OFFERED)
    pages = tiling.pages(
        requests,
        matches.select(*SEARCH_IN_TILE, "sku", "name", "stock").distinct(),
        ["name", "sku"],
    )
    return labeller.with_label(_with_product_details(pages, index, tables["companies"]))


def summarize_pages(
    requests: DataFrame, pages: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per request with its pagination state and ``extra_aggs`` computed over its page.

    A request with no rows, because nothing matched or its page is out of range, is reported as an empty first page.
    """
    summaries = group_by_page(pages, key).agg(
        count("*").cast("int").alias("n_found"),
        *(F.max(name).alias(name) for name in ("total", "page", "has_more")),
        when(bool_or("is_exact"), EXACT_MATCH)
        .otherwise(SIMILAR_MATCH)
        .alias("match_kind"),
        collect_sorted("position", "sku").alias("skus"),
        *extra_aggs,
    )
    return (
        requests.join(summaries, key, "left")
        .fillna(
            {
                "n_found": 0,
                "total": 0,
                "page": 1,
                "has_more": False,
                "match_kind": NO_MATCH,
            }
        )
        .withColumns(
            {
                "next_page": expr("IF(has_more, page + 1, NULL)"),
                "skus": expr("coalesce(skus, array())"),
            }
        )
    )


def summarize_unmet_searches(outcomes: DataFrame) -> DataFrame:
    """Count total, unmet and rescued requests and affected customers per tenant and search term with an unmet request."""
    return (
        outcomes.filter("tenant IS NOT NULL")
        .groupBy("tenant", expr("trim(regexp_replace(query, ' +', ' ')) AS term"))
        .agg(
            count("*").alias("n_calls"),
            count_if("is_unmet").alias("n_unmet"),
            count_if("is_rescued").alias("n_rescued"),
            expr("count(DISTINCT IF(is_unmet, customer_id, NULL)) AS n_customers"),
        )
        .filter("n_unmet > 0")
    )


def _fingerprint(*columns: str) -> Column:
    """Hash columns whose values may be long or null into a compact, non-null key."""
    return unhex(sha2(to_json(struct(*columns)), 224))


def _prepare_index_and_tiling(
    requests: DataFrame,
    search_col: str,
    tables: Tables,
    stored_index: SearchIndex | None,
) -> tuple[SearchIndex, Tiling]:
    """Return the index and tiling for requests whose searches are identified by ``search_col`` and the context keys."""
    index, searches = run_concurrently(
        tables.spark,
        lambda: get_index_for_requests(requests, tables, stored_index),
        lambda: get_distinct_searches(requests, search_col, *CONTEXT_KEYS),
    )
    return index, Tiling(searches, index.stock)


def _with_product_details(
    pages: DataFrame, index: SearchIndex, companies: DataFrame
) -> DataFrame:
    # Looking up the name again is cheaper than carrying it through the upstream shuffles.
    details = index.products.select(
        *PRODUCT_KEY, "name", "category", "brand", "image", "prices"
    )
    enriched_pages = with_list_price(
        skew_join(pages.drop("search_id", "name"), details, PRODUCT_KEY), companies
    )
    floored_stock = floor("stock").cast("bigint")
    return enriched_pages.withColumn("stock", floored_stock)
