"""Jobs that run product and promotion searches, render result pages and report on unmatched queries.

By default, each job indexes the products of the stores in its requests. Pass the output of :func:`build_search_index`
as ``index`` to read those stores from a prebuilt index instead; products and stock are then a snapshot from build time.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from abasto.functions import text
from abasto.operators.catalog.index import (
    FOLDER_KEYS,
    SearchIndex,
    load_index,
    publish_index,
)
from abasto.operators.catalog.paging import group_by_page
from abasto.operators.catalog.search import (
    ProductSearch,
    summarize_pages,
    get_promotion_pages,
    summarize_unmet_searches,
)
from abasto.operators.chat import rendering
from abasto.operators.promotions.eligibility import PromotionBook
from abasto.operators.promotions.labels import COMPACT, DETAILED, Labeller
from abasto.settings import AS_OF, DEFAULT_LIST
from abasto.sources.scratch import new_scratch_path, scratch_scope, run_concurrently
from abasto.sources.store import VersionedStore
from abasto.sources.tables import Source, Tables, customer_id_or_null


def build_search_index(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    folders: int = 0,
    stock_only: bool = False,
) -> DataFrame:
    """Persist an index of all stores, shared by search and streaming jobs. Return row counts by table and tenant.

    ``folders`` is the number of partition directories per table; 0 derives it from the inventory size. With
    ``stock_only``, only the stock of the index under ``output`` is refreshed and its products are left unchanged.
    """
    with scratch_scope():
        store = VersionedStore(spark, output or new_scratch_path(spark, "search-index"))
        index = SearchIndex.stored(
            publish_index(Tables(spark, source), store, folders, stock_only)
        )
    index_tables = (
        getattr(index, name).select(lit(name).alias("table_name"), "tenant")
        for name in FOLDER_KEYS
    )
    return (
        reduce(DataFrame.union, index_tables)
        .groupBy("table_name", "tenant")
        .agg(count("*").alias("n_rows"))
    )


def search_products(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    as_of: date = AS_OF,
    default_list: str = DEFAULT_LIST,
    index: str | None = None,
) -> DataFrame:
    """Return a ranked page of the customer's catalog for each search, with tax-inclusive prices, stock and labels."""
    tables = Tables(spark, source, calls)
    labeller, pages = run_concurrently(
        spark,
        lambda: Labeller(
            PromotionBook.on(tables, as_of), tables["products"], DETAILED
        ).prepared(),
        lambda: _build_product_search(tables, default_list, index).pages(),
    )
    # Labelling materializes its input, which prevents Spark from pruning these unused columns.
    pages = pages.drop("query", "store", "list_id", "profile_id", "score", "has_more")
    return labeller.with_label(pages).select(
        "call_id",
        "position",
        "page",
        "total",
        "sku",
        "name",
        "category",
        "brand",
        "unit",
        "gross_price",
        "stock",
        "image",
        "promo_label",
        "hits",
        "is_exact",
    )


def search_promotions(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    as_of: date = AS_OF,
    default_list: str = DEFAULT_LIST,
    index: str | None = None,
) -> DataFrame:
    """Return a paginated list of the promoted products available to each requesting customer."""
    tables = Tables(spark, source, calls)
    requests = tables.calls(
        "search_promotions",
        customer_id_or_null(),
        "store",
        text.page_number("page").alias("page"),
    )
    labeller = Labeller(PromotionBook.on(tables, as_of), tables["products"], COMPACT)
    return get_promotion_pages(
        requests, tables, labeller, default_list, load_index(spark, index)
    ).select(
        "call_id",
        "position",
        "page",
        "total",
        "has_more",
        "sku",
        "name",
        "unit",
        "gross_price",
        "stock",
        "image",
        "promo_label",
    )


def search_tokens(
    spark: SparkSession, source: Source, *, calls: str | DataFrame | None = None
) -> DataFrame:
    """Return the singularized tokens used to match each search query."""
    requests = Tables(spark, source, calls).calls(
        "search_products", expr("lower(coalesce(input_text, '')) AS query")
    )
    return requests.select(
        "call_id", "query", text.tokenize_query("query").alias("tokens")
    )


def token_matches(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    default_list: str = DEFAULT_LIST,
    index: str | None = None,
) -> DataFrame:
    """Match each query's tokens against the customer's catalog, ignoring token order."""
    matches = _build_product_search(
        Tables(spark, source, calls), default_list, index
    ).token_matches()
    return matches.select("call_id", "sku", "n_tokens", "hits", "is_exact")


def phonetic_matches(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    default_list: str = DEFAULT_LIST,
    index: str | None = None,
) -> DataFrame:
    """Find the catalog products that phonetically match each query, as a fallback for misspellings."""
    matches = _build_product_search(
        Tables(spark, source, calls), default_list, index
    ).sound_matches()
    return matches.select("call_id", "sku", "score")


def search_result_pages(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    default_list: str = DEFAULT_LIST,
    index: str | None = None,
) -> DataFrame:
    """Return one row per search with its pagination state and match quality, including searches with no results."""
    search = _build_product_search(Tables(spark, source, calls), default_list, index)
    return summarize_pages(
        search.requests.select("call_id"), search.pages(), "call_id"
    ).select(
        "call_id",
        "n_found",
        "total",
        "page",
        "has_more",
        "next_page",
        "match_kind",
        "skus",
    )


def render_product_lists(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    as_of: date = AS_OF,
    default_list: str = DEFAULT_LIST,
    index: str | None = None,
) -> DataFrame:
    """Render each search page as a numbered chat list, with the promotions under each product."""
    pages = search_products(
        spark, source, calls=calls, as_of=as_of, default_list=default_list, index=index
    )
    return group_by_page(pages, "call_id").agg(
        rendering.render_product_list().alias("message")
    )


def render_product_cards(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    default_list: str = DEFAULT_LIST,
    index: str | None = None,
) -> DataFrame:
    """Render each search page as the message payload used to send product image cards."""
    pages = _build_product_search(
        Tables(spark, source, calls), default_list, index
    ).pages()
    return group_by_page(pages, "call_id").agg(
        count("*").cast("int").alias("n_cards"),
        rendering.product_cards().alias("message"),
    )


def unmet_searches(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    default_list: str = DEFAULT_LIST,
    index: str | None = None,
) -> DataFrame:
    """Report the search terms that had no token match in the customer's catalog."""
    return summarize_unmet_searches(
        _build_product_search(
            Tables(spark, source, calls), default_list, index
        ).outcomes()
    )


def _build_product_search(
    tables: Tables, default_list: str, index: str | None
) -> ProductSearch:
    page = text.page_number("page").alias("page")
    requests = tables.calls(
        "search_products", customer_id_or_null(), "store", "input_text", page
    )
    return ProductSearch(
        requests, tables, default_list, load_index(tables.spark, index)
    )
