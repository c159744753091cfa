"""Build store assortments and filter them to the products that each customer context can buy.

Each assortment row holds the product's price lists and portfolios as small arrays, so all contexts of a store share
one assortment and no per-context catalog has to be built.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    struct,
)

from abasto.operators.catalog.contexts import CONTEXT_KEYS, resolve_customer_contexts
from abasto.operators.catalog.products import (
    enrich_products,
    compute_stock_levels,
    with_list_price,
)
from abasto.operators.joins import skew_join
from abasto.settings import DEFAULT_LIST
from abasto.sources.schemas import CUSTOMER_KEY, PRODUCT_KEY, STOCK_KEY, STORE_KEY
from abasto.sources.tables import Tables

LISTABLE = "active = 'S' AND has_category AND has_brand"
IN_PORTFOLIO = "(profile_id IS NULL OR array_contains(profiles, profile_id))"
OFFERED = f"array_contains(lists, list_id) AND {IN_PORTFOLIO}"

SECTION = ["section", *STORE_KEY]
# Up to this many portfolios share a store's full assortment, since splitting it would cost more than it saves.
MAX_SHARING_PORTFOLIOS = 16


def in_stock(inventory: DataFrame) -> DataFrame:
    return compute_stock_levels(inventory).filter("stock > 0").drop("n_lots")


def listable_products(tables: Tables) -> DataFrame:
    """Return enriched products that are active and classified, with their price list IDs in ``lists``."""
    products = enrich_products(tables["products"], tables["companies"]).filter(LISTABLE)
    return products.withColumn("lists", array_distinct("prices.list_id"))


def build_store_assortments(tables: Tables) -> DataFrame:
    """Return one row per store and in-stock listable product."""
    return skew_join(
        in_stock(tables["inventory"]), listable_products(tables), PRODUCT_KEY
    )


def is_crowded_agg() -> Column:
    """Return the ``is_crowded`` aggregate: whether a store's approximate portfolio count exceeds the sharing limit."""
    return (approx_count_distinct("profile_id") > MAX_SHARING_PORTFOLIOS).alias(
        "is_crowded"
    )


def assign_store_sections(
    assortment: DataFrame, contexts: DataFrame, store_stats: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Add the ``section`` join key to both the assortment and the contexts.

    Most stores have a single section. A store with many portfolios gets one section per portfolio, plus a full section
    for contexts without a portfolio, which avoids a cross join of its portfolios and its stock.
    ``store_stats`` optionally holds each store's precomputed :func:`is_crowded_agg`. Both outputs get its columns.
    """
    store_stats = (
        contexts.groupBy(*STORE_KEY).agg(is_crowded_agg())
        if store_stats is None
        else store_stats
    )
    product_sections = "array_union(array(''), IF(is_crowded, CAST(profiles AS array<string>), array()))"
    context_section = (
        "IF(is_crowded AND profile_id IS NOT NULL, string(profile_id), '')"
    )
    return (
        skew_join(assortment, store_stats, STORE_KEY).withColumn(
            "section", explode(expr(product_sections))
        ),
        skew_join(contexts, store_stats, STORE_KEY).withColumn(
            "section", expr(context_section)
        ),
    )


def build_sellable_catalog(contexts: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per context and product that its customers can buy."""
    sellable = skew_join(
        *assign_store_sections(
            build_store_assortments(tables), contexts.select(*CONTEXT_KEYS)
        ),
        SECTION,
    ).filter(OFFERED)
    return with_list_price(sellable, tables["companies"]).select(
        "tenant",
        "store",
        "list_id",
        "profile_id",
        "sku",
        "name",
        "category",
        "brand",
        "unit",
        "gross_price",
        "stock",
        "image",
        "search_text",
    )


def find_hidden_products(contexts: DataFrame, tables: Tables) -> DataFrame:
    """Return the portfolio products missing from each context's catalog, with the first ``reason`` that applies."""
    portfolio_products = enrich_products(
        tables["products"], tables["companies"]
    ).selectExpr(
        *PRODUCT_KEY,
        "active <=> 'S' AS is_active",
        "has_category AND has_brand AS is_classified",
        "prices.list_id AS lists",
        "explode(array_distinct(profiles)) AS profile_id",
    )
    reason = expr("""
        CASE WHEN NOT is_active THEN 'inactive'
             WHEN NOT is_classified THEN 'unclassified'
             WHEN NOT array_contains(lists, list_id) THEN 'no_price'
             WHEN stock IS NULL THEN 'no_stock' END AS reason
    """)
    expected_products = skew_join(
        portfolio_products, contexts, ["profile_id", "tenant"]
    )
    return (
        skew_join(expected_products, in_stock(tables["inventory"]), STOCK_KEY, "left")
        .select(
            "tenant", "store", "list_id", "profile_id", "sku", reason, "n_customers"
        )
        .filter("reason IS NOT NULL")
    )


def build_category_menus(
    requests: DataFrame, tables: Tables, default_list: str = DEFAULT_LIST
) -> DataFrame:
    """Return one row per request and category available to its customer, with the product count and net price range.

    Every price entry is counted, so a product sold in two units counts twice. Each menu is built once per context.
    """
    categorized_products = (
        enrich_products(tables["products"], tables["companies"])
        .filter("active = 'S' AND category != ''")
        .select(*PRODUCT_KEY, "category", "profiles", "prices")
    )
    stocked_products = skew_join(
        in_stock(tables["inventory"]), categorized_products, PRODUCT_KEY
    )
    contexts = resolve_customer_contexts(
        tables["customer_master"], tables["companies"], default_list
    )
    requests = skew_join(
        requests, contexts.withColumnRenamed("catalog_list", "list_id"), CUSTOMER_KEY
    )
    requests = requests.withColumn("context", struct(*CONTEXT_KEYS))
    # Each window partition is small: at most one row per category of the company.
    rank_window = Window.partitionBy("context").orderBy(desc("n_products"), "category")
    menus = (
        skew_join(
            *assign_store_sections(
                stocked_products, requests.select(*CONTEXT_KEYS).distinct()
            ),
            SECTION,
        )
        .filter(IN_PORTFOLIO)
        .withColumn("entry", explode("prices"))
        .filter("entry.list_id = list_id")
        .withColumn("price", col("entry.price"))
        .groupBy(*CONTEXT_KEYS, "category")
        .agg(
            count("*").alias("n_products"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .select(
            struct(*CONTEXT_KEYS).alias("context"),
            "category",
            "n_products",
            "min_price",
            "max_price",
        )
        .withColumn("position", row_number().over(rank_window))
    )
    return skew_join(requests, menus, ["context"]).drop("context")
