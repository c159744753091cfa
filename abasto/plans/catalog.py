"""Catalog jobs: stock levels, prices and product availability per customer context."""

from pyspark.sql import DataFrame, SparkSession

from abasto.operators.catalog import contexts, products, shelves
from abasto.settings import DEFAULT_LIST
from abasto.sources.tables import Source, Tables, customer_id_or_null


def customer_contexts(
    spark: SparkSession, source: Source, *, default_list: str = DEFAULT_LIST
) -> DataFrame:
    """Resolve each customer's store, portfolio and price lists, applying fallbacks where needed."""
    return _resolve_contexts(Tables(spark, source), default_list)


def stock_on_hand(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate inventory lots into stock levels per store and product."""
    stock = products.compute_stock_levels(Tables(spark, source)["inventory"])
    return stock.selectExpr(
        "tenant", "store", "sku", "n_lots", "stock", "stock > 0 AS in_stock"
    )


def list_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the selling price per product and price list, before and after tax."""
    tables = Tables(spark, source)
    return products.get_list_prices(tables["products"], tables["companies"])


def product_images(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's card image (null if it has none) and its number of active images."""
    return Tables(spark, source)["products"].select(
        "tenant", "sku", products.current_image(), products.image_count()
    )


def sellable_catalog(
    spark: SparkSession, source: Source, *, default_list: str = DEFAULT_LIST
) -> DataFrame:
    """Build the catalog for each distinct customer context (store, price list and portfolio)."""
    tables = Tables(spark, source)
    return shelves.build_sellable_catalog(
        contexts.get_distinct_contexts(_resolve_contexts(tables, default_list)), tables
    )


def hidden_portfolio_products(
    spark: SparkSession, source: Source, *, default_list: str = DEFAULT_LIST
) -> DataFrame:
    """Report why portfolio products are excluded from their catalogs, to guide price loads and restocking."""
    tables = Tables(spark, source)
    return shelves.find_hidden_products(
        contexts.get_distinct_contexts(_resolve_contexts(tables, default_list)), tables
    )


def list_categories(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    default_list: str = DEFAULT_LIST
) -> DataFrame:
    """List each requesting customer's available categories with price ranges, ranked by descending product count."""
    tables = Tables(spark, source, calls)
    menus = shelves.build_category_menus(
        tables.calls("list_categories", customer_id_or_null()), tables, default_list
    )
    return menus.select(
        "call_id", "category", "position", "n_products", "min_price", "max_price"
    )


def _resolve_contexts(tables: Tables, default_list: str) -> DataFrame:
    return contexts.resolve_customer_contexts(
        tables["customer_master"], tables["companies"], default_list
    )
