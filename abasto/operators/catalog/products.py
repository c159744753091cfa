"""Enrich products with customer-facing names, classifications, prices and images."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, count, expr, get, lit

from abasto.functions.money import round_to_cents, total
from abasto.operators.joins import join_settings
from abasto.settings import DEFAULT_TAX_RATE
from abasto.sources.schemas import PRODUCT_KEY, STOCK_KEY

_ACTIVE_IMAGE_URLS = "filter(images, i -> i.active = 'S' AND i.url IS NOT NULL).url"
# One tuple per dimension: (output column, company lookup column, product code column).
_DIMENSION_LOOKUPS = [
    ("category", "categories", "category_id"),
    ("brand", "brands", "brand_id"),
    ("own_unit", "units", "unit_id"),
]


def compute_stock_levels(inventory: DataFrame) -> DataFrame:
    """Aggregate ``stock`` and ``n_lots`` per store and SKU. No stock is reserved for open carts."""
    return inventory.groupBy(*STOCK_KEY).agg(
        count("*").alias("n_lots"), total("qty").alias("stock")
    )


def current_image() -> Column:
    return expr(f"array_min({_ACTIVE_IMAGE_URLS}) AS image")


def image_count() -> Column:
    return expr(f"size({_ACTIVE_IMAGE_URLS}) AS n_images")


def selling_prices() -> Column:
    """Return a product's positive prices, sorted by price list and unit. Each list's first entry is its selling price."""
    return expr("sort_array(filter(prices, p -> p.price > 0))")


def price_for_list(prices: Column, list_id: Column) -> Column:
    """Return the :func:`selling_prices` entry for a price list, or null. There is no fallback to another list."""
    return get(prices, (array_position(prices["list_id"], list_id) - 1).cast("int"))


def apply_tax(price_col: str) -> Column:
    """Apply the row's ``tax_rate`` to a price and round to two decimal places."""
    return round_to_cents(
        col(price_col) * (coalesce("tax_rate", lit(DEFAULT_TAX_RATE)) + 1)
    )


def filter_active_products(products: DataFrame) -> DataFrame:
    return products.filter("active = 'S'")


def get_list_prices(products: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the net and gross selling price of each product on every price list where it has one."""
    price_entries = (
        join_settings(products, companies.select("tenant", "tax_rate"))
        .select(*PRODUCT_KEY, "tax_rate", selling_prices().alias("prices"))
        .selectExpr(
            "*",
            "inline(filter(prices, (p, i) -> NOT get(prices, i - 1).list_id <=> p.list_id))",
        )
    )
    gross_price = apply_tax("price").alias("gross_price")
    return price_entries.select(
        "tenant", "sku", "list_id", "unit_id", "price", gross_price
    )


def enrich_products(products: DataFrame, companies: DataFrame) -> DataFrame:
    """Look up each product's ``category``, ``brand`` and ``own_unit`` names and flag whether each code was found.

    Also adds ``image`` and ``search_text``, and filters ``prices`` to the selling prices.
    """
    lookups = companies.selectExpr(
        "tenant",
        *(_name_map_expr(lookup_col) for _, lookup_col, _ in _DIMENSION_LOOKUPS),
    )
    prepared_products = products.withColumns(
        {"prices": selling_prices(), "image": current_image()}
    )
    return (
        join_settings(prepared_products, lookups)
        .selectExpr(
            *PRODUCT_KEY,
            "name",
            "active",
            "profiles",
            "prices",
            "image",
            *(
                f"{lookup_col}[{code_col}] AS {name}"
                for name, lookup_col, code_col in _DIMENSION_LOOKUPS
            ),
            *(
                f"map_contains_key({lookup_col}, {code_col}) <=> true AS has_{name}"
                for name, lookup_col, code_col in _DIMENSION_LOOKUPS
            ),
        )
        .withColumn(
            "search_text",
            expr(
                "lower(concat(name, ' ', coalesce(category, ''), ' ', coalesce(brand, '')))"
            ),
        )
    )


def with_list_price(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the ``unit`` name and ``gross_price`` to enriched products, based on each row's ``list_id``."""
    return (
        join_settings(
            df, companies.selectExpr("tenant", "tax_rate", _name_map_expr("units"))
        )
        .withColumn("entry", price_for_list(col("prices"), col("list_id")))
        .withColumns(
            {
                "unit": expr("units[entry.unit_id]"),
                "gross_price": apply_tax("entry.price"),
            }
        )
        .drop("entry", "prices", "units", "tax_rate")
    )


def _name_map_expr(lookup_col: str) -> str:
    """Return a SQL expression that converts a company's array of (code, name) entries to a map."""
    return f"map_from_entries({lookup_col}) AS {lookup_col}"
