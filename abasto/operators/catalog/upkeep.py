"""Idempotent back-office loads of prices and portfolios. Existing entries are never modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, inline, lit, min_by, struct, when

from abasto.functions.money import to_money
from abasto.operators.catalog.products import price_for_list, selling_prices
from abasto.operators.changes import Revision, append_array_entries
from abasto.operators.joins import skew_join
from abasto.settings import DEFAULT_UNIT
from abasto.sources.schemas import PRODUCT_KEY
from abasto.sources.scratch import materialize

_PRICE_FIELDS = ("list_id", "unit_id", "price", "factor")
_MISSING_PRICE_CONDITION = "NOT array_contains(prices.list_id, list_id)"


def insert_missing_prices(products: DataFrame, requests: DataFrame) -> Revision:
    """Insert the first supplied ``unit_price`` where a product has no entry on the list. The report has all prices."""
    supplied_prices = (
        requests.dropna(subset=["list_id", "unit_price"])
        .groupBy(*PRODUCT_KEY, "list_id")
        .agg(min_by("unit_price", "call_id").alias("price"))
    )
    missing_prices = supplied_prices.join(products, PRODUCT_KEY).filter(
        _MISSING_PRICE_CONDITION
    )
    updated_products, new_prices = _add_single_unit_prices(
        products, missing_prices, col("price")
    )
    existing_prices = products.select(
        "tenant", "sku", inline("prices"), lit(False).alias("is_new")
    )
    return Revision(
        updated_products,
        existing_prices.unionByName(new_prices.withColumn("is_new", lit(True))),
    )


def backfill_prices(
    products: DataFrame, requests: DataFrame, source_list: str
) -> Revision:
    """Fill missing prices on the requested list from ``source_list``, for the products in each requested portfolio."""
    targets = requests.select("profile_id", "tenant", "list_id").dropna().distinct()
    portfolio_products = products.select(
        *PRODUCT_KEY,
        "prices",
        price_for_list(selling_prices(), lit(source_list))["price"].alias(
            "source_price"
        ),
        explode("profiles").alias("profile_id"),
    ).filter("source_price IS NOT NULL")
    missing_prices = skew_join(
        portfolio_products, targets, ["profile_id", "tenant"]
    ).filter(_MISSING_PRICE_CONDITION)
    return _add_single_unit_prices(products, missing_prices, col("source_price"))


def enable_products(
    products: DataFrame, requests: DataFrame, source_list: str
) -> Revision:
    """Copy each requested product's ``source_list`` prices, per unit, to the target list and add it to the portfolio."""
    requested_products = skew_join(
        requests.select(*PRODUCT_KEY, "list_id", "profile_id").distinct(),
        products,
        PRODUCT_KEY,
    )
    price_additions = (
        requested_products.filter("list_id IS NOT NULL")
        .withColumn("source", explode("prices"))
        .filter((col("source.list_id") == source_list) & (col("source.price") > 0))
        .filter(
            "NOT exists(prices, p -> p.list_id = list_id AND p.unit_id = source.unit_id)"
        )
        .selectExpr(
            *PRODUCT_KEY,
            "'price' AS addition",
            "list_id",
            "source.unit_id",
            "source.price",
            "source.factor",
        )
    )
    portfolio_additions = requested_products.filter(
        "NOT array_contains(profiles, profile_id)"
    ).selectExpr(*PRODUCT_KEY, "'portfolio' AS addition", "profile_id")
    additions = price_additions.unionByName(
        portfolio_additions, allowMissingColumns=True
    ).select(
        "tenant",
        "sku",
        "addition",
        "list_id",
        "unit_id",
        "profile_id",
        "price",
        "factor",
    )
    additions = materialize(additions.distinct(), "product-additions")
    price_entry = when(col("addition") == "price", struct(*_PRICE_FIELDS))
    return Revision(
        append_array_entries(
            products,
            additions,
            PRODUCT_KEY,
            prices=price_entry,
            profiles=col("profile_id"),
        ),
        additions,
    )


def _add_single_unit_prices(
    products: DataFrame, missing_prices: DataFrame, price: Column
) -> Revision:
    new_prices = missing_prices.select(
        "tenant",
        "sku",
        "list_id",
        lit(DEFAULT_UNIT).alias("unit_id"),
        price.alias("price"),
        to_money(1).alias("factor"),
    )
    new_prices = materialize(new_prices.distinct(), "added-prices")
    return Revision(
        append_array_entries(
            products, new_prices, PRODUCT_KEY, prices=struct(*_PRICE_FIELDS)
        ),
        new_prices,
    )
