"""Repeat-purchase recommendations, and a backtest against subsequent purchases."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, when

from abasto.functions.times import to_timestamp_ntz, subtract_months
from abasto.operators.catalog.contexts import resolve_customer_contexts
from abasto.operators.catalog.products import price_for_list
from abasto.operators.catalog.shelves import in_stock, listable_products
from abasto.operators.customers.purchases import (
    PURCHASE_KEYS,
    most_bought_order,
    purchase_history,
    filter_recent_invoices,
    get_sold_lines,
)
from abasto.operators.joins import join_settings, skew_join
from abasto.operators.ordering import top_n_or_all_per_key, top_n_per_key
from abasto.settings import HISTORY_MONTHS, MAX_RECOMMENDATIONS
from abasto.sources.schemas import (
    CART_KEY,
    CUSTOMER_KEY,
    PRODUCT_KEY,
    STOCK_KEY,
    STORE_KEY,
)
from abasto.sources.scratch import materialize, run_concurrently
from abasto.sources.tables import Tables

_SHOPPER_KEYS = ["customer_id", "store", "list_id", "tenant"]
# Requests that match on these keys get the same recommendations. ``cart`` is an array of one id, or empty.
_REQUEST_CONTEXT_KEYS = [*_SHOPPER_KEYS, "cart"]
# Shoppers with more cart lines than this have their full history ranked separately, without a top-N limit.
TYPICAL_CART_LINES = 100


def recommend(
    requests: DataFrame,
    tables: Tables,
    as_of: date,
    top_n: int = MAX_RECOMMENDATIONS,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """For each request, return the customer's most-bought products that are in stock, priced and not in the cart.

    A customer's products are ranked once per store. A cart with ``n`` lines can exclude at most ``n`` of them, so
    only the first ``top_n + n`` ranks are considered for that cart.
    """
    requests = materialize(
        _resolve_request_context(requests, tables), "recommendation-requests"
    )
    invoices = filter_recent_invoices(tables["invoices"], as_of, months)
    invoices = skew_join(
        invoices, requests.select(*CUSTOMER_KEY).distinct(), CUSTOMER_KEY, "left_semi"
    )
    inventory = skew_join(
        tables["inventory"],
        requests.select(*STORE_KEY).distinct(),
        STORE_KEY,
        "left_semi",
    )
    history, stock = run_concurrently(
        tables.spark,
        lambda: materialize(
            purchase_history(get_sold_lines(invoices, tables["invoice_lines"])),
            "purchase-history",
        ),
        lambda: materialize(in_stock(inventory), "stock"),
    )

    in_stock_history = _intersect_history_with_stock(
        requests.select(*_SHOPPER_KEYS).distinct(), history, stock
    )
    offers = (
        skew_join(in_stock_history, listable_products(tables), PRODUCT_KEY)
        .filter("has_own_unit AND array_contains(lists, list_id)")
        .withColumn("price", price_for_list(col("prices"), col("list_id"))["price"])
    )
    large_cart_requests = requests.filter(col("n_in_cart") > TYPICAL_CART_LINES)
    ranked = top_n_or_all_per_key(
        offers,
        _SHOPPER_KEYS,
        most_bought_order(),
        top_n + TYPICAL_CART_LINES,
        large_cart_requests,
        "rank",
    )

    candidates = skew_join(
        requests.select(*_REQUEST_CONTEXT_KEYS, "n_in_cart").distinct(),
        ranked,
        _SHOPPER_KEYS,
    )
    candidates = candidates.filter(col("rank") <= col("n_in_cart") + top_n)
    cart_skus = (
        tables["cart_lines"].selectExpr("array(cart_id) AS cart", "sku").distinct()
    )
    not_in_cart = skew_join(candidates, cart_skus, ["sku", "cart"], "left_anti")
    return skew_join(
        requests,
        top_n_per_key(not_in_cart, _REQUEST_CONTEXT_KEYS, ["rank"], top_n),
        _REQUEST_CONTEXT_KEYS,
    ).selectExpr(
        "call_id",
        "position",
        "sku",
        "name",
        "category",
        "brand",
        "own_unit AS unit",
        "price",
        "stock",
        "image",
        "n_purchases",
        "last_purchase",
    )


def backtest(
    sold_lines: DataFrame,
    cutoff: date,
    until: date,
    top_n: int = MAX_RECOMMENDATIONS,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Recommend as of ``cutoff`` and compute the hit rate per tenant and position from repurchases before ``until``."""
    issued_at = col("issued_at")
    is_before_cutoff = issued_at < to_timestamp_ntz(cutoff)
    history = (
        sold_lines.filter(
            (issued_at >= subtract_months(cutoff, months))
            & (issued_at < to_timestamp_ntz(until))
        )
        .groupBy(*PURCHASE_KEYS)
        .agg(
            F.sum(when(is_before_cutoff, col("qty"))).alias("qty"),
            F.max(when(is_before_cutoff, issued_at)).alias("last_purchase"),
            bool_or(~is_before_cutoff).alias("is_hit"),
        )
        .filter("last_purchase IS NOT NULL")
    )
    return (
        top_n_per_key(history, CUSTOMER_KEY, most_bought_order(), top_n)
        .groupBy("tenant", "position")
        .agg(count("*").alias("n_recommended"), count_if("is_hit").alias("n_hits"))
        .withColumn("hit_rate", expr("n_hits / n_recommended"))
    )


def _resolve_request_context(requests: DataFrame, tables: Tables) -> DataFrame:
    """Resolve each request's cart, store and price list, and drop requests that lack a required value."""
    carts = tables["carts"].selectExpr(
        *CART_KEY, "store AS cart_store", "array(cart_id) AS cart"
    )
    carts = carts.join(
        tables["cart_lines"].groupBy("cart_id").count(), "cart_id", "left"
    )
    price_lists = resolve_customer_contexts(
        tables["customer_master"], tables["companies"]
    ).select(*CUSTOMER_KEY, "recommend_list")
    enriched_requests = skew_join(
        skew_join(requests, carts, CART_KEY, "left"), price_lists, CUSTOMER_KEY, "left"
    )
    return (
        join_settings(
            enriched_requests, tables["companies"].select("tenant", "base_list")
        )
        .selectExpr(
            "call_id",
            *CUSTOMER_KEY,
            "coalesce(store, cart_store) AS store",
            "coalesce(recommend_list, base_list) AS list_id",
            "coalesce(cart, array()) AS cart",
            "coalesce(count, 0) AS n_in_cart",
        )
        .dropna()
    )


def _intersect_history_with_stock(
    shoppers: DataFrame, history: DataFrame, stock: DataFrame
) -> DataFrame:
    """Intersect each customer's history with their store's stock, joining the smaller of the two first.

    A counter-sales account has bought the tenant's entire catalog and has requests at every store. Always joining its
    history first would make the intermediate result grow quadratically.
    """
    history_sizes = history.groupBy(*CUSTOMER_KEY).agg(count("*").alias("n_bought"))
    stock_sizes = stock.groupBy(*STORE_KEY).agg(count("*").alias("n_stocked"))
    shopper_sizes = skew_join(
        skew_join(shoppers, history_sizes, CUSTOMER_KEY), stock_sizes, STORE_KEY
    )
    history_first = skew_join(
        skew_join(shopper_sizes.filter("n_bought <= n_stocked"), history, CUSTOMER_KEY),
        stock,
        STOCK_KEY,
    )
    stock_first = skew_join(
        skew_join(shopper_sizes.filter("n_bought > n_stocked"), stock, STORE_KEY),
        history,
        PURCHASE_KEYS,
    )
    return history_first.unionByName(stock_first)
