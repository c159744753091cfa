"""Resolve the store, portfolio and price lists that determine each customer's catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit

from abasto.operators.joins import join_settings, skew_join
from abasto.settings import DEFAULT_LIST
from abasto.sources.schemas import CUSTOMER_KEY

# Customers with the same context share one catalog.
CONTEXT_KEYS = ["store", "list_id", "profile_id", "tenant"]


def route_store() -> Column:
    """Return the store of the customer's route with the lowest ID, ignoring routes without a store."""
    valid_routes_sql = (
        "filter(routes, r -> r.route_id IS NOT NULL AND r.store IS NOT NULL)"
    )
    return expr(
        f"array_min(transform({valid_routes_sql}, r -> struct(r.route_id, r.store))).store"
    )


def resolve_customer_contexts(
    customers: DataFrame,
    companies: DataFrame,
    default_list: str = DEFAULT_LIST,
    *passthrough_columns: str,
) -> DataFrame:
    """Resolve each customer's ``store``, ``profile_id``, ``catalog_list`` and ``recommend_list``.

    Searches and new carts use the customer's own price list if it is active, otherwise the default. Recommendations use
    the alternative list, treat a null ``active`` flag on that list as active, and fall back to the company's base list.
    """
    price_lists = companies.selectExpr(
        "tenant",
        "base_list",
        "filter(price_lists, l -> l.active = 'S').list_id AS active_lists",
        "filter(price_lists, l -> coalesce(l.active, 'S') = 'S').list_id AS usable_lists",
    )
    customer_list = expr("IF(array_contains(active_lists, list_id), list_id, NULL)")
    return join_settings(customers, price_lists).select(
        "tenant",
        "customer_id",
        route_store().alias("store"),
        expr(
            "array_min(filter(routes, r -> r.route_id IS NOT NULL)).profile_id AS profile_id"
        ),
        coalesce(customer_list, lit(default_list)).alias("catalog_list"),
        expr(
            "IF(active = 'S' AND array_contains(usable_lists, alt_list_id), alt_list_id, base_list) AS recommend_list"
        ),
        *passthrough_columns,
    )


def get_distinct_contexts(contexts: DataFrame) -> DataFrame:
    """Return the distinct contexts that have a store, with their customer count as ``n_customers``."""
    contexts_with_store = contexts.filter("store IS NOT NULL").withColumnRenamed(
        "catalog_list", "list_id"
    )
    return contexts_with_store.groupBy(*CONTEXT_KEYS).agg(
        count("*").alias("n_customers")
    )


def with_route_store(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Replace each row's ``store`` with its customer's route store, keeping the original value if there is none."""
    route_stores = customers.select(*CUSTOMER_KEY, route_store().alias("route_store"))
    joined = skew_join(df, route_stores, CUSTOMER_KEY, "left")
    return joined.withColumn("store", coalesce("route_store", "store")).drop(
        "route_store"
    )
