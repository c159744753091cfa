"""Customer jobs: identification, purchase history and product recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from abasto.functions.times import get_holdout_period
from abasto.operators.customers import identity, profiles, purchases, recommendations
from abasto.settings import AS_OF, HISTORY_MONTHS, HOLDOUT_DAYS, MAX_RECOMMENDATIONS
from abasto.sources.tables import Source, Tables, customer_id_or_null


def identify_customers(
    spark: SparkSession, source: Source, *, calls: str | DataFrame | None = None
) -> DataFrame:
    """Resolve each customer code or phone number to a customer ID, without reading invoices."""
    tables = Tables(spark, source, calls)
    resolved = identity.resolve_customer_id(
        tables.calls("identify", "input_text"), "input_text", tables["customer_master"]
    )
    return resolved.select("call_id", "tenant", "customer_id")


def customer_profiles(
    spark: SparkSession, source: Source, *, calls: str | DataFrame | None = None
) -> DataFrame:
    """Identify customers by code or phone and return their order statistics and favourite product."""
    tables = Tables(spark, source, calls)
    return profiles.build_customer_profiles(
        tables.calls("identify", "input_text"), tables
    )


def customer_order_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's order count, last purchase time and returning-customer flag."""
    tables = Tables(spark, source)
    stats = purchases.with_order_stats(tables["customer_master"], tables["invoices"])
    return stats.select(
        "tenant", "customer_id", "n_orders", "last_purchase", "is_returning"
    )


def favourite_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's most-purchased product across all their invoices."""
    tables = Tables(spark, source)
    return purchases.get_favourite_products(
        tables["invoices"],
        tables["invoice_lines"],
        tables["products"],
        tables["companies"],
    )


def purchase_history(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Aggregate purchases by customer and product over the last ``months`` months."""
    tables = Tables(spark, source)
    invoices = purchases.filter_recent_invoices(tables["invoices"], as_of, months)
    return purchases.purchase_history(
        purchases.get_sold_lines(invoices, tables["invoice_lines"])
    )


def order_quantity_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate order quantity quantiles per product, as a guide for setting promotion tiers."""
    return purchases.compute_quantity_quantiles(Tables(spark, source)["invoice_lines"])


def recommend_products(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    as_of: date = AS_OF,
    top: int = MAX_RECOMMENDATIONS,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Recommend each requesting customer's most-purchased products that are in stock, priced and not in the cart."""
    tables = Tables(spark, source, calls)
    requests = tables.calls("recommend", customer_id_or_null(), "store", "cart_id")
    return recommendations.recommend(requests, tables, as_of, top, months)


def recommendation_backtest(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    holdout_days: int = HOLDOUT_DAYS,
    top: int = MAX_RECOMMENDATIONS,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Measure the hit rate of most-purchased recommendations on a holdout of the last ``holdout_days`` days."""
    tables = Tables(spark, source)
    sold_lines = purchases.get_sold_lines(tables["invoices"], tables["invoice_lines"])
    return recommendations.backtest(
        sold_lines, *get_holdout_period(as_of, holdout_days), top, months
    )
