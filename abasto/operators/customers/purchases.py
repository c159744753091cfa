"""Customer purchase history and order statistics.

Invoices are interpreted in two ways. Recommendations count every recorded sale, including voided ones.
Profiles count only invoices and lines with a status other than void, and omit the register from the join key.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    percentile_approx,
)

from abasto.functions.money import MONEY_SUM_TYPE
from abasto.functions.times import subtract_months
from abasto.operators.catalog.products import enrich_products
from abasto.operators.joins import skew_join
from abasto.operators.ordering import sort_aggregate, first_per_key
from abasto.sources.schemas import CUSTOMER_KEY, INVOICE_KEY, PRODUCT_KEY

PURCHASE_KEYS = ["customer_id", "sku", "tenant"]

# Status ``A`` marks a void invoice or line. Rows with a null status are filtered out too.
_VALID_INVOICE_CONDITION = "status != 'A'"
# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500


def filter_recent_invoices(invoices: DataFrame, as_of: date, months: int) -> DataFrame:
    return invoices.filter(col("issued_at") >= subtract_months(as_of, months))


def get_sold_lines(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines that have a SKU, with the ``customer_id`` and ``issued_at`` of their invoice."""
    headers = invoices.filter("customer_id IS NOT NULL").select(
        *INVOICE_KEY, "customer_id", "issued_at"
    )
    return skew_join(
        lines.filter("sku IS NOT NULL").select(*INVOICE_KEY, "sku", "qty"),
        headers,
        INVOICE_KEY,
    )


def purchase_history(sold_lines: DataFrame) -> DataFrame:
    """Aggregate total quantity, distinct transaction count and last purchase date per customer and product."""
    return sold_lines.groupBy("tenant", "customer_id", "sku").agg(
        F.sum("qty").cast(MONEY_SUM_TYPE).alias("qty"),
        count_distinct("tx_no").alias("n_purchases"),
        F.max("issued_at").alias("last_purchase"),
    )


def most_bought_order() -> list:
    return [desc_nulls_last("qty"), desc_nulls_last("last_purchase"), "sku"]


def with_order_stats(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add ``n_orders``, ``last_purchase`` and ``is_returning`` to a table with one row per customer."""
    stats = (
        invoices.filter(_VALID_INVOICE_CONDITION)
        .groupBy(*CUSTOMER_KEY)
        .agg(count("*").alias("n_orders"), F.max("issued_at").alias("last_purchase"))
    )
    return (
        customers.join(stats, CUSTOMER_KEY, "left")
        .fillna({"n_orders": 0})
        .withColumn("is_returning", expr("n_orders > 0"))
    )


def get_favourite_products(
    invoices: DataFrame, lines: DataFrame, products: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each customer's most-bought product, with the highest price they paid for it.

    A line counts once for every valid invoice with the same store and transaction number. Invoices are pre-aggregated
    by customer and transaction number, and each line is weighted by the invoice count.
    """
    transaction_keys = ["tx_no", "store", "tenant"]
    headers = (
        invoices.filter(f"{_VALID_INVOICE_CONDITION} AND customer_id IS NOT NULL")
        .groupBy(*transaction_keys, "customer_id")
        .agg(
            count("*").cast("int").alias("n_invoices"),
            F.max("issued_at").alias("issued_at"),
        )
    )
    purchases = sort_aggregate(
        skew_join(
            lines.filter(f"{_VALID_INVOICE_CONDITION} AND sku IS NOT NULL"),
            headers,
            transaction_keys,
        ),
        PURCHASE_KEYS,
        expr("sum(qty * n_invoices)").cast(MONEY_SUM_TYPE).alias("qty"),
        F.max("issued_at").alias("last_purchase"),
        F.max("price").alias("price"),
        F.max("description").alias("description"),
    )
    product_details = enrich_products(products, companies).select(
        *PRODUCT_KEY, "name", "category"
    )
    return skew_join(
        first_per_key(purchases, CUSTOMER_KEY, most_bought_order()),
        product_details,
        PRODUCT_KEY,
        "left",
    ).selectExpr(
        "tenant",
        "customer_id",
        "sku",
        "qty",
        "price",
        "coalesce(name, description) AS name",
        "category",
    )


def compute_quantity_quantiles(lines: DataFrame) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile of quantity per product, using mergeable sketches."""
    return (
        lines.filter(f"{_VALID_INVOICE_CONDITION} AND sku IS NOT NULL AND qty > 0")
        .groupBy(*PRODUCT_KEY)
        .agg(
            count("*").alias("n_lines"),
            percentile_approx("qty", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias("p"),
        )
        .selectExpr(
            "tenant", "sku", "n_lines", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )
