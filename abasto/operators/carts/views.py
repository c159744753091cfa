"""Read-only views of stored carts: lookups, summaries, documents and checkout links."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, try_divide, when

from abasto.functions.money import round_to_cents, zero_if_null
from abasto.functions.text import collect_sorted
from abasto.functions.times import to_timestamp_ntz
from abasto.operators.carts.state import (
    HEADER_TO_LINE_AMOUNTS,
    is_pending,
    is_unexpired,
    get_latest_cart_per_customer,
)
from abasto.operators.catalog.products import filter_active_products
from abasto.operators.joins import skew_join
from abasto.operators.ordering import balanced_block_id, with_row_number
from abasto.sources.schemas import CART_KEY, CUSTOMER_KEY, LINE_KEY, PRODUCT_KEY

_LINE_FIELDS = ["line_id", "sku", "line_type", "qty", "unit_price", "line_total"]
_DISPLAY_LINE_FIELDS = [
    "line_id",
    "sku",
    "name",
    "line_type",
    "qty",
    "unit_price",
    "line_total",
]
_DISPLAY_ORDER = [
    "coalesce(bonus_origin_line, line_id)",
    "line_type != 'SALE'",
    "line_id",
]


def read_carts(requests: DataFrame, carts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each requested cart's header with the requested line, or with all its lines if ``line_id`` is null."""
    header_columns = [
        "customer_id",
        "store",
        *HEADER_TO_LINE_AMOUNTS,
        "status",
        "created_at",
        "expires_at",
    ]
    matched_requests = skew_join(
        requests, carts.select(*CART_KEY, *header_columns), CART_KEY
    )
    single_line = skew_join(
        matched_requests.filter("line_id IS NOT NULL"), lines, LINE_KEY, "left"
    )
    single_line = single_line.withColumn(
        "line_id", expr("IF(line_type IS NULL, NULL, line_id)")
    )
    all_lines = _left_join_lines(
        matched_requests.filter("line_id IS NULL").drop("line_id"), lines, lines
    )
    return single_line.unionByName(all_lines).select(
        "call_id", *CART_KEY, *header_columns, *_LINE_FIELDS
    )


def display_amount_columns() -> dict[str, Column]:
    """Return the customer-facing ``subtotal``, ``discount`` and integer ``pct``, with the discount derived from the line total."""
    subtotal = round_to_cents(zero_if_null("qty") * zero_if_null("unit_price"))
    discount = round_to_cents(
        when(
            expr("line_type = 'SALE'"), subtotal - zero_if_null("line_total")
        ).otherwise(0)
    )
    pct = when(
        (subtotal > 0) & (discount > 0), F.round(try_divide(discount * 100, subtotal))
    ).otherwise(0)
    return {"subtotal": subtotal, "discount": discount, "pct": pct.try_cast("bigint")}


def display_order() -> Column:
    """Return a sort key that places each bonus line after its origin line."""
    return expr(f"struct({', '.join(_DISPLAY_ORDER)})")


def get_lines_with_product_names(
    carts: DataFrame, lines: DataFrame, products: DataFrame | None
) -> DataFrame:
    """Return the lines of ``carts`` with the active product's ``name``, or the SKU if it has none or ``products`` is None."""
    cart_lines = skew_join(lines, carts.select(*CART_KEY), ["cart_id"])
    if products is None:
        return cart_lines.withColumn("name", col("sku")).drop("tenant")
    named_lines = skew_join(
        cart_lines,
        filter_active_products(products).select(*PRODUCT_KEY, "name"),
        PRODUCT_KEY,
        "left",
    )
    return named_lines.withColumn("name", coalesce("name", "sku")).drop("tenant")


def with_delivery_address(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``delivery``: the customer's first active address in sort order, or null."""
    active_addresses_sql = (
        "filter(addresses, a -> a.active = 'S' AND a.address IS NOT NULL)"
    )
    delivery_addresses = customers.filter("customer_id != ''").selectExpr(
        *CUSTOMER_KEY,
        f"array_min(transform({active_addresses_sql}, a -> struct(a.address, a.municipality, a.province))) AS delivery",
    )
    return skew_join(carts, delivery_addresses, CUSTOMER_KEY, "left")


def build_summary_rows(
    headers: DataFrame, lines: DataFrame, stored_lines: DataFrame
) -> DataFrame:
    """Return one row per line with its header fields and display position; an empty cart gets one row at position 0."""
    block_id = balanced_block_id(stored_lines, ["cart_id"], *_DISPLAY_ORDER)
    numbered_lines = with_row_number(
        lines, ["cart_id"], block_id, [display_order()]
    ).select("cart_id", "position", *_DISPLAY_LINE_FIELDS)
    return _left_join_lines(headers, numbered_lines, stored_lines).select(
        "cart_id",
        zero_if_null("position").cast("int").alias("position"),
        "customer_id",
        "status",
        "total",
        *_DISPLAY_LINE_FIELDS,
        "delivery.*",
    )


def documents(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one nested row per cart with its ``header``, ``lines`` in display order and delivery ``address``."""
    line_struct = struct(*_DISPLAY_LINE_FIELDS, "bonus_origin_line")
    lines_by_cart = lines.groupBy("cart_id").agg(
        collect_sorted(display_order(), line_struct).alias("lines")
    )
    return headers.join(lines_by_cart, "cart_id", "left").select(
        "cart_id",
        struct(*(name for name in headers.columns if name != "delivery")).alias(
            "header"
        ),
        expr("coalesce(lines, array()) AS lines"),
        col("delivery").alias("address"),
    )


def get_live_carts(carts: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's latest cart that is pending, unexpired and has a positive total."""
    return get_latest_cart_per_customer(
        carts.filter(
            is_pending() & (col("total") > 0) & is_unexpired(to_timestamp_ntz(as_of))
        )
    )


def checkout_links(requests: DataFrame, carts: DataFrame, as_of: date) -> DataFrame:
    """Look up the live cart for each checkout URL in ``input_text``; if found, append ``mode=modify`` unless a mode is set."""
    return (
        skew_join(
            requests,
            get_live_carts(carts, as_of).select(*CUSTOMER_KEY, "cart_id"),
            CUSTOMER_KEY,
            "left",
        )
        .selectExpr(
            "call_id",
            "IF(input_text != '', cart_id, NULL) AS cart_id",
            "nullif(input_text, '') AS url",
        )
        .selectExpr(
            "call_id",
            "cart_id IS NOT NULL AS has_cart",
            "cart_id",
            "IF(cart_id IS NULL OR contains(url, 'mode='), url, url || '&mode=modify') AS url",
        )
    )


def _left_join_lines(
    headers: DataFrame, lines: DataFrame, stored_lines: DataFrame
) -> DataFrame:
    """Left join headers to lines as an inner plus an anti join, since Spark cannot split a left join's skewed right side."""
    empty_carts = skew_join(
        headers, stored_lines.select("cart_id").distinct(), ["cart_id"], "left_anti"
    )
    return skew_join(headers, lines, ["cart_id"]).unionByName(
        empty_carts, allowMissingColumns=True
    )
