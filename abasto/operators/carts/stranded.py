"""Merge lines from a customer's older open carts into their latest pending cart."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from abasto.functions.times import to_timestamp_ntz, epoch_micros_sql
from abasto.operators.carts import lines
from abasto.operators.carts.state import (
    HEADER_TO_LINE_AMOUNTS,
    CartState,
    is_pending,
    is_unexpired,
    get_latest_cart_per_customer,
)
from abasto.operators.catalog.products import filter_active_products
from abasto.operators.changes import with_match_flag
from abasto.operators.joins import skew_join
from abasto.operators.ordering import balanced_block_id, with_row_number
from abasto.sources.schemas import CART_KEY, CUSTOMER_KEY, PRODUCT_KEY
from abasto.sources.scratch import materialize


def find_stranded_carts(carts: DataFrame, as_of: date) -> DataFrame:
    """Return unexpired pending carts other than the customer's latest, with the latest cart's ID as ``target_id``."""
    pending_carts = carts.filter(is_pending())
    target_carts = get_latest_cart_per_customer(pending_carts).selectExpr(
        *CUSTOMER_KEY, "cart_id AS target_id"
    )
    joined = skew_join(
        pending_carts.filter(is_unexpired(to_timestamp_ntz(as_of))),
        target_carts,
        CUSTOMER_KEY,
    )
    return joined.filter("cart_id != target_id").select(
        *CART_KEY, "created_at", "target_id"
    )


def merge_stranded_carts(
    state: CartState, source_carts: DataFrame, products: DataFrame, as_of: date
) -> tuple[CartState, DataFrame]:
    """Merge the source carts' lines into their targets, oldest cart first, and delete the sources. Does not reprice.

    Also returns a report with each source line's new ``line_id`` or the ``reason`` it was skipped. Bonus lines are
    never moved, since repricing regenerates them.
    """
    source_lines = skew_join(
        state.lines.drop("created_at", "tenant"), source_carts, ["cart_id"]
    )
    source_lines = materialize(
        with_match_flag(
            source_lines, filter_active_products(products), PRODUCT_KEY, "on_sale"
        ),
        "donor-lines",
    )
    block_id = balanced_block_id(
        source_lines, ["target_id"], epoch_micros_sql("created_at")
    )
    requests = with_row_number(
        source_lines,
        ["target_id"],
        block_id,
        ["created_at", "cart_id", "line_id"],
        "call_id",
    ).selectExpr(
        "call_id",
        "cart_id AS donor_id",
        "line_id AS donor_line_id",
        "target_id AS cart_id",
        "sku",
        "line_type",
        "qty",
        "unit_price",
        *HEADER_TO_LINE_AMOUNTS.values(),
        "CASE WHEN line_type = 'BONUS' THEN 'bonus_line' WHEN NOT on_sale THEN 'unknown_sku' END AS reason",
    )
    merged_lines, outcomes = lines.merge(
        state.lines,
        requests,
        created_at=to_timestamp_ntz(as_of),
        updated_at=to_timestamp_ntz(as_of),
    )
    report = outcomes.select(
        "donor_id", "donor_line_id", "cart_id", "line_id", "reason"
    )
    return (
        replace(state, lines=merged_lines).without(source_carts.select("cart_id")),
        report,
    )
