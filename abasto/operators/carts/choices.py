"""Validate and apply customers' promotion choices for the products in their carts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, when

from abasto.operators.carts.state import ACTIVE, get_latest_cart_per_customer
from abasto.operators.joins import skew_join
from abasto.sources.schemas import CUSTOMER_KEY

CHOOSE_PROMO = "choose_promo"
CLEAR_PROMO = "clear_promo"


def validate_choice_requests(requests: DataFrame, carts: DataFrame) -> DataFrame:
    """Add ``ok`` and either the ``cart_id`` of the customer's latest active cart or the rejection ``reason``."""
    active_carts = get_latest_cart_per_customer(
        carts.filter(col("status") == ACTIVE)
    ).select(*CUSTOMER_KEY, "cart_id")
    reason = expr(f"""
        CASE WHEN cart_id IS NULL THEN 'no_active_cart'
             WHEN tool = '{CHOOSE_PROMO}' AND (sku IS NULL OR promo_id IS NULL) THEN 'incomplete_choice' END
    """)
    return skew_join(requests, active_carts, CUSTOMER_KEY, "left").withColumns(
        {
            "ok": reason.isNull(),
            "reason": reason,
            "cart_id": when(reason.isNull(), col("cart_id")),
        }
    )


def merge_choices(carts: DataFrame, accepted_requests: DataFrame) -> DataFrame:
    """Merge accepted requests into the stored choices, recording the originating call ID in ``set_by``.

    The latest entry per cart and SKU is kept, unless it is a removal or a later request cleared all the cart's choices.
    """
    stored_choices = carts.select(
        "cart_id", inline("choices"), lit(True).alias("is_set")
    )
    updates = accepted_requests.filter("sku IS NOT NULL").selectExpr(
        "cart_id",
        "sku",
        "promo_id",
        f"tool = '{CHOOSE_PROMO}' AS is_set",
        "call_id AS set_by",
    )
    cleared_carts = (
        accepted_requests.filter("sku IS NULL")
        .groupBy("cart_id")
        .agg(F.max("call_id").alias("cleared_by"))
    )
    latest_choices = (
        stored_choices.unionByName(updates, allowMissingColumns=True)
        .groupBy("cart_id", "sku")
        .agg(expr("max(struct(set_by, is_set, promo_id)) AS last"))
    )
    return (
        skew_join(latest_choices, cleared_carts, ["cart_id"], "left")
        .filter("last.is_set AND (cleared_by IS NULL OR last.set_by > cleared_by)")
        .select("cart_id", "sku", "last.promo_id", "last.set_by")
    )


def with_choices(carts: DataFrame, choices: DataFrame) -> DataFrame:
    """Overwrite each cart header's ``choices`` array with its rows in ``choices``, or an empty array if it has none."""
    choices_by_cart = choices.groupBy("cart_id").agg(
        expr("sort_array(collect_list(struct(sku, promo_id))) AS chosen")
    )
    joined = carts.join(choices_by_cart, "cart_id", "left")
    return joined.withColumn("choices", coalesce("chosen", array())).drop("chosen")
