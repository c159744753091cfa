"""Apply a batch of promotion changes as one release and measure its impact on carts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from abasto.functions.money import MONEY_SUM_TYPE, zero_if_null
from abasto.operators.carts.repricing import discounted
from abasto.operators.promotions import upkeep
from abasto.sources.schemas import CART_KEY, LINE_KEY
from abasto.sources.scratch import materialize

DEFINE, LINK, ASSIGN, EXTEND = TOOLS = (
    "define_promo",
    "link_promo",
    "assign_promo",
    "extend_promo",
)


def apply_release_calls(
    promotions: DataFrame, calls: DataFrame, start: date, end: date
) -> DataFrame:
    """Apply all ``calls`` to the promotions. New promotions start on ``start``; new and extended ones end on ``end``.

    New promotions are created last so that no other call can modify one by guessing its ID.
    """
    define_calls, link_calls, assign_calls, extend_calls = (
        calls.filter(col("tool") == tool) for tool in TOOLS
    )
    linked = upkeep.link_products(
        upkeep.extend(promotions, extend_calls, end).table, link_calls
    ).table
    assigned = upkeep.ensure_assignments(
        materialize(linked, "linked-promotions"), assign_calls
    ).table
    return upkeep.create(
        materialize(assigned, "assigned-promotions"),
        define_calls.drop("promo_id"),
        start,
        end,
    ).table


def compare_cart_deals(
    carts: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return each cart's total and free units under two sets of line deals, and the number of changed lines.

    Lines are compared by the benefits they receive, regardless of which promotion grants them.
    """

    def price_lines(line_deals: DataFrame, suffix: str) -> DataFrame:
        benefits = "struct(nvl2(pct, line_discounts, NULL), bonus_sku, bonus_units)"
        return discounted(line_deals).selectExpr(
            *LINE_KEY,
            f"line_total AS total_{suffix}",
            f"bonus_units AS bonus_{suffix}",
            f"{benefits} AS benefits_{suffix}",
        )

    amount_cols = ["total_before", "total_after", "bonus_before", "bonus_after"]
    cart_impact = (
        price_lines(before, "before")
        .join(price_lines(after, "after"), LINE_KEY)
        .groupBy("cart_id")
        .agg(
            *(F.sum(name).alias(name) for name in amount_cols),
            expr("count_if(NOT benefits_before <=> benefits_after) AS n_changed"),
        )
    )
    return carts.join(cart_impact, "cart_id", "left").select(
        *CART_KEY,
        *(
            zero_if_null(name).try_cast(MONEY_SUM_TYPE).alias(name)
            for name in amount_cols
        ),
        zero_if_null("n_changed").alias("n_changed"),
    )
