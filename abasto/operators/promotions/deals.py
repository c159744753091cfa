"""Promotion benefits per cart line: the tiers reached, the best discount and the best free-goods bonus.

Thresholds apply per line. A line earns at most one discount and one bonus, possibly from different promotions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, inline, lit, try_divide, when

from abasto.functions.money import to_money, percent_of
from abasto.operators.joins import skew_join
from abasto.operators.ordering import sort_aggregate
from abasto.operators.promotions.eligibility import PromotionBook
from abasto.sources.schemas import CUSTOMER_KEY, LINE_KEY
from abasto.sources.tables import customer_id_or_null

# Benefit types.
PERCENT_OFF = 1
FREE_GOODS = 2


def _best_bonus_expr(tier_condition: str) -> str:
    """Build SQL that picks the most free units, then the lowest SKU. Negating the quantity lets one minimum do both."""
    bonuses_expr = f"filter(benefits, b -> b.kind = {FREE_GOODS} AND b.free_qty > 0 AND t.per_each > 0 AND {tier_condition})"
    return f"array_min(transform({bonuses_expr}, b -> struct(-b.free_qty AS minus_qty, b.bonus_sku AS sku)))"


# A promotion's tiers in descending order, each with its best benefits; computed once per promotion.
# A discount without a tier applies to every tier. Free goods without a tier apply only to the highest tier that the
# line reaches, hence ``top_gift`` in addition to the tier's own ``gift``.
_TIER_MATCH_CONDITION = "coalesce(b.tier_id, t.tier_id) = t.tier_id"
SORTED_TIERS_EXPR = f"""
    transform(
        sort_array(transform(tiers, t -> struct(-t.min_value AS height, t.tier_id, t AS tier))).tier,
        t -> struct(
            t.tier_id, t.min_value, t.max_value, t.per_each, t.is_monetary,
            array_max(filter(benefits, b -> b.kind = {PERCENT_OFF} AND b.pct > 0 AND {_TIER_MATCH_CONDITION}).pct) AS pct,
            {_best_bonus_expr("b.tier_id = t.tier_id")} AS gift,
            {_best_bonus_expr(_TIER_MATCH_CONDITION)} AS top_gift)
    ) AS ladder
"""
_REACHED_TIERS_EXPR = """
    posexplode(filter(ladder, t ->
        IF(t.is_monetary, line_subtotal, qty) >= t.min_value
        AND coalesce(IF(t.is_monetary, line_subtotal, qty) <= t.max_value, true)
    )) AS (tier_rank, tier)
"""


def free_units(pivot_value: Column, per_each: Column, free_qty: Column) -> Column:
    """Return ``free_qty`` for every full ``per_each``, e.g. 2 free per 6 gives 4 for 13. The cast cannot overflow."""
    return (floor(try_divide(pivot_value, per_each)) * free_qty).cast("decimal(38,4)")


def get_sale_lines(
    lines: DataFrame, carts: DataFrame, book: PromotionBook
) -> DataFrame:
    """Return the SALE lines of known customers' carts, with the eligibility columns :func:`find_reached_tiers` needs."""
    located_carts = book.locate(
        carts.select("cart_id", "tenant", customer_id_or_null())
    )
    sale_lines = lines.filter("line_type = 'SALE'").select(
        *LINE_KEY, "sku", "qty", "line_subtotal"
    )
    return skew_join(sale_lines, located_carts, ["cart_id"])


def join_promotion_tiers(
    located_lines: DataFrame, book: PromotionBook, *promo_cols: str | Column
) -> DataFrame:
    """Join each row from ``book.locate`` to its SKU's eligible promotions and their sorted tiers (``ladder``)."""
    return book.eligible(
        located_lines, expr(SORTED_TIERS_EXPR), *promo_cols, by_sku=True
    )


def find_reached_tiers(
    located_lines: DataFrame, book: PromotionBook, *promo_cols: str | Column
) -> DataFrame:
    """Return a row per line, eligible promotion of its SKU and ``tier`` reached. May contain duplicates.

    ``pivot_value`` is the subtotal for a monetary tier and the quantity otherwise. ``tier_rank`` is 0 for the highest
    tier reached in the promotion. ``promo_cols`` are additional promotion columns to include.
    """
    return _explode_reached_tiers(
        join_promotion_tiers(located_lines, book, *promo_cols)
    )


def tier_offers(
    located_lines: DataFrame, book: PromotionBook, *promo_cols: str | Column
) -> DataFrame:
    """Return :func:`find_reached_tiers` rows with each tier's ``pct``, ``bonus_sku`` and ``bonus_units``; null if none."""
    return build_offers_from_tiers(
        join_promotion_tiers(
            located_lines, book, col("name").alias("note"), *promo_cols
        )
    )


def build_offers_from_tiers(lines: DataFrame) -> DataFrame:
    """Compute :func:`tier_offers` for lines that already have their sorted tiers (``ladder``)."""
    bonus = expr("IF(tier_rank = 0, tier.top_gift, tier.gift)")
    pivot_value = col("pivot_value")
    units = free_units(pivot_value, col("tier.per_each"), -bonus["minus_qty"])
    return _explode_reached_tiers(lines).withColumns(
        {
            "pct": col("tier.pct"),
            "bonus_sku": bonus["sku"],
            "bonus_units": when(units >= 1, units),
        }
    )


def apply_promotion_choices(
    offers: DataFrame, carts: DataFrame, book: PromotionBook
) -> DataFrame:
    """Keep only the chosen promotion's offers where a cart chose one for a SKU and is still eligible for it."""
    choices = carts.select(
        "cart_id", "tenant", customer_id_or_null(), inline("choices")
    )
    located_customers = book.locate(choices.select(*CUSTOMER_KEY).distinct())
    valid_choices = skew_join(
        choices,
        book.eligible(located_customers),
        ["promo_id", *CUSTOMER_KEY],
        "left_semi",
    )
    return (
        skew_join(
            offers,
            valid_choices.selectExpr("cart_id", "sku", "promo_id AS chosen"),
            ["cart_id", "sku"],
            "left",
        )
        .filter("chosen IS NULL OR chosen = promo_id")
        .drop("chosen")
    )


def select_best_deals(offers: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per line with an offer, holding its best ``discount`` and ``bonus``, either of which may be null.

    Discounts rank by highest percentage; bonuses by most free units, then lowest SKU. The lowest ``promo_id`` breaks ties.
    """
    discount_struct = "struct(-pct AS rank, promo_id, pct, note)"
    bonus_struct = "struct(-bonus_units AS rank, bonus_sku, promo_id, bonus_units)"
    return sort_aggregate(
        offers,
        [*LINE_KEY, *passthrough_cols],
        expr(f"min(IF(pct IS NULL, NULL, {discount_struct})) AS discount"),
        expr(f"min(IF(bonus_units IS NULL, NULL, {bonus_struct})) AS bonus"),
    )


def bonus_qty() -> Column:
    """Cast the units of a line's best ``bonus`` to the line quantity type, returning null on overflow."""
    return to_money(col("bonus.bonus_units")).alias("bonus_qty")


def build_discount_ledger(lines: DataFrame) -> DataFrame:
    """Build ledger rows for the lines with a ``pct`` discount from ``promo_id``. State ``P`` means pending."""
    return lines.filter("pct IS NOT NULL").select(
        *LINE_KEY,
        lit(1).alias("discount_seq"),
        "promo_id",
        "pct",
        percent_of(col("line_subtotal"), col("pct")).alias("amount"),
        "note",
        lit("P").alias("state"),
    )


def _explode_reached_tiers(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("*", _REACHED_TIERS_EXPR).withColumn(
        "pivot_value", expr("IF(tier.is_monetary, line_subtotal, qty)")
    )
