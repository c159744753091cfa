"""Preview promotion benefits for a customer before they are applied.

A preview lists every benefit of each promotion's highest reached tier. Pricing instead evaluates all reached tiers
and also grants benefits that have no tier. :func:`find_preview_mismatches` reports where the two disagree.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lit,
    transform,
    when,
)

from abasto.functions.money import to_money, zero_if_null, percent_of
from abasto.operators.catalog.products import current_image
from abasto.operators.joins import skew_join
from abasto.operators.promotions.deals import (
    FREE_GOODS,
    PERCENT_OFF,
    free_units,
    find_reached_tiers,
    tier_offers,
)
from abasto.operators.promotions.eligibility import PromotionBook
from abasto.sources.schemas import LINE_KEY


def preview_offers(
    located_lines: DataFrame,
    keys: Sequence[str],
    book: PromotionBook,
    products: DataFrame,
) -> DataFrame:
    """Return one row per line (identified by ``keys``), promotion and distinct benefit of the highest reached tier."""
    description = coalesce("public_description", "description").alias("description")
    kind = col("kind")
    per_each = col("tier.per_each")
    subtotal = col("line_subtotal")
    bonus_qty = when(
        (kind == FREE_GOODS) & (per_each > 0),
        free_units(col("pivot_value"), per_each, col("free_qty")),
    )
    discount = when(
        (kind == PERCENT_OFF) & (subtotal > 0), percent_of(subtotal, col("pct"))
    )
    offers = (
        find_reached_tiers(located_lines, book, "benefits", description)
        .filter("tier_rank = 0")
        .select("*", inline("benefits"))
        .filter("tier_id = tier.tier_id")
        .select(
            *keys,
            "promo_id",
            "kind",
            "pct",
            "bonus_sku",
            "free_qty",
            "description",
            "tier.min_value",
            "tier.max_value",
            "tier.per_each",
            to_money(bonus_qty.otherwise(0)).alias("bonus_qty"),
            discount.otherwise(to_money(0)).alias("discount_amount"),
        )
        .distinct()
    )
    bonus_products = products.select("sku", "tenant", "name", current_image()).toDF(
        "bonus_sku", "tenant", "bonus_name", "bonus_image"
    )
    enriched = skew_join(offers, bonus_products, ["bonus_sku", "tenant"], "left")
    return enriched.select(
        *(name for name in offers.columns if name != "tenant"),
        "bonus_name",
        "bonus_image",
    )


def preview_requests(
    requests: DataFrame, book: PromotionBook, products: DataFrame
) -> DataFrame:
    """Preview offers for a ``sku`` and ``qty`` not yet in a cart. There is no price, so all monetary amounts are 0."""
    lines = requests.withColumns(
        {"qty": zero_if_null("qty"), "line_subtotal": to_money(0)}
    )
    return preview_offers(book.locate(lines), ["call_id", "tenant"], book, products)


def preview_lines(
    located_lines: DataFrame, book: PromotionBook, products: DataFrame
) -> DataFrame:
    return preview_offers(located_lines, [*LINE_KEY, "tenant"], book, products)


def find_preview_mismatches(located_lines: DataFrame, book: PromotionBook) -> DataFrame:
    """Return lines whose best previewed discount percent or free quantity differs from what pricing applies."""

    def get_preview_values(kind: int, field: str) -> Column:
        tier_benefits = (
            f"filter(benefits, b -> b.kind = {kind} AND b.tier_id = tier.tier_id)"
        )
        return expr(f"IF(tier_rank = 0, {tier_benefits}.{field}, NULL)")

    def max_or_zero(value: Column | str, name: str) -> Column:
        return greatest(F.max(value), lit(0).cast("decimal(1,0)")).alias(name)

    per_each = expr("IF(tier.per_each > 0, tier.per_each, NULL)")
    preview_units = transform(
        get_preview_values(FREE_GOODS, "free_qty"),
        lambda qty: free_units(col("pivot_value"), per_each, qty),
    )
    return (
        tier_offers(located_lines, book, "benefits")
        .groupBy(*LINE_KEY, "sku")
        .agg(
            max_or_zero(
                array_max(get_preview_values(PERCENT_OFF, "pct")), "preview_pct"
            ),
            max_or_zero("pct", "applied_pct"),
            max_or_zero(array_max(preview_units), "preview_bonus"),
            max_or_zero("bonus_units", "applied_bonus"),
        )
        .filter("preview_pct != applied_pct OR preview_bonus != applied_bonus")
        .withColumns(
            {name: to_money(col(name)) for name in ("preview_bonus", "applied_bonus")}
        )
    )
