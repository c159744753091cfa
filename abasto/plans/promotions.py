"""Promotion jobs: eligibility, discounts and bonuses, display labels and cost reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from abasto.operators.customers.purchases import filter_recent_invoices, get_sold_lines
from abasto.operators.promotions import (
    deals,
    eligibility,
    hierarchy,
    labels,
    previews,
    reports,
)
from abasto.operators.promotions.eligibility import PromotionBook
from abasto.settings import AS_OF, HISTORY_MONTHS, MAX_HIERARCHY_DEPTH
from abasto.sources.schemas import LINE_KEY, PROMOTION_KEY
from abasto.sources.tables import Source, Tables, customer_id_or_null


def hierarchy_ancestors(
    spark: SparkSession, source: Source, *, max_depth: int = MAX_HIERARCHY_DEPTH
) -> DataFrame:
    """Resolve every active geography and segment node to the ancestors used for promotion targeting."""
    return hierarchy.ancestors(Tables(spark, source)["hierarchy_nodes"], max_depth)


def hierarchy_defects(
    spark: SparkSession, source: Source, *, max_depth: int = MAX_HIERARCHY_DEPTH
) -> DataFrame:
    """Audit the hierarchies for cycles, missing parents, excess depth and inactive nodes, which break targeting."""
    return hierarchy.find_hierarchy_defects(
        Tables(spark, source)["hierarchy_nodes"], max_depth
    )


def active_promotion_ranges(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """List the active promotions, with the quantity range and free-goods step shown in their labels."""
    promotions = eligibility.filter_active_promotions(
        Tables(spark, source)["promotions"], as_of
    )
    return labels.with_tier_ranges(promotions).select(
        *PROMOTION_KEY, "lo", "hi", "per_each"
    )


def eligible_promotions(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the customer-promotion pairs that are eligible for cart pricing."""
    return eligibility.get_eligible_pairs(
        PromotionBook.on(Tables(spark, source), as_of)
    )


def displayable_promotions(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the customer-promotion pairs that can be displayed in search results."""
    return eligibility.get_displayable_pairs(
        PromotionBook.on(Tables(spark, source), as_of)
    )


def match_tiers(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Find every quantity or monetary tier that each cart line qualifies for in its customer's promotions."""
    return _select_distinct_tiers(
        deals.find_reached_tiers(*_load_sale_lines(Tables(spark, source), as_of))
    )


def best_tiers(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Find the highest tier that each cart line qualifies for in each of its customer's promotions."""
    return _select_distinct_tiers(
        deals.find_reached_tiers(
            *_load_sale_lines(Tables(spark, source), as_of)
        ).filter("tier_rank = 0")
    )


def best_discounts(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the discount ledger: the single highest percentage discount per cart line, with its amount."""
    best_deals = deals.select_best_deals(
        deals.tier_offers(*_load_sale_lines(Tables(spark, source), as_of)),
        "line_subtotal",
    )
    return deals.build_discount_ledger(
        best_deals.select(*LINE_KEY, "line_subtotal", "discount.*")
    )


def best_bonuses(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the free goods that each cart line earns from its best offer.

    If the earned units overflow the quantity type, the row is kept with a null ``bonus_qty``.
    """
    offers = deals.tier_offers(*_load_sale_lines(Tables(spark, source), as_of)).filter(
        "bonus_units IS NOT NULL"
    )
    return deals.select_best_deals(offers).select(
        *LINE_KEY, "bonus.promo_id", "bonus.bonus_sku", deals.bonus_qty()
    )


def preview_cart_promotions(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Preview the benefits of each eligible promotion for every cart line, at the line's highest qualifying tier."""
    tables = Tables(spark, source)
    return previews.preview_lines(*_load_sale_lines(tables, as_of), tables["products"])


def preview_sku_promotions(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    as_of: date = AS_OF
) -> DataFrame:
    """Preview a customer's promotion benefits for a product and quantity before it is added to a cart."""
    tables = Tables(spark, source, calls)
    requests = tables.calls("preview_sku", customer_id_or_null(), "sku", "qty")
    return previews.preview_requests(
        requests, PromotionBook.on(tables, as_of), tables["products"]
    )


def preview_applied_gaps(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Find the cart lines whose previewed discount or bonus differs from the one applied by pricing."""
    return previews.find_preview_mismatches(
        *_load_sale_lines(Tables(spark, source), as_of)
    )


def promo_labels_detailed(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the multi-line promotion label shown in search results, per customer and product."""
    tables = Tables(spark, source)
    return labels.Labeller(
        PromotionBook.on(tables, as_of), tables["products"], labels.DETAILED
    ).all_labels()


def promo_labels_compact(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the compact promotion label shown in the promotion list, per customer and product."""
    tables = Tables(spark, source)
    return labels.Labeller(
        PromotionBook.on(tables, as_of), tables["products"], labels.COMPACT
    ).all_labels()


def promotion_cost_report(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Report each promotion's projected cost across all carts, and how often it matches but is not applied."""
    return reports.build_cost_report(*_load_sale_lines(Tables(spark, source), as_of))


def promotion_reach_estimate(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    months: int = HISTORY_MONTHS
) -> DataFrame:
    """Count the customers eligible for each promotion, and how many of them already buy its products."""
    tables = Tables(spark, source)
    purchases = get_sold_lines(
        filter_recent_invoices(tables["invoices"], as_of, months),
        tables["invoice_lines"],
    )
    return reports.build_reach_report(PromotionBook.on(tables, as_of), purchases)


def shown_not_applied_promotions(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Find the promotions displayed in search results to customers who are ineligible for them in cart pricing."""
    return reports.find_displayed_but_ineligible(
        PromotionBook.on(Tables(spark, source), as_of)
    )


def _load_sale_lines(tables: Tables, as_of: date) -> tuple[DataFrame, PromotionBook]:
    promotion_book = PromotionBook.on(tables, as_of)
    return (
        deals.get_sale_lines(tables["cart_lines"], tables["carts"], promotion_book),
        promotion_book,
    )


def _select_distinct_tiers(tier_matches: DataFrame) -> DataFrame:
    tiers = tier_matches.select(
        *LINE_KEY,
        "promo_id",
        "tier.tier_id",
        "pivot_value",
        "tier.min_value",
        "tier.max_value"
    )
    return tiers.distinct()
