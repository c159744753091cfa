"""Reports for promotion managers: cost, customer reach, and promotions displayed to ineligible customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit

from abasto.functions.money import MONEY_SUM_TYPE, zero_if_null, percent_of
from abasto.operators.joins import repartition_before_explode
from abasto.operators.promotions.deals import select_best_deals, tier_offers
from abasto.operators.promotions.eligibility import PromotionBook
from abasto.sources.schemas import CUSTOMER_KEY, LINE_KEY
from abasto.sources.scratch import materialize

# Target number of customer-promotion pairs to deduplicate per task.
PAIRS_PER_TASK = 1 << 19


def build_cost_report(located_lines: DataFrame, book: PromotionBook) -> DataFrame:
    """Report each active promotion's matched lines, and the discounts and free units granted as the best deal."""
    offers = tier_offers(located_lines, book).select(
        *LINE_KEY,
        "customer_id",
        "line_subtotal",
        "promo_id",
        "pct",
        "note",
        "bonus_sku",
        "bonus_units"
    )
    offers = materialize(offers, "tier-offers")
    matched_lines = (
        offers.select(*LINE_KEY, "promo_id")
        .distinct()
        .join(select_best_deals(offers, "customer_id", "line_subtotal"), LINE_KEY)
        .withColumns(
            {
                "discount": expr("IF(discount.promo_id = promo_id, discount, NULL)"),
                "bonus": expr("IF(bonus.promo_id = promo_id, bonus, NULL)"),
            }
        )
    )
    # Aggregate by cart, then by customer, to get both distinct counts without collecting either set in one task.
    per_cart = matched_lines.groupBy("cart_id", "customer_id", "promo_id").agg(
        count("*").alias("n_matched"),
        count("discount").alias("n_discounted"),
        F.sum(percent_of(col("line_subtotal"), col("discount.pct"))).alias(
            "discount_total"
        ),
        count("bonus").alias("n_bonused"),
        F.sum("bonus.bonus_units").alias("free_units"),
    )
    metric_cols = per_cart.columns[3:]
    sums = [F.sum(name).alias(name) for name in metric_cols]
    is_applied = expr("n_discounted + n_bonused > 0")
    per_promotion = (
        per_cart.groupBy("customer_id", "promo_id")
        .agg(*sums, count_if(is_applied).alias("n_carts"))
        .groupBy("promo_id")
        .agg(
            *sums,
            F.sum("n_carts").alias("n_carts"),
            count_if(is_applied).alias("n_customers")
        )
    )
    report = _fill_missing_promotions(book, per_promotion)
    return report.withColumns(
        {
            name: col(name).try_cast(MONEY_SUM_TYPE)
            for name in ("discount_total", "free_units")
        }
    )


def build_reach_report(book: PromotionBook, purchases: DataFrame) -> DataFrame:
    """Count each active promotion's eligible customers, and how many of them have ``purchases`` of its SKUs.

    Customer-promotion pairs far outnumber customers or promotions and compress well, so Spark would put millions of
    them in each of a few partitions. The pairs are counted first and repartitioned according to that count.
    """
    eligible_pairs = book.eligible(book.audiences).selectExpr(
        "customer_id", "promo_id", "false AS buys"
    )
    located_purchases = book.locate(
        book.with_sieve(purchases.select("sku", *CUSTOMER_KEY).distinct())
    )
    buyer_pairs = book.eligible(located_purchases, by_sku=True).selectExpr(
        "customer_id", "promo_id", "true AS buys"
    )
    counts = (
        repartition_before_explode(
            eligible_pairs.unionByName(buyer_pairs),
            ["customer_id", "promo_id"],
            eligible_pairs.count() // PAIRS_PER_TASK + 1,
        )
        .groupBy("customer_id", "promo_id")
        .agg(bool_or("buys").alias("buys"))
        .groupBy("promo_id")
        .agg(count("*").alias("reach"), count_if("buys").alias("buyers"))
    )
    return _fill_missing_promotions(book, counts)


def find_displayed_but_ineligible(book: PromotionBook) -> DataFrame:
    """Return promotions that are displayed to at least one ineligible customer."""
    displayed = book.displayable(book.audiences).withColumn("is_eligible", lit(False))
    eligible = book.eligible(book.audiences).withColumn("is_eligible", lit(True))
    mismatches = (
        displayed.unionByName(eligible)
        .groupBy("customer_id", "promo_id")
        .agg(bool_or("is_eligible").alias("is_eligible"))
        .groupBy("promo_id")
        .agg(
            count("*").alias("n_shown"),
            count_if("is_eligible").alias("n_eligible"),
            expr("min(IF(is_eligible, NULL, customer_id)) AS first_customer"),
        )
        .filter("n_shown > n_eligible")
    )
    return mismatches.join(book.promotions, "promo_id").selectExpr(
        "promo_id",
        "tenant",
        "n_shown",
        "n_eligible",
        "n_shown - n_eligible AS n_gap",
        "IF(size(assignments) = 0, 'no_assignment', 'targets') AS reason",
        "first_customer",
    )


def _fill_missing_promotions(book: PromotionBook, metrics: DataFrame) -> DataFrame:
    """Return ``metrics`` for all active promotions, filling missing values with zero."""
    zero_filled = [
        zero_if_null(name).alias(name) for name in metrics.columns if name != "promo_id"
    ]
    return book.promotions.join(metrics, "promo_id", "left").select(
        "promo_id", "tenant", *zero_filled
    )
