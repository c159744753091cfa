"""Audit and repair carts whose stored rows are inconsistent with each other or with the catalog."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from abasto.functions.money import multiply_money, zero_if_null, total
from abasto.functions.times import to_timestamp_ntz
from abasto.operators.carts.state import (
    ACTIVE,
    HEADER_TO_LINE_AMOUNTS,
    UNFINISHED_STATUSES,
    CartState,
    find_total_overflows,
    recompute_cart_totals,
    with_line_sums,
)
from abasto.operators.catalog.contexts import resolve_customer_contexts
from abasto.operators.catalog.products import filter_active_products, get_list_prices
from abasto.operators.changes import with_match_flag
from abasto.operators.joins import join_settings, skew_join
from abasto.settings import DEFAULT_LIST
from abasto.sources.schemas import CART_KEY, CUSTOMER_KEY, LINE_KEY, PRODUCT_KEY
from abasto.sources.tables import Tables, customer_id_or_null


def _validate_active_lines(
    carts: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the lines of active carts, with ``is_valid`` true if the SKU is an active product of the cart's tenant."""
    active_carts = carts.filter(col("status") == ACTIVE).select(
        *CART_KEY, "customer_id"
    )
    return with_match_flag(
        skew_join(lines, active_carts, ["cart_id"]),
        filter_active_products(products),
        PRODUCT_KEY,
        "is_valid",
    )


def orphan_lines(carts: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    return (
        _validate_active_lines(carts, lines, products)
        .filter("NOT is_valid")
        .drop("is_valid")
    )


def build_repair_report(
    carts: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Report, per active cart, how many lines a repair would remove and keep, and the totals of the kept lines."""
    validated_lines = _validate_active_lines(carts, lines, products)
    return with_line_sums(
        carts.filter(col("status") == ACTIVE).selectExpr(
            *CART_KEY, "total AS old_total"
        ),
        validated_lines.withColumns(
            {
                name: when(col("is_valid"), col(name))
                for name in HEADER_TO_LINE_AMOUNTS.values()
            }
        ),
        n_removed=count_if(~col("is_valid")),
        n_kept=count_if("is_valid"),
    ).select(*CART_KEY, "n_removed", "n_kept", "old_total", *HEADER_TO_LINE_AMOUNTS)


def repair_carts(state: CartState, orphans: DataFrame, as_of: date) -> CartState:
    """Delete orphan lines and their discount ledger rows, and recompute active cart totals without repricing."""
    lines = state.lines.join(orphans, LINE_KEY, "left_anti")
    is_active = col("status").eqNullSafe(ACTIVE)
    active_carts = state.carts.filter(is_active)
    carts = state.carts.filter(~is_active).unionByName(
        recompute_cart_totals(active_carts, lines, to_timestamp_ntz(as_of))
    )
    overflows = (
        state.overflows.filter("line_id IS NOT NULL")
        .join(orphans, LINE_KEY, "left_anti")
        .unionByName(
            state.overflows.filter("line_id IS NULL").join(
                active_carts, "cart_id", "left_anti"
            )
        )
        .unionByName(
            find_total_overflows(lines).join(active_carts, "cart_id", "left_semi")
        )
    )
    return CartState(
        carts, lines, state.discounts.join(orphans, LINE_KEY, "left_anti"), overflows
    )


def find_total_mismatches(carts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return carts whose header amounts differ from their line sums, and cart IDs that have lines but no header."""
    aggregates = {"n_lines": count("*")} | {
        name: total(name) for name in HEADER_TO_LINE_AMOUNTS.values()
    }
    line_sums = lines.groupBy("cart_id").agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    totals_match = " AND ".join(
        f"{header_col} <=> {line_col}"
        for header_col, line_col in HEADER_TO_LINE_AMOUNTS.items()
    )
    return (
        carts.select("cart_id", *HEADER_TO_LINE_AMOUNTS, lit(True).alias("has_header"))
        .join(line_sums, "cart_id", "full")
        .withColumns({name: zero_if_null(name) for name in aggregates})
        .filter(f"has_header IS NULL OR NOT ({totals_match})")
        .selectExpr(
            "cart_id",
            "IF(has_header, 'stale_totals', 'no_header') AS problem",
            "n_lines",
            *HEADER_TO_LINE_AMOUNTS,
            *HEADER_TO_LINE_AMOUNTS.values(),
        )
    )


def audit_prices(tables: Tables, default_list: str = DEFAULT_LIST) -> DataFrame:
    """Return SALE lines of unfinished orders whose price differs from the gross price on the customer's catalog list.

    Each row has the first applicable ``finding`` and a ``gap``: the amount overcharged (negative if undercharged).
    """
    companies = tables["companies"]
    customer_lists = resolve_customer_contexts(
        tables["customer_master"], companies, default_list
    ).select(*CUSTOMER_KEY, "catalog_list")
    carts = (
        tables["carts"]
        .filter(col("status").isin(*UNFINISHED_STATUSES))
        .select(*CART_KEY, customer_id_or_null())
    )
    carts = join_settings(
        skew_join(carts, customer_lists, CUSTOMER_KEY, "left"),
        companies.select("tenant", "base_list"),
    )
    carts = carts.selectExpr(*CART_KEY, "coalesce(catalog_list, base_list) AS list_id")
    sale_lines = skew_join(
        tables["cart_lines"].filter("line_type = 'SALE'"), carts, ["cart_id"]
    )
    finding_sql = """
        CASE WHEN price IS NULL THEN 'not_listed'
             WHEN coalesce(unit_price, 0) <= 0 THEN 'unpriced'
             WHEN unit_price = price THEN 'tax_missing'
             WHEN unit_price < gross_price THEN 'too_low'
             ELSE 'too_high' END AS finding
    """
    return (
        skew_join(
            sale_lines,
            get_list_prices(tables["products"], companies),
            [*PRODUCT_KEY, "list_id"],
            "left",
        )
        .filter("coalesce(unit_price != gross_price, true)")
        .selectExpr(
            *LINE_KEY,
            "tenant",
            "sku",
            "qty",
            "unit_price",
            "list_id",
            "gross_price",
            finding_sql,
        )
        .withColumn("gap", multiply_money(expr("unit_price - gross_price"), col("qty")))
    )
