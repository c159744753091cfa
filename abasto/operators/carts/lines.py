"""Add, patch and remove cart lines in batches. These operators do not reprice; the jobs do that once afterwards."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, min_by, when

from abasto.functions.money import (
    MONEY_TYPE,
    MONEY_LIMIT,
    AMOUNT_TOO_LARGE,
    exceeds_money_limit,
    to_money,
    zero_if_null,
)
from abasto.functions.times import to_timestamp_ntz
from abasto.operators.carts.replay import fold_by_key, oversized_requests
from abasto.operators.carts.state import HEADER_TO_LINE_AMOUNTS
from abasto.operators.catalog.products import filter_active_products
from abasto.operators.changes import Revision, apply_patches, with_match_flag
from abasto.operators.joins import skew_join
from abasto.operators.ordering import balanced_block_id, with_row_number
from abasto.sources.schemas import CART_KEY, LINE_KEY, PRODUCT_KEY
from abasto.sources.scratch import materialize

PATCHABLE = [
    "sku",
    "qty",
    "unit_price",
    "line_subtotal",
    "line_discounts",
    "line_total",
]

_ITEM_KEY = ["cart_id", "sku", "line_type"]


def validate_line_requests(
    requests: DataFrame, carts: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a rejection ``reason``, which is null if the tenant has the requested cart and an active product for the SKU."""
    flagged = with_match_flag(
        with_match_flag(requests, carts, CART_KEY, "has_cart"),
        filter_active_products(products),
        PRODUCT_KEY,
        "has_sku",
    )
    reason = expr(
        "CASE WHEN NOT has_cart THEN 'unknown_cart' WHEN NOT has_sku THEN 'unknown_sku' END"
    )
    return flagged.withColumn("reason", reason).drop("has_cart", "has_sku")


def merge(lines: DataFrame, requests: DataFrame, **audit_columns: Column) -> Revision:
    """Upsert validated requests: update the cart's first line with the same SKU and type, or append a new line.

    Quantities are summed and the latest price provided applies to the whole line, so requests are aggregated per cart,
    SKU and type before the join to the lines. ``line_type`` defaults to SALE. If a single request creates a line, any
    amounts it provides are preserved. New lines also get the columns in ``audit_columns``.

    The outcomes give each request's ``line_id`` or rejection ``reason``. A request that would overflow its line, given
    the preceding requests, is rejected individually and has no effect.
    """
    defaults = {"line_type": lit("SALE")} | dict.fromkeys(
        HEADER_TO_LINE_AMOUNTS.values(), lit(None).cast(MONEY_TYPE)
    )
    requests = requests.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in requests.columns
        }
    )
    requests = _reject_overflowing_requests(lines, requests)
    items = materialize(
        _merge_item_requests(lines, requests.filter("reason IS NULL")), "merged-items"
    )
    updates = items.filter("NOT overflows AND line_id IS NOT NULL")

    new_items = items.filter("NOT overflows AND line_id IS NULL")
    new_items = with_row_number(
        new_items,
        ["cart_id"],
        balanced_block_id(new_items, ["cart_id"], "first_call"),
        ["first_call"],
    )
    max_line_ids = lines.groupBy("cart_id").agg(F.max("line_id").alias("last_line"))
    inserts = skew_join(new_items, max_line_ids, ["cart_id"], "left")
    inserts = inserts.withColumn(
        "line_id", expr("coalesce(last_line, 0) + position")
    ).select(items.columns)
    inserts = materialize(inserts, "appended-items")

    item_line_ids = updates.union(inserts).select(*_ITEM_KEY, "line_id")
    outcomes = skew_join(requests, item_line_ids, _ITEM_KEY, "left").withColumns(
        {
            "line_id": expr("IF(reason IS NULL, line_id, NULL)"),
            "reason": coalesce("reason", when(isnull("line_id"), AMOUNT_TOO_LARGE)),
        }
    )
    existing_lines = lines.join(updates, LINE_KEY, "left_anti").unionByName(
        updates.select(lines.columns)
    )
    new_lines = inserts.select(lines.columns).withColumns(audit_columns)
    return Revision(
        existing_lines.unionByName(new_lines, allowMissingColumns=True), outcomes
    )


def patch(
    lines: DataFrame,
    carts: DataFrame,
    patches: DataFrame,
    as_of: date,
    applied: DataFrame | None = None,
) -> Revision:
    """Apply the non-null fields of each patch to its line. As with header patches, no amounts are recomputed."""
    patches = with_match_flag(patches, carts, CART_KEY, "has_cart")
    outcomes = with_match_flag(patches, lines, LINE_KEY, "has_line")
    outcomes = outcomes.withColumn(
        "rows_affected", expr("int(has_cart AND has_line)")
    ).drop("has_cart", "has_line")
    return Revision(
        apply_patches(
            lines,
            patches.filter("has_cart"),
            LINE_KEY,
            PATCHABLE,
            to_timestamp_ntz(as_of),
            applied,
        ),
        outcomes,
    )


def remove(lines: DataFrame, carts: DataFrame, requests: DataFrame) -> Revision:
    """Delete lines by ``line_id`` if given, else by ``sku`` (including their bonus lines), else all lines in the cart.

    Each line is exploded into the few selectors that match it, which reduces the three cases to a single equi-join.
    The outcomes report, per call, whether the cart exists (``ok``) and how many stored lines matched.
    """
    requests = with_match_flag(requests, carts, CART_KEY, "ok").selectExpr(
        "call_id",
        "cart_id",
        "ok",
        "IF(ok, coalesce('line ' || line_id, 'sku ' || sku, 'all'), NULL) AS selector",
    )
    requests = materialize(requests, "removal-requests")
    selectors = requests.filter("ok").select("cart_id", "selector").distinct()

    candidate_lines = skew_join(
        lines, selectors.select("cart_id").distinct(), ["cart_id"], "left_semi"
    )
    origin_skus = candidate_lines.selectExpr(
        "cart_id", "line_id AS bonus_origin_line", "sku AS origin_sku"
    )
    line_selectors = skew_join(
        candidate_lines, origin_skus, ["cart_id", "bonus_origin_line"], "left"
    ).selectExpr(
        *LINE_KEY,
        "explode(array_distinct(array('line ' || line_id, 'sku ' || sku, 'sku ' || origin_sku, 'all'))) AS selector",
    )
    matched_lines = materialize(
        skew_join(line_selectors, selectors, ["cart_id", "selector"]), "removed-lines"
    )

    counts = matched_lines.groupBy("cart_id", "selector").count()
    outcomes = skew_join(requests, counts, ["cart_id", "selector"], "left").selectExpr(
        "call_id", "cart_id", "ok", "coalesce(count, 0) AS rows_affected"
    )
    return Revision(lines.join(matched_lines, LINE_KEY, "left_anti"), outcomes)


def _reject_overflowing_requests(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on requests that would overflow their line.

    Total quantity times the highest price is an upper bound on a line's amount. Requests are replayed sequentially
    only for the rare lines whose bound is near the limit.
    """
    valid_requests = requests.filter("reason IS NULL").select(
        *_ITEM_KEY, "call_id", "qty", "unit_price"
    )
    amounts = valid_requests.drop("call_id").unionByName(
        lines.select(*_ITEM_KEY, "qty", "unit_price")
    )
    upper_bound = expr(
        "sum(abs(double(qty))) * greatest(max(abs(double(unit_price))), 1) AS bound"
    )
    large_items = (
        amounts.groupBy(*_ITEM_KEY)
        .agg(upper_bound)
        .filter(col("bound") > float(MONEY_LIMIT) / 2)
    )
    large_items = materialize(large_items.select(*_ITEM_KEY), "large-items")
    if large_items.isEmpty():
        return requests
    target_lines = (
        lines.join(large_items, _ITEM_KEY)
        .groupBy(*_ITEM_KEY)
        .agg(expr("min(struct(line_id, qty, unit_price)) AS home"))
    )
    events = skew_join(
        valid_requests, large_items.join(target_lines, _ITEM_KEY, "left"), _ITEM_KEY
    ).selectExpr(
        f"struct({', '.join(_ITEM_KEY)}) AS item",
        "cart_id",
        "call_id",
        "qty",
        "unit_price",
        "nvl2(home, home.qty, 0) AS line_qty",
        "nvl2(home, home.unit_price, 0) AS line_price",
    )
    rejected = fold_by_key(
        events, "item", ["call_id"], oversized_requests, "cart_id string, call_id long"
    )
    flagged = with_match_flag(
        requests,
        materialize(rejected, "oversized-requests"),
        rejected.columns,
        "is_oversized",
    )
    return flagged.withColumn(
        "reason", expr(f"IF(is_oversized, '{AMOUNT_TOO_LARGE}', reason)")
    ).drop("is_oversized")


def _merge_item_requests(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate requests per item and return the resulting line, with ``first_call`` and an ``overflows`` flag.

    ``line_id`` is null for a line that does not exist yet.
    """
    items = requests.groupBy(*_ITEM_KEY).agg(
        F.min("call_id").alias("first_call"),
        expr("count(*) = 1 AS is_alone"),
        expr("IF(count(qty) = count(*), sum(qty), NULL) AS added"),
        expr("max_by(unit_price, IF(unit_price IS NULL, NULL, call_id)) AS new_price"),
        *(
            min_by(name, "call_id").alias(f"own_{name}")
            for name in HEADER_TO_LINE_AMOUNTS.values()
        ),
    )
    target_line_ids = lines.groupBy(*_ITEM_KEY).agg(F.min("line_id").alias("line_id"))
    joined = skew_join(
        items.join(target_line_ids, _ITEM_KEY, "left"),
        lines.drop("sku", "line_type"),
        LINE_KEY,
        "left",
    )

    is_new = isnull("line_id")
    qty = when(is_new, 0).otherwise(col("qty")) + col("added")
    price = coalesce("new_price", "unit_price", when(is_new, to_money(0)))
    discounts = when(is_new, zero_if_null("own_line_discounts")).otherwise(
        col("line_discounts")
    )

    def resolve_amount(name: str, computed: Column) -> Column:
        return coalesce(when(is_new & col("is_alone"), col(f"own_{name}")), computed)

    subtotal = resolve_amount("line_subtotal", to_money(qty) * price)
    total = resolve_amount("line_total", to_money(subtotal) - zero_if_null(discounts))
    values = {
        "qty": qty,
        "unit_price": price,
        **dict(zip(HEADER_TO_LINE_AMOUNTS.values(), (subtotal, discounts, total))),
    }
    money_columns = {name: to_money(value) for name, value in values.items()}
    # Skip the total check for SALE lines, since repricing recomputes their total.
    overflows = exceeds_money_limit(
        qty, subtotal, when(expr("line_type != 'SALE'"), total)
    )
    return joined.withColumns(money_columns | {"overflows": overflows}).select(
        *lines.columns, "first_call", "overflows"
    )
