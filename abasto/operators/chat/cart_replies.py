"""Customer-facing replies for add-to-cart and checkout."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, format_string, lit, struct, when

from abasto.functions.money import MONEY_SUM_TYPE, plain_text, total
from abasto.functions.text import collect_sorted
from abasto.operators.carts import views
from abasto.operators.carts.repricing import discounted, with_bonus_lines, with_deals
from abasto.operators.carts.state import with_line_sums
from abasto.operators.chat.rendering import (
    render_receipt_items,
    render_receipt_total,
    render_receipts,
)
from abasto.operators.customers.recommendations import recommend
from abasto.operators.joins import skew_join
from abasto.operators.promotions.eligibility import PromotionBook
from abasto.sources.schemas import CUSTOMER_KEY
from abasto.sources.scratch import materialize
from abasto.sources.tables import Tables

# Reply templates for each add-to-cart outcome.
ADDED_REPLY = "✅ ¡Listo! Agregué *%s x %s*.\n\n🧾 Tu carrito va así:\n%s\n%s\n\n¿Querés agregar algo más o finalizamos? 👇"
OUT_OF_STOCK_REPLY = "No hay unidades disponibles de %s."
ALL_STOCK_IN_CART_REPLY = "Ya tienes todo el stock disponible (%s) de %s en tu carrito."
INSUFFICIENT_STOCK_REPLY = "Solo hay %s unidad(es) disponibles de %s%s. Ajusta la cantidad o elige otro producto."
ALREADY_IN_CART_CLAUSE = " y ya tienes %s en el carrito"
ADD_FAILED_REPLY = "Error al agregar"

# Outcome columns required to build an add-to-cart reply.
ADD_OUTCOME_COLUMNS = [
    "call_id",
    "outcome",
    "available",
    "in_cart",
    "qty",
    "cart_id",
    "line_id",
    "cart_discount",
    "cart_total",
    "run",
    "step",
]
_CART_RUN_KEYS = ["cart_id", "run"]


def add_answers(
    commands: DataFrame, outcomes: DataFrame, history: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each add's ``outcome`` and ``message``, with the resulting ``cart`` or, if stock is short, its ``stock``.

    ``outcomes`` and ``history`` come from :class:`abasto.operators.carts.commands.Edits` and may span multiple runs.
    """
    results = materialize(
        outcomes.join(commands.select("call_id", "tenant", "sku"), "call_id"),
        "add-outcomes",
    )
    results = results.join(
        _get_cart_state_after_adds(
            results.filter("outcome = 'added'"), history, products
        ),
        "call_id",
        "left",
    )

    outcome = col("outcome")
    sku = expr("coalesce(sku, '')")
    qty, available, in_cart = (
        plain_text(col(name)) for name in ("qty", "available", "in_cart")
    )
    in_cart_clause = when(
        col("in_cart") > 0, format_string(ALREADY_IN_CART_CLAUSE, in_cart)
    ).otherwise("")
    rejection_reply = (
        when(outcome == "no_stock", format_string(OUT_OF_STOCK_REPLY, sku))
        .when(
            outcome == "all_in_cart",
            format_string(ALL_STOCK_IN_CART_REPLY, available, sku),
        )
        .when(
            outcome == "too_few",
            format_string(INSUFFICIENT_STOCK_REPLY, available, sku, in_cart_clause),
        )
    )
    added_reply = when(
        outcome == "added",
        format_string(
            ADDED_REPLY, qty, "name", "items", render_receipt_total("cart_total")
        ),
    )
    cart_sql = "struct(cart_id, subtotal, cart_discount AS discounts_total, cart_total AS total, lines)"
    return results.select(
        "call_id",
        "outcome",
        coalesce(added_reply, rejection_reply, lit(ADD_FAILED_REPLY)).alias("message"),
        when(outcome == "added", expr(cart_sql)).alias("cart"),
        when(
            rejection_reply.isNotNull(),
            expr("struct(available, in_cart, qty AS requested)"),
        ).alias("stock"),
    )


def build_checkouts(
    requests: DataFrame, tables: Tables, promotion_book: PromotionBook, as_of: date
) -> DataFrame:
    """Return each checkout link with its cart's repriced totals, ``receipt`` and ``suggested_skus`` not in the cart."""
    links = materialize(
        views.checkout_links(requests, tables["carts"], as_of), "checkout-links"
    )
    carts = materialize(
        tables["carts"].join(links.select("cart_id").distinct(), "cart_id"),
        "closing-carts",
    )
    discounted_lines = discounted(
        materialize(
            with_deals(tables["cart_lines"], carts, promotion_book), "priced-lines"
        )
    )
    lines = materialize(with_bonus_lines(discounted_lines), "closing-lines")

    headers = views.with_delivery_address(
        with_line_sums(carts, lines), tables["customer_master"]
    )
    receipts = render_receipts(
        headers, views.get_lines_with_product_names(carts, lines, tables["products"])
    )
    suggestion_requests = carts.selectExpr(
        "cart_id AS call_id", "cart_id", *CUSTOMER_KEY, "string(NULL) AS store"
    )
    suggestions = recommend(
        suggestion_requests, tables.with_table("cart_lines", lines), as_of
    ).groupBy(expr("call_id AS cart_id"))
    summaries = (
        headers.select(
            "cart_id",
            *(col(name).cast(MONEY_SUM_TYPE) for name in ("discounts_total", "total"))
        )
        .join(receipts.withColumnRenamed("message", "receipt"), "cart_id", "left")
        .join(
            suggestions.agg(collect_sorted("position", "sku").alias("suggested_skus")),
            "cart_id",
            "left",
        )
        .withColumn("suggested_skus", expr("coalesce(suggested_skus, array())"))
    )
    return skew_join(links, summaries, ["cart_id"], "left").select(
        *links.columns, *summaries.columns[1:]
    )


def _get_cart_state_after_adds(
    accepted_adds: DataFrame, history: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the cart's ``lines``, ``items`` text and ``subtotal`` after each accepted add, and the product's ``name``.

    Each line version is exploded over the steps for which it was valid, so the cost is proportional to the output size.
    """
    last_steps = accepted_adds.groupBy(*_CART_RUN_KEYS).agg(
        F.max("step").alias("last_step")
    )
    line_states = (
        skew_join(history, last_steps, _CART_RUN_KEYS)
        .selectExpr(
            "*",
            "greatest(since, 1) AS held_from",
            "least(until - 1, last_step) AS held_to",
        )
        .filter("held_from <= held_to")
        .withColumn("step", expr("explode(sequence(held_from, held_to))"))
    )
    # From here on, the snapshot after each call is treated as a separate cart, with the call id as its cart id.
    add_steps = accepted_adds.selectExpr(
        *_CART_RUN_KEYS, "step", "call_id", "line_id AS added_line"
    )
    lines = (
        skew_join(line_states, add_steps, [*_CART_RUN_KEYS, "step"])
        .withColumn("cart_id", col("call_id"))
        .drop("call_id")
    )
    carts = accepted_adds.selectExpr("call_id AS cart_id", "tenant")
    named_lines = views.get_lines_with_product_names(
        carts, with_bonus_lines(materialize(lines, "carts-after-calls")), products
    )

    display_amounts = [
        value.alias(name) for name, value in views.display_amount_columns().items()
    ]
    line_struct = struct(
        "line_id",
        "sku",
        "name",
        "line_type",
        "qty",
        "unit_price",
        *display_amounts,
        "line_total"
    )
    return named_lines.groupBy(expr("cart_id AS call_id")).agg(
        collect_sorted(views.display_order(), line_struct).alias("lines"),
        render_receipt_items().alias("items"),
        total("line_subtotal").alias("subtotal"),
        expr("max(IF(line_id = added_line, name, NULL)) AS name"),
    )
