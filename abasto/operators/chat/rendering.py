"""Render product pages and carts as chat text. Asterisks make text bold in the chat client."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    split,
    transform,
    translate,
    when,
)

from abasto.functions.money import zero_if_null, plain_text, price_text
from abasto.functions.text import collect_sorted
from abasto.operators.carts.views import display_order, display_amount_columns
from abasto.settings import CURRENCY_SIGN, PAGE_SIZE

# Line templates for a product list.
LIST_ITEM = f"%s. *%s* — %s — *{CURRENCY_SIGN}%s*"
LABEL_HEADING_PREFIX = "   🎁 "
LABEL_ITEM_PREFIX = "      - "

# Block that the message sender parses into image cards; the empty last field is reserved for a promotion.
CARDS_OPEN = "[SEND_PRODUCTS]"
CARD_TEMPLATE = "%s|%s|%s|%s|"
CARDS_CLOSE = "[/SEND_PRODUCTS]"

# Line templates for a receipt.
RECEIPT_TITLE = "🧾 *Resumen de tu pedido*"
RECEIPT_SEPARATOR = "─" * 16
RECEIPT_ITEM = f"%s x *%s* = *{CURRENCY_SIGN}%s*"
RECEIPT_DISCOUNT = f"   🎁 descuento %s%% (-{CURRENCY_SIGN}%s)"
RECEIPT_TOTAL = f"💰 *Total: {CURRENCY_SIGN}%s*"
RECEIPT_DELIVERY = "📦 Entrega: "


def render_product_list() -> Column:
    """Aggregate the rows of one page into a numbered list, with each ``promo_label`` under its product."""

    def indent_label_line(line: Column) -> Column:
        return concat(
            when(line.endswith(":"), LABEL_HEADING_PREFIX).otherwise(LABEL_ITEM_PREFIX),
            line,
        )

    number = (col("position") - 1) % PAGE_SIZE + 1
    name = coalesce("name", "sku")
    item = format_string(
        LIST_ITEM, number, name, _null_to_empty("unit"), price_text(col("gross_price"))
    )
    return _concat_ordered_lines(
        "position",
        concat_ws("\n", item, transform(split("promo_label", "\n"), indent_label_line)),
    )


def product_cards() -> Column:
    """Aggregate the rows of one page into a card block. Pipes and line breaks in values are replaced with spaces."""
    values = ("sku", "name", price_text(col("gross_price")), "image")
    card = format_string(
        CARD_TEMPLATE,
        *(translate(_null_to_empty(value), "|\r\n", "   ") for value in values),
    )
    return concat_ws(
        "\n", lit(CARDS_OPEN), _concat_ordered_lines("position", card), lit(CARDS_CLOSE)
    )


def render_receipt_items() -> Column:
    """Aggregate one cart's lines (with product names) into receipt text, with each discount under its product."""
    display_amounts = display_amount_columns()
    item = format_string(
        RECEIPT_ITEM,
        plain_text(zero_if_null("qty")),
        _null_to_empty("name"),
        price_text(zero_if_null("line_total")),
    )
    discount_note = when(
        display_amounts["pct"] > 0,
        format_string(
            RECEIPT_DISCOUNT,
            display_amounts["pct"],
            price_text(display_amounts["discount"]),
        ),
    )
    return _concat_ordered_lines(display_order(), concat_ws("\n", item, discount_note))


def render_receipt_total(total_column: str) -> Column:
    return format_string(RECEIPT_TOTAL, price_text(zero_if_null(total_column)))


def render_receipts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Render the receipt of each non-empty cart. ``headers`` must include ``delivery``, and ``lines`` product names."""
    bodies = lines.groupBy("cart_id").agg(render_receipt_items().alias("items"))
    message = concat_ws(
        "\n",
        lit(RECEIPT_TITLE),
        lit(RECEIPT_SEPARATOR),
        "items",
        lit(RECEIPT_SEPARATOR),
        render_receipt_total("total"),
        concat(lit(RECEIPT_DELIVERY), "delivery.address"),
    )
    return headers.join(bodies, "cart_id").select("cart_id", message.alias("message"))


def _concat_ordered_lines(order_by: Column | str, line: Column) -> Column:
    return array_join(collect_sorted(order_by, line), "\n")


def _null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))
