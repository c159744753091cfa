"""Tests for promotion tiers, previews, cart lookups, product lists and model output parsing.

Expected results are hand-computed and cover ties, nulls and boundary values.
All model responses are synthetic, and some are intentionally malformed.
"""

import json
from decimal import Decimal

import pytest

from abasto.plans import cart_reports, chat, promotions, search
from tests.rows import (
    HIERARCHY_NODES,
    bonus,
    call,
    cart,
    company,
    customer,
    free_goods_benefit,
    line,
    inventory_row,
    message,
    discount_benefit,
    price,
    product,
    promotion,
    tier,
)
from tests.support import index_by_key, to_records


def as_tuples(df, *columns: str) -> set[tuple]:
    rows = [tuple(row[name] for name in columns) for row in to_records(df)]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.fixture
def ladder(shop) -> str:
    """Build a dataset with a tiered promotion on tea.

    Tiers 1 and 2 both start at a quantity of 5, tier 3 starts at an amount of 100, and tier 4 has a null lower bound.
    """
    tiers = [
        tier(5, 10, 3),
        tier(5, None, tier_id=2),
        tier(100, 100, tier_id=3, is_monetary=True),
    ]
    benefits = [
        free_goods_benefit(2, "cup"),
        free_goods_benefit(2, "cup"),
        discount_benefit(10, 2),
        discount_benefit(None, 3),
        discount_benefit(1, None),
        discount_benefit(99, 4),
    ]
    images = [
        {"url": url, "active": active}
        for url, active in [("a", "N"), ("c", "S"), ("b", "S"), (None, "S")]
    ]
    return shop(
        customer_master=[customer()],
        hierarchy_nodes=HIERARCHY_NODES,
        products=[product("cup", "Vaso", active="N", images=images)],
        promotions=[
            promotion(
                "1",
                "tea",
                [*tiers, tier(None, 99, tier_id=4)],
                benefits,
                public_description="",
                description="x",
            )
        ],
        carts=[cart(total=300), cart("empty"), cart("theirs", tenant="u")],
        cart_lines=[
            line(1, "tea", Decimal("4.9999")),
            line(2, "tea", 5),
            line(3, "tea", 10),
            line(4, "tea", 1) | {"qty": None, "line_subtotal": None},
            line(5, "tea", 7, line_type="FEE", line_discounts=2, line_total=68),
            bonus(6, "tea", 9, 1),
        ],
        tool_calls=[
            call(1, "read_cart", cart_id="k"),
            call(2, "read_cart", cart_id="k", line_id=4),
            call(2, "read_cart", cart_id="k", line_id=4),
            call(3, "read_cart", cart_id="k", line_id=7),
            call(4, "read_cart", cart_id="empty"),
            call(5, "read_cart", cart_id="theirs"),
            call(6, "read_cart"),
        ],
    )


def test_match_tiers_uses_inclusive_bounds_and_returns_all_overlapping_tiers(
    spark, ladder
):
    assert as_tuples(
        promotions.match_tiers(spark, ladder), "line_id", "tier_id", "pivot_value"
    ) == {(2, 1, 5), (2, 2, 5), (3, 1, 10), (3, 2, 10), (3, 3, 100)}


def test_preview_cart_promotions_selects_highest_tier_and_first_on_tie(spark, ladder):
    columns = (
        "line_id",
        "bonus_qty",
        "discount_amount",
        "bonus_name",
        "bonus_image",
        "description",
    )
    assert as_tuples(promotions.preview_cart_promotions(spark, ladder), *columns) == {
        (2, 2, 0, "Vaso", "b", ""),
        (3, 0, None, None, None, ""),
    }


def test_repriced_cart_totals_evaluates_all_tiers_and_leaves_other_lines_unchanged(
    spark, ladder
):
    columns = (
        "subtotal",
        "discounts_total",
        "total",
        "n_discounted",
        "bonus_units",
        "drift",
    )
    totals = index_by_key(
        cart_reports.repriced_cart_totals(spark, ladder), "cart_id", *columns
    )
    assert totals["k"] == (
        Decimal("269.999"),
        17,
        Decimal("252.999"),
        2,
        8,
        Decimal("-47.001"),
    )
    assert totals["empty"] == (0, 0, 0, 0, 0, None)


def test_read_carts_returns_row_for_existing_cart_without_matching_line(spark, ladder):
    assert as_tuples(
        cart_reports.read_carts(spark, ladder), "call_id", "line_id", "total"
    ) == {
        *((1, line_id, 300) for line_id in range(1, 7)),
        (2, 4, 300),
        (3, None, 300),
        (4, None, None),
    }


def test_render_product_lists_and_cards_restart_on_each_page(spark, shop):
    edge_case_fields = {
        "prices": [price("1000.005", unit_id="unlisted")],
        "images": [{"url": "a|b", "active": "S"}],
    }
    source = shop(
        companies=[company(tax_rate=0)],
        customer_master=[customer()],
        hierarchy_nodes=HIERARCHY_NODES,
        products=[
            *(product(sku, "Vaso") for sku in "abcdef"),
            product("g", "Vaso|\nalto", **edge_case_fields),
        ],
        inventory=[inventory_row(sku, 1) for sku in "abcdefg"],
        promotions=[promotion("1", "f", [tier(2, 99999)], [discount_benefit(5)])],
        tool_calls=[
            call(page, "search_products", input_text="vasos", page=str(page))
            for page in (2, 3)
        ],
    )
    assert index_by_key(
        search.render_product_lists(spark, source), "call_id", "message"
    ) == {
        2: "1. *Vaso* — Unidad — *Q10.00*\n   🎁 Descuentos:\n      - 5% (2 o mas u)\n2. *Vaso|\nalto* —  — *Q1000.01*"
    }
    assert index_by_key(
        search.render_product_cards(spark, source), "call_id", "n_cards", "message"
    ) == {
        2: (
            2,
            "[SEND_PRODUCTS]\nf|Vaso|10.00||\ng|Vaso  alto|1000.01|a b|\n[/SEND_PRODUCTS]",
        )
    }


def test_parse_image_results(spark, shop):
    fenced_json = '```JSON\n{"tipo_producto": "Jugo", "marca": "Sol"}\n```'
    expected = {
        json.dumps({"content": {"parts": [{"text": fenced_json}]}, "text": "{}"}): (
            True,
            "Jugo",
            "Sol",
            "Jugo Sol",
        ),
        json.dumps({"response": {"text": ""}, "text": '{"marca": "Sol"}'}): (
            True,
            "Desconocido",
            "Sol",
            "Sol",
        ),
        '{"tipo_producto": "Jugo", "marca": "null"}': (True, "Jugo", "null", "Jugo"),
        '{"tipo_producto": 7, "marca": null}': (True, "Desconocido", None, ""),
        **dict.fromkeys(
            ["{} {}", "[{}]", '{"marca": "So', ""], (False, None, None, None)
        ),
    }
    events = [
        message(n, None, image_response=text)
        for n, text in enumerate([*expected, None])
    ]
    results_df = chat.parse_image_results(spark, shop(chat_events=events))
    actual = index_by_key(
        results_df, "event_id", "ok", "product_type", "brand", "search_query"
    )
    assert actual == dict(enumerate(expected.values()))


def test_parse_transcripts(spark, shop):
    expected = {
        json.dumps({"response": {"text": "\t Dame  dos\n"}, "text": "otro"}): (
            True,
            "Dame  dos",
        ),
        json.dumps({"content": {"parts": [{"text": ""}]}, "text": "[sin_voz]"}): (
            True,
            "[sin_voz]",
        ),
        json.dumps({"response": {"text": " "}, "text": "otro"}): (False, ""),
        **dict.fromkeys(
            [
                '{"text": " [SIN_VOZ] "}',
                '{"text": null}',
                '{"text": 7}',
                '{"text": "cort',
            ],
            (False, ""),
        ),
    }
    events = [
        message(n, None, audio_response=text)
        for n, text in enumerate([*expected, None])
    ]
    actual = index_by_key(
        chat.parse_transcripts(spark, shop(chat_events=events)),
        "event_id",
        "ok",
        "transcript",
    )
    assert actual == dict(enumerate(expected.values()))
