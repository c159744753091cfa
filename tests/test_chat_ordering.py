"""Hand-computed test cases for chat questions, orders, replies and checkouts. All chat turns here are synthetic."""

import json
from decimal import Decimal

import pytest

from abasto.operators.chat import mentions
from abasto.operators.chat.mentions import ONE_AT_A_TIME
from abasto.plans import cart_updates, chat
from abasto.sources.store import VersionedStore
from tests.one_by_one import ReferenceShop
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
    product,
    promotion,
    invoice_with_lines,
    invoice_tables,
    tier,
)
from tests.support import index_by_key, to_records

GROSS_PRICE = Decimal("11.20")
TEAS = [f"Tisana {n}" for n in range(1, 8)]


@pytest.fixture
def tea_house(shop):
    """Return a source factory with seven teas (tea n has n in stock) and a coffee with 10% off and a free cup per two."""
    tables = {
        "companies": [company()],
        "customer_master": [
            customer(addresses=[{"address": "Calle 1", "active": "S"}]),
            customer("d"),
        ],
        "hierarchy_nodes": HIERARCHY_NODES,
        "products": [
            *map(product, TEAS),
            product("coffee", "Café"),
            product("cup", "Vaso"),
        ],
        "inventory": [
            *(inventory_row(name, n) for n, name in enumerate(TEAS, 1)),
            inventory_row("coffee", "5.5"),
            inventory_row("cup", 9),
        ],
        "promotions": [
            promotion(
                "1",
                "coffee",
                [tier(1, 9, 2)],
                [discount_benefit(10), free_goods_benefit(1, "cup")],
            )
        ],
    }
    return lambda **extra_tables: shop(**tables, **extra_tables)


def test_questions_resolve_against_latest_non_empty_product_list(spark, tea_house):
    unresolved = [(0, None, None, None)]
    conversation = {
        "precio": unresolved,
        "busco tisanas": [],
        "más": [],
        "siguiente": [],
        "busco zzz": [],
        "¿Cuánto hay?": [(1, TEAS[5], 6, None), (2, TEAS[6], 7, None)],
        "dame el precio de CAFÉ": [(1, "coffee", None, GROSS_PRICE)],
        "cuánto cuesta del 002 y cuánto hay": [(2, TEAS[6], None, GROSS_PRICE)],
        "stock del 3": unresolved,
        "stock del 0": unresolved,
        "stock del 99999999999999999999": unresolved,
        "cuanto stock hay de café": [(1, "coffee", 5, None)],
        "hola, precio": [],
    }
    events = [message(n, text) for n, text in enumerate(conversation)]
    other_sender_events = [
        message(90, "stock", sender="d"),
        message(91, "stock", sender="stranger"),
    ]
    rows = to_records(
        chat.answer_product_questions(
            spark, tea_house(catalog_chats=events + other_sender_events)
        )
    )
    answers = [
        tuple(
            row[name]
            for name in ("event_id", "position", "sku", "stock", "gross_price")
        )
        for row in rows
    ]
    expected = [
        (n, *answer)
        for n, event_answers in [*enumerate(conversation.values()), (90, unresolved)]
        for answer in event_answers
    ]
    assert sorted(answers) == expected

    replies = {row["event_id"]: row["reply"] for row in rows}
    assert (
        all(replies.values())
        and "Q11.20" in replies[6]
        and "10% (1-9 u)" in replies[6]
        and " 5 " in replies[11]
    )
    assert [
        event_id for event_id, reply in replies.items() if ONE_AT_A_TIME in reply
    ] == [7]


def test_searches_only_lists_a_question_can_reference(spark, tea_house, monkeypatch):
    searched_event_ids = []
    search_pages = mentions.search_pages

    def spy_search_pages(requests, *args, **kwargs):
        searched_event_ids.extend(row["event_id"] for row in to_records(requests))
        return search_pages(requests, *args, **kwargs)

    monkeypatch.setattr(mentions, "search_pages", spy_search_pages)
    # These chats are synthetic.
    chats = {
        "c": ["busco tisanas", "más", "busco zzz", "stock del 1", "busco café", "más"],
        "d": ["busco tisanas", "precio de café"],
    }
    turns = [(sender, text) for sender, texts in chats.items() for text in texts]
    events = [message(n, text, sender) for n, (sender, text) in enumerate(turns)]
    answers = chat.answer_product_questions(spark, tea_house(catalog_chats=events))
    assert index_by_key(answers, "event_id", "sku") == {3: TEAS[5], 7: "coffee"}
    assert sorted(searched_event_ids) == [0, 1, 2, 7]


def test_questions_are_answered_despite_duplicate_empty_and_malformed_events(
    spark, tea_house
):
    # These chats and the malformed payload are synthetic.
    search_event = message(2, "busco café")
    invalid_events = [
        message(3, None),
        message(4, ""),
        message(5, "busco vaso", sender=None),
        message(6, None, payload="{"),
    ]
    events = [
        message(1, "stock"),
        search_event,
        search_event,
        *invalid_events,
        message(7, "stock del 1"),
        message(8, "busco vaso"),
    ]
    rows = to_records(
        chat.answer_product_questions(spark, tea_house(catalog_chats=events))
    )
    assert {(row["event_id"], row["sku"], row["stock"]) for row in rows} == {
        (1, None, None),
        (7, "coffee", 5),
    }


def test_chat_orders_are_added_to_cart_exactly_once(spark, tea_house, tmp_path):
    conversation = {
        "dame 1 del 1": ("unresolved", None, None, None),
        "busco tisanas": None,
        "Ponme 2 del tercero": ("added", TEAS[2], 1, 2 * GROSS_PRICE),
        "agrega 2 del 3": ("too_few", TEAS[2], None, None),
        "dame 2 de cafés": ("added", "coffee", 2, Decimal("42.56")),
        "dame 1 del 1!": ("added", TEAS[0], 4, Decimal("53.76")),
        "dame 1 café molido": ("unresolved", None, None, None),
        "dame 1 del 6": ("unresolved", None, None, None),
        "dame 1234567890 cafés": None,
    }
    # The call that creates customer d's cart has the same ID as the event that creates customer c's cart.
    source = tea_house(
        chat_events=[message(n, text) for n, text in enumerate(conversation)],
        tool_calls=[call(2, "start_cart", customer_id="d")],
    )
    cart_updates.start_carts(spark, source, output=tmp_path)
    for _ in range(2):
        outcomes = chat.take_chat_orders(spark, source, output=tmp_path)
        assert index_by_key(
            outcomes, "event_id", "outcome", "sku", "line_id", "cart_total"
        ) == {n: outcome for n, outcome in enumerate(conversation.values()) if outcome}
    carts = VersionedStore(spark, tmp_path).latest().read("carts")
    assert index_by_key(carts, "customer_id", "total") == {
        "c": Decimal("53.76"),
        "d": 0,
    }


def test_add_replies_show_point_in_time_cart(spark, tea_house, tmp_path):
    call_args = [
        {"sku": "coffee", "qty": "2.5", "unit_price": 10},
        {"sku": TEAS[0], "add_all": True, "unit_price": 3},
        {"sku": "coffee", "qty": 4},
        {"sku": TEAS[0], "add_all": True},
        {"add_all": True},
        {"sku": TEAS[1], "qty": 3},
        {"sku": "coffee", "qty": 1, "customer_id": ""},
    ]
    source = tea_house(
        tool_calls=[
            call(n, "add_product", **kwargs) for n, kwargs in enumerate(call_args)
        ]
    )
    coffee_summary = "🧾 Tu carrito va así:\n2.5 x *Café* = *Q22.50*\n   🎁 descuento 10% (-Q2.50)\n1 x *Vaso* = *Q0.00*"
    footer = "¿Querés agregar algo más o finalizamos? 👇"
    assert index_by_key(
        chat.add_to_cart_replies(spark, source, output=tmp_path), "call_id", "message"
    ) == {
        0: f"✅ ¡Listo! Agregué *2.5 x Café*.\n\n{coffee_summary}\n💰 *Total: Q22.50*\n\n{footer}",
        1: f"✅ ¡Listo! Agregué *1 x Tisana 1*.\n\n{coffee_summary}\n1 x *Tisana 1* = *Q3.00*\n💰 *Total: Q25.50*\n\n{footer}",
        2: "Solo hay 5.5 unidad(es) disponibles de coffee y ya tienes 2.5 en el carrito. "
        "Ajusta la cantidad o elige otro producto.",
        3: "Ya tienes todo el stock disponible (1) de Tisana 1 en tu carrito.",
        4: "No hay unidades disponibles de .",
        5: "Solo hay 2 unidad(es) disponibles de Tisana 2. Ajusta la cantidad o elige otro producto.",
        6: "Error al agregar",
    }
    files = tmp_path.glob("data/*/add_answers.json/part-*")
    answers = {
        doc["call_id"]: doc
        for file in files
        for doc in map(json.loads, file.read_text().splitlines())
    }
    discounts = [
        (entry["line_id"], entry["discount"]) for entry in answers[1]["cart"]["lines"]
    ]
    assert discounts == [(1, 2.5), (4, 0), (3, 0)]
    assert answers[2]["stock"] == {"available": 5.5, "in_cart": 2.5, "requested": 4}


def test_reply_carts_match_sequential_reference_implementation(
    spark, messy_tables, tmp_path
):
    reference = ReferenceShop(messy_tables)
    expected = {}
    for call_id, request in sorted(reference.calls.items()):
        if (
            request["tool"] == "add_product"
            and reference.add_product(request)["outcome"] == "added"
        ):
            lines = reference.pending_cart(request)["lines"]
            expected[call_id] = sorted(
                (entry["line_id"], entry["sku"], entry["line_total"]) for entry in lines
            )
    chat.add_to_cart_replies(spark, messy_tables, output=tmp_path)
    carts = index_by_key(
        VersionedStore(spark, tmp_path)
        .latest()
        .read("add_answers")
        .filter("cart IS NOT NULL"),
        "call_id",
        "cart",
    )
    assert expected == {
        call_id: sorted(
            (entry["line_id"], entry["sku"], entry["line_total"])
            for entry in reply_cart["lines"]
        )
        for call_id, reply_cart in carts.items()
    }


def test_checkout_uses_repriced_cart(spark, tea_house):
    # The stored free tea is no longer earned, so it can be suggested. The newly earned cup cannot.
    source = tea_house(
        carts=[cart(total=1, store="main"), cart("empty", customer_id="d", total=1)],
        cart_lines=[line(1, "coffee", 2), bonus(2, TEAS[0], 1, origin=1)],
        **invoice_tables(
            invoice_with_lines(
                1, "2026-06-01", ("cup", 9), ("coffee", 8), (TEAS[1], 2), (TEAS[0], 1)
            )
        ),
        tool_calls=[
            call(n, "checkout_link", customer_id=customer_id, input_text="u?")
            for n, customer_id in enumerate("cdx")
        ],
    )
    checkouts = index_by_key(
        chat.prepare_checkouts(spark, source),
        "call_id",
        "url",
        "total",
        "receipt",
        "suggested_skus",
    )
    receipt_lines = [
        *(
            "🧾 *Resumen de tu pedido*",
            "─" * 16,
            "2 x *Café* = *Q18.00*",
            "   🎁 descuento 10% (-Q2.00)",
        ),
        *(
            "1 x *Vaso* = *Q0.00*",
            "─" * 16,
            "💰 *Total: Q18.00*",
            "📦 Entrega: Calle 1",
        ),
    ]
    assert checkouts == {
        0: ("u?&mode=modify", 18, "\n".join(receipt_lines), [TEAS[1], TEAS[0]]),
        1: ("u?&mode=modify", 0, None, []),
        2: ("u?", None, None, None),
    }
