"""Business rule tests with hand-computed results, covering ties, nulls and boundary values. All data is synthetic."""

from datetime import datetime

from abasto.plans import cart_reports, chat, customers
from tests.rows import (
    bonus,
    call,
    cart,
    company,
    customer,
    line,
    inventory_row,
    message,
    price,
    product,
    invoice_with_lines,
    invoice_tables,
)
from tests.support import index_by_key, to_records

NOW = "2026-06-30T12:00"


def test_recommendations(spark, shop):
    skus = [
        "most",
        "newer",
        "tie a",
        "tie b",
        "no qty",
        "too old",
        "in cart",
        "sold out",
        "no price",
        "no unit",
    ]
    overrides_by_sku = {"no price": {"prices": [price(0)]}, "no unit": {"unit_id": "?"}}
    source = shop(
        companies=[company()],
        customer_master=[customer()],
        products=[product(sku, **overrides_by_sku.get(sku, {})) for sku in skus],
        inventory=[
            *(inventory_row(sku, 3) for sku in skus),
            inventory_row("sold out", -3),
        ],
        carts=[cart(store="main")],
        cart_lines=[bonus(1, "in cart", 1, origin=9)],
        **invoice_tables(
            invoice_with_lines(1, "2025-06-30T11:59:59", ("too old", 99)),
            invoice_with_lines(
                2,
                "2025-06-30T12:00",
                ("most", 2),
                ("tie b", 2),
                ("tie a", 2),
                ("no qty", None),
            ),
            invoice_with_lines(
                3,
                "2026-01-01",
                ("most", 1),
                ("newer", 2),
                *((sku, 50) for sku in skus[6:]),
                status="A",
            ),
        ),
        tool_calls=[
            call(1, "recommend", cart_id="k"),
            call(2, "recommend"),
            call(3, "recommend", cart_id="k", store=""),
        ],
    )
    actual = index_by_key(
        customers.recommend_products(spark, source),
        "position",
        "call_id",
        "sku",
        "price",
        "n_purchases",
    )
    assert actual == {
        position: (1, sku, 10, 1 + (sku == "most"))
        for position, sku in enumerate(skus[:5], 1)
    }


def test_favourite_products(spark, shop):
    source = shop(
        companies=[company()],
        products=[product("a", "Arroz", active="N")],
        **invoice_tables(
            # Two registers share an invoice number, so the join counts each of these lines twice.
            invoice_with_lines(
                1, "2026-01-01", ("a", 2, {"price": 7}), customer_id="twice"
            ),
            invoice_with_lines(
                1,
                "2026-01-01",
                ("a", None, {"price": 9}),
                customer_id="twice",
                register="2",
            ),
            invoice_with_lines(2, "2026-02-01", ("b", 3), customer_id="twice"),
            invoice_with_lines(3, None, ("a", 1), ("z", None), customer_id="ties"),
            invoice_with_lines(
                4,
                "2020-01-01",
                ("c", 1),
                ("b", 1, {"description": "Zumo"}),
                customer_id="ties",
            ),
            invoice_with_lines(
                5, "2019-01-01", ("b", 0, {"description": "agua"}), customer_id="ties"
            ),
            invoice_with_lines(
                6,
                "2026-01-01",
                ("a", 9, {"status": "A"}),
                ("a", 9, {"status": None}),
                customer_id="void",
            ),
            invoice_with_lines(
                7, "2026-01-01", ("a", 9), customer_id="void", status=None
            ),
            invoice_with_lines(8, "2026-01-01", ("a", 9), customer_id=None),
        ),
    )
    favourites_df = customers.favourite_products(spark, source)
    actual = index_by_key(
        favourites_df, "customer_id", "sku", "qty", "price", "name", "category"
    )
    assert actual == {
        "twice": ("a", 4, 9, "Arroz", "Abarrotes"),
        "ties": ("b", 1, 1, "agua", None),
    }


def test_customer_profiles(spark, shop):
    source = shop(
        customer_master=[
            customer(
                "1",
                legal_name="Uno SA",
                phone1="",
                phone2="555",
                phone3="2",
                active="N",
            ),
            customer("2", name="Dos", phone3="555"),
        ],
        **invoice_tables(
            invoice_with_lines(1, "2027-01-01", ("tea", 1), customer_id="1"),
            invoice_with_lines(2, None, customer_id="1"),
            invoice_with_lines(
                3, "2026-01-01", ("tea", 1), customer_id="2", status="A"
            ),
        ),
        tool_calls=[
            call(n, "identify", input_text=text)
            for n, text in enumerate(["555", "2", " 555", "", None])
        ],
    )
    columns = (
        "found",
        "customer_id",
        "name",
        "phone",
        "n_orders",
        "last_purchase",
        "is_returning",
        "favourite_sku",
    )
    assert index_by_key(
        customers.customer_profiles(spark, source), "call_id", *columns
    ) == {
        0: (True, "1", "Uno SA", "", 2, datetime(2027, 1, 1), True, "tea"),
        1: (True, "2", "Dos", "555", 0, None, False, None),
        **dict.fromkeys((2, 3, 4), (False, *[None] * 7)),
    }


def test_escalation_histories(spark, shop):
    def make_escalation_call(call_id: int, phone: str | None) -> dict:
        return call(call_id, "escalate", called_at=NOW, handoff={"phone": phone})

    body_overrides = {29: None, 30: ""}
    events = [
        *(
            message(n, body_overrides.get(n, f"m{n}"), received_at=NOW)
            for n in range(1, 32)
        ),
        message(0, "lowest id", received_at="2026-06-30T11:59"),
        message(99, "too late", received_at="2026-06-30T12:00:00.000001"),
        message(50, None, sender="silent"),
    ]
    calls = [
        make_escalation_call(1, "c"),
        make_escalation_call(2, "c"),
        make_escalation_call(3, "silent"),
        make_escalation_call(4, None),
        make_escalation_call(5, "C"),
    ]
    histories_df = chat.escalation_histories(
        spark, shop(companies=[company()], chat_events=events, tool_calls=calls)
    )
    expected_history = "\n".join([*(f"m{n}" for n in range(2, 29)), "", "m31"])
    assert index_by_key(histories_df, "call_id", "n_earlier", "history") == {
        1: (32, expected_history),
        2: (32, expected_history),
        3: (1, None),
        4: (0, None),
        5: (0, None),
    }


def test_checkout_links(spark, shop):
    latest_created_at = {"created_at": "2026-06-29"}
    carts = [
        cart("b", total=1),
        cart("a", "LINK_SENT", total="0.0001", expires_at="2026-06-30T12:00:01"),
        cart("expires now", total=1, expires_at=NOW, **latest_created_at),
        cart("no total", total=None, **latest_created_at),
        cart("zero", total=0, **latest_created_at),
        cart("ready", "READY", total=1, **latest_created_at),
        cart("nobody's", total=1, customer_id=""),
    ]
    requests = [
        ("c", "u?"),
        ("c", "u?mode=x"),
        ("c", "u?MODE=x"),
        ("c", ""),
        ("c", None),
        ("", "u?"),
    ]
    calls = [
        call(n, "checkout_link", customer_id=customer_id, input_text=url)
        for n, (customer_id, url) in enumerate(requests)
    ]
    links_df = cart_reports.checkout_links(spark, shop(carts=carts, tool_calls=calls))
    assert index_by_key(links_df, "call_id", "has_cart", "cart_id", "url") == {
        0: (True, "a", "u?&mode=modify"),
        1: (True, "a", "u?mode=x"),
        2: (True, "a", "u?MODE=x&mode=modify"),
        3: (False, None, None),
        4: (False, None, None),
        5: (False, None, "u?"),
    }


def test_templates(spark, shop):
    def make_template(template_id: str, name: str | None, **flags) -> dict:
        return {
            "template_id": template_id,
            "name": name,
            "active": True,
            "is_deleted": False,
            **flags,
        }

    def make_component(
        component_id: str, component_type: str, sort_order: int | None, **fields
    ) -> dict:
        return {
            "component_id": component_id,
            "template_id": "1",
            "component_type": component_type,
            "sort_order": sort_order,
            **fields,
        }

    buttons = [
        {"button_text": text, "sort_order": sort_order}
        for text, sort_order in zip("baza", (1, 1, None, 1))
    ]
    examples = [{"parameter_name": name} for name in ("b", None, "Z")]
    tenant = company(
        templates=[
            make_template("1", "Envío_100%"),
            make_template("2", None),
            make_template("3", "envío", active=None),
            make_template("4", "envío", is_deleted=None),
        ],
        components=[
            make_component("a", "BODY", 0, text_content="later"),
            make_component("c", "BODY", None, text_content="tied"),
            make_component("b", "BODY", None, text_content="first", examples=examples),
            make_component("d", "HEADER", 1, text_content="", component_format="IMAGE"),
            make_component("e", "footer", 1, text_content="wrong type"),
            make_component("f", "BUTTONS", 1, buttons=buttons),
        ],
    )
    calls = [
        call(n, "get_templates", input_text=text)
        for n, text in enumerate([" ENVÍO ", "envio", "e%", "  ", None])
    ]
    records = to_records(
        chat.get_templates(spark, shop(companies=[tenant], tool_calls=calls))
    )
    populated_fields = [
        None,
        "IMAGE",
        "first",
        None,
        [None, "Z", "b"],
        ["z", "a", "a", "b"],
    ]
    empty_fields = [None, None, None, None, [], []]
    assert {
        (row["call_id"], row["template_id"]): list(row.values())[4:] for row in records
    } == {
        (0, "1"): populated_fields,
        (3, "1"): populated_fields,
        (3, "2"): empty_fields,
        (4, "1"): populated_fields,
        (4, "2"): empty_fields,
    }


def test_receipts(spark, shop):
    addresses = [
        {"address": text, "active": flag}
        for text, flag in (("b", "S"), ("a", "N"), (None, "S"), ("c", "S"))
    ]
    source = shop(
        customer_master=[customer(addresses=addresses)],
        products=[product("tea", "Té"), product("old", "Viejo", active="N")],
        carts=[cart(total="1234.505"), cart("bare", customer_id=None), cart("empty")],
        cart_lines=[
            line(2, "old", 10, line_total="99.51"),
            bonus(3, "tea", 1, origin=1),
            line(1, "tea", 2.5, unit_price=40, line_total="99.5"),
            line(1, None, 0, "bare") | {"qty": None, "line_total": None},
        ],
    )
    title = "🧾 *Resumen de tu pedido*"
    separator = "─" * 16
    receipts = index_by_key(
        cart_reports.render_cart_receipts(spark, source), "cart_id", "message"
    )
    assert {cart_id: text.split("\n") for cart_id, text in receipts.items()} == {
        "k": [
            *(
                title,
                separator,
                "2.5 x *Té* = *Q99.50*",
                "   🎁 descuento 1% (-Q0.50)",
                "1 x *Té* = *Q0.00*",
            ),
            *(
                "10 x *old* = *Q99.51*",
                separator,
                "💰 *Total: Q1234.51*",
                "📦 Entrega: b",
            ),
        ],
        "bare": [title, separator, "0 x ** = *Q0.00*", separator, "💰 *Total: Q0.00*"],
    }
