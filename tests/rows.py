"""Row factories for hand-written test cases. Rows belong to tenant ``t`` unless a test overrides it.

All customers, products and chat turns built with these factories are synthetic test data.
"""

import json


def company(**fields) -> dict:
    lookups = {
        "price_lists": [{"list_id": "P1", "active": "S"}],
        "categories": [{"category_id": "1", "name": "Abarrotes"}],
        "brands": [{"brand_id": "1", "name": "Marca"}],
        "units": [{"unit_id": "00001", "name": "Unidad"}],
    }
    return {
        "tenant": "t",
        "base_list": "P1",
        "phone_number_id": "number",
        "agent": "A",
        **lookups,
        **fields,
    }


def customer(customer_id: str = "c", **fields) -> dict:
    defaults = {
        "geo_node": "town",
        "segment_node": "kiosks",
        "routes": [{"route_id": 1, "store": "main"}],
    }
    return {
        "customer_id": customer_id,
        "tenant": "t",
        "active": "S",
        **defaults,
        **fields,
    }


def node(node_id: str, parent_id: str | None = None, status: int | None = 1) -> dict:
    return {"node_id": node_id, "tenant": "t", "parent_id": parent_id, "status": status}


HIERARCHY_NODES = [
    node("country"),
    node("town", "country"),
    node("kiosks"),
    node("bars"),
]


def price(amount, list_id: str = "P1", unit_id: str = "00001") -> dict:
    return {"list_id": list_id, "unit_id": unit_id, "price": amount, "factor": 1}


def product(sku: str, name: str | None = None, **fields) -> dict:
    codes = {"category_id": "1", "brand_id": "1", "unit_id": "00001"}
    return {
        "sku": sku,
        "tenant": "t",
        "name": name or sku,
        "active": "S",
        "prices": [price(10)],
        **codes,
        **fields,
    }


def inventory_row(sku: str, qty, store: str = "main") -> dict:
    return {"store": store, "tenant": "t", "sku": sku, "qty": qty}


def tier(low, high, per_each=None, tier_id: int = 1, is_monetary: bool = False) -> dict:
    return {
        "tier_id": tier_id,
        "min_value": low,
        "max_value": high,
        "per_each": per_each,
        "is_monetary": is_monetary,
    }


def discount_benefit(pct, tier_id: int | None = 1) -> dict:
    return {"tier_id": tier_id, "kind": 1, "pct": pct}


def free_goods_benefit(qty: int, sku: str, tier_id: int | None = 1) -> dict:
    return {"tier_id": tier_id, "kind": 2, "bonus_sku": sku, "free_qty": qty}


def assignment(
    geography: str | None = None, segment: str | None = None, assignment_id: int = 1
) -> dict:
    targets = [
        {"node_id": node_id, "kind": kind}
        for node_id, kind in ((geography, 7), (segment, 13))
        if node_id
    ]
    return {"assignment_id": assignment_id, "status": 1, "targets": targets}


def promotion(promo_id: str, sku: str = "tea", tiers=(), benefits=(), **fields) -> dict:
    defaults = {
        "start_date": "2026-01-01",
        "end_date": "2026-06-30",
        "status": 1,
        "assignments": [assignment("country")],
    }
    rules = {"skus": [sku], "tiers": list(tiers), "benefits": list(benefits)}
    return {
        "promo_id": promo_id,
        "tenant": "t",
        "name": f"Promo {promo_id}",
        **defaults,
        **rules,
        **fields,
    }


def cart(cart_id: str = "k", status: str | None = "ACTIVE", **fields) -> dict:
    return {
        "cart_id": cart_id,
        "tenant": "t",
        "customer_id": "c",
        "status": status,
        "created_at": "2026-06-01",
        **fields,
    }


def line(line_id: int, sku: str, qty, cart_id: str = "k", **fields) -> dict:
    amounts = {
        "unit_price": 10,
        "line_subtotal": qty * 10,
        "line_discounts": 0,
        "line_total": qty * 10,
    }
    return {
        "cart_id": cart_id,
        "line_id": line_id,
        "sku": sku,
        "line_type": "SALE",
        "qty": qty,
        **amounts,
        **fields,
    }


def bonus(line_id: int, sku: str, qty, origin: int, cart_id: str = "k") -> dict:
    zero_amounts = {"unit_price": 0, "line_subtotal": 0, "line_total": 0}
    return line(
        line_id,
        sku,
        qty,
        cart_id,
        line_type="BONUS",
        bonus_origin_line=origin,
        **zero_amounts,
    )


def invoice_with_lines(
    tx_no: int,
    issued_at: str | None,
    *lines: tuple,
    customer_id: str | None = "c",
    **fields,
) -> tuple[dict, list]:
    """Build an invoice header and its line rows from ``(sku, qty)`` or ``(sku, qty, extra_fields)`` tuples."""
    key = {
        "tx_no": tx_no,
        "tenant": "t",
        "store": "main",
        "register": fields.pop("register", "1"),
    }
    line_rows = [
        key | {"sku": sku, "qty": qty, "price": 1, "status": "V", **dict(*extra)}
        for sku, qty, *extra in lines
    ]
    return (
        key
        | {"customer_id": customer_id, "issued_at": issued_at, "status": "V", **fields},
        line_rows,
    )


def invoice_tables(*invoices: tuple[dict, list]) -> dict[str, list[dict]]:
    return {
        "invoices": [header for header, _ in invoices],
        "invoice_lines": [row for _, rows in invoices for row in rows],
    }


def call(call_id: int, tool: str, **arguments) -> dict:
    return {
        "call_id": call_id,
        "called_at": "2026-06-30",
        "tool": tool,
        "tenant": "t",
        "customer_id": "c",
        **arguments,
    }


def message(event_id: int, body: str | None, sender: str = "c", **fields) -> dict:
    text_message = {
        "from": sender,
        "id": f"m{event_id}",
        "type": "text",
        "text": {"body": body},
    }
    payload = json.dumps(
        {"metadata": {"phone_number_id": "number"}, "messages": [text_message]}
    )
    return {
        "event_id": event_id,
        "received_at": "2026-06-29",
        "payload": payload,
        **fields,
    }
