"""Random test tables sampled from small pools of edge-case values, so nulls, ties, cycles and collisions are common.

Only keys are guaranteed to be unique and non-null. All names, chat turns and malformed JSON are synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

TENANTS = ["01", "01", "01", "1", "", "no company"]
CUSTOMERS = [f"c{n}" for n in range(9)] + ["", "C1"]
SKUS = [f"s{n}" for n in range(22)] + ["", "S1", "a|b"]
HOT_SKUS = SKUS[:5]
NODES = [f"n{n}" for n in range(24)] + ["c1", ""]
STORES = ["a", "a", "b", ""]
LISTS = ["P1", "P1", "P2", "P3", "P4", ""]
UNITS = ["00001", "00002", "1"]
PHONES = ["555", "556", "557", "558", "c2", "", " 555"]
CARTS = [f"cart{n}" for n in range(70)]
PROMOTIONS = [f"{n:02d}" for n in range(60)] + ["x", ""]
STATUSES = [
    "ACTIVE",
    "ACTIVE",
    "ACTIVE",
    "LINK_SENT",
    "LINK_SENT",
    "READY",
    "CANCELLED",
    "CANCELLED",
    "active",
    "",
]
QUANTITIES = [-1, 0, 0.5, 1, 1, 2, 3, 4, 6, 7.25, 13, 100]
PRICES = [-2, 0, 0.0005, 1, 2.125, 3.3333, 10, 10, 99.995]
TIMESTAMPS = [
    "2025-03-31",
    "2025-04-01",
    "2025-06-30T11:59:59",
    "2025-06-30T12:00",
    "2025-09-07T00:30",
    "2026-03-31T23:59",
]
TIMESTAMPS += [
    "2026-04-01",
    "2026-06-29",
    "2026-06-30",
    "2026-06-30T12:00",
    "2026-06-30T12:00:01",
    "2027-01-01",
]
WORDS = [
    "Café",
    "cafe",
    "PAN",
    "panes",
    "Ñame",
    "100%",
    "a_e",
    "[x]",
    "té",
    "3 leches",
    "🙂",
    "Ashcraft",
    "pam",
    "x|y",
]
WORDS += ["línea\nnueva", "fin:", " sal ", ""]
QUESTIONS = [
    "¿Cobran el flete?",
    "COBRAN  el flete",
    "¿Dan crédito?",
    "dan credito",
    "?",
    "",
    "¿Abren de noche?",
]
CHAT_TEXTS = [
    "¿Qué tienes?",
    "OFERTAS!",
    "más",
    "Más opciones\n",
    "otras",
    "mas",
    "busco café",
    "BUSCO panes",
    "busco",
]
CHAT_TEXTS += [
    "qué té tienes",
    "a ver tus  ñames",
    "necesito pam",
    "búsco a",
    "que que tienes",
    "hola",
    "",
]
FAQ_FILE = 'P,R\r\n¿Cobran el flete?,No, nunca\r\n\n dan crédito , "Sí, ""algo"""\nsin coma\n?,x\n¿Abren?,""\na,"\n,b\nc,d\r'
CALLS_PER_TOOL = {
    "add_product": 400,
    "search_products": 250,
    **dict.fromkeys(
        [
            "remove_product",
            "set_status",
            "add_line",
            "preview_sku",
            "recommend",
            "search_promotions",
        ],
        120,
    ),
    **dict.fromkeys(
        [
            "identify",
            "ask_faq",
            "get_templates",
            "escalate",
            "list_categories",
            "checkout_link",
        ],
        60,
    ),
    **dict.fromkeys(
        [
            "start_cart",
            "choose_promo",
            "read_cart",
            "patch_cart",
            "patch_line",
            "remove_line",
        ],
        60,
    ),
    **dict.fromkeys(
        [
            "add_price",
            "enable_product",
            "link_promo",
            "extend_promo",
            "assign_promo",
            "define_promo",
        ],
        60,
    ),
    **dict.fromkeys(
        ["create_cart", "clear_promo", "delete_cart", "backfill_prices"], 25
    ),
}


class RandomDataGenerator(Random):
    def maybe(self, values: list, null_rate: float = 0.08):
        return None if self.random() < null_rate else self.choice(values)

    def some(self, factory, max_size: int) -> list:
        return [factory() for _ in range(self.randint(0, max_size))]

    def flag(self) -> str | None:
        return self.maybe(["S"] * 14 + ["N", "s"], 0.05)

    def status(self) -> int | None:
        return self.maybe([1] * 18 + [0, 2], 0.04)

    def switch(self) -> bool | None:
        return self.maybe([True, False], 0.2)

    def name(self) -> str | None:
        return self.maybe([" ".join(self.sample(WORDS, self.randint(1, 3)))])

    def ids(self, count: int) -> list[int]:
        """Return unique, unordered IDs sampled sparsely from a range of negative and positive values."""
        return self.sample(range(-3_000_000, 6_000_000), count)


def tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    tenants = list(dict.fromkeys(TENANTS))
    carts = [_random_cart(rng, cart_id) for cart_id in CARTS[:-3]]
    promotions = [_random_promotion(rng, promo_id) for promo_id in PROMOTIONS]
    invoice_keys = {
        (rng.randrange(50), rng.choice(TENANTS), rng.choice(STORES), rng.choice("12"))
        for _ in range(400)
    }
    invoice_keys = [
        dict(zip(("tx_no", "tenant", "store", "register"), key, strict=True))
        for key in sorted(invoice_keys)
    ]
    tools = [tool for tool, count in CALLS_PER_TOOL.items() for _ in range(count)]
    calls = [
        _random_call(rng, call_id, tool, carts)
        for call_id, tool in zip(rng.ids(len(tools)), tools, strict=True)
    ]
    return {
        "companies": [_random_company(rng, tenant) for tenant in tenants[:-1]],
        "customer_master": [
            _random_customer(rng, tenant, code)
            for tenant in tenants
            for code in CUSTOMERS[1:]
        ],
        "hierarchy_nodes": [
            _random_node(rng, tenant, index)
            for tenant in tenants
            for index in range(len(NODES))
        ],
        "products": [
            _product(rng, tenant, sku)
            for tenant in tenants
            for sku in SKUS
            if rng.random() < 0.95
        ],
        "inventory": [
            {
                "tenant": rng.choice(TENANTS),
                "store": rng.choice(STORES),
                "sku": rng.choice(SKUS),
                "qty": rng.maybe([-9, 9, *QUANTITIES]),
            }
            for _ in range(900)
        ],
        "promotions": promotions,
        "invoices": [
            key
            | {
                "customer_id": rng.maybe(CUSTOMERS),
                "issued_at": rng.maybe(TIMESTAMPS),
                "status": rng.maybe(list("VVVA")),
            }
            for key in invoice_keys[5:]
        ],
        "invoice_lines": [
            rng.choice(invoice_keys) | _random_sale(rng) for _ in range(1200)
        ],
        "carts": carts,
        "cart_lines": [
            _random_cart_line(rng, cart, n)
            for cart in CARTS
            for n in rng.sample(range(-1, 12), rng.randint(0, 8))
        ],
        "chat_events": [_random_event(rng, event_id) for event_id in rng.ids(900)],
        "tool_calls": calls + rng.sample(calls, 200),
    }


def _random_company(rng: RandomDataGenerator, tenant: str) -> dict:
    def make_lookup_rows(key: str, codes: list[str]) -> list[dict]:
        return [
            {key: code, "name": rng.maybe(["Panadería", "Bebidas", "Bebidas", ""])}
            for code in codes
        ]

    capabilities = {
        "VOICE_RECOGNITION": False,
        "IMAGE_ANALYSIS": None if tenant else True,
        "image_analysis": False,
    }
    components = [
        {
            "component_id": f"k{n}",
            "template_id": rng.maybe(list("012345")),
            "component_type": rng.maybe(
                ["HEADER", "BODY", "FOOTER", "BUTTONS", "body"]
            ),
            "component_format": rng.maybe(["TEXT", ""]),
            "text_content": rng.maybe(WORDS),
            "sort_order": rng.maybe([1, 2]),
            "media": rng.some(lambda: rng.choice("xyz"), 2),
            "examples": rng.some(
                lambda: {"parameter_name": rng.maybe(WORDS, 0.2), "example_value": "1"},
                3,
            ),
            "buttons": rng.some(
                lambda: {
                    "button_text": rng.maybe(WORDS, 0.2),
                    "sort_order": rng.maybe([1, 2], 0.2),
                },
                3,
            ),
        }
        for n in range(30)
    ]
    return {
        "tenant": tenant,
        "base_list": rng.maybe(LISTS),
        "tax_rate": rng.maybe([0, 0.15], 0.3),
        "phone_number_id": "n2" if tenant == "" else "n1",
        "agent": rng.maybe(["007", "", "a/b"]),
        "price_lists": [
            {"list_id": code, "active": rng.maybe(["S", "S", "N"], 0.2)}
            for code in ("P1", "P2", "P3", "")
        ],
        "categories": make_lookup_rows("category_id", list("0123456")),
        "brands": make_lookup_rows("brand_id", list("0123456")),
        "units": make_lookup_rows("unit_id", UNITS[:2]),
        "faq": rng.some(
            lambda: {
                "question": rng.maybe(QUESTIONS),
                "answer": rng.maybe(["Sí", "No", ""]),
            },
            5,
        ),
        "faq_csv": FAQ_FILE if tenant else None,
        "chat_context": [
            {
                "entry_key": rng.choice(["customer_code", "customer_code", "other"]),
                "entry_value": value,
            }
            for value in (
                "7",
                "0041",
                "abc",
                "99.5",
                " 500",
                "600\n",
                "-3",
                "2147483648",
                "٧٠٠",
                None,
            )
        ],
        "capabilities": [
            {
                "capability_code": code,
                "is_editable_by_admin": is_editable,
                "active": rng.switch(),
            }
            for code, is_editable in capabilities.items()
        ],
        "templates": [
            {
                "template_id": code,
                "name": rng.name(),
                "active": rng.maybe([True]),
                "is_deleted": rng.maybe([False]),
            }
            for code in "01234"
        ],
        "components": components,
    }


def _random_customer(rng: RandomDataGenerator, tenant: str, customer_id: str) -> dict:
    def make_address() -> dict:
        return {
            name: rng.maybe(["A", "b", ""], 0.2)
            for name in ("address", "municipality", "province")
        }

    def make_route() -> dict:
        return {
            "route_id": rng.maybe([1, 2, 3]),
            "profile_id": rng.maybe([1, 2], 0.4),
            "store": rng.maybe(STORES),
        }

    return {
        "customer_id": customer_id,
        "tenant": tenant,
        **{
            name: rng.maybe(WORDS, 0.3)
            for name in ("name", "legal_name", "address", "tax_id")
        },
        **{name: rng.maybe(PHONES, 0.6) for name in ("phone1", "phone2", "phone3")},
        "active": rng.flag(),
        "territory": rng.maybe(["north", ""]),
        "geo_node": rng.maybe(NODES),
        "segment_node": rng.maybe(NODES),
        "list_id": rng.maybe(LISTS),
        "alt_list_id": rng.maybe(LISTS),
        "addresses": rng.some(lambda: make_address() | {"active": rng.flag()}, 3),
        "routes": rng.some(make_route, 5),
    }


def _random_node(rng: RandomDataGenerator, tenant: str, index: int) -> dict:
    """Generate a hierarchy node, usually a child of the previous one. The rest can form cycles, roots and orphans."""
    parent = (
        NODES[index - 1]
        if index and rng.random() < 0.85
        else rng.maybe([*NODES, "gone", "lost"], 0.4)
    )
    return {
        "node_id": NODES[index],
        "tenant": tenant,
        "parent_id": parent,
        "status": rng.status(),
    }


def _product(rng: RandomDataGenerator, tenant: str, sku: str) -> dict:
    price_keys = [(list_id, unit) for list_id in LISTS[1:] for unit in UNITS]
    return {
        "sku": sku,
        "tenant": tenant,
        "name": rng.name(),
        "category_id": rng.maybe(list("01234560123457"), 0.03),
        "brand_id": rng.maybe(list("01234560123457"), 0.03),
        "unit_id": rng.maybe(UNITS[:2] * 4 + UNITS),
        "active": rng.flag(),
        "prices": [
            {
                "list_id": list_id,
                "unit_id": unit,
                "price": rng.maybe(PRICES),
                "factor": rng.maybe([1, 12]),
            }
            for list_id, unit in rng.sample(
                price_keys, rng.choice([0, 4, 8, 11, 11, 14])
            )
        ],
        "images": rng.some(
            lambda: {"url": rng.maybe(["u1", "U2", "u|3", ""]), "active": rng.flag()}, 3
        ),
        "profiles": rng.some(lambda: rng.choice([1, 2]), 5),
    }


def _random_promotion(rng: RandomDataGenerator, promo_id: str) -> dict:
    def make_tier(tier_id: int) -> dict:
        return {
            "tier_id": tier_id,
            "min_value": rng.maybe([-5, 0, 1, 1, 2.5, 6]),
            "max_value": rng.maybe([0, 4, 6.5, 9999, 99999, 99999.4, 9999999], 0.3),
            "per_each": rng.maybe([-1, 0, 0.5, 1, 2, 3]),
            "is_monetary": rng.switch(),
        }

    def make_benefit() -> dict:
        return {
            "tier_id": rng.maybe([1, 2, 3, 4], 0.3),
            "kind": rng.maybe([1, 1, 2, 2, 3]),
            "pct": rng.maybe([-5, 0, 0.4, 5, 5, 12.5, 12.6, 33.3333, 100]),
            "bonus_sku": rng.maybe([*HOT_SKUS, "gift"], 0.15),
            "free_qty": rng.maybe([-1, 0, 1, 1, 2, 2]),
        }

    def make_target() -> dict:
        return {"node_id": rng.maybe(NODES), "kind": rng.maybe([7, 7, 13])}

    return {
        "promo_id": promo_id,
        "tenant": rng.choice(TENANTS),
        **{
            name: rng.maybe(WORDS, 0.5)
            for name in ("name", "description", "public_description")
        },
        "start_date": rng.maybe(
            ["2026-01-01"] * 9 + ["2026-06-30", "2026-07-01"], 0.04
        ),
        "end_date": rng.maybe(
            ["2026-06-30", "2026-12-31", "2027-01-01"] * 4 + ["2026-06-29"], 0.04
        ),
        "status": rng.status(),
        "territory": rng.maybe(["north", ""], 0.8),
        "customer_id": rng.maybe(CUSTOMERS, 0.8),
        "skus": rng.some(lambda: rng.choice(HOT_SKUS * 8 + SKUS), 7),
        "tiers": [
            make_tier(tier_id)
            for tier_id in rng.sample([1, 2, 3, 4], rng.choice([0, 2, 3, 3, 4]))
        ],
        "benefits": rng.some(make_benefit, 8),
        "assignments": [
            {
                "assignment_id": n,
                "status": rng.status(),
                "targets": rng.some(make_target, 4),
            }
            for n in rng.sample(range(9), rng.choice([0, 1, 2, 2, 3, 3]))
        ],
    }


def _random_sale(rng: RandomDataGenerator) -> dict:
    return {
        "sku": rng.maybe(SKUS),
        "qty": rng.maybe(QUANTITIES, 0.2),
        "price": rng.maybe(PRICES),
        "description": rng.maybe(WORDS),
        "status": rng.maybe(list("VVVA")),
    }


def _random_cart(rng: RandomDataGenerator, cart_id: str) -> dict:
    return {
        "cart_id": cart_id,
        "tenant": rng.choice(TENANTS),
        "customer_id": rng.maybe(CUSTOMERS),
        "store": rng.maybe(STORES),
        "status": rng.maybe(STATUSES),
        **{
            name: rng.maybe(PRICES) for name in ("subtotal", "discounts_total", "total")
        },
        "created_at": rng.choice(TIMESTAMPS[-4:]),
        "updated_at": rng.maybe(TIMESTAMPS),
        "expires_at": rng.maybe(TIMESTAMPS[-4:], 0.3),
        "choices": [
            {"sku": sku, "promo_id": rng.maybe(PROMOTIONS)}
            for sku in rng.sample(HOT_SKUS, rng.randint(0, 4))
        ],
    }


def _random_cart_line(rng: RandomDataGenerator, cart_id: str, line_id: int) -> dict:
    return {
        "cart_id": cart_id,
        "line_id": line_id * 5000 if cart_id.endswith("7") else line_id,
        "sku": rng.maybe(HOT_SKUS * 12 + SKUS),
        "line_type": rng.choice(["SALE"] * 6 + ["BONUS", "BONUS", "SAMPLE"]),
        "qty": rng.maybe(QUANTITIES),
        **{
            name: rng.maybe(PRICES)
            for name in ("unit_price", "line_subtotal", "line_discounts", "line_total")
        },
        "bonus_origin_line": rng.maybe(list(range(15)), 0.6),
    }


def _random_model_response(rng: RandomDataGenerator, texts: list) -> str:
    parts = rng.some(lambda: {"text": rng.maybe(texts)}, 2)
    response = {
        "content": {"parts": parts},
        "response": {"text": rng.maybe(texts)},
        "text": rng.maybe(texts),
    }
    return _maybe_corrupt_json(
        rng,
        json.dumps(
            {
                key: response[key]
                for key in rng.sample(sorted(response), rng.randint(0, 3))
            }
        ),
    )


def _maybe_corrupt_json(rng: RandomDataGenerator, text: str) -> str:
    return rng.choice(
        [text] * 40
        + [
            text[:-1],
            text + "}",
            text + text,
            f"[{text}]",
            f" {text}\n",
            text.replace('"', "'"),
            "",
        ]
    )


def _random_event(rng: RandomDataGenerator, event_id: int) -> dict:
    def make_message() -> dict:
        return {
            "from": rng.maybe(PHONES + ["c3"] * 5),
            "id": "m",
            "type": "text",
            "text": {"body": rng.maybe(CHAT_TEXTS, 0.2)},
        }

    def make_image_analysis() -> str:
        fields = {
            "tipo_producto": rng.maybe(["Café", "pan", "Desconocido", "", 5]),
            "marca": rng.maybe(["null", "NULL", "Bebidas", "", {}], 0.3),
            "palabras_clave_busqueda": rng.maybe([["a", "", "b"], [], "a", [1, 2]]),
            "confianza": rng.maybe(["alta", True]),
        }
        return rng.choice(
            ["{}", "```json\n{}\n```", "```JSON{}```", "Aquí va: {}"]
        ).format(_maybe_corrupt_json(rng, json.dumps(fields)))

    payload = {
        "metadata": {"phone_number_id": rng.maybe(["n1"] * 6 + ["n2", "n1 "])},
        "messages": rng.some(make_message, 9)[:2],
    }
    if rng.random() < 0.1:
        payload["statuses"] = rng.choice([None, [], [{"id": "m", "status": "read"}]])
    audio_response = _random_model_response(
        rng, [*CHAT_TEXTS, " \n", "[SIN_VOZ]", "\t[AUDIO_INAUDIBLE] ", "[sin_voz]", 7]
    )
    return {
        "event_id": event_id,
        "received_at": _random_recent_timestamp(rng),
        "payload": rng.maybe([_maybe_corrupt_json(rng, json.dumps(payload))], 0.02),
        "image_response": rng.maybe(
            [
                _random_model_response(
                    rng, [make_image_analysis(), make_image_analysis(), ""]
                ),
                make_image_analysis(),
            ],
            0.6,
        ),
        "audio_response": rng.maybe([audio_response], 0.5),
        "intent_label": rng.maybe(["search", "more", "other"], 0.5),
    }


def _random_recent_timestamp(rng: RandomDataGenerator) -> datetime:
    return datetime(2026, 6, 30) - timedelta(
        days=rng.choice([0, 0, 0, 7, 8]), minutes=rng.randrange(40)
    )


def _random_call(
    rng: RandomDataGenerator, call_id: int, tool: str, carts: list[dict]
) -> dict:
    cart = rng.choice(
        carts[:30] if tool in ("set_status", "add_line", "patch_line") else carts
    )
    inputs_by_tool = {
        "identify": PHONES + CUSTOMERS,
        "ask_faq": QUESTIONS,
        "checkout_link": ["u?a=1", "u?mode=x", "u?MODE=x", ""],
        "search_products": [
            *WORDS,
            "a",
            "é",
            " ",
            "e p",
            "pan pan cafés",
            "PANES bebidas",
            "kafe",
            "pim",
            "asc",
            "%",
            ".*",
        ],
    }
    return {
        "call_id": call_id,
        "called_at": _random_recent_timestamp(rng),
        "tool": tool,
        "tenant": rng.maybe([cart["tenant"]] * 20 + TENANTS, 0.03),
        "customer_id": rng.maybe(CUSTOMERS, 0.04),
        "store": rng.maybe(STORES, 0.2),
        "input_text": rng.maybe(inputs_by_tool.get(tool, WORDS)),
        "page": rng.maybe(
            ["1"] * 6
            + [
                "2",
                " 2 ",
                "02",
                "3",
                "0",
                "-2",
                "2.0",
                "2\n",
                "999999999",
                "0000000002",
                "",
            ]
        ),
        "cart_id": rng.maybe([cart["cart_id"]] * 30 + CARTS[-3:], 0.03),
        "line_id": rng.maybe(list(range(8)), 0.4),
        "sku": rng.maybe(HOT_SKUS * 10 + SKUS, 0.1),
        "qty": rng.maybe(QUANTITIES),
        "unit_price": rng.maybe(PRICES, 0.3),
        "add_all": rng.maybe([False] * 5 + [True], 0.3),
        "promo_id": rng.maybe(PROMOTIONS),
        "list_id": rng.maybe(LISTS, 0.2),
        "status": rng.maybe(STATUSES, 0.1),
        "expires_at": rng.maybe(TIMESTAMPS, 0.5),
        "amounts": rng.maybe(
            [
                {
                    name: rng.maybe(PRICES, 0.4)
                    for name in ("subtotal", "discounts", "total")
                }
            ],
            0.3,
        ),
        "handoff": rng.maybe(
            [
                {
                    "phone": rng.maybe(PHONES + ["c3"] * 9),
                    "customer_name": rng.maybe(["Ana", "", " "]),
                }
            ]
        ),
        "setup": rng.maybe(
            [
                {
                    "profile_id": rng.maybe([1, 2, 3]),
                    "geo_node": rng.maybe(NODES, 0.2),
                    "segment_node": rng.maybe(NODES, 0.2),
                    "kind": rng.maybe([1, 2]),
                    "pct": rng.maybe([5]),
                    "min_value": rng.maybe([1]),
                }
            ]
        ),
    }
