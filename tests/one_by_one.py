"""A deliberately naive reference implementation that applies cart calls sequentially and reprices after each.

It shares no logic with the library and provides the expected results for the batch and streaming jobs.
"""

import math
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from abasto.sources.store import VersionedStore
from tests.support import assert_same_rows, read_table

TODAY = date(2026, 6, 30)
ZERO = Decimal(0)
LINE_FIELDS = [
    *("line_id", "sku", "line_type", "qty", "unit_price"),
    *("line_subtotal", "line_discounts", "line_total", "bonus_origin_line"),
]


def multiply_money(left, right):
    return (
        None
        if None in (left, right)
        else (left * right).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    )


def summed(rows, field):
    return sum((row[field] or ZERO for row in rows), ZERO)


class ReferenceShop:
    def __init__(self, folder: str):
        def index_table(table, key):
            return {(row["tenant"], row[key]): row for row in read_table(folder, table)}

        self.customers = index_table("customer_master", "customer_id")
        self.nodes = index_table("hierarchy_nodes", "node_id")
        self.products = index_table("products", "sku")
        self.promotions = read_table(folder, "promotions")
        self.calls = {
            call["call_id"]: call for call in read_table(folder, "tool_calls")
        }
        self.stock = defaultdict(Decimal)
        for lot in read_table(folder, "inventory"):
            self.stock[lot["tenant"], lot["store"], lot["sku"]] += lot["qty"] or 0
        lines = defaultdict(list)
        for line in read_table(folder, "cart_lines"):
            lines[line["cart_id"]].append(line)
        self.carts = [
            cart | {"lines": lines[cart["cart_id"]], "ledger": []}
            for cart in read_table(folder, "carts")
        ]

    def run(self, *tools: str) -> list[dict]:
        calls = (
            call for _, call in sorted(self.calls.items()) if call["tool"] in tools
        )
        return [
            {"call_id": call["call_id"], **getattr(self, call["tool"])(call)}
            for call in calls
        ]

    def add_product(self, call):
        result = dict.fromkeys(
            ["available", "in_cart", "qty", "line_id", "cart_discount", "cart_total"]
        )
        if call["tenant"] is None or not call["customer_id"]:
            return result | {"outcome": "invalid"}
        cart, sku = self.pending_cart(call), call["sku"]
        routes = self.customers.get((call["tenant"], call["customer_id"]), {}).get(
            "routes", []
        )
        stores = sorted(
            (r["route_id"], r["store"])
            for r in routes
            if None not in (r["route_id"], r["store"])
        )
        available = self.stock[
            call["tenant"], stores[0][1] if stores else call["store"], sku
        ]
        in_cart = summed(
            (line for line in cart["lines"] if sku is not None and line["sku"] == sku),
            "qty",
        )
        qty = max(available - in_cart, ZERO) if call["add_all"] else call["qty"] or ZERO
        result.update(available=available, in_cart=in_cart, qty=qty)
        if not (qty > 0 and in_cart + qty <= available):
            return result | {
                "outcome": (
                    "too_few"
                    if not call["add_all"]
                    else "all_in_cart" if available > 0 else "no_stock"
                )
            }
        if self.products.get((call["tenant"], sku), {}).get("active") != "S":
            return result | {"outcome": "unknown_sku"}

        matches = [
            line
            for line in cart["lines"]
            if line["sku"] == sku and line["line_type"] == "SALE"
        ]
        if not matches:
            line_id = max((line["line_id"] for line in cart["lines"]), default=0) + 1
            matches = [
                dict.fromkeys(LINE_FIELDS)
                | dict(
                    line_id=line_id, sku=sku, line_type="SALE", qty=0, unit_price=ZERO
                )
            ]
            cart["lines"] += matches
        line = min(matches, key=lambda line: line["line_id"])
        line["qty"] = None if line["qty"] is None else line["qty"] + qty
        line["unit_price"] = (
            line["unit_price"] if call["unit_price"] is None else call["unit_price"]
        )
        line["line_subtotal"] = multiply_money(line["qty"], line["unit_price"])
        self.reprice(cart)
        result.update(
            line_id=line["line_id"],
            cart_discount=cart["discounts_total"],
            cart_total=cart["total"],
        )
        return result | {"outcome": "added"}

    def remove_product(self, call):
        if call["tenant"] is None or call["sku"] is None or not call["customer_id"]:
            return dict.fromkeys(
                ["stored_cart_id", "rows_affected", "n_lines", "cart_total"]
            ) | {"ok": False}
        cart = self.pending_cart(call)
        matched_ids = {
            line["line_id"] for line in cart["lines"] if line["sku"] == call["sku"]
        }
        remaining = [
            line
            for line in cart["lines"]
            if not matched_ids & {line["line_id"], line["bonus_origin_line"]}
        ]
        result = {
            "ok": True,
            "stored_cart_id": cart["cart_id"],
            "rows_affected": len(cart["lines"]) - len(remaining),
        }
        cart["lines"] = remaining
        self.reprice(cart)
        return result | {"n_lines": len(cart["lines"]), "cart_total": cart["total"]}

    def set_status(self, call):
        for cart in self.carts:
            if call["cart_id"] is not None and (cart["cart_id"], cart["tenant"]) == (
                call["cart_id"],
                call["tenant"],
            ):
                if call["status"] == "CANCELLED" and cart["status"] not in (
                    "ACTIVE",
                    "READY",
                ):
                    return {"outcome": "refused"}
                cart["status"] = call["status"]
                return {"outcome": "status_set"}
        return {"outcome": "unknown_cart"}

    def merge_open_carts(self) -> set[str]:
        """Merge each customer's unexpired open carts into the latest, line by line, and return the target cart IDs."""
        target_ids = set()
        open_carts = [
            cart
            for cart in self.carts
            if cart["customer_id"] and cart["status"] in ("ACTIVE", "LINK_SENT")
        ]
        for donor in sorted(
            open_carts, key=lambda cart: (cart["created_at"], cart["cart_id"])
        ):
            customer_carts = [
                c
                for c in open_carts
                if (c["tenant"], c["customer_id"])
                == (donor["tenant"], donor["customer_id"])
            ]
            target = min(
                customer_carts,
                key=lambda cart: (datetime.max - cart["created_at"], cart["cart_id"]),
            )
            if donor is not target and (donor["expires_at"] or datetime.max) > datetime(
                2026, 6, 30, 12
            ):
                target_ids.add(target["cart_id"])
                self.carts.remove(donor)
                for line in sorted(donor["lines"], key=lambda line: line["line_id"]):
                    is_active = (
                        self.products.get((donor["tenant"], line["sku"]), {}).get(
                            "active"
                        )
                        == "S"
                    )
                    if is_active and line["line_type"] != "BONUS":
                        self.insert(target["lines"], line)
        for cart in self.carts:
            if cart["cart_id"] in target_ids:
                self.reprice(cart)
        return target_ids

    @staticmethod
    def insert(lines, incoming):
        matches = [
            line
            for line in lines
            if (line["sku"], line["line_type"])
            == (incoming["sku"], incoming["line_type"])
        ]
        if matches:
            line = min(matches, key=lambda line: line["line_id"])
            line["qty"] = (
                None
                if None in (line["qty"], incoming["qty"])
                else line["qty"] + incoming["qty"]
            )
            line["unit_price"] = (
                line["unit_price"]
                if incoming["unit_price"] is None
                else incoming["unit_price"]
            )
            line.update(line_subtotal=None, line_total=None)
        else:
            line_id = max((line["line_id"] for line in lines), default=0) + 1
            line = incoming | {"line_id": line_id, "bonus_origin_line": None}
            line.update(
                unit_price=line["unit_price"] or ZERO,
                line_discounts=line["line_discounts"] or ZERO,
            )
            lines.append(line)
        if line["line_subtotal"] is None:
            line["line_subtotal"] = multiply_money(line["qty"], line["unit_price"])
        if line["line_total"] is None and line["line_subtotal"] is not None:
            line["line_total"] = line["line_subtotal"] - (line["line_discounts"] or 0)

    def pending_cart(self, call):
        owner = {"tenant": call["tenant"], "customer_id": call["customer_id"]}
        pending = [
            c
            for c in self.carts
            if owner.items() <= c.items() and c["status"] in ("ACTIVE", "LINK_SENT")
        ]
        if not pending:
            pending = [
                owner | {"cart_id": None, "created_at": datetime.max, "lines": []}
            ]
            self.carts += pending
            self.reprice(pending[0])
        cart = min(
            pending,
            key=lambda cart: (datetime.max - cart["created_at"], cart["cart_id"]),
        )
        cart["status"] = "ACTIVE"
        return cart

    def reprice(self, cart):
        lines = sorted(
            (line for line in cart["lines"] if line["line_type"] != "BONUS"),
            key=lambda line: line["line_id"],
        )
        cart["ledger"] = []
        for line in [line for line in lines if line["line_type"] == "SALE"]:
            discounts, bonuses = self.offers(cart, line)
            line["line_discounts"] = ZERO
            if discounts:
                pct, promo_id = min(discounts, key=lambda offer: (-offer[0], offer[1]))
                line["line_discounts"] = multiply_money(
                    line["line_subtotal"], pct / 100
                )
                cart["ledger"].append(
                    {
                        "line_id": line["line_id"],
                        "promo_id": promo_id,
                        "amount": line["line_discounts"],
                    }
                )
            has_amounts = None not in (line["line_subtotal"], line["line_discounts"])
            line["line_total"] = (
                line["line_subtotal"] - line["line_discounts"] if has_amounts else None
            )
            if bonuses:
                qty, sku = min(
                    bonuses,
                    key=lambda offer: (-offer[0], offer[1] is not None, offer[1]),
                )
                bonus = dict(
                    sku=sku,
                    line_type="BONUS",
                    qty=Decimal(qty),
                    bonus_origin_line=line["line_id"],
                )
                lines.append(
                    dict.fromkeys(LINE_FIELDS, ZERO)
                    | bonus
                    | {"line_id": lines[-1]["line_id"] + 1}
                )
        cart.update(
            lines=lines,
            subtotal=summed(lines, "line_subtotal"),
            total=summed(lines, "line_total"),
        )
        cart["discounts_total"] = summed(lines, "line_discounts")

    def offers(self, cart, line):
        discounts, bonuses = [], []
        for promotion in self.promotions:
            if line["sku"] not in promotion["skus"] or not self.is_eligible(
                cart, promotion
            ):
                continue
            matched_tiers = []
            for tier in promotion["tiers"]:
                value = line["line_subtotal" if tier["is_monetary"] else "qty"]
                upper_bound = (
                    math.inf if tier["max_value"] is None else tier["max_value"]
                )
                if (
                    None not in (value, tier["min_value"])
                    and tier["min_value"] <= value <= upper_bound
                ):
                    matched_tiers.append(tier | {"pivot": value})
            for benefit in promotion["benefits"]:
                tiers = [
                    tier
                    for tier in matched_tiers
                    if benefit["tier_id"] in (None, tier["tier_id"])
                ]
                if tiers and benefit["kind"] == 1 and (benefit["pct"] or 0) > 0:
                    discounts.append((benefit["pct"], promotion["promo_id"]))
                if tiers and benefit["kind"] == 2 and (benefit["free_qty"] or 0) > 0:
                    tier = min(
                        tiers, key=lambda tier: (-tier["min_value"], tier["tier_id"])
                    )
                    if (tier["per_each"] or 0) > 0 and tier["pivot"] >= tier[
                        "per_each"
                    ]:
                        bonuses.append(
                            (
                                math.floor(tier["pivot"] / tier["per_each"])
                                * benefit["free_qty"],
                                benefit["bonus_sku"],
                            )
                        )
        return discounts, bonuses

    def is_eligible(self, cart, promotion):
        customer = self.customers.get((cart["tenant"], cart["customer_id"] or None))
        if (
            customer is None
            or promotion["tenant"] != cart["tenant"]
            or promotion["status"] != 1
        ):
            return False
        if (
            not (promotion["start_date"] or date.max)
            <= TODAY
            <= (promotion["end_date"] or date.min)
        ):
            return False
        if (
            promotion["territory"] not in (None, customer["territory"])
            or not promotion["assignments"]
        ):
            return False
        if promotion["customer_id"] is not None:
            return promotion["customer_id"] == customer["customer_id"]
        geo_nodes = self.ancestors(customer, "geo_node")
        segment_nodes = self.ancestors(customer, "segment_node")
        for assignment in promotion["assignments"]:
            required_segments = {
                target["node_id"]
                for target in assignment["targets"]
                if target["kind"] == 13
            } - {None}
            if geo_nodes & {target["node_id"] for target in assignment["targets"]} and (
                not required_segments or required_segments & segment_nodes
            ):
                return True
        return False

    def ancestors(self, customer, column):
        path = []
        node_id = customer[column] if customer["active"] == "S" else None
        while (
            len(path) <= 10
            and (node := self.nodes.get((customer["tenant"], node_id)))
            and node["status"] == 1
        ):
            path.append(node_id)
            node_id = node["parent_id"]
        return set(path)

    def headers(self) -> list[dict]:
        fields = ("status", "subtotal", "discounts_total", "total")
        return [
            self.name(cart)
            | {"n_lines": len(cart["lines"])}
            | {f: cart[f] for f in fields}
            for cart in self.carts
        ]

    def lines(self) -> list[dict]:
        return [
            self.name(cart) | {f: line[f] for f in LINE_FIELDS}
            for cart in self.carts
            for line in cart["lines"]
        ]

    def ledger(self) -> list[dict]:
        return [
            self.name(cart) | entry for cart in self.carts for entry in cart["ledger"]
        ]

    @staticmethod
    def name(cart) -> dict:
        """Return the cart's composite key. New carts have no ID here, but each customer has at most one new cart."""
        return {
            "tenant": cart["tenant"],
            "customer_id": cart["customer_id"],
            "stored_cart_id": cart["cart_id"],
        }


def assert_published_carts_match(spark, source, output, reference):
    """Assert that the latest cart headers, lines and discount ledger under ``output`` match the reference shop."""
    version = VersionedStore(spark, output).latest()
    stored_ids_df = spark.read.parquet(f"{source}/carts.parquet").selectExpr(
        "cart_id", "cart_id AS stored_cart_id"
    )
    carts_df = version.read("carts").join(stored_ids_df, "cart_id", "left")
    key_cols = ["tenant", "customer_id", "stored_cart_id"]
    headers = [
        {key: value for key, value in header.items() if key != "n_lines"}
        for header in reference.headers()
    ]
    assert_same_rows(
        carts_df.select(*key_cols, "status", "subtotal", "discounts_total", "total"),
        headers,
    )
    assert_same_rows(
        carts_df.join(version.read("cart_lines"), "cart_id").select(
            *key_cols, *LINE_FIELDS
        ),
        reference.lines(),
    )
    ledger_df = carts_df.join(version.read("cart_discounts"), "cart_id")
    assert_same_rows(
        ledger_df.select(*key_cols, "line_id", "promo_id", "amount"), reference.ledger()
    )
