"""Tests for price audits, cart reminders, promotion releases and free goods quantity overflow."""

import json
from decimal import Decimal

from abasto.plans import (
    back_office,
    cart_reports,
    cart_reports_sql,
    chat,
    promotions,
    promotions_sql,
)
from abasto.sources.store import VersionedStore
from tests.rows import (
    HIERARCHY_NODES,
    bonus,
    call,
    cart,
    company,
    customer,
    free_goods_benefit,
    line,
    discount_benefit,
    price,
    product,
    promotion,
    tier,
)
from tests.support import (
    TABLES,
    assert_same_rows,
    index_by_key,
    read_table,
    to_records,
    run_sql,
)


def test_price_audit_reports_first_matching_finding_per_line(spark, shop):
    prices = ["11.20", 10, "11.1999", 12, 0, None]
    source = shop(
        companies=[company(base_list="P9")],
        customer_master=[customer()],
        products=[product("tea", prices=[price(10), price(20, "P9")])],
        carts=[
            cart(list_id="P9"),
            cart("walk-in", "READY", customer_id=""),
            cart("done", "COMPLETED"),
        ],
        cart_lines=[
            *(
                line(n, "tea", 0, unit_price=unit_price) | {"qty": "0.4999"}
                for n, unit_price in enumerate(prices)
            ),
            line(6, "ghost", 1),
            bonus(7, "tea", 1, 1),
            line(8, "tea", 2, "walk-in"),
            line(9, "tea", 1, "done"),
        ],
    )
    assert index_by_key(
        cart_reports.audit_cart_prices(spark, source), "line_id", "finding", "gap"
    ) == {
        1: ("tax_missing", Decimal("-0.5999")),
        # The exact gap is -0.00004999; double rounding would give -0.0001.
        2: ("too_low", 0),
        3: ("too_high", Decimal("0.3999")),
        4: ("unpriced", Decimal("-5.5989")),
        5: ("unpriced", None),
        6: ("not_listed", None),
        8: ("too_low", Decimal("-24.80")),
    }


def test_reminders_fill_placeholders_in_body_order_and_are_queued_once(
    spark, shop, tmp_path
):
    active_fields = {"active": True, "is_deleted": False, "language": "es"}
    templates = [
        active_fields | {"template_id": "1", "name": "A saldo vacío"},
        active_fields | {"template_id": "2", "name": "SALDO"},
    ]
    body = (
        "{{nombre}}: Q{{monto}} hasta {{fecha}}, ruta {{{ruta}}}. Gracias, {{nombre}}"
    )
    components = [
        {
            "component_id": "b",
            "template_id": "2",
            "component_type": "BODY",
            "text_content": body,
        }
    ]
    # Customer names and phone numbers are synthetic.
    customers = [
        customer("c", legal_name='"{{monto}}" $1', phone1="", phone2="555"),
        customer("mute", name="Ana"),
        customer("nameless", name="", legal_name="Ana S.A.", phone1="555"),
        customer("other", tenant="u", phone1="555"),
        customer("expired", name="Ana", phone1="555"),
    ]
    carts = [
        cart(
            row["customer_id"],
            customer_id=row["customer_id"],
            tenant=row["tenant"],
            total="7.005",
            expires_at=expires_at,
        )
        for row, expires_at in zip(
            customers, ["2026-09-06 00:30"] * 4 + ["2026-06-30 12:00"]
        )
    ]
    source = shop(
        companies=[company(templates=templates, components=components)],
        customer_master=customers,
        carts=carts,
    )
    for _ in range(2):
        reminders_df = chat.send_cart_reminders(spark, source, output=tmp_path)
    assert index_by_key(reminders_df, "customer_id", "outcome") == {
        "c": "ready",
        "mute": "no_phone",
        "nameless": "missing_value",
        "other": "no_template",
    }
    (queued,) = to_records(
        VersionedStore(spark, tmp_path).latest().read("reminder_outbox")
    )
    name = customers[0]["legal_name"]
    assert (
        queued["message"]
        == f"{name}: Q7.01 hasta 2026-09-06, ruta {{1}}. Gracias, {name}"
    )
    request = {
        "name": "SALDO",
        "lang": "es",
        "vars": [name, "7.01", "2026-09-06", "1", name],
    }
    assert (
        queued["marker"]
        == f"[SEND_TEMPLATE:{json.dumps(request, separators=(',', ':'))}]"
    )


def test_release_adds_and_removes_benefits_and_is_idempotent(spark, shop, tmp_path):
    promo_setup = {
        "kind": 2,
        "free_qty": 1,
        "per_each": 2,
        "min_value": 1,
        "geo_node": "town",
    }
    source = shop(
        customer_master=[customer()],
        hierarchy_nodes=HIERARCHY_NODES,
        promotions=[
            promotion("1", "tea", [tier(1, None)], [discount_benefit(10)]),
            promotion(
                "2",
                "salt",
                [tier(1, None)],
                [discount_benefit(50)],
                end_date="2026-06-29",
            ),
        ],
        carts=[
            cart(),
            cart("empty", "LINK_SENT"),
            cart("expired", expires_at="2026-06-30 12:00", total=1),
        ],
        cart_lines=[
            line(1, "tea", 1),
            line(2, "rice", 1),
            line(3, "cup", 5),
            line(1, "rice", 1, "expired"),
        ],
        tool_calls=[
            call(1, "assign_promo", promo_id="1", setup={"segment_node": "bars"}),
            call(2, "extend_promo", promo_id="2"),
            call(3, "link_promo", promo_id="2", sku="rice"),
            call(4, "define_promo", input_text="Vasos", sku="cup", setup=promo_setup),
            # This is the ID that will be generated for the new promotion.
            call(5, "link_promo", promo_id="000000003", sku="tea"),
        ],
    )
    for _ in range(2):
        impact_df = back_office.release_promotion_changes(
            spark, source, output=tmp_path
        )
        assert index_by_key(impact_df, "cart_id", *impact_df.columns[2:]) == {
            "k": (69, 65, 0, 2, 3),
            "empty": (0, 0, 0, 0, 0),
        }
    latest = VersionedStore(spark, tmp_path).latest()
    assert latest.number == 1
    assert index_by_key(latest.read("carts"), "cart_id", "total") == {
        "k": 65,
        "empty": 0,
        "expired": 1,
    }
    assert index_by_key(latest.read("promotions"), "promo_id", "skus")["000000003"] == [
        "cup"
    ]


def test_release_matches_running_individual_jobs_then_repricing(
    spark, messy_tables, shop, tmp_path
):
    for job_name in (
        "extend_promotions",
        "link_promotion_products",
        "ensure_assignments",
        "create_promotions",
    ):
        getattr(back_office, job_name)(spark, messy_tables, output=tmp_path)
    tables = {name: read_table(messy_tables, name) for name in TABLES}
    updated_source = shop(
        **tables
        | {
            "promotions": to_records(
                VersionedStore(spark, tmp_path).latest().read("promotions")
            )
        }
    )

    benefits_sql = f"""SELECT cart_id, line_id, amount, bonus_sku, bonus_qty FROM ({promotions_sql.BEST_DISCOUNTS_SQL})
                   FULL JOIN ({promotions_sql.BEST_BONUSES_SQL}) USING (cart_id, line_id)"""
    totals_before, totals_after = (
        index_by_key(
            run_sql(path, cart_reports_sql.REPRICED_CART_TOTALS_SQL),
            "cart_id",
            "total",
            "bonus_units",
        )
        for path in (messy_tables, updated_source)
    )
    benefits_before, benefits_after = (
        {tuple(row.values()) for row in to_records(run_sql(path, benefits_sql))}
        for path in (messy_tables, updated_source)
    )
    changed_line_cart_ids = [
        cart_id for cart_id, _ in {row[:2] for row in benefits_before ^ benefits_after}
    ]
    is_open = "status IN ('ACTIVE', 'LINK_SENT') AND coalesce(expires_at > '2026-06-30 12:00:00', true)"
    expected = [
        row
        | dict(
            zip(
                ("total_before", "bonus_before", "total_after", "bonus_after"),
                totals_before[key] + totals_after[key],
            )
        )
        | {"n_changed": changed_line_cart_ids.count(key)}
        for row in to_records(
            run_sql(messy_tables, f"SELECT cart_id, tenant FROM carts WHERE {is_open}")
        )
        for key in [row["cart_id"]]
    ]
    assert any(row["n_changed"] for row in expected)
    assert_same_rows(
        back_office.release_promotion_changes(spark, messy_tables), expected
    )


def test_overflowing_bonus_qty_keeps_row_and_counts_toward_total(spark, shop):
    source = shop(
        customer_master=[customer()],
        hierarchy_nodes=HIERARCHY_NODES,
        promotions=[
            promotion(str(n), "tea", [tier(1, None, 1)], [free_goods_benefit(n, "cup")])
            for n in (1, 100)
        ],
        carts=[cart()],
        cart_lines=[line(1, "tea", 10**12), line(2, "tea", 10**12 - 1)],
    )
    bonuses = index_by_key(
        promotions.best_bonuses(spark, source), "line_id", "promo_id", "bonus_qty"
    )
    assert bonuses == {1: ("100", None), 2: ("100", 10**14 - 100)}
    assert index_by_key(
        cart_reports.repriced_cart_totals(spark, source), "cart_id", "bonus_units"
    ) == {"k": 2 * 10**14 - 100}
