"""Tests for promotion targeting, pricing, previews and labels. All unit prices are 10."""

from datetime import date
from decimal import Decimal

import pytest

from abasto.plans import promotions
from abasto.plans.cart_updates import apply_chosen_promotions, apply_promotions
from abasto.sources.store import VersionedStore
from tests.rows import (
    HIERARCHY_NODES,
    assignment,
    bonus,
    call,
    cart,
    customer,
    free_goods_benefit,
    line,
    node,
    discount_benefit,
    product,
    promotion,
    tier,
)
from tests.support import assert_same_rows, index_by_key, to_records

OFFERS = [
    promotion("1", "tea", [tier(2, 6, 2)], [discount_benefit(6)]),
    promotion("2", "tea", [tier(2, 6, 2)], [free_goods_benefit(1, "tea")]),
    promotion("3", "rice", [tier(1, 99, 6)], [free_goods_benefit(2, "rice")]),
    promotion(
        "4",
        "oil",
        [tier(1, 10, 1), tier(11, 15, 1, tier_id=2)],
        [discount_benefit(5), free_goods_benefit(1, "oil", tier_id=2)],
    ),
    promotion("5", "oil", [tier(10, 10)], [discount_benefit(12)]),
    promotion(
        "6",
        "soap",
        [tier(100, None, 50, is_monetary=True)],
        [free_goods_benefit(1, "sponge")],
    ),
    promotion("7", "salt", [tier(5, 99999)], [discount_benefit("12.5", tier_id=None)]),
    promotion(
        "8",
        "corn",
        [tier(1, None, 1), tier(5, None, 0, tier_id=2)],
        [free_goods_benefit(1, "corn", tier_id=None)],
    ),
]
# (SKU, quantity, expected discount, expected free units) for each cart line.
EXPECTED_BENEFITS = [
    ("tea", 1, "0", 0),
    ("tea", 2, "1.2", 1),
    ("tea", 4, "2.4", 2),
    ("tea", 6, "3.6", 3),
    ("tea", 7, "0", 0),
    ("rice", 5, "0", 0),
    ("rice", 13, "0", 4),
    ("rice", 100, "0", 0),
    ("oil", 8, "4", 0),
    ("oil", 10, "12", 0),
    ("oil", 11, "0", 11),
    ("soap", 12, "0", 2),
    ("salt", 5, "6.25", 0),
    ("corn", 4, "0", 4),
    ("corn", 5, "0", 0),
]


@pytest.fixture
def offers(shop):
    return lambda **tables: shop(
        customer_master=[customer()],
        hierarchy_nodes=HIERARCHY_NODES,
        promotions=OFFERS,
        **tables,
    )


def test_applies_best_discount_and_bonus_per_line(spark, offers):
    lines = [line(n, sku, qty) for n, (sku, qty, _, _) in enumerate(EXPECTED_BENEFITS)]
    repriced_df = apply_promotions(
        spark,
        offers(carts=[cart()], cart_lines=[*lines, bonus(90, "old gift", 1, origin=0)]),
    )
    discounts = index_by_key(
        repriced_df.filter("line_type = 'SALE'"), "line_id", "line_discounts"
    )
    bonuses = index_by_key(
        repriced_df.filter("line_type = 'BONUS'"), "bonus_origin_line", "qty", "line_id"
    )

    assert discounts == {
        n: Decimal(discount) for n, (_, _, discount, _) in enumerate(EXPECTED_BENEFITS)
    }
    expected_bonuses = [
        (n, units) for n, (_, _, _, units) in enumerate(EXPECTED_BENEFITS) if units
    ]
    assert bonuses == {
        n: (units, line_id)
        for line_id, (n, units) in enumerate(expected_bonuses, len(EXPECTED_BENEFITS))
    }


def test_repricing_is_consistent_and_idempotent(spark, sample, tmp_path):
    first_run = to_records(apply_promotions(spark, sample, output=tmp_path))
    assert_same_rows(apply_promotions(spark, tmp_path), first_run)

    version = VersionedStore(spark, tmp_path).latest()
    totals_df = (
        version.read("cart_lines")
        .groupBy("cart_id")
        .sum("line_total")
        .toDF("cart_id", "summed")
    )
    assert (
        version.read("carts")
        .join(totals_df, "cart_id", "left")
        .filter("NOT total <=> coalesce(summed, 0)")
        .isEmpty()
    )
    line_discounts_df = version.read("cart_discounts").join(
        version.read("cart_lines"), ["cart_id", "line_id"], "full"
    )
    assert line_discounts_df.filter(
        "line_type = 'SALE' AND NOT line_discounts <=> IF(pct IS NULL, 0, amount)"
    ).isEmpty()


def test_repricing_respects_cart_filter_and_as_of_date(spark, offers):
    source = offers(
        carts=[cart("a"), cart("b")],
        cart_lines=[line(1, "salt", 8, "a"), line(1, "salt", 8, "b")],
    )
    cart_ids_df = spark.sql("SELECT 'a' AS cart_id")
    assert index_by_key(
        apply_promotions(spark, source, carts=cart_ids_df), "cart_id", "line_total"
    ) == {"a": 70, "b": 80}
    assert index_by_key(
        apply_promotions(spark, source, as_of=date(2026, 7, 1)), "cart_id", "line_total"
    ) == {"a": 80, "b": 80}


def test_eligible_chosen_promotion_excludes_others_even_without_benefit(spark, offers):
    choice_by_cart = {"weaker": "4", "unrelated": "1", "unknown": "99"}
    carts = [
        cart(cart_id, choices=[{"sku": "oil", "promo_id": promo_id}])
        for cart_id, promo_id in choice_by_cart.items()
    ]
    source = offers(
        carts=carts,
        cart_lines=[line(1, "oil", 10, cart_id) for cart_id in choice_by_cart],
    )
    discounts = index_by_key(
        apply_chosen_promotions(spark, source), "cart_id", "line_discounts"
    )
    assert discounts == {"weaker": 5, "unrelated": 0, "unknown": 12}


def test_preview_has_no_price_and_skips_benefits_without_tier(spark, offers):
    calls = [
        call(n, "preview_sku", sku=sku, qty=13)
        for n, sku in enumerate(["rice", "soap", "salt"])
    ]
    previews_df = promotions.preview_sku_promotions(spark, offers(tool_calls=calls))
    assert index_by_key(previews_df, "call_id", "bonus_qty", "discount_amount") == {
        0: (4, 0)
    }


def test_formats_detailed_and_compact_labels(spark, offers):
    source = offers(products=[product("tea", " Té ")])
    detailed = index_by_key(
        promotions.promo_labels_detailed(spark, source), "sku", "label"
    )
    compact = index_by_key(
        promotions.promo_labels_compact(spark, source), "sku", "label"
    )
    assert (
        detailed["tea"]
        == "Descuentos:\n6% (2-6 u)\nBonus:\npor cada 2 lleva 1 gratis de Té (2-6 u)"
    )
    assert (
        compact["tea"]
        == "Descuentos: 6% (2-6 u)\nBonus: por cada 2 lleva 1 gratis de Té"
    )
    assert detailed["salt"] == "Descuentos:\n12.5% (5 o mas u)"
    assert compact["salt"] == "Descuentos: 13% (5-99999 u)"
    assert (
        compact["oil"]
        == "Descuentos: 12% (10-10 u), 5% (1-15 u)\nBonus: por cada 1 lleva 1 gratis"
    )


def test_pricing_requires_geography_and_segment_but_display_requires_either(
    spark, shop
):
    promos = [
        promotion("both", assignments=[assignment("country", "kiosks")]),
        promotion("segment only", assignments=[assignment(None, "kiosks")]),
        promotion(
            "split",
            assignments=[assignment("country", "bars"), assignment(None, "kiosks", 2)],
        ),
        promotion("named", customer_id="gone", assignments=[assignment()]),
        promotion("named, unassigned", customer_id="gone", assignments=[]),
        promotion("ended", end_date="2026-06-29"),
        promotion("endless", end_date=None),
        promotion("elsewhere", territory="north"),
    ]
    source = shop(
        customer_master=[customer(), customer("gone", active="N")],
        hierarchy_nodes=HIERARCHY_NODES,
        promotions=promos,
    )
    eligible = {"both": "c", "named": "gone"}
    display_only = {"segment only": "c", "split": "c", "named, unassigned": "gone"}
    assert (
        index_by_key(
            promotions.eligible_promotions(spark, source), "promo_id", "customer_id"
        )
        == eligible
    )
    assert (
        index_by_key(
            promotions.displayable_promotions(spark, source), "promo_id", "customer_id"
        )
        == eligible | display_only
    )


def test_detects_hierarchy_defects_at_any_depth(spark, shop):
    chain = [node(f"chain{n}", f"chain{n - 1}" if n else None) for n in range(150)]
    cycle = [
        node(f"ring{n}", f"ring{(n + 1) % 300}", status=None if n == 299 else 1)
        for n in range(300)
    ]
    source = shop(
        hierarchy_nodes=[
            *chain,
            *cycle,
            node("tail", "ring0"),
            node("own", "own"),
            node("lost", "nowhere"),
        ]
    )
    actual = index_by_key(
        promotions.hierarchy_defects(spark, source),
        "node_id",
        "outcome",
        "top_node",
        "depth",
        "has_inactive",
    )
    assert actual == {
        **{f"chain{n}": ("root", "chain0", n, False) for n in range(150)},
        **{f"ring{n}": ("cycle", None, None, True) for n in range(300)},
        "tail": ("cycle", None, None, True),
        "own": ("cycle", None, None, False),
        "lost": ("dangling", "lost", 0, False),
    }
