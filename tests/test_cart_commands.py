"""Tests that batched cart additions, removals and status changes match applying them sequentially."""

import time

import pytest
from abasto.plans.cart_updates import add_to_cart, merge_open_carts, remove_from_cart
from abasto.sources.store import VersionedStore
from tests.one_by_one import LINE_FIELDS, ReferenceShop, assert_published_carts_match
from tests.rows import (
    HIERARCHY_NODES,
    call,
    cart,
    customer,
    free_goods_benefit,
    line,
    inventory_row,
    product,
    promotion,
    tier,
)
from tests.support import assert_same_rows, index_by_key


@pytest.mark.parametrize(
    ("job", "tool"),
    [(add_to_cart, "add_product"), (remove_from_cart, "remove_product")],
)
def test_batch_matches_sequential_reference(spark, source, tmp_path, job, tool):
    reference = ReferenceShop(source)
    assert_same_rows(job(spark, source, output=tmp_path), reference.run(tool))
    assert_published_carts_match(spark, source, tmp_path, reference)


def test_removing_regenerated_bonus_line_cascades_to_dependent_line(spark, shop):
    source = shop(
        customer_master=[customer()],
        hierarchy_nodes=HIERARCHY_NODES,
        promotions=[
            promotion("1", "tea", [tier(1, None, 1)], [free_goods_benefit(1, "cup")])
        ],
        carts=[cart()],
        cart_lines=[line(1, "tea", 1), line(2, "saucer", 1, bonus_origin_line=3)],
        tool_calls=[call(n, "remove_product", sku="cup") for n in (1, 2, 3)],
    )
    # The first call only reprices, which adds the free cup as line 3. That line is regenerated after every removal.
    removed = index_by_key(
        remove_from_cart(spark, source), "call_id", "rows_affected", "n_lines"
    )
    assert removed == {1: (0, 3), 2: (2, 2), 3: (1, 2)}


def test_single_cart_with_calls_exceeding_batch_size(spark, shop):
    source = shop(
        customer_master=[customer()],
        hierarchy_nodes=HIERARCHY_NODES,
        products=[product("tea")],
        inventory=[inventory_row("tea", 18_000)],
        promotions=[
            promotion("1", "tea", [tier(1, None, 2)], [free_goods_benefit(1, "tea")])
        ],
        tool_calls=[
            call(n, "add_product", sku="tea", qty=1, unit_price=1)
            for n in range(25_000)
        ],
    )
    outcome_counts_df = add_to_cart(spark, source).groupBy("outcome").count()
    assert index_by_key(outcome_counts_df, "outcome", "count") == {
        "added": 12_000,
        "too_few": 13_000,
    }


def test_merge_open_carts_matches_sequential_reference(spark, source, tmp_path):
    reference = ReferenceShop(source)
    target_ids = reference.merge_open_carts()
    expected = [
        {"cart_id": row["stored_cart_id"], **{name: row[name] for name in LINE_FIELDS}}
        for row in reference.lines()
        if row["stored_cart_id"] in target_ids
    ]
    assert expected
    assert_same_rows(merge_open_carts(spark, source, output=tmp_path), expected)
    assert_published_carts_match(spark, source, tmp_path, reference)


def test_merge_open_carts_is_idempotent(spark, shop, tmp_path):
    source = shop(
        products=[product("tea")],
        carts=[cart("old"), cart("new", created_at="2026-06-02")],
        cart_lines=[line(4, "tea", 1, "old"), line(5, "ghost", 1, "old")],
    )
    for _ in range(2):
        assert index_by_key(
            merge_open_carts(spark, source, output=tmp_path),
            "line_id",
            "cart_id",
            "qty",
        ) == {1: ("new", 1)}
    latest = VersionedStore(spark, tmp_path).latest()
    moved_lines = index_by_key(
        latest.read("moved_lines"), "donor_line_id", "line_id", "reason"
    )
    assert moved_lines == {4: (1, None), 5: (None, "unknown_sku")}
    assert str(latest.read("cart_lines").first()["created_at"]) == "2026-06-30 12:00:00"
