"""Tests for the side outputs and rerun behavior of the cart update jobs."""

import json
from datetime import datetime

import pytest

from abasto.plans import cart_reports, cart_updates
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
    inventory_row,
    discount_benefit,
    product,
    promotion,
    tier,
)
from tests.support import assert_same_rows, index_by_key, to_records, table_paths

NOW = datetime(2026, 6, 30, 12)


@pytest.fixture
def tea_shop(shop):
    """Return a source factory where cart ``k`` holds four teas, two bonus teas and a line with an unknown SKU."""
    tables = {
        "companies": [company()],
        "customer_master": [
            customer(tax_id="X1", addresses=[{"address": "Calle 1", "active": "S"}]),
            customer("new"),
        ],
        "hierarchy_nodes": HIERARCHY_NODES,
        "products": [product("tea", "Té"), product("rice")],
        "inventory": [inventory_row("tea", 10), inventory_row("rice", 50)],
        "promotions": [
            promotion(
                "1",
                "tea",
                [tier(2, 6, 2)],
                [discount_benefit(6), free_goods_benefit(1, "tea")],
            )
        ],
        "carts": [cart(total=1), cart("sent", "LINK_SENT", customer_id="other")],
        "cart_lines": [
            line(1, "tea", 4),
            line(2, "ghost", 1),
            bonus(3, "tea", 2, origin=1),
            line(1, "rice", 2, "sent"),
        ],
    }
    return lambda *calls: shop(tool_calls=list(calls), **tables)


def published(spark, output, table):
    return VersionedStore(spark, output).latest().read(table)


def test_free_units_count_against_stock(spark, tea_shop):
    call_args = [{"qty": 4}, {"qty": 5}, {"add_all": True}]
    checks = cart_reports.check_stock(
        spark,
        tea_shop(
            *(
                call(n, "add_product", sku="tea", **kwargs)
                for n, kwargs in enumerate(call_args)
            )
        ),
    )
    assert index_by_key(checks, "call_id", "qty", "reason") == {
        0: (4, None),
        1: (5, "too_few"),
        2: (4, None),
    }


def test_rerun_applies_only_new_calls(spark, tea_shop, tmp_path):
    first, second = (
        call(n, "add_product", sku="rice", qty=20, unit_price=1) for n in (1, 2)
    )
    for _ in range(2):
        outcomes = cart_updates.add_to_cart(
            spark, tea_shop(first, first), output=tmp_path
        )
        assert index_by_key(outcomes, "call_id", "in_cart", "line_id") == {1: (0, 4)}
    assert VersionedStore(spark, tmp_path).numbers() == [1]

    outcomes = cart_updates.add_to_cart(spark, tea_shop(first, second), output=tmp_path)
    assert index_by_key(outcomes, "call_id", "in_cart", "line_id") == {
        1: (0, 4),
        2: (20, 4),
    }
    assert index_by_key(
        published(spark, tmp_path, "cart_lines").filter("sku = 'rice'"),
        "cart_id",
        "qty",
    ) == {"k": 40, "sent": 2}


def test_merge_reprices_whole_line_and_reports_every_call(spark, tea_shop, tmp_path):
    source = tea_shop(
        call(1, "add_line", cart_id="k", sku="tea", qty=1, unit_price=12),
        call(2, "add_line", cart_id="k", sku="rice", qty=1),
        call(3, "add_line", cart_id="k", sku="ghost", qty=1),
        call(4, "add_line", cart_id="k", sku="tea", qty=1, tenant="another"),
    )
    cart_updates.merge_cart_lines(spark, source, output=tmp_path)
    outcomes = index_by_key(
        published(spark, tmp_path, "merge_cart_lines_outcomes"),
        "call_id",
        "line_id",
        "reason",
    )
    assert outcomes == {
        1: (1, None),
        2: (4, None),
        3: (None, "unknown_sku"),
        4: (None, "unknown_cart"),
    }
    assert index_by_key(published(spark, tmp_path, "carts"), "cart_id", "subtotal") == {
        "k": 70,
        "sent": None,
    }
    assert index_by_key(
        published(spark, tmp_path, "cart_discounts"), "line_id", "pct", "note"
    ) == {1: (6, "Promo 1")}


def test_remove_counts_stored_lines_and_zeroes_empty_cart_totals(
    spark, tea_shop, tmp_path
):
    source = tea_shop(
        call(1, "remove_line", cart_id="k", sku="tea"),
        call(2, "remove_line", cart_id="k", line_id=3, sku="ghost"),
        call(3, "remove_line", cart_id="sent"),
        call(4, "remove_line", cart_id="k", tenant="another"),
    )
    assert index_by_key(
        cart_updates.remove_cart_lines(spark, source, output=tmp_path), "sku", "line_id"
    ) == {"ghost": 2}
    outcomes = published(spark, tmp_path, "remove_cart_lines_outcomes")
    assert index_by_key(outcomes, "call_id", "rows_affected") == {
        1: 2,
        2: 1,
        3: 1,
        4: 0,
    }
    assert index_by_key(published(spark, tmp_path, "carts"), "cart_id", "total") == {
        "k": 10,
        "sent": 0,
    }


def test_jobs_sharing_an_output_see_earlier_updates(spark, tea_shop, tmp_path):
    source = tea_shop(
        call(1, "start_cart", customer_id="other"),
        call(2, "start_cart", customer_id="new", store="annex"),
        call(3, "set_status", cart_id="sent", status="CANCELLED"),
        call(4, "delete_cart", cart_id="k"),
        call(5, "delete_cart", cart_id="k"),
    )
    assert index_by_key(
        cart_updates.set_cart_status(spark, source), "call_id", "rows_affected"
    ) == {3: 0}
    for job in (
        cart_updates.start_carts,
        cart_updates.set_cart_status,
        cart_updates.delete_carts,
    ):
        job(spark, source, output=tmp_path)

    carts = index_by_key(
        published(spark, tmp_path, "carts"),
        "customer_id",
        "status",
        "updated_at",
        "warehouse",
        "list_id",
    )
    assert carts == {
        "other": ("CANCELLED", NOW, None, None),
        "new": ("ACTIVE", NOW, "annex", "P1"),
    }
    assert index_by_key(published(spark, tmp_path, "cart_lines"), "cart_id", "sku") == {
        "sent": "rice"
    }
    assert index_by_key(
        published(spark, tmp_path, "delete_carts_outcomes"), "call_id", "rows_affected"
    ) == {4: 1, 5: 0}

    # With that output as the source, calls 1 and 2 are already processed, so only their copies with new IDs are applied.
    calls = spark.read.parquet(f"{source}/tool_calls.parquet")
    rerun_outcomes = cart_updates.start_carts(
        spark,
        tmp_path,
        calls=calls.union(calls.withColumn("call_id", calls.call_id + 10)),
    )
    assert index_by_key(rerun_outcomes, "call_id", "outcome") == {
        1: "reopened",
        2: "created",
        11: "created",
        12: "reused",
    }


def test_create_carts_is_idempotent_without_outcomes_table(spark, tea_shop, tmp_path):
    source = tea_shop(call(1, "create_cart"))
    cart_updates.create_carts(spark, source, output=tmp_path / "first")
    updated_source = table_paths(source) | {
        "carts": published(spark, tmp_path / "first", "carts")
    }
    cart_updates.create_carts(spark, updated_source, output=tmp_path / "second")
    assert published(spark, tmp_path / "first", "carts").count() == 3
    assert_same_rows(
        published(spark, tmp_path / "second", "carts"),
        published(spark, tmp_path / "first", "carts"),
    )


def test_patches_report_rows_affected(spark, tea_shop, tmp_path):
    source = tea_shop(
        call(1, "patch_cart", cart_id="k", store=""),
        call(2, "patch_cart", cart_id="k", tenant="another"),
        call(3, "patch_line", cart_id="k", line_id=1, qty=9),
        call(4, "patch_line", cart_id="k", line_id=7, qty=9),
    )
    cart_updates.patch_carts(spark, source, output=tmp_path)
    cart_updates.patch_cart_lines(spark, source, output=tmp_path)
    assert index_by_key(
        published(spark, tmp_path, "patch_carts_outcomes"), "call_id", "rows_affected"
    ) == {1: 1, 2: 0}
    assert index_by_key(
        published(spark, tmp_path, "patch_cart_lines_outcomes"),
        "call_id",
        "rows_affected",
    ) == {3: 1, 4: 0}
    assert index_by_key(
        published(spark, tmp_path, "carts"), "cart_id", "store", "total"
    )["k"] == ("", 1)


def test_choose_promotions_stores_choice_and_reprices_cart(spark, tea_shop, tmp_path):
    source = tea_shop(
        call(1, "choose_promo", sku="tea", promo_id="9"),
        call(2, "choose_promo", sku="tea"),
        call(3, "clear_promo", customer_id="other"),
    )
    cart_updates.choose_promotions(spark, source, output=tmp_path)
    outcomes = index_by_key(
        published(spark, tmp_path, "choose_promotions_outcomes"),
        "call_id",
        "cart_id",
        "reason",
    )
    assert outcomes == {
        1: ("k", None),
        2: (None, "incomplete_choice"),
        3: (None, "no_active_cart"),
    }
    carts = index_by_key(
        published(spark, tmp_path, "carts"), "cart_id", "choices", "subtotal"
    )
    assert carts == {"k": ([{"sku": "tea", "promo_id": "9"}], 50), "sent": ([], None)}


def test_repair_is_dry_run_unless_apply_is_set(spark, tea_shop, tmp_path):
    source = tea_shop()
    report = to_records(
        cart_updates.repair_orphan_lines(spark, source, output=tmp_path)
    )
    assert "cart_lines" not in VersionedStore(spark, tmp_path).latest()

    assert_same_rows(
        cart_updates.repair_orphan_lines(spark, source, output=tmp_path, apply=True),
        report,
    )
    assert index_by_key(
        published(spark, tmp_path, "deleted_orphan_lines"), "sku", "line_id"
    ) == {"ghost": 2}
    assert index_by_key(published(spark, tmp_path, "carts"), "cart_id", "total") == {
        "k": 40,
        "sent": None,
    }
    assert index_by_key(
        cart_updates.repair_orphan_lines(spark, tmp_path),
        "cart_id",
        "n_removed",
        "n_kept",
    ) == {"k": (0, 2)}


@pytest.mark.parametrize(
    ("named", "names"),
    [(True, ["Té", "Té", "ghost"]), (False, ["tea", "tea", "ghost"])],
)
def test_cart_documents_list_each_bonus_after_its_origin_line(
    spark, tea_shop, tmp_path, named, names
):
    cart_reports.cart_summary(spark, tea_shop(), output=tmp_path, named=named)
    files = tmp_path.glob("data/*/cart_documents.json/part-*")
    documents = {
        doc["cart_id"]: doc
        for file in files
        for doc in map(json.loads, file.read_text().splitlines())
    }
    assert sorted(documents) == ["k", "sent"]
    assert [
        (entry["line_id"], entry["name"]) for entry in documents["k"]["lines"]
    ] == list(zip([1, 3, 2], names, strict=True))
    assert documents["k"]["address"] == {
        "address": "Calle 1",
        "municipality": None,
        "province": None,
    }
    assert documents["sent"]["header"]["status"] == "LINK_SENT"


def test_late_arriving_patch_matches_full_run_and_is_logged_as_late(
    spark, tea_shop, tmp_path
):
    newer_calls = [
        call(9, "patch_cart", cart_id="k", store="new"),
        call(8, "patch_line", cart_id="k", line_id=1, qty=9),
    ]
    late_calls = [
        call(3, "patch_cart", cart_id="k", store="old", status="READY"),
        call(2, "patch_line", cart_id="k", line_id=1, qty=3, unit_price=7),
    ]
    for source in (tea_shop(*newer_calls), tea_shop(*late_calls)):
        carts = cart_updates.patch_carts(spark, source, output=tmp_path)
        lines = cart_updates.patch_cart_lines(spark, source, output=tmp_path)
    assert index_by_key(carts, "cart_id", "store", "status")["k"] == ("new", "READY")
    assert index_by_key(lines.filter("cart_id = 'k'"), "line_id", "qty", "unit_price")[
        1
    ] == (9, 7)
    applied_calls = published(spark, tmp_path, "applied_calls")
    assert index_by_key(applied_calls, "call_id", "is_late") == {
        9: False,
        8: False,
        3: True,
        2: True,
    }


def test_incremental_run_writes_only_changed_carts(spark, tea_shop, tmp_path):
    source = tea_shop(
        call(1, "add_product", customer_id="other", store="main", sku="rice", qty=1)
    )
    cart_updates.apply_promotions(spark, source, output=tmp_path)
    cart_updates.add_to_cart(spark, source, output=tmp_path)
    latest = VersionedStore(spark, tmp_path).latest()
    for table in ("carts", "cart_lines"):
        increment_df = spark.read.parquet(
            f"{tmp_path}/{latest.tables[table]['increments'][-1]['rows']}"
        )
        assert [row["cart_id"] for row in increment_df.collect()] == ["sent"]
    assert index_by_key(latest.read("carts"), "cart_id", "subtotal") == {
        "k": 50,
        "sent": 30,
    }


def test_calls_with_overflowing_amounts_are_rejected(spark, tea_shop, tmp_path):
    source = tea_shop(
        call(1, "add_line", cart_id="k", sku="rice", qty=10**9, unit_price=10**6),
        call(2, "add_line", cart_id="k", sku="rice", qty=2, unit_price=1),
        call(3, "add_line", cart_id="sent", sku="rice", qty=10**13),
        call(4, "add_product", sku="rice", qty=10, unit_price=10**13),
        call(5, "add_product", sku="rice", qty=9, unit_price=10**13),
    )
    lines = cart_updates.merge_cart_lines(spark, source, output=tmp_path)
    assert index_by_key(
        lines.filter("sku = 'rice'"), "cart_id", "qty", "line_total"
    ) == {"k": (2, 2), "sent": (2, 20)}
    reasons = index_by_key(
        published(spark, tmp_path, "merge_cart_lines_outcomes"), "call_id", "reason"
    )
    assert reasons == {1: "amount_too_large", 2: None, 3: "amount_too_large"}
    assert index_by_key(
        cart_updates.add_to_cart(spark, source), "call_id", "outcome"
    ) == {4: "amount_too_large", 5: "added"}


def test_only_overflowing_calls_on_a_line_are_rejected(spark, tea_shop, tmp_path):
    large_qty = 9 * 10**13
    qty_price_pairs = [
        (large_qty, 1),
        (large_qty, None),
        (5, 2),
        (-large_qty, None),
        (5, 2),
    ]
    source = tea_shop(
        *(
            call(n, "add_line", cart_id="k", sku="rice", qty=qty, unit_price=price)
            for n, (qty, price) in enumerate(qty_price_pairs)
        )
    )
    lines = cart_updates.merge_cart_lines(spark, source, output=tmp_path)
    assert index_by_key(lines.filter("sku = 'rice'"), "cart_id", "qty", "line_total")[
        "k"
    ] == (5, 10)
    reasons = index_by_key(
        published(spark, tmp_path, "merge_cart_lines_outcomes"), "call_id", "reason"
    )
    assert reasons == {
        0: None,
        1: "amount_too_large",
        2: "amount_too_large",
        3: None,
        4: None,
    }


def test_repricing_reports_overflows(spark, shop, tmp_path):
    large_qty = 6 * 10**12
    source = shop(
        customer_master=[customer()],
        hierarchy_nodes=HIERARCHY_NODES,
        promotions=[
            promotion("1", "tea", [tier(1, None, 1)], [free_goods_benefit(100, "cup")]),
            promotion("2", "rice", [tier(1, None)], [discount_benefit(500)]),
        ],
        carts=[cart(), cart("fine")],
        cart_lines=[
            line(1, "tea", large_qty),
            line(2, "rice", large_qty),
            line(1, "tea", 1, "fine"),
        ],
    )
    cart_updates.apply_promotions(spark, source, output=tmp_path)
    assert index_by_key(
        published(spark, tmp_path, "cart_overflows"), "reason", "cart_id", "line_id"
    ) == {
        "bonus_too_large": ("k", 1),
        "discount_too_large": ("k", 2),
        "total_too_large": ("k", None),
    }
