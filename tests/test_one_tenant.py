"""Tests for jobs scoped to a single tenant."""

import pytest

from abasto.plans import back_office, cart_reports, cart_updates, catalog
from abasto.sources.tables import OneTenant
from tests.rows import call, cart, line, inventory_row
from tests.support import index_by_key


def test_snapshot_read_is_pruned_to_tenant_partition(spark, shop, tmp_path):
    source = shop(
        inventory=[
            inventory_row("tea", 1),
            inventory_row("tea", 2) | {"tenant": "007"},
            inventory_row("tea", 4) | {"tenant": "7"},
        ]
    )
    back_office.publish_table_snapshot(spark, source, output=tmp_path)
    stock_df = catalog.stock_on_hand(spark, OneTenant(tmp_path, "007"))
    assert index_by_key(stock_df, "tenant", "stock") == {"007": 2}
    assert (
        "PartitionFilters: [(tenant_folder"
        in stock_df._jdf.queryExecution().executedPlan().toString()
    )


def test_all_tenant_run_rejects_single_tenant_output(spark, shop, tmp_path):
    source = shop(
        carts=[cart(), cart("theirs", tenant="another")],
        cart_lines=[line(1, "tea", 1), line(1, "tea", 1, "theirs")],
        tool_calls=[call(1, "patch_cart", cart_id="k", store="annex")],
    )
    assert index_by_key(
        cart_updates.patch_carts(spark, OneTenant(source, "t"), output=tmp_path),
        "cart_id",
        "store",
    ) == {"k": "annex"}
    assert index_by_key(
        cart_reports.cart_total_mismatches(spark, tmp_path), "cart_id", "problem"
    ) == {"k": "stale_totals"}
    with pytest.raises(ValueError, match="other tenants"):
        cart_updates.patch_carts(spark, source, output=tmp_path)
