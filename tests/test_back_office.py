"""Tests for the tables published by the back-office jobs."""

from datetime import date

import pytest

from abasto.plans import back_office
from abasto.plans.customers import recommend_products
from abasto.plans.customers_sql import RECOMMEND_PRODUCTS_SQL
from abasto.plans.promotions import best_bonuses
from abasto.plans.promotions_sql import BEST_BONUSES_SQL
from abasto.sources.store import VersionedStore
from abasto.sources.tables import SchemaError
from tests.rows import (
    HIERARCHY_NODES,
    assignment,
    call,
    cart,
    company,
    customer,
    line,
    price,
    product,
    promotion,
)
from tests.support import (
    TABLES,
    assert_same_rows,
    index_by_key,
    read_table,
    to_records,
    run_sql,
    table_paths,
)

# Each job is paired with a SQL predicate that selects the result rows reporting a change.
UPDATE_JOB_CASES = [
    (back_office.insert_missing_prices, "is_new"),
    (back_office.backfill_prices, "true"),
    (back_office.enable_products, "true"),
    (back_office.extend_promotions, "changed"),
    (back_office.link_promotion_products, "is_new"),
    (back_office.ensure_assignments, "is_new OR stored_assignment_id IS NULL"),
    (back_office.create_promotions, "true"),
    (back_office.enable_capabilities, "changed"),
]


@pytest.mark.parametrize(("job", "is_change"), UPDATE_JOB_CASES)
def test_update_job_is_idempotent(spark, messy_tables, tmp_path, job, is_change):
    assert not job(spark, messy_tables, output=tmp_path).filter(is_change).isEmpty()
    assert job(spark, messy_tables, output=tmp_path).filter(is_change).isEmpty()
    first, second = map(VersionedStore(spark, tmp_path).version, (1, 2))
    (table,) = set(first.tables) & set(TABLES)
    assert_same_rows(second.read(table), first.read(table))


def test_created_promotion_applies_to_carts(spark, shop, tmp_path):
    setup = {
        "geo_node": "country",
        "segment_node": "kiosks",
        "kind": 2,
        "free_qty": 2,
        "per_each": 6,
        "min_value": 1,
    }
    source = shop(
        customer_master=[customer()],
        hierarchy_nodes=HIERARCHY_NODES,
        promotions=[promotion("41"), promotion("not a number")],
        carts=[cart()],
        cart_lines=[line(1, "rice", 13)],
        tool_calls=[
            call(1, "define_promo", input_text="Arroz", sku="rice", setup=setup)
        ],
    )
    back_office.create_promotions(
        spark,
        source,
        output=tmp_path,
        start_date=date(2027, 1, 1),
        end_date=date(2027, 1, 2),
    )
    assert index_by_key(
        best_bonuses(spark, tmp_path, as_of=date(2027, 1, 2)), "promo_id", "bonus_qty"
    ) == {"000000042": 4}


def test_new_assignment_gets_unused_id(spark, shop, tmp_path):
    existing_promotions = [
        promotion(
            "1",
            assignments=[
                assignment("a", assignment_id=9),
                assignment("b", assignment_id=4),
            ],
        )
    ]
    calls = [
        call(n, "assign_promo", promo_id=str(n), setup={"segment_node": "bars"})
        for n in (1, 2)
    ]
    source = shop(
        promotions=[*existing_promotions, promotion("2", assignments=[])],
        tool_calls=calls,
    )
    back_office.ensure_assignments(spark, source, output=tmp_path)
    assert index_by_key(
        VersionedStore(spark, tmp_path).latest().read("promotions"),
        "promo_id",
        "assignments",
    ) == {
        "1": [assignment("a", None, 9), assignment("b", "bars", 4)],
        "2": [assignment(None, "bars", 10)],
    }


def test_backfill_uses_lowest_unit_id_with_positive_price_in_source_list(spark, shop):
    tea = product(
        "tea",
        prices=[
            price(1),
            price(0, "P5", "1"),
            price(9, "P5", "2"),
            price(3, "P5", "3"),
        ],
        profiles=[7, 7],
    )
    source = shop(
        products=[tea],
        tool_calls=[call(1, "backfill_prices", list_id="P8", setup={"profile_id": 7})],
    )
    assert index_by_key(
        back_office.backfill_prices(spark, source, source_list="P5"), "list_id", "price"
    ) == {"P8": 9}


def test_snapshot_converts_flags_to_boolean_and_preserves_leading_zeros(
    spark, shop, tmp_path
):
    price_lists = [
        {"list_id": "a", "active": "S"},
        {"list_id": "b", "active": "N"},
        {"list_id": "c"},
    ]
    source = shop(
        companies=[company(tenant="007", price_lists=price_lists), company()],
        products=[product("01", tenant="007", active=None, images=[{"url": "u"}])],
        promotions=[promotion("1", tenant="007", status=2)],
    )
    counts_df = back_office.publish_table_snapshot(
        spark, source, output=tmp_path, version=5, tenant="007"
    )
    assert index_by_key(counts_df, "table_name", "tenant", "n_active") == {
        "companies": ("007", None),
        "products": ("007", 0),
        "promotions": ("007", 0),
    }
    snapshot = VersionedStore(spark, tmp_path).version(5)
    assert [
        entry["active"]
        for entry in to_records(snapshot.read("companies"))[0]["price_lists"]
    ] == [True, False, None]
    assert index_by_key(snapshot.read("products"), "sku", "active", "images") == {
        "01": (False, [{"url": "u", "active": False}])
    }
    assert (
        to_records(snapshot.read("promotions"))[0]["assignments"][0]["status"] is True
    )
    assert [path.name for path in tmp_path.glob("data/*/products.parquet/*=*")] == [
        "tenant_folder=007"
    ]


def test_failed_snapshot_is_not_committed_and_retry_succeeds(spark, shop, tmp_path):
    folder = shop(carts=[cart()], cart_lines=[line(1, "tea", 1)])
    source = table_paths(folder)
    failing_df = spark.read.parquet(source["cart_lines"]).filter(
        "assert_true(qty < 0) IS NULL"
    )
    with pytest.raises(Exception, match="is not true"):
        back_office.publish_table_snapshot(
            spark, source | {"cart_lines": failing_df}, output=tmp_path
        )
    assert VersionedStore(spark, tmp_path).numbers() == []
    for _ in range(2):
        counts_df = back_office.publish_table_snapshot(spark, source, output=tmp_path)
        assert index_by_key(counts_df, "table_name", "n_rows") == {
            "carts": 1,
            "cart_lines": 1,
        }


def test_snapshot_fails_on_schema_mismatch(spark, shop, tmp_path):
    folder = shop()
    spark.sql("SELECT 1 AS store, 't' AS tenant, 'tea' AS sku").write.parquet(
        f"{tmp_path}/lots"
    )
    source = table_paths(folder) | {"inventory": f"{tmp_path}/lots"}
    with pytest.raises(
        SchemaError,
        match="inventory.store is int, not string; inventory.qty is missing",
    ):
        back_office.publish_table_snapshot(spark, source, output=tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_snapshot_is_readable_as_job_source_and_by_tenant_partition(
    spark, messy_tables, tmp_path
):
    back_office.publish_table_snapshot(spark, messy_tables, output=tmp_path)
    assert_same_rows(
        recommend_products(spark, tmp_path, calls=f"{messy_tables}/tool_calls.parquet"),
        run_sql(messy_tables, RECOMMEND_PRODUCTS_SQL),
    )
    assert_same_rows(
        best_bonuses(spark, tmp_path), run_sql(messy_tables, BEST_BONUSES_SQL)
    )
    with pytest.raises(ValueError, match="never change"):
        back_office.enable_capabilities(spark, messy_tables, output=tmp_path)

    snapshot = VersionedStore(spark, tmp_path).latest()
    for tenant in ("01", "1", ""):
        expected = [
            lot
            for lot in read_table(messy_tables, "inventory")
            if lot["tenant"] == tenant
        ]
        assert_same_rows(snapshot.read_folder("inventory", tenant), expected)
