"""Tests for the operators that mitigate data skew by spreading a hot key across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from abasto.operators import joins, ordering
from abasto.operators.catalog import shelves
from abasto.operators.chat.intake import route_messages
from abasto.operators.ordering import (
    balanced_block_id,
    with_preceding_aggregates,
    top_n_per_key,
)
from abasto.plans import (
    back_office,
    back_office_sql,
    cart_reports,
    cart_reports_sql,
    cart_updates,
    cart_updates_sql,
    catalog,
    catalog_sql,
    chat,
    chat_sql,
    customers,
    search,
    search_sql,
)
from abasto.sources.tables import Tables
from tests.one_by_one import ReferenceShop
from tests.rows import (
    call,
    cart,
    company,
    customer,
    line,
    inventory_row,
    product,
    invoice_with_lines,
)
from tests.rows import invoice_tables as invoiced
from tests.support import assert_same_rows, index_by_key, run_sql

# Lower the thresholds so that Spark plans a few thousand rows like a large table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def sales(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0, with ``LARGE_TABLE_CONF`` applied."""
    original_conf = {name: spark.conf.get(name) for name in LARGE_TABLE_CONF}
    for name, value in LARGE_TABLE_CONF.items():
        spark.conf.set(name, value)
    yield spark.range(-15000, 15000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, pmod(id, 1000)) AS key", "md5(string(id)) AS note"
    )
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def executed_plan(df) -> str:
    df.toArrow()
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_splits_hot_key_unlike_plain_join(sales):
    totals = sales.groupBy("key").count()
    plain_join_df = sales.join(totals, "key", "left")
    skew_join_df = joins.skew_join(sales, totals, ["key"], "left")
    assert "skew=true" not in executed_plan(plain_join_df)
    assert "skew=true" in executed_plan(skew_join_df)
    assert_same_rows(skew_join_df, plain_join_df)


def test_settings_are_broadcast_only_within_size_limit(spark, sales, monkeypatch):
    settings = spark.range(1000).selectExpr("id AS key", "id * 2 AS rate")
    assert "BroadcastHashJoin" in executed_plan(
        joins.join_settings(sales, settings, ["key"])
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    assert "skew=true" in executed_plan(joins.join_settings(sales, settings, ["key"]))


def test_top_n_applies_partial_limit_before_shuffle(sales):
    assert "row_number(), 3, Partial" in executed_plan(
        top_n_per_key(sales, ["key"], ["note"], 3)
    )


def test_blockwise_running_aggregates_match_single_window(sales, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 256)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sparse_note = expr("IF(id % 700 = 0, note, NULL)")
    expected = sales.withColumns(
        {
            "total": coalesce(F.sum("id").over(preceding_window), lit(0)),
            "top": F.max(sparse_note).over(preceding_window),
        }
    )
    block_id = balanced_block_id(sales, ["key"], "id")
    actual = with_preceding_aggregates(
        sales,
        ["key"],
        block_id,
        ["id"],
        sums={"total": col("id")},
        maxima={"top": sparse_note},
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("ids", ["id", "id * 1000000007", "xxhash64(id)"])
def test_blocks_split_hot_key_evenly_regardless_of_id_sparsity(sales, monkeypatch, ids):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 250)
    block_sizes = [
        row["count"]
        for row in sales.filter("key = 0")
        .groupBy(balanced_block_id(sales, ["key"], ids))
        .count()
        .collect()
    ]
    assert 20 < len(block_sizes) < 80 and max(block_sizes) < 2000


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (chat.escalate_to_human, chat_sql.ESCALATE_TO_HUMAN_SQL),
        (chat.escalation_histories, chat_sql.ESCALATION_HISTORIES_SQL),
        (back_office.create_promotions, back_office_sql.CREATE_PROMOTIONS_SQL),
        (cart_updates.set_cart_status, cart_updates_sql.SET_CART_STATUS_SQL),
        (cart_reports.cart_summary, cart_reports_sql.CART_SUMMARY_SQL),
        (cart_updates.add_to_cart, None),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_are_unchanged_with_small_block_size(
    spark, messy_tables, monkeypatch, job, expected
):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 3)
    expected_rows = (
        run_sql(messy_tables, expected)
        if expected
        else ReferenceShop(messy_tables).run("add_product")
    )
    assert_same_rows(job(spark, messy_tables), expected_rows)


def test_deep_page_or_large_cart_keeps_partial_limit_for_other_requests(spark, shop):
    names = [f"Vaso {n:04d}" for n in range(1003)]
    source = shop(
        companies=[company()],
        customer_master=[customer(), customer("d")],
        products=[product(name) for name in names],
        inventory=[inventory_row(name, 1) for name in names],
        carts=[cart(store="main")],
        cart_lines=[line(n, name, 1) for n, name in enumerate(names[:1002])],
        **invoiced(
            invoice_with_lines(1, "2026-06-01", *((name, 1) for name in names)),
            invoice_with_lines(2, "2026-06-01", (names[7], 1), customer_id="d"),
        ),
        tool_calls=[
            call(1, "search_products", input_text="vasos", page="201"),
            call(2, "search_products", input_text="0007"),
            call(3, "recommend", cart_id="k"),
            call(4, "recommend", customer_id="d", store="main"),
        ],
    )
    pages = search.search_result_pages(spark, source)
    recommendations = customers.recommend_products(spark, source)
    assert index_by_key(pages, "call_id", "skus") == {1: names[1000:], 2: [names[7]]}
    assert index_by_key(recommendations, "call_id", "sku") == {
        3: names[1002],
        4: names[7],
    }
    assert "row_number(), 100, Partial" in executed_plan(pages)
    assert "row_number(), 105, Partial" in executed_plan(recommendations)


def test_raw_events_and_catalogs_avoid_round_robin_repartition(spark, messy_tables):
    tables = Tables(spark, messy_tables)
    messages = route_messages(tables["chat_events"], tables["companies"])
    for df in (messages, search.token_matches(spark, messy_tables)):
        assert "RoundRobinPartitioning" not in executed_plan(df)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (catalog.sellable_catalog, catalog_sql.SELLABLE_CATALOG_SQL),
        (catalog.list_categories, catalog_sql.LIST_CATEGORIES_SQL),
        (search.search_result_pages, search_sql.SEARCH_RESULT_PAGES_SQL),
    ],
    ids=["catalog", "categories", "search"],
)
def test_results_are_unchanged_with_split_stores_and_broadcast_disabled(
    spark, messy_tables, monkeypatch, job, expected
):
    monkeypatch.setattr(shelves, "MAX_SHARING_PORTFOLIOS", 1)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    assert_same_rows(job(spark, messy_tables), run_sql(messy_tables, expected))
