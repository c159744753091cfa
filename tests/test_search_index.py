"""Tests for the persisted search index, partition pruning and deep pagination."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, expr, row_number

from abasto.operators.catalog import index as indexing
from abasto.operators.catalog import paging
from abasto.operators.catalog.index import get_index_for_requests, load_index
from abasto.operators.catalog.matching import build_index_lookups
from abasto.plans import search
from abasto.sources.tables import Tables
from tests.rows import (
    HIERARCHY_NODES,
    call,
    company,
    customer,
    inventory_row,
    discount_benefit,
    product,
    promotion,
    tier,
)
from tests.support import assert_same_rows, index_by_key, to_records, write_tables

NAMES = ["Salsa roja", "Salsa verde", "Salchicha", "Sal"]


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory) -> tuple[str, str]:
    """Return the source and search index paths for 40 stores that stock the same products."""
    inventory_rows = [
        inventory_row(name, 2, f"s{n}") for name in NAMES for n in range(40)
    ]
    source = write_tables(
        tmp_path_factory.mktemp("chain"),
        companies=[company()],
        products=list(map(product, NAMES)),
        inventory=inventory_rows,
    )
    index_path = str(tmp_path_factory.mktemp("index"))
    row_counts = index_by_key(
        search.build_search_index(spark, source, output=index_path, folders=16),
        "table_name",
        "n_rows",
    )
    assert (row_counts["stock"], row_counts["products"]) == (160, 4)
    return source, index_path


@pytest.fixture(scope="module")
def messy_index(spark, messy_tables, tmp_path_factory) -> str:
    index_path = str(tmp_path_factory.mktemp("index"))
    search.build_search_index(spark, messy_tables, output=index_path)
    return index_path


def get_first_file_scan(df):
    """Execute the DataFrame and return the leftmost file scan in its physical plan."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while not node.nodeName().startswith("Scan"):
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return node


def test_term_lookup_uses_rarest_ngram_and_skips_unindexed_terms(spark, chain):
    searches_df = spark.sql(
        "SELECT 't' AS tenant, 'salchichas salsa sal salmón' AS query"
    )
    lookups_df = build_index_lookups(
        searches_df, load_index(spark, chain[1]), by_sound=False
    )
    assert index_by_key(lookups_df, "term", "entry") == {
        "salchicha": "alc",
        "salsa": "als",
        "sal": "sal",
    }


@pytest.mark.parametrize(
    ("table", "key"), [("stock", "'s7' AS store"), ("postings", "'als' AS entry")]
)
def test_single_key_lookup_scans_one_partition(spark, chain, table, key):
    keys_df = Tables(spark, chain[0])["companies"].selectExpr("tenant", key)
    scan = get_first_file_scan(load_index(spark, chain[1]).under(table, keys_df))
    assert "dynamicpruning" in scan.toString()
    assert scan.metrics().apply("numPartitions").value() == 1


def test_search_does_not_aggregate_stock_of_other_stores(spark, chain, monkeypatch):
    def capture_plan(df, label):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return df

    plans, (source, index_path) = {}, chain
    monkeypatch.setattr(indexing, "materialize", capture_plan)
    request_df = spark.sql("SELECT 's7' AS store, 't' AS tenant")
    for index in (load_index(spark, index_path), None):
        assert {
            row["store"]
            for row in to_records(
                get_index_for_requests(request_df, Tables(spark, source), index).stock
            )
        } == {"s7"}
        assert re.findall(r"sum\(qty|Join LeftSemi", plans["stock"])[0] == (
            "Join LeftSemi" if index else "sum(qty"
        )
        assert "sum(qty" not in plans["stock"].partition("Join LeftSemi")[2]


def test_stock_only_refresh_does_not_reindex_products(spark, shop, tmp_path):
    def make_source(*inventory_rows: dict) -> str:
        request_tables = {
            "customer_master": [customer()],
            "tool_calls": [call(1, "search_products", input_text="salsas")],
        }
        return shop(
            companies=[company()],
            products=list(map(product, NAMES)),
            inventory=list(inventory_rows),
            **request_tables,
        )

    with pytest.raises(ValueError, match="holds no search index"):
        search.build_search_index(
            spark, make_source(), output=tmp_path, stock_only=True
        )
    search.build_search_index(spark, make_source(), output=tmp_path)
    source = make_source(inventory_row("Salsa verde", 1))
    assert search.token_matches(spark, source, index=tmp_path).isEmpty()
    search.build_search_index(spark, source, output=tmp_path, stock_only=True)
    assert index_by_key(
        search.token_matches(spark, source, index=tmp_path), "call_id", "sku"
    ) == {1: "Salsa verde"}
    assert len(list(tmp_path.glob("data/*/search_postings.parquet"))) == 1


def test_promotion_search_filters_by_requested_store_and_sorts_by_name(spark, shop):
    names = {
        "b": "Té",
        "a": "Té",
        "c": "té",
        "d": "Arroz",
        "e": "Zumo",
        "f": "Sal",
        "sold out": "Agua",
    }
    source = shop(
        companies=[company()],
        customer_master=[customer()],
        hierarchy_nodes=HIERARCHY_NODES,
        products=[
            *(product(*sku_and_name) for sku_and_name in names.items()),
            product("nameless") | {"name": None},
            product("g"),
        ],
        inventory=[
            inventory_row(sku, "1.9", "depot")
            for sku in (*"abcdeg", "nameless", "sold out")
        ]
        + [inventory_row("sold out", "-1.9", "depot"), inventory_row("f", 3)],
        promotions=[
            promotion(
                "1",
                tiers=[tier(1, 9)],
                benefits=[discount_benefit("12.5")],
                skus=[*names, "nameless"],
            )
        ],
        tool_calls=[
            call(1, "search_promotions", store="depot", page="x"),
            call(2, "search_promotions", store="depot", page=" 2 "),
            call(3, "search_promotions", store="depot", page="3"),
            call(4, "search_promotions"),
            call(5, "search_promotions", store="depot", customer_id="stranger"),
        ],
    )
    rows = sorted(
        to_records(search.search_promotions(spark, source)),
        key=lambda row: row["position"],
    )
    assert [(row["call_id"], row["sku"], row["has_more"]) for row in rows] == [
        *((1, sku, True) for sku in ("nameless", "d", "a", "b", "e")),
        (2, "c", False),
    ]
    distinct_values = {
        (row["total"], row["stock"], row["gross_price"], row["promo_label"])
        for row in rows
    }
    assert distinct_values == {(6, 1, Decimal("11.20"), "Descuentos: 13% (1-9 u)")}


@pytest.fixture
def long_result(spark):
    """Return two searches of 30,000 matches each, with ties and nulls in all but the last sort key."""
    return spark.range(60_000).selectExpr(
        "id % 2 AS search_id",
        "id % 3 AS hits",
        "nullif(concat('ñ\"', id % 50), 'ñ\"7') AS name",
        "string(id) AS sku",
    )


def test_deep_pagination_ranks_few_ranges_and_matches_full_sort(spark, long_result):
    sort_keys = ["-hits", "name", "sku"]
    requests_df = spark.sql(
        "FROM VALUES (0L, 1), (0, 21), (0, 5000), (1, 6000), (1, 6001) AS r(search_id, page)"
    )
    position = row_number().over(
        Window.partitionBy("search_id").orderBy(*map(expr, sort_keys))
    )
    expected_df = long_result.withColumn("position", position).withColumn(
        "page", expr("int(ceil(position / 5))")
    )
    pages = (
        paging.paginate(requests_df, long_result, sort_keys, count("*"))
        .drop("total", "has_more")
        .toArrow()
    )
    assert len(pages) == 20
    assert_same_rows(pages, expected_df.join(requests_df, ["search_id", "page"]))
    assert (
        5
        <= paging.rank_requested_ranges(
            requests_df.filter("page = 5000"), long_result, sort_keys
        ).count()
        < 6000
    )


def test_out_of_range_page_skips_sort(spark, long_result):
    requests_df = spark.range(2).selectExpr("id AS search_id", "999999 AS page")
    pages_df = paging.paginate(requests_df, long_result, ["sku"], count("*"))
    assert pages_df.collect() == []
    final_plan = pages_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert "Sort" not in final_plan and "Window" not in final_plan
