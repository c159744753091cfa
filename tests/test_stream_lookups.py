"""Tests for micro-batch lookups in the request streams: customer prefiltering and search index refresh."""

import os

import pytest

from abasto.operators import joins
from abasto.operators.catalog.index import RefreshableIndex
from abasto.operators.customers.identity import (
    resolve_customer_id,
    prefilter_by_identifiers,
)
from abasto.plans import search
from abasto.sources.tables import Tables
from tests.rows import company, customer, inventory_row, product
from tests.support import index_by_key

UNRELATED_CUSTOMERS = [
    customer(f"other{number}", phone1=f"9{number}") for number in range(200)
]


def collect_customer_ids(customers_df) -> set[str]:
    return {row["customer_id"] for row in customers_df.select("customer_id").collect()}


@pytest.mark.parametrize(
    "max_pushed", [joins.MAX_PUSHED_VALUES, 0], ids=["few senders", "many senders"]
)
def test_prefilter_keeps_all_candidate_customers_for_senders(
    spark, shop, monkeypatch, max_pushed
):
    monkeypatch.setattr(joins, "MAX_PUSHED_VALUES", max_pushed)
    conflicting_customers = [
        customer("b", phone1="55"),
        customer("a", phone3="55"),
        customer("77"),
        customer("0", phone2="77"),
    ]
    customers_df = Tables(
        spark, shop(customer_master=[*conflicting_customers, *UNRELATED_CUSTOMERS])
    )["customer_master"]
    senders_df = spark.sql(
        "SELECT 't' AS tenant, explode(array('55', '77', 'nobody', '', NULL)) AS sender"
    )

    candidates_df = prefilter_by_identifiers(customers_df, senders_df.select("sender"))
    assert len(collect_customer_ids(candidates_df)) < 10
    actual = index_by_key(
        resolve_customer_id(senders_df, "sender", candidates_df),
        "sender",
        "customer_id",
    )
    assert actual == {"55": "a", "77": "77", "nobody": None, "": None, None: None}


def test_index_reloads_only_refreshed_tables(spark, shop, tmp_path):
    source = shop(
        companies=[company()],
        products=[product("Sal")],
        inventory=[inventory_row("Sal", 1)],
    )
    search.build_search_index(spark, source, output=tmp_path)
    index = RefreshableIndex(spark, tmp_path)
    initial_index = index.latest()

    search.build_search_index(spark, source, output=tmp_path, stock_only=True)
    stock_refreshed_index = index.latest()
    assert (
        stock_refreshed_index.stock is not initial_index.stock
        and stock_refreshed_index.postings is initial_index.postings
    )

    search.build_search_index(spark, source, output=tmp_path, folders=7)
    rebuilt_index = index.latest()
    assert (
        rebuilt_index.folders == 7
        and rebuilt_index.postings is not initial_index.postings
    )
