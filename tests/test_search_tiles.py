"""Tests that searches are matched and ranked per tile, shuffling only the rows needed for the requested page."""

import pytest
from pyspark.sql import DataFrameWriter

from abasto.operators.catalog import tiles
from abasto.operators.promotions.eligibility import PromotionBook
from abasto.operators.promotions.labels import DETAILED, Labeller
from abasto.plans import search, search_sql
from abasto.settings import AS_OF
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
from tests.support import assert_same_rows, run_sql, collect_shuffle_stats

NAMES = [f"Vaso {n:03d}" for n in range(200)]
N_CUSTOMERS = 60


@pytest.fixture
def busy_store(shop) -> str:
    """Build a dataset with a distinct query per customer, where every product matches and is on promotion."""
    requests = [
        {"customer_id": f"c{n}", "store": "main", "page": str(n % 3 + 1)}
        for n in range(N_CUSTOMERS)
    ]
    return shop(
        companies=[company()],
        customer_master=[customer(request["customer_id"]) for request in requests],
        hierarchy_nodes=HIERARCHY_NODES,
        products=list(map(product, NAMES)),
        inventory=[inventory_row(name, 1) for name in NAMES],
        promotions=[
            promotion(
                "1", tiers=[tier(1, 9)], benefits=[discount_benefit(5)], skus=NAMES
            )
        ],
        tool_calls=[
            call(n, "search_products", input_text=f"vasos zz{n}", **request)
            for n, request in enumerate(requests)
        ]
        + [
            call(100 + n, "search_promotions", **request)
            for n, request in enumerate(requests)
        ],
    )


@pytest.fixture
def assert_shuffles_no_matches(spark, busy_store, monkeypatch):
    """Return a function that checks a job's output against its reference SQL and bounds its shuffle size.

    Each shuffle, including those for intermediate tables, must have fewer rows than 10% of the match count.
    """
    shuffle_stats = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        shuffle_stats.extend(collect_shuffle_stats(writer._df))
        original_write(writer, path)

    def check_job(job, reference_sql: str):
        result_df = job(spark, busy_store)
        assert (
            max(
                n_rows for n_rows, _ in shuffle_stats + collect_shuffle_stats(result_df)
            )
            < N_CUSTOMERS * len(NAMES) / 10
        )
        assert_same_rows(result_df, run_sql(busy_store, reference_sql))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return check_job


def test_promotion_pages_do_not_shuffle_all_matches(assert_shuffles_no_matches):
    assert_shuffles_no_matches(
        search.search_promotions, search_sql.SEARCH_PROMOTIONS_SQL
    )


def test_label_lookup_uses_only_targeting_keys_with_promotions_for_the_product(
    spark, busy_store
):
    tables = Tables(spark, busy_store)
    labeller = Labeller(PromotionBook.on(tables, AS_OF), tables["products"], DETAILED)
    customer_skus_df = (
        tables["customer_master"]
        .join(tables["products"], "tenant")
        .select("customer_id", "sku", "tenant")
    )
    labelled_df = labeller.with_label(customer_skus_df)
    # One of each customer's four targeting keys matches; the others pass the prefilter at a 1/64 false positive rate.
    assert max(
        n_rows for n_rows, _ in collect_shuffle_stats(labelled_df)
    ) < 1.1 * N_CUSTOMERS * len(NAMES)
    assert labelled_df.toArrow()["promo_label"].unique().to_pylist() == [
        "Descuentos:\n5% (1-9 u)"
    ]


def test_pages_match_sql_with_multiple_product_slices_and_search_batches(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(tiles, "PRODUCTS_PER_TILE", 30)
    monkeypatch.setattr(tiles, "SEARCHES_PER_TILE", 2)
    names = [*NAMES, "Vazo"]
    # "vazo" is a token match in only one product slice and a phonetic match in all the others.
    queries = [
        ("vaso", 2),
        ("vasos", 1),
        ("vasos", 40),
        ("vasos", 41),
        ("vazo", 1),
        ("vazo", 2),
        ("vaxo", 3),
        ("", 9),
    ]
    requests = [
        (text, str(page), store)
        for text, page in queries
        for store in ("main", "kiosk")
    ]
    source = shop(
        companies=[company()],
        products=list(map(product, names)),
        inventory=[inventory_row(name, 1) for name in names]
        + [inventory_row(name, 1, "kiosk") for name in names[-12:]],
        tool_calls=[
            call(
                n,
                "search_products",
                customer_id=None,
                input_text=text,
                page=page,
                store=store,
            )
            for n, (text, page, store) in enumerate(requests)
        ],
    )
    assert_same_rows(
        search.search_result_pages(spark, source),
        run_sql(source, search_sql.SEARCH_RESULT_PAGES_SQL),
    )


def test_product_pages_do_not_shuffle_all_matches(assert_shuffles_no_matches):
    assert_shuffles_no_matches(search.search_products, search_sql.SEARCH_PRODUCTS_SQL)


def test_product_lists_do_not_shuffle_all_matches(assert_shuffles_no_matches):
    assert_shuffles_no_matches(
        search.render_product_lists, search_sql.RENDER_PRODUCT_LISTS_SQL
    )


def test_product_cards_do_not_shuffle_all_matches(assert_shuffles_no_matches):
    assert_shuffles_no_matches(
        search.render_product_cards, search_sql.RENDER_PRODUCT_CARDS_SQL
    )


def test_page_summaries_do_not_shuffle_all_matches(assert_shuffles_no_matches):
    assert_shuffles_no_matches(
        search.search_result_pages, search_sql.SEARCH_RESULT_PAGES_SQL
    )
