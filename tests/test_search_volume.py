"""Tests for the shuffle volume of search jobs when tables are too large to broadcast."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import DataFrameWriter

from abasto.operators import joins
from abasto.plans import search, search_sql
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
from tests.support import assert_same_rows, run_sql, count_shuffled_values

# The digests are incompressible, so even the returned products alone are larger than the companies table.
NAMES = [f"Vaso n{n:04d} {sha256(bytes(n)).hexdigest()}" for n in range(2000)]
N_CALLS = 100
N_SHOWN = 5 * N_CALLS


@pytest.fixture
def large_shop(spark, shop, monkeypatch):
    """Build a dataset where only the companies table can be broadcast.

    Each call returns a distinct page, and 10% of the returned products have a promotion label.
    """
    source = shop(
        companies=[company()],
        customer_master=[customer()],
        hierarchy_nodes=HIERARCHY_NODES,
        products=list(map(product, NAMES)),
        inventory=[inventory_row(name, 1) for name in NAMES],
        promotions=[
            promotion(
                "1",
                tiers=[tier(1, 9)],
                benefits=[discount_benefit(5)],
                skus=NAMES[::20],
            )
        ],
        tool_calls=[
            call(n, "search_products", input_text=f"n{n:03d}") for n in range(N_CALLS)
        ],
    )
    monkeypatch.setattr(
        joins,
        "BROADCAST_LIMIT_BYTES",
        joins.estimate_size_bytes(Tables(spark, source)["companies"]),
    )
    monkeypatch.setattr(joins, "MAX_PUSHED_VALUES", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield source
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.fixture
def shuffled_by(spark, large_shop, monkeypatch):
    """Return a function that checks a job's output against its reference SQL and counts shuffled values per column.

    Counts are returned separately for the intermediate tables and the final query.
    """
    intermediate_counts = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        intermediate_counts.append(count_shuffled_values(writer._df))
        original_write(writer, path)

    def run_job(job, reference_sql: str) -> tuple[Counter, Counter]:
        result_df = job(spark, large_shop)
        final_counts = count_shuffled_values(result_df)
        assert_same_rows(result_df, run_sql(large_shop, reference_sql))
        return sum(intermediate_counts, Counter()), final_counts

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return run_job


@pytest.mark.parametrize("n_known", [0, 10, 3000])
def test_split_by_membership_preserves_rows_and_has_no_false_negatives(spark, n_known):
    df = spark.range(20000).selectExpr(
        "id % 10000 AS number", "nullif(string(id % 4), '0') AS code"
    )
    known_df = df.filter(f"number < {n_known}")
    candidates_df, unmatched_df = joins.split_by_membership(
        df, known_df, ["number", "code"]
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.filter(f"number < {n_known}").isEmpty()
    assert candidates_df.count() <= 1.05 * known_df.count()


def test_pages_and_labels_match_sql_on_messy_data_with_membership_filter(
    spark, messy_tables, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_PUSHED_VALUES", 0)
    # A filter this small also produces many false positives.
    monkeypatch.setattr(joins, "MAX_FILTER_CELLS", 4)
    assert_same_rows(
        search.search_products(spark, messy_tables),
        run_sql(messy_tables, search_sql.SEARCH_PRODUCTS_SQL),
    )


def test_search_does_not_shuffle_raw_products_or_unlabelled_rows(shuffled_by):
    intermediate_counts, final_counts = shuffled_by(
        search.search_products, search_sql.SEARCH_PRODUCTS_SQL
    )
    assert 0 < final_counts["image"] < N_SHOWN / 5
    assert intermediate_counts["images"] == 0
    # Every product is shuffled once for the stock join. Those matching a requested index entry are then
    # shuffled by store and by tile.
    n_candidates = intermediate_counts["search_text"] - len(NAMES)
    assert N_SHOWN <= n_candidates <= len(NAMES)
    # Each search is shuffled to its tile twice: once for its token and once for its phonetic code.
    assert intermediate_counts["tile"] == n_candidates + 2 * N_CALLS


def test_product_lists_are_rendered_after_the_shuffle(shuffled_by):
    _, final_counts = shuffled_by(
        search.render_product_lists, search_sql.RENDER_PRODUCT_LISTS_SQL
    )
    # "buf" is Spark's name for the partial aggregation buffer of collect_list.
    assert final_counts["buf"] == 0
    assert N_SHOWN <= final_counts["gross_price"] < 1.2 * N_SHOWN


def test_product_cards_are_rendered_after_the_shuffle(shuffled_by):
    _, final_counts = shuffled_by(
        search.render_product_cards, search_sql.RENDER_PRODUCT_CARDS_SQL
    )
    assert (final_counts["buf"], final_counts["gross_price"]) == (0, N_SHOWN)


def test_page_summaries_are_aggregated_after_the_shuffle(shuffled_by):
    _, final_counts = shuffled_by(
        search.search_result_pages, search_sql.SEARCH_RESULT_PAGES_SQL
    )
    assert final_counts["buf"] == 0
