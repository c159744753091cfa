"""Tests for search matching, ranking and pagination."""

from decimal import Decimal

from abasto.plans import search
from tests.rows import call, company, customer, inventory_row, price, product
from tests.support import index_by_key


def make_search_dataset(shop, names: list[str], queries: list[dict]) -> str:
    return shop(
        companies=[company()],
        customer_master=[customer()],
        products=[product(name, prices=[price(10), price(20, "P9")]) for name in names],
        inventory=[inventory_row(name, "2.9") for name in names],
        tool_calls=[
            call(n, "search_products", **query) for n, query in enumerate(queries)
        ],
    )


def test_singularizes_query_tokens(spark, shop):
    texts = ["Angelitos gomitas CORAZONES", "tres mes te", None]
    tokens_df = search.search_tokens(
        spark, make_search_dataset(shop, [], [{"input_text": text} for text in texts])
    )
    assert index_by_key(tokens_df, "call_id", "tokens") == {
        0: ["angelito", "gomita", "corazon"],
        1: ["tre", "mes"],
        2: [],
    }


def test_returns_expected_match_kind_and_ranked_skus(spark, shop):
    names = ["Café molido", "Pan de café", "Pan pan", "Jugo 100%", "Ashcraft"]
    expected = {
        "panes CAFÉS": ("exacta", ["Pan de café", "Pan pan", "Café molido"]),
        "pan tostado": ("similar", ["Pan de café", "Pan pan"]),
        "cafe": ("similar", ["Café molido"]),
        "ascraft": ("similar", ["Ashcraft"]),
        "%": ("similar", ["Jugo 100%"]),
        "n d": ("similar", ["Pan de café"]),
        "_": ("ninguna", []),
        "'; DROP --": ("ninguna", []),
        "zzz " * 3000 + "molidos": ("similar", ["Café molido"]),
    }
    pages_df = search.search_result_pages(
        spark,
        make_search_dataset(shop, names, [{"input_text": text} for text in expected]),
    )
    assert index_by_key(pages_df, "call_id", "match_kind", "skus") == dict(
        enumerate(expected.values())
    )


def test_pagination_returns_each_result_exactly_once(spark, shop):
    names = [f"Vaso {n:04d}" for n in range(1012)]
    queries = [{"input_text": "vasos", "page": str(page)} for page in range(1, 205)]
    pages_df = search.search_result_pages(
        spark, make_search_dataset(shop, names, queries)
    )
    pages = index_by_key(pages_df, "call_id", "skus", "total", "page", "next_page")
    assert [sku for n in range(204) for sku in pages[n][0]] == names
    assert [pages[n][1:] for n in (201, 202, 203)] == [
        (1012, 202, 203),
        (1012, 203, None),
        (0, 1, None),
    ]


def test_accepts_calls_and_default_price_list_overrides(spark, shop):
    source = make_search_dataset(
        shop, ["Vaso"], [{"input_text": "vaso"}, {"input_text": "vaso"}]
    )
    second_call_df = spark.read.parquet(f"{source}/tool_calls.parquet").filter(
        "call_id = 1"
    )
    result_df = search.search_products(
        spark, source, calls=second_call_df, default_list="P9"
    )
    assert index_by_key(result_df, "call_id", "gross_price", "stock", "unit") == {
        1: (Decimal("22.40"), 2, "Unidad")
    }
