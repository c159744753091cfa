"""Catalog search for chat turns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from abasto.operators.catalog.index import SearchIndex
from abasto.operators.catalog.search import ProductSearch, summarize_pages
from abasto.operators.chat.model_output import with_image_result
from abasto.operators.chat.rendering import render_product_list
from abasto.operators.customers.identity import resolve_customer_id
from abasto.operators.promotions.labels import Labeller
from abasto.settings import DEFAULT_LIST
from abasto.sources.tables import Tables


def build_search_replies(
    requests: DataFrame,
    tables: Tables,
    labeller: Labeller,
    default_list: str = DEFAULT_LIST,
    index: SearchIndex | None = None,
) -> DataFrame:
    """Add the pagination state and ``reply`` text to classified requests that have a ``search_query`` and ``page``."""
    pages = labeller.with_label(search_pages(requests, tables, default_list, index))
    page_requests = requests.selectExpr(
        "event_id",
        "tenant",
        "sender",
        "customer_id",
        "search_query",
        "page AS asked_page",
    )
    return summarize_pages(
        page_requests, pages, "event_id", render_product_list().alias("reply")
    ).selectExpr(
        "event_id",
        "tenant",
        "sender",
        "customer_id",
        "search_query",
        "asked_page AS page",
        "n_found",
        "total",
        "has_more",
        "match_kind",
        "reply",
    )


def find_photo_matches(
    messages: DataFrame, tables: Tables, default_list: str = DEFAULT_LIST
) -> DataFrame:
    """Return the first page of products for each recognised photo sent by an identified customer."""
    photos = (
        with_image_result(messages.filter("image_response IS NOT NULL"))
        .selectExpr("event_id", "tenant", "sender", "photo.search_query", "1 AS page")
        .filter("search_query != ''")
    )
    return search_pages(
        resolve_customer_id(photos, "sender", tables["customer_master"]),
        tables,
        default_list,
    )


def search_pages(
    turns: DataFrame,
    tables: Tables,
    default_list: str,
    index: SearchIndex | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the requested ``page`` of products for each turn's ``search_query``, searching the customer's store."""
    requests = turns.selectExpr(
        "event_id",
        "tenant",
        "nullif(customer_id, '') AS customer_id",
        "search_query",
        "page",
        "search_query AS input_text",
        "string(NULL) AS store",
        *carried,
    )
    return ProductSearch(requests, tables, default_list, index).pages()
