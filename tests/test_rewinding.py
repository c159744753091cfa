"""Tests for late-arriving cart commands and replies when multiple jobs write to the same output."""

import pyarrow.parquet as pq
import pytest

from abasto.plans import cart_updates, chat
from tests.rows import call, cart, customer, line, inventory_row, product
from tests.support import index_by_key


def add(call_id: int, sku: str, qty: int, customer_id: str = "c") -> dict:
    return call(
        call_id, "add_product", sku=sku, qty=qty, unit_price=10, customer_id=customer_id
    )


def remove(call_id: int, sku: str, customer_id: str = "c") -> dict:
    return call(call_id, "remove_product", sku=sku, customer_id=customer_id)


@pytest.fixture
def grocery(shop):
    """Return a factory that builds a dataset with the given tool calls.

    Customers c and d each have a cart with one unit of tea, c also has a completed order with a stale total,
    and e has no cart.
    """
    return lambda *calls: shop(
        customer_master=[customer(customer_id) for customer_id in "cde"],
        products=[product("tea"), product("rice")],
        inventory=[inventory_row("tea", 10), inventory_row("rice", 10)],
        carts=[
            cart("kc"),
            cart("kd", customer_id="d"),
            cart("old", "COMPLETED", total=99),
        ],
        cart_lines=[line(1, "tea", 1, "kc"), line(1, "tea", 1, "kd")],
        tool_calls=list(calls),
    )


def test_replies_match_add_to_cart_outcomes_regardless_of_job_order(
    spark, grocery, tmp_path
):
    source = grocery(
        call(1, "add_line", cart_id="kc", sku="rice", qty=9),
        add(2, "rice", 2),
        add(3, "rice", 1),
    )
    cart_updates.merge_cart_lines(spark, source, output=tmp_path)
    replies_before = index_by_key(
        chat.add_to_cart_replies(spark, source, output=tmp_path),
        "call_id",
        "outcome",
        "message",
    )
    outcomes = index_by_key(
        cart_updates.add_to_cart(spark, source, output=tmp_path), "call_id", "outcome"
    )
    replies_after = index_by_key(
        chat.add_to_cart_replies(spark, str(tmp_path)), "call_id", "outcome", "message"
    )
    assert (
        outcomes
        == {2: "too_few", 3: "added"}
        == {call_id: outcome for call_id, (outcome, _) in replies_before.items()}
    )
    assert replies_after == replies_before and "10 x *rice*" in replies_before[3][1]
