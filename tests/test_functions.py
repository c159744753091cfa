"""Edge case tests for the column expressions."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit

from abasto.functions import json_text, money, text
from tests.support import index_by_key


def apply_column_function(spark, function, values, data_type="string") -> dict:
    input_df = spark.range(1).select(explode(lit(list(values))).alias("given"))
    return index_by_key(
        input_df.withColumn("result", function(col("given").cast(data_type))),
        "given",
        "result",
    )


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    # Synthetic documents, most of them deliberately malformed.
    valid = {
        '{"a":"x"}': "x",
        ' {"a":"w","a":"x"}\n': "x",
        '{"b":7,"a":"x"}': "x",
        '{"b":[1,{}]}': None,
        "{}": None,
    }
    invalid = [
        '{"a":"x"} y',
        '{"a":"x"}}',
        '{"a":"x"}]',
        '{"a":"x"},"b":1',
        '{"a":"x"},{}',
        '{"a":"x"}{}',
        '{"a":"x",}',
    ]
    invalid += [
        "{'a':'x'}",
        '{"a":"x","c":NaN}',
        '{"a":"x","c":"\\q"}',
        '{"a":"x"',
        '[{"a":"x"}]',
        "null",
        "7",
        "",
    ]
    parsed = apply_column_function(
        spark,
        lambda c: json_text.parse_json_object(c, "a string, b struct<c: int>"),
        [*valid, *invalid],
    )
    assert {
        document: result["a"]
        for document, result in parsed.items()
        if result is not None
    } == valid


def test_soundex_codes(spark):
    codes = {
        "ashcraft": "A261",
        "tymczak": "T522",
        "pfister": "P236",
        "ñame rico": "N500",
        " pan": None,
        "3 leches": None,
    }
    assert apply_column_function(spark, text.sound_code, codes) == codes


def test_page_number_parsing(spark):
    pages = {
        " 2 ": 2,
        "007": 7,
        "999999999": 999999999,
        "1000000000": 1,
        "0": 1,
        "-3": 1,
        "2.7": 1,
        "2\n": 1,
        "": 1,
    }
    assert apply_column_function(spark, text.page_number, pages) == pages


@pytest.mark.parametrize(
    ("function", "texts"),
    [
        (
            money.price_text,
            {"1234.5": "1234.50", "2.125": "2.13", "-2.125": "-2.13", "-0.001": "0.00"},
        ),
        (money.whole_text, {"12.5": "13", "-0.5": "-1", "99999.4": "99999"}),
        (
            money.plain_text,
            {"100": "100", "12.50": "12.5", "0": "0", "0.0001": "0.0001"},
        ),
    ],
)
def test_amount_formatting(spark, function, texts):
    assert apply_column_function(spark, function, texts, money.MONEY_TYPE) == texts


def test_amounts_round_once_and_overflow_to_null(spark):
    rate = lit(Decimal("49.9999"))
    assert apply_column_function(
        spark, lambda c: money.percent_of(c, rate), ["0.0001"], money.MONEY_TYPE
    ) == {"0.0001": 0}
    assert apply_column_function(
        spark, lambda c: money.to_money(c * c), ["99999999"], money.MONEY_TYPE
    ) == {"99999999": None}
