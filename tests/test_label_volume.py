"""Tests for shuffle volume and task distribution when generating promotion labels for all customers."""

import pytest
from pyspark.sql import DataFrameWriter

from abasto.operators.promotions import labels
from abasto.plans import promotions, promotions_sql
from tests.rows import (
    HIERARCHY_NODES,
    assignment,
    customer,
    discount_benefit,
    promotion,
    tier,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    to_records,
    run_sql,
    count_shuffled_values,
)

N_CUSTOMERS = 300
JOBS = {
    "detailed": (
        promotions.promo_labels_detailed,
        promotions_sql.PROMO_LABELS_DETAILED_SQL,
    ),
    "compact": (
        promotions.promo_labels_compact,
        promotions_sql.PROMO_LABELS_COMPACT_SQL,
    ),
}


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.fixture
def one_circle(shop):
    """Build a single customer group that shares 40 promotions, each for a different product."""
    return shop(
        customer_master=[customer(f"c{n}") for n in range(N_CUSTOMERS)],
        hierarchy_nodes=HIERARCHY_NODES,
        promotions=[
            promotion(str(n), f"sku{n}", [tier(1, 9)], [discount_benefit(n + 1)])
            for n in range(40)
        ],
    )


def test_label_column_is_not_shuffled(spark, one_circle):
    labels_df = promotions.promo_labels_detailed(spark, one_circle)
    assert count_shuffled_values(labels_df)["label"] == 0
    assert_same_rows(
        labels_df, run_sql(one_circle, promotions_sql.PROMO_LABELS_DETAILED_SQL)
    )


def test_task_count_scales_with_customer_group_size(spark, one_circle, monkeypatch):
    monkeypatch.setattr(labels, "MEMBERS_PER_PART", 2)
    monkeypatch.setattr(labels, "MEMBERS_PER_TASK", 10)
    task_ids_df = promotions.promo_labels_detailed(spark, one_circle).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        task["count"] for task in to_records(task_ids_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 40 * N_CUSTOMERS
    assert len(partition_sizes) > 20 and max(partition_sizes) < sum(partition_sizes) / 8


def test_customer_grouping_does_not_shuffle_all_customer_promotion_pairs(
    spark, shop, monkeypatch
):
    terms = {"tiers": [tier(1, 9)], "benefits": [discount_benefit(5)]}
    promos = [
        promotion(
            str(n), **terms, assignments=[assignment("country", f"segment{n % 20}")]
        )
        for n in range(40)
    ]
    customers = [customer(f"c{n}") for n in range(N_CUSTOMERS)]
    source = shop(
        customer_master=customers, hierarchy_nodes=HIERARCHY_NODES, promotions=promos
    )
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        shuffle_counts.append(count_shuffled_values(writer._df)["promo_id"])
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert promotions.promo_labels_compact(spark, source).count() == N_CUSTOMERS
    assert sum(shuffle_counts) < 2 * N_CUSTOMERS


def test_promotions_with_same_target_are_distinguished_by_territory_customer_and_duplicate_id(
    spark, shop
):
    def make_promotion(promo_id: str, pct: int, **fields) -> dict:
        return promotion(promo_id, "tea", [], [discount_benefit(pct)], **fields)

    bars_segment = {"assignments": [assignment(None, "bars")]}
    source = shop(
        customer_master=[
            customer(),
            customer("north", territory="north"),
            customer("named"),
            customer("bar", segment_node="bars"),
        ],
        hierarchy_nodes=HIERARCHY_NODES,
        promotions=[
            make_promotion("1", 1),
            make_promotion("1", 1, **bars_segment),
            make_promotion("2", 2, **bars_segment),
            make_promotion("3", 3, territory="north"),
            make_promotion("4", 4, customer_id="named"),
            make_promotion("5", 5),
        ],
    )
    assert index_by_key(
        promotions.promo_labels_compact(spark, source), "customer_id", "label"
    ) == {
        "c": "Descuentos: 5%, 1%",
        "bar": "Descuentos: 5%, 2%, 1%",
        "north": "Descuentos: 5%, 3%, 1%",
        "named": "Descuentos: 5%, 4%, 1%",
    }


@pytest.mark.parametrize("style", JOBS)
def test_labels_match_sql_on_messy_data_when_customer_groups_are_split(
    spark, messy_tables, monkeypatch, style
):
    monkeypatch.setattr(labels, "MEMBERS_PER_PART", 1)
    job, reference_sql = JOBS[style]
    assert_same_rows(job(spark, messy_tables), run_sql(messy_tables, reference_sql))


def test_duplicates_and_null_keys_produce_no_extra_labels(spark, shop):
    terms = {"tiers": [tier(1, 9)], "benefits": [discount_benefit(5)]}
    duplicate_promo = promotion(
        "1",
        **terms,
        skus=["tea", "tea", None],
        assignments=[assignment("country", "kiosks")],
    )
    source = shop(
        customer_master=[
            customer(),
            customer(),
            customer("d", tenant=None),
            customer("e", active=None),
        ],
        hierarchy_nodes=HIERARCHY_NODES,
        promotions=[
            duplicate_promo,
            duplicate_promo,
            promotion("2", **terms, skus=[]),
            promotion("3", **terms, tenant=None),
        ],
    )
    base_row = {"tenant": "t", "customer_id": "c", "label": "Descuentos: 5% (1-9 u)"}
    assert_same_rows(
        promotions.promo_labels_compact(spark, source),
        [base_row | {"sku": "tea"}, base_row | {"sku": None}],
    )
