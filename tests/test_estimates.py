"""Accuracy and data leakage tests for the approximate and model-based jobs."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr

from abasto.plans.customers import order_quantity_quantiles
from abasto.plans.models import learn_repeat_purchases, learn_request_intents
from abasto.sources.store import VersionedStore
from tests.rows import company, message
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_table,
    to_records,
    run_sql,
    table_paths,
)

REPURCHASE_QUERY = """
    SELECT tenant, customer_id, sku, bool_or(issued_at >= '2026-04-01') AS bought_again
    FROM invoice_lines JOIN invoices USING (tenant, store, register, tx_no)
    WHERE customer_id IS NOT NULL AND sku IS NOT NULL AND issued_at >= '2025-04-01' AND issued_at < '2026-06-30'
    GROUP BY ALL HAVING min(issued_at) < '2026-04-01'
"""


def with_transformed_table(spark, folder, table, transform):
    paths = table_paths(folder)
    return paths | {table: transform(spark.read.parquet(paths[table]))}


def test_quantile_rank_error_is_within_one_percent(spark, source):
    quantities = defaultdict(list)
    for line in read_table(source, "invoice_lines"):
        if (
            line["sku"] is not None
            and (line["qty"] or 0) > 0
            and line["status"] not in (None, "A")
        ):
            quantities[line["tenant"], line["sku"]].append(line["qty"])
    estimates = to_records(order_quantity_quantiles(spark, source))
    assert len(estimates) == len(quantities)
    for row in estimates:
        values = sorted(quantities[row["tenant"], row["sku"]])
        assert row["n_lines"] == len(values)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[column] in values
            assert (
                bisect_left(values, row[column]) <= (quantile + 0.01) * len(values) + 1
            )
            assert (
                bisect_right(values, row[column]) >= (quantile - 0.01) * len(values) - 1
            )


def test_intent_model_is_accurate_without_label_leakage(spark, sample, shop, tmp_path):
    predictions = learn_request_intents(spark, sample, output=tmp_path)
    is_correct = [
        row["predicted_intent"] == row["intent_label"]
        for row in to_records(predictions)
        if row["intent_label"]
    ]
    version = VersionedStore(spark, tmp_path).latest()
    assert sum(is_correct) / len(is_correct) >= 0.88
    assert version.read("intent_quality").first()["accuracy"] == pytest.approx(
        sum(is_correct) / len(is_correct)
    )

    masked_label = expr(
        "IF(received_at >= TIMESTAMP_NTZ '2026-06-23', 'hidden', intent_label)"
    )
    masked_source = with_transformed_table(
        spark,
        sample,
        "chat_events",
        lambda events: events.withColumn("intent_label", masked_label),
    )
    assert_same_rows(
        learn_request_intents(spark, masked_source).drop("intent_label"),
        predictions.drop("intent_label"),
    )

    # Score synthetic messages with the saved model.
    unseen_source = shop(
        companies=[company()],
        chat_events=[message(1, "BUSCO escobas"), message(2, "Tengo una queja")],
    )
    scored = learn_request_intents(spark, unseen_source, model=version.notes["model"])
    assert index_by_key(scored, "event_id", "predicted_intent") == {
        1: "search",
        2: "escalate",
    }


@pytest.mark.parametrize("label", [None, "", "faq"])
def test_intent_model_handles_single_or_missing_label(spark, shop, label):
    # Synthetic chat turns.
    events = [
        message(1, "hola", received_at="2026-06-01", intent_label=label),
        message(2, ""),
    ]
    predictions = learn_request_intents(
        spark, shop(companies=[company()], chat_events=events)
    )
    assert index_by_key(predictions, "event_id", "predicted_intent") == {2: label}


def test_repeat_purchase_model_meets_auc_threshold_without_leakage(
    spark, sample, tmp_path
):
    scores = learn_repeat_purchases(spark, sample, output=tmp_path)
    assert_same_rows(scores.drop("score"), run_sql(sample, REPURCHASE_QUERY))
    positives, negatives = (
        sorted(r["score"] for r in to_records(scores) if r["bought_again"] is label)
        for label in (True, False)
    )
    auc = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
        / len(positives)
        / len(negatives)
    )
    version = VersionedStore(spark, tmp_path).latest()
    assert auc >= 0.68
    assert version.read("repeat_quality").first()["area_under_roc"] == pytest.approx(
        auc
    )
    assert_same_rows(
        learn_repeat_purchases(spark, sample, model=version.notes["model"]), scores
    )

    pre_cutoff_source = with_transformed_table(
        spark,
        sample,
        "invoices",
        lambda invoices: invoices.filter("issued_at < TIMESTAMP_NTZ '2026-04-01'"),
    )
    assert_same_rows(
        learn_repeat_purchases(spark, pre_cutoff_source).drop("bought_again"),
        scores.drop("bought_again"),
    )


def test_repeat_purchase_model_handles_empty_training_set(spark, shop):
    invoice_key = {"tx_no": 1, "tenant": "t", "store": "main", "register": "1"}
    source = shop(
        invoices=[invoice_key | {"customer_id": "c", "issued_at": "2026-03-01"}],
        invoice_lines=[invoice_key | {"sku": "tea"}],
    )
    assert index_by_key(
        learn_repeat_purchases(spark, source), "sku", "bought_again", "score"
    ) == {"tea": (False, 0.5)}
