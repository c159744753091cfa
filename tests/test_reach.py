"""Tests that promotion reach is computed with a bounded number of rows per task."""

from abasto.operators.promotions import reports
from abasto.plans import promotions
from tests.rows import (
    HIERARCHY_NODES,
    assignment,
    customer,
    promotion,
    invoice_with_lines,
    invoice_tables,
)
from tests.support import index_by_key, collect_shuffle_stats


def test_task_count_scales_with_customer_promotion_pairs(spark, shop, monkeypatch):
    monkeypatch.setattr(reports, "PAIRS_PER_TASK", 100)
    overlapping_assignments = [
        assignment("country"),
        assignment("town", assignment_id=2),
    ]
    source = shop(
        customer_master=[customer(f"c{n}") for n in range(50)],
        hierarchy_nodes=HIERARCHY_NODES,
        promotions=[
            promotion(str(n), skus=["tea", "rice"], assignments=overlapping_assignments)
            for n in range(30)
        ],
        **invoice_tables(
            invoice_with_lines(
                1, "2026-06-01", ("tea", 1), ("rice", 1), customer_id="c1"
            ),
            invoice_with_lines(2, "2026-06-01", ("salt", 1), customer_id="c2"),
        ),
    )
    report_df = promotions.promotion_reach_estimate(spark, source)
    n_pairs, n_tasks = max(collect_shuffle_stats(report_df))
    assert n_pairs >= 50 * 30 and n_pairs / n_tasks < 110
    assert index_by_key(report_df, "promo_id", "reach", "buyers") == {
        str(n): (50, 1) for n in range(30)
    }
