"""Check that joins on hashed keys return the same rows as joins on the original keys."""

import re

import pytest
from pyspark.sql.functions import xxhash64

from abasto.operators import joins
from abasto.sources.store import VersionedStore, Upsert
from tests.support import assert_same_rows

JOIN_KEYS = ["word", "tenant"]


def make_join_input(spark, value_expr: str):
    return spark.range(60).selectExpr(
        "nullif(string(id % 5), '0') AS word", "nullif(id % 3, 0) AS tenant", value_expr
    )


def test_exploded_join_sorts_both_sides_by_key_hash_only(spark):
    joined_df = joins.exploded_join(
        make_join_input(spark, "id AS a"), make_join_input(spark, "id AS b"), JOIN_KEYS
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Sort \[_key_hash#\d+L ASC NULLS FIRST\]", plan)) == 2


def test_hash_collisions_and_null_keys_produce_no_false_matches(spark, monkeypatch):
    monkeypatch.setattr(joins, "key_hash", lambda keys: xxhash64(*keys) % 2)
    left = make_join_input(spark, "id AS a")
    right = make_join_input(spark, "id AS b")
    assert_same_rows(
        joins.exploded_join(left, right, JOIN_KEYS), left.join(right, JOIN_KEYS)
    )


def test_exploded_join_splits_hot_key(spark):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "string(IF(id < 100, id, 0)) AS word", "id AS a"
    )
    lookup_df = session.range(100).selectExpr("string(id) AS word", "id AS b")
    totals_df = joins.exploded_join(skewed_df, lookup_df, ["word"]).selectExpr(
        "count(*)", "sum(a)"
    )
    assert totals_df.collect() == [(100_000, sum(range(100_000)))]
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("max_cells", "most_rows"), [(joins.MAX_FILTER_CELLS, 5200), (500, 20_000)]
)
def test_prefilter_on_many_keys_is_pushed_below_join(
    spark, tmp_path, monkeypatch, max_cells, most_rows
):
    def make_keyed_range(step: int):
        return spark.range(0, 200_000, step).selectExpr(
            "string(id) AS key", f"{step} AS value"
        )

    monkeypatch.setattr(joins, "MAX_FILTER_CELLS", max_cells)
    store = VersionedStore(spark, tmp_path)
    for step in (1, 3):
        store.publish(
            store.latest(), {"state": Upsert(make_keyed_range(step), ["key"])}
        )
    filtered_df = joins.prefilter_by_values(
        store.latest().read("state"), make_keyed_range(40).select("key"), "key"
    )
    values_by_key = dict(filtered_df.collect())
    assert (
        values_by_key.items()
        >= {str(key): 1 if key % 3 else 3 for key in range(0, 200_000, 40)}.items()
    )
    assert len(values_by_key) < most_rows

    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    above_join, _, below_join = plan.partition("Join LeftAnti")
    assert (
        "Filter" not in above_join
        and len(re.findall("Filter.*scalar-subquery", below_join)) == 3
    )
