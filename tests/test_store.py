"""Tests for table versioning, incremental writes and intermediate table materialization."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from abasto.sources import store
from abasto.sources.scratch import (
    CHECKPOINT_DIR_ENV_VAR,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from abasto.sources.store import Append, VersionedStore, Upsert
from tests.support import to_records


def pairs(spark, *values):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, values))} AS pairs(key, value)"
    )


def read_sorted_rows(version, table_name):
    return sorted(tuple(row.values()) for row in to_records(version.read(table_name)))


def test_upserts_replace_all_rows_per_key_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_INCREMENTS", 3)
    versioned_store = VersionedStore(spark, tmp_path)
    steps = [
        (
            Upsert(pairs(spark, ("a", 1), ("a", 2), ("b", 1)), ["key"]),
            [("a", 1), ("a", 2), ("b", 1)],
        ),
        (
            Upsert(pairs(spark, ("a", 3), ("c", 1)), ["key"]),
            [("a", 3), ("b", 1), ("c", 1)],
        ),
        (
            Upsert(
                pairs(spark, ("c", 2)), ["key"], scope=pairs(spark, ("b", 0), ("c", 0))
            ),
            [("a", 3), ("c", 2)],
        ),
        (
            Upsert(
                pairs(spark, ("b", 5)), ["key"], scope=pairs(spark, ("a", 0), ("b", 0))
            ),
            [("b", 5), ("c", 2)],
        ),
        (Upsert(pairs(spark, ("c", 6)), ["key"]), [("b", 5), ("c", 6)]),
        (Append(pairs(spark, ("c", 7))), [("b", 5), ("c", 6), ("c", 7)]),
    ]
    for change, _ in steps:
        versioned_store.publish(versioned_store.latest(), {"table": change})
    assert [
        read_sorted_rows(versioned_store.version(n), "table")
        for n in versioned_store.numbers()
    ] == [expected for _, expected in steps]
    assert [
        len(versioned_store.version(n).tables["table"]["increments"])
        for n in versioned_store.numbers()
    ] == [1, 2, 3, 1, 2, 3]


def test_failed_write_publishes_no_tables(spark, tmp_path):
    versioned_store = VersionedStore(spark, tmp_path)
    first_version = versioned_store.publish(
        versioned_store.latest(),
        {"left": pairs(spark, ("a", 1)), "right": pairs(spark, ("a", 1))},
    )
    with pytest.raises(Exception, match="is not true"):
        versioned_store.publish(
            first_version,
            {
                "left": pairs(spark, ("a", 2)),
                "right": spark.range(2).filter("assert_true(id = 0) IS NULL"),
            },
        )
    assert versioned_store.numbers() == [1]
    assert read_sorted_rows(versioned_store.latest(), "left") == [("a", 1)]


def test_publish_from_stale_version_is_rejected(spark, tmp_path):
    versioned_store = VersionedStore(spark, tmp_path)
    base_version = versioned_store.latest()
    versioned_store.publish(base_version, {"table": pairs(spark, ("a", 1))})
    with pytest.raises(FileExistsError):
        versioned_store.publish(base_version, {"table": pairs(spark, ("a", 2))})
    assert read_sorted_rows(versioned_store.latest(), "table") == [("a", 1)]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_table_dir(materialize(spark.range(3), "outside"))
    with scratch_scope():
        scoped_dir = get_table_dir(materialize(spark.range(3), "inside"))
        assert scoped_dir.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert unscoped_dir.exists()
    assert not scoped_dir.exists()


def test_compaction_merges_small_increments_without_rewriting_large_one(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_INCREMENTS", 3)
    versioned_store = VersionedStore(spark, tmp_path)
    large_df = spark.range(50_000).selectExpr("string(id) AS key", "0 AS value")
    first_version = versioned_store.publish(
        versioned_store.latest(), {"table": large_df}
    )
    for step in range(1, 6):
        # Each step updates one key and deletes another.
        scope_df = pairs(spark, (f"{step}", 0), (f"{step}0", 0))
        latest_version = versioned_store.publish(
            versioned_store.latest(),
            {"table": Upsert(pairs(spark, (f"{step}", step)), ["key"], scope_df)},
        )
        assert len(latest_version.tables["table"]["increments"]) <= 3
    assert (
        latest_version.tables["table"]["increments"][0]
        == first_version.tables["table"]["increments"][0]
    )
    assert tuple(
        latest_version.read("table").selectExpr("count(*)", "sum(value)").first()
    ) == (50_000 - 5, 15)


@pytest.mark.parametrize(
    ("master", "variable"), [("local[2]", ""), ("yarn", "/on/one/machine")]
)
def test_get_checkpoint_dir_raises_when_not_configured(monkeypatch, master, variable):
    monkeypatch.setenv(CHECKPOINT_DIR_ENV_VAR, variable)
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(unconfigured_spark)
