"""Round-trip tests for flattening nested tables into relational tables and rebuilding them."""

import pytest

from abasto.plans.back_office import export_relational_tables
from abasto.plans.catalog import list_prices
from abasto.sources.relational import PARENTS, build_nested_table
from abasto.sources.store import VersionedStore
from tests.support import assert_same_rows, index_by_key, read_table, to_records


def unordered(value):
    if isinstance(value, dict):
        return {key: unordered(item) for key, item in value.items()}
    return sorted(map(unordered, value), key=repr) if isinstance(value, list) else value


@pytest.fixture(scope="module")
def exported(spark, messy_tables, tmp_path_factory):
    output = tmp_path_factory.mktemp("flat")
    row_counts = index_by_key(
        export_relational_tables(spark, messy_tables, output=output),
        "table_name",
        "n_rows",
    )
    assert row_counts["products_prices"] == sum(
        len(row["prices"]) for row in read_table(messy_tables, "products")
    )
    return VersionedStore(spark, output).latest()


@pytest.mark.parametrize("name", PARENTS)
def test_round_trip(messy_tables, exported, name):
    assert_same_rows(
        unordered(to_records(build_nested_table(name, exported.read))),
        unordered(read_table(messy_tables, name)),
    )


def test_jobs_run_on_nested_tables_rebuilt_from_flat_export(
    spark, messy_tables, exported
):
    assert all(
        "array" not in dtype
        for name in exported.tables
        for _, dtype in exported.read(name).dtypes
    )
    source = {
        name: build_nested_table(name, exported.read)
        for name in ("companies", "products")
    }
    assert_same_rows(list_prices(spark, source), list_prices(spark, messy_tables))
