"""Helpers for writing small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from abasto.sources.schemas import OPTIONAL_TABLES, SCHEMAS

TABLES = [name for name in SCHEMAS if name not in OPTIONAL_TABLES]


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to the table's declared schema. Missing lists default to empty and other missing fields to null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(schema)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name in {*TABLES, *tables}:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_stream_input(paths: dict[str, Path], table: pa.Table) -> None:
    """Write a new Parquet file to the stream's input directory."""
    pq.write_table(
        table, paths["stream"] / f"{len(list(paths['stream'].iterdir()))}.parquet"
    )


def table_paths(folder: str) -> dict[str, str]:
    return {name: f"{folder}/{name}.parquet" for name in TABLES}


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def to_records(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def index_by_key(result: DataFrame, key: str, *columns: str) -> dict:
    """Map each value of the unique ``key`` column to the given column's value, or to a tuple for multiple columns."""
    rows = to_records(result)
    values = {row[key]: tuple(row[name] for name in columns) for row in rows}
    assert len(values) == len(rows), f"{key} is not unique"
    return (
        values
        if len(columns) > 1
        else {key_value: value for key_value, (value,) in values.items()}
    )


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | pa.Table | Iterable[dict]
) -> None:
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, to_records(result))) for result in (actual, expected)
    )
    extra, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not extra + missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def collect_shuffle_stats(df: DataFrame) -> list[tuple[int, int]]:
    """Execute the query and return the row count and partition count of each shuffle."""
    return [(n_rows, node.numPartitions()) for n_rows, node in _collect_exchanges(df)]


def count_shuffled_values(df: DataFrame) -> Counter:
    """Execute the query and return the number of shuffled values per column name."""
    return sum(
        (
            Counter(dict.fromkeys(node.schema().fieldNames(), n))
            for n, node in _collect_exchanges(df)
        ),
        Counter(),
    )


def _collect_exchanges(df: DataFrame) -> list[tuple]:
    df.toArrow()
    exchanges = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange":
            exchanges.append(
                (node.metrics().apply("shuffleRecordsWritten").value(), node)
            )
    return exchanges


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(value[name])) for name in sorted(value))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return [] if pa.types.is_list(data_type) else None
    if pa.types.is_struct(data_type):
        assert set(value) <= set(data_type.names), f"undeclared fields in {value}"
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in data_type
        }
    if pa.types.is_list(data_type):
        return [_coerce_value(element, data_type.value_type) for element in value]
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_temporal(data_type) and isinstance(value, str):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value
