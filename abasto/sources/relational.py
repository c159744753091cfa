"""Convert between the nested tables that the jobs read and the flat tables of a relational ordering system.

Each array column maps to a child table named ``<parent>_<array>`` and keyed by the parent's key: ``products.prices``
becomes ``products_prices`` with ``sku`` and ``tenant``. The flat tables can come from any reader, including JDBC.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from abasto.sources.schemas import CUSTOMER_KEY, PRODUCT_KEY, SCHEMAS


@dataclass(frozen=True)
class Parent:
    """Join ``key`` of a table or array with child arrays. ``lists`` describes the children that are also parents."""

    key: Sequence[str]
    lists: Mapping[str, "Parent"] = field(default_factory=dict)


PARENTS = {
    "companies": Parent(["tenant"], {"components": Parent(["tenant", "component_id"])}),
    "customer_master": Parent(CUSTOMER_KEY),
    "products": Parent(PRODUCT_KEY),
    "promotions": Parent(
        ["promo_id"], {"assignments": Parent(["promo_id", "assignment_id"])}
    ),
    "carts": Parent(["cart_id"]),
}

# Maps each array of scalars to the child table column that holds its elements.
VALUE_COLUMNS = {"media": "media_id", "profiles": "profile_id", "skus": "sku"}


def flatten(name: str, df: DataFrame) -> dict[str, DataFrame]:
    """Flatten a nested table into relational tables, keyed by table name."""
    return _flatten(name, df, PARENTS[name])


def build_nested_table(name: str, read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Build a nested table with its declared schema from the flat tables that ``read_table`` loads by name."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return _nest_children(name, schema, PARENTS[name], read_table).select(schema.names)


def _flatten(name: str, df: DataFrame, parent: Parent | None) -> dict[str, DataFrame]:
    array_cols = [
        column.name for column in df.schema if isinstance(column.dataType, ArrayType)
    ]
    tables = {name: df.drop(*array_cols)}
    for column in array_cols:
        exploded = (
            explode(column).alias(VALUE_COLUMNS[column])
            if column in VALUE_COLUMNS
            else inline(column)
        )
        tables |= _flatten(
            f"{name}_{column}",
            df.select(*parent.key, exploded),
            parent.lists.get(column),
        )
    return tables


def _nest_children(
    name: str,
    schema: StructType,
    parent: Parent | None,
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    df, column_exprs = read_table(name), {}
    for column in schema:
        expr = col(column.name)
        if isinstance(column.dataType, ArrayType):
            child_name = f"{name}_{column.name}"
            element_type = column.dataType.elementType
            if column.name in VALUE_COLUMNS:
                child_df = read_table(child_name)
                element = col(VALUE_COLUMNS[column.name])
            else:
                child_df = _nest_children(
                    child_name, element_type, parent.lists.get(column.name), read_table
                )
                element = struct(*element_type.names)
            arrays_df = child_df.groupBy(*parent.key).agg(
                sort_array(collect_list(element)).alias(column.name)
            )
            df = df.join(arrays_df, list(parent.key), "left")
            expr = coalesce(expr, array())
        column_exprs[column.name] = expr.cast(column.dataType)
    return df.withColumns(column_exprs)
