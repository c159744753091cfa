"""Convert between the ordering system's ``'S'`` and ``1`` flags and the booleans in a published snapshot."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import transform, when
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Maps a flag's (column name, data type) to its (true value, false value).
_FLAG_ENCODINGS = {
    ("active", StringType()): ("S", "N"),
    ("status", IntegerType()): (1, 0),
}
# Array columns where a null flag does not mean false: a price list with a null flag is still used for recommendations.
_NULL_SENSITIVE_TABLES = {"price_lists"}

# Converts a flag column, given its true and false values and the name of the enclosing array column, if any.
FlagConverter = Callable[[Column, object, object, str | None], Column]


def normalise_flags(df: DataFrame) -> DataFrame:
    """Convert string ``active`` and integer ``status`` flags to booleans, including those nested in arrays.

    Nulls become false, except in ``_NULL_SENSITIVE_TABLES``.
    """

    def to_boolean(
        flag: Column, true_value: object, _false_value: object, array_name: str | None
    ) -> Column:
        return (
            flag == true_value
            if array_name in _NULL_SENSITIVE_TABLES
            else flag.eqNullSafe(true_value)
        )

    return df.withColumns(_convert_flag_columns(df.schema, df, None, to_boolean))


def restore_flags(df: DataFrame, declared_schema: StructType) -> DataFrame:
    """Convert a snapshot table's boolean flags back to their ``declared_schema`` encoding so jobs can read it."""

    def from_boolean(
        flag: Column, true_value: object, false_value: object, _array_name: str | None
    ) -> Column:
        return when(flag, true_value).when(~flag, false_value)

    return df.withColumns(
        _convert_flag_columns(declared_schema, df, None, from_boolean)
    )


def _is_flag_column(column: StructField) -> bool:
    if isinstance(column.dataType, ArrayType) and isinstance(
        column.dataType.elementType, StructType
    ):
        return any(map(_is_flag_column, column.dataType.elementType))
    return (column.name, column.dataType) in _FLAG_ENCODINGS


def _convert_flag_columns(
    schema: StructType,
    parent: DataFrame | Column,
    array_name: str | None,
    convert: FlagConverter,
) -> dict:
    """Return replacement expressions, by name, for the columns of ``parent`` that are flags or contain nested flags."""

    def convert_column(column: StructField) -> Column:
        if not isinstance(column.dataType, ArrayType):
            return convert(
                parent[column.name],
                *_FLAG_ENCODINGS[column.name, column.dataType],
                array_name
            )

        def convert_element(element: Column) -> Column:
            for name, flag in _convert_flag_columns(
                column.dataType.elementType, element, column.name, convert
            ).items():
                element = element.withField(name, flag)
            return element

        return transform(parent[column.name], convert_element)

    return {
        column.name: convert_column(column)
        for column in schema
        if _is_flag_column(column)
    }
