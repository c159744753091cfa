"""Strict parsing of JSON from external systems. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    explode,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    nullif,
    schema_of_variant,
    size,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# Declared as a string because the input may contain a field of the same name with a value of any type.
_SENTINEL_FIELD = "_seal string"


def parse_json_object(json_col: Column, schema: str) -> Column:
    """Parse the fields in ``schema``, or return null unless the input is exactly one well-formed JSON object.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is wrapped in a
    two-element array, followed by a sentinel containing its hash. The sentinel is the second element only if the input
    is one complete value. Type mismatches also mark a record as corrupt, so corrupt records are parsed again to
    validate only their syntax.

    The result is a single-row generator, which prevents predicate pushdown from duplicating the parser in each filter.
    """
    sentinel = xxhash64(json_col).cast("string")
    envelope = concat(
        lit('{"pair":['), json_col, lit(',{"_seal":'), sentinel, lit("}]}")
    )

    def parse_envelope(*fields: str) -> Column:
        return from_json(
            envelope,
            f"pair array<struct<{', '.join(fields)}>>, damage string",
            _STANDARD_JSON,
        )

    def is_valid(parsed: Column) -> Column:
        sentinels = parsed["pair"]["_seal"]
        return (
            parsed["damage"].isNull()
            & (size(sentinels) == 2)
            & (get(sentinels, 1) == sentinel)
        )

    has_valid_syntax = exists(array(parse_envelope(_SENTINEL_FIELD)), is_valid)

    def extract_payload(parsed: Column) -> Column:
        return when(is_valid(parsed) | has_valid_syntax, get(parsed["pair"], 0))

    return explode(
        transform(array(parse_envelope(schema, _SENTINEL_FIELD)), extract_payload)
    )


def get_string(variant: Column, path: str = "$") -> Column:
    """Extract the non-empty string at ``path``. Return null for any other value, including numbers and objects."""
    value = try_variant_get(variant, path, "variant")
    return when(
        schema_of_variant(value) == "STRING", nullif(value.cast("string"), lit(""))
    )


def to_string_array(variant: Column) -> Column:
    """Cast a variant to ``array<string>``, or return null unless it is an array of non-null strings."""
    strings = variant.try_cast("array<string>")
    return when(
        (schema_of_variant(variant) == "ARRAY<STRING>") & forall(strings, isnotnull),
        strings,
    )
