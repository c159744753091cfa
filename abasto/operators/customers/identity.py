"""Customer identity resolution by customer code or phone number."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, posexplode

from abasto.operators.joins import prefilter_by_values, skew_join
from abasto.operators.ordering import sort_aggregate

_IDENTIFIER_COLUMNS = ("customer_id", "phone1", "phone2", "phone3")


def resolve_customer_id(
    df: DataFrame, identifier_col: str, customers: DataFrame
) -> DataFrame:
    """Add the ``customer_id`` whose code or phone exactly matches ``identifier_col``, or null if none does.

    A code match takes precedence over a phone match, and a shared phone resolves to the lowest code. Exploding the four
    identifiers turns what would be an OR join into an equi-join, with one candidate per identifier.
    """
    keys = [identifier_col, "tenant"]
    candidates = customers.select(
        "tenant",
        "customer_id",
        posexplode(array(*_IDENTIFIER_COLUMNS)).alias("place", identifier_col),
    ).filter(col(identifier_col) != "")
    lookup = sort_aggregate(
        candidates,
        keys,
        expr("min(struct(place > 0, customer_id)).customer_id AS customer_id"),
    )
    return skew_join(df, lookup, keys, "left")


def prefilter_by_identifiers(customers: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Keep customers whose code or phone is in a one-column table, without shuffling them. May keep false positives."""
    return prefilter_by_values(customers, identifiers, *_IDENTIFIER_COLUMNS)
