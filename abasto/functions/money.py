"""Exact decimal arithmetic and formatting. All rounding is half-up (ties round away from zero)."""

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace

MONEY_TYPE = "decimal(18,4)"
MONEY_SUM_TYPE = "decimal(28,4)"
CENTS_TYPE = "decimal(18,2)"

# The smallest amount that overflows ``MONEY_TYPE`` after rounding, and the reason code for calls that overflow.
MONEY_LIMIT = Decimal("99999999999999.99995")
AMOUNT_TOO_LARGE = "amount_too_large"


def to_money(value: Column | int) -> Column:
    """Round to four decimal places. Overflow returns null, so check :func:`exceeds_money_limit` before storing."""
    return lit(value).try_cast(MONEY_TYPE)


def exceeds_money_limit(*values: Column) -> Column:
    """Return whether any of the amounts overflows ``MONEY_TYPE``. The result is never null."""
    return reduce(
        or_, (value.isNotNull() & to_money(value).isNull() for value in values)
    )


def round_to_cents(value: Column) -> Column:
    """Round to two decimal places."""
    return value.try_cast(CENTS_TYPE)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the values, treating nulls as 0."""
    return zero_if_null(F.sum(value)).cast(MONEY_SUM_TYPE)


def percent_of(amount: Column, pct: Column) -> Column:
    """Return ``pct`` percent of ``amount``. Multiplying by 0.01 is exact, whereas dividing would round twice."""
    return to_money(amount * pct * lit(Decimal("0.01")))


def multiply_money(amount: Column, qty: Column) -> Column:
    """Multiply with up to 38 digits of precision, rounding once to four decimal places.

    With a plain multiplication, Spark would first round a product this wide to six decimal places.
    """
    fraction = (qty % 1).cast("decimal(4,4)")
    return (
        amount * (qty - fraction).cast("decimal(14,0)") + F.round(amount * fraction, 4)
    ).cast("decimal(38,4)")


def price_text(amount: Column) -> Column:
    """Format with exactly two decimal places, e.g. ``1234.50``."""
    return amount.cast("decimal(38,2)").cast("string")


def whole_text(value: Column) -> Column:
    """Format as a rounded integer, e.g. 12.5 becomes ``13``."""
    return value.cast("decimal(18,0)").cast("string")


def plain_text(value: Column) -> Column:
    """Format without trailing decimal zeros, e.g. ``12.5`` or ``10``."""
    return regexp_replace(value.cast(MONEY_SUM_TYPE).cast("string"), r"\.?0+\z", "")
