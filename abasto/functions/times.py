"""Date and timestamp literals that are independent of the session and system time zones."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_ym_interval


def to_timestamp_ntz(dt: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date without a time is interpreted as midnight."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def day(dt: date) -> Column:
    return to_timestamp_ntz(dt).cast("date")


def subtract_months(dt: date, months: int) -> Column:
    """Subtract calendar months, preserving the time of day."""
    return to_timestamp_ntz(dt) - make_ym_interval(lit(0), lit(months))


def epoch_micros_sql(timestamp: str) -> str:
    """Return SQL that converts a ``timestamp_ntz`` to epoch microseconds, preserving sort order."""
    return f"({timestamp} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND"


def get_holdout_period(as_of: date, days: int) -> tuple[date, date]:
    """Return the date range ``[start, end)`` covering the last ``days`` full days before ``as_of``."""
    end = date(as_of.year, as_of.month, as_of.day)
    return end - timedelta(days), end
