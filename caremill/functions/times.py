"""Date and time expressions. All timestamps are ``TIMESTAMP_NTZ``, so the session time zone has no effect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    rtrim,
    trunc,
    unix_date,
    when,
)

from caremill.functions.names import as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY_PATTERN = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


def parse_time(text: Column | str) -> Column:
    """Strictly parse ``YYYY-MM-DDTHH:MM:SSZ`` or ``YYYY-MM-DD`` as a timestamp; return null for anything else."""
    text = as_column(text)
    without_zone = rtrim(text, lit("Z"))
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}(?:{_TIME_OF_DAY_PATTERN})?\z"),
        without_zone.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column | str) -> Column:
    """Strictly parse ``YYYY-MM-DD`` as a date; return null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since the Unix epoch."""
    elapsed = as_column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def epoch_day(timestamp: Column | str) -> Column:
    """Convert a date or ``TIMESTAMP_NTZ`` to calendar days since the Unix epoch."""
    return unix_date(as_column(timestamp).cast("date"))


def first_of_month(timestamp: Column | str) -> Column:
    """Truncate a date or ``TIMESTAMP_NTZ`` to the first day of its month."""
    return trunc(as_column(timestamp).cast("date"), "month")
