"""Epoch-second helpers that don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

# Lookback window for "recent form" metrics.
FORM_WEEKS = 10

# The last second of the year 9999.
MAX_EPOCH = 253_402_300_799


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of ``period_seconds``."""
    return seconds - F.pmod(seconds, F.lit(period_seconds))


def cutoff_epoch(as_of: int | None, weeks: int) -> Column:
    """Return the epoch second ``weeks`` weeks before ``as_of``, or before now if it is None."""
    end = (
        F.unix_seconds(F.current_timestamp())
        if as_of is None
        else F.lit(as_of).cast("bigint")
    )
    return end - weeks * WEEK


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def format_epoch(seconds: Column) -> Column:
    """Format epoch seconds as a UTC string such as ``2024-03-09 17:05:00``.

    ``date_format`` would convert through the session time zone and shift times at DST transitions.
    """
    return epoch_to_timestamp(seconds).cast("string")


def epoch_month(seconds: Column) -> Column:
    """Return the UTC month as a string such as ``2024-03``; null outside the years 1970 to 9999."""
    day = F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))
    return F.when(
        seconds.between(0, MAX_EPOCH), F.substring_index(day.cast("string"), "-", 2)
    )
