"""Epoch-aligned UTC time buckets computed from microseconds.

Integer arithmetic on unix_micros keeps the buckets independent of the session
time zone and inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

WIDTHS = {
    "10 seconds": 10 * MICROS_PER_SECOND,
    "1 minute": 60 * MICROS_PER_SECOND,
    "1 hour": 3_600 * MICROS_PER_SECOND,
    "1 day": MICROS_PER_DAY,
}


def width_micros(width: str | int) -> int:
    """A window width given as text ('1 hour') or as seconds."""
    if isinstance(width, int):
        return width * MICROS_PER_SECOND
    return WIDTHS[width]


def bucket_start(ts: Column, width: str | int) -> Column:
    """Start of the tumbling window of the given width that holds ts."""
    w = width_micros(width)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(w)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(ts)
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def days_since_epoch(ts: Column) -> Column:
    """Whole UTC days from 1970-01-01 to ts."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("bigint")
