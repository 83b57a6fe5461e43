"""Rates, rounding and percent text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def error_rate(errors: Column, total: Column) -> Column:
    """errors / total, 0.0 when total is 0 or NULL."""
    return F.coalesce(F.try_divide(errors.cast("double"), total.cast("double")), F.lit(0.0))


def round_half_even(x: Column, digits: int) -> Column:
    """round-half-even(x * 10^digits) / 10^digits on the double value."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def percent_text(rate: Column) -> Column:
    """A rate as a percentage with two decimals, e.g. 0.66667 -> '66.67%'."""
    return F.concat(F.format_number(rate * F.lit(100.0), 2), F.lit("%"))
