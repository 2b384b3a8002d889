"""Ratios and percentage labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator)


def percent_label(pct: Column) -> Column:
    """One decimal, halves to even, and a percent sign: 6.25 gives ``6.2%``."""
    return F.when(pct.isNotNull(), F.format_string("%.1f%%", F.bround(pct, 1)))
