"""Presentation orders for report tables.

Reports are returned unordered, because an order costs a range shuffle that
a downstream consumer may not need.  These helpers give the orders the
dashboard shows; every report they apply to is already aggregated and small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_key(report: DataFrame, *keys: str) -> DataFrame:
    """Ascending by the report's keys (dates, then channel or host)."""
    return report.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def sort_by_frequency(counts: DataFrame, count_column: str = "n", key: str | None = None) -> DataFrame:
    """Count descending; ties in ascending key order."""
    order = [F.col(count_column).desc()]
    if key:
        order.append(F.col(key).asc())
    return counts.orderBy(*order)


def sort_by_weekday(report: DataFrame, column: str = "weekday") -> DataFrame:
    """Monday to Sunday."""
    return report.orderBy(F.col(column).asc())


def sort_by_volume(leaderboard: DataFrame) -> DataFrame:
    """Leaderboard rows from most to fewest bookings, ties by channel name."""
    return leaderboard.orderBy(F.col("total_bookings").desc(), F.col("channel").asc())
