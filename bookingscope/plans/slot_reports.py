"""Time slot reports: weekday by hour grid, hour histogram, weekday counts and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookingscope.operators import timeslots as ts
from bookingscope.plans.common import (
    ENRICHED_SQL,
    WEEKDAYS_SQL,
    booking_rows,
    sql_heatmap,
    sql_histogram,
    sql_weekday_share,
)
from bookingscope.sources.spend import DEFAULT_AS_OF


def weekday_hour_heatmap(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct bookings by weekday and hour of the start, zero-filled 7 x 24."""
    return ts.weekday_hour_heatmap(booking_rows(spark, base_dir, as_of, channel=False, spend=False))


def hour_histogram(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows in 24 equal bins over the observed range of start hours."""
    return ts.hour_histogram(booking_rows(spark, base_dir, as_of))


def weekday_counts(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows per weekday of the start, all seven days."""
    return ts.weekday_counts(booking_rows(spark, base_dir, as_of))


def weekday_share(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each weekday's share of rows, with its label."""
    return ts.weekday_share(weekday_counts(spark, base_dir, as_of))


# ---- reference SQL (DuckDB) -------------------------------------------------

WEEKDAY_HOUR_HEATMAP_SQL = f"WITH {ENRICHED_SQL}" + sql_heatmap("booking_rows")

HOUR_HISTOGRAM_SQL = f"WITH {ENRICHED_SQL}" + sql_histogram("booking_rows")

WEEKDAY_SHARE_SQL = f"WITH {ENRICHED_SQL}" + sql_weekday_share("booking_rows")

WEEKDAY_COUNTS_SQL = f"""WITH {ENRICHED_SQL},{WEEKDAYS_SQL}
SELECT w.weekday, w.day_of_week, CAST(count(r.start_ts) AS BIGINT) AS n
FROM weekdays w LEFT JOIN booking_rows r ON r.weekday = w.weekday
GROUP BY w.weekday, w.day_of_week"""
