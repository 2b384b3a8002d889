"""Approximate distinct counts for logs too large for exact ones.

HyperLogLog++ sketches are merged map-side and reduced to a fixed-size
register array per group, so memory per group no longer grows with the
number of distinct ids.  At a relative standard deviation of 1% the 5%
tolerance is five standard deviations.  Small groups take as many registers
as large ones, so exact counts are cheaper where groups are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.functions.numeric import safe_ratio
from bookingscope.functions.timefmt import week_label, week_start

RELATIVE_SD = 0.01


def approx_daily_bookings(view: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Approximate distinct bookings per meeting date and channel."""
    return (
        view.where(F.col("channel").isNotNull() & F.col("booking_date").isNotNull())
        .groupBy("booking_date", "channel")
        .agg(F.approx_count_distinct("booking_id", rsd).alias("bookings"))
    )


def approx_host_weekly_meetings(hosts: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Approximate distinct meetings per host and week."""
    weekly = (
        hosts.where(F.col("start_ts").isNotNull())
        .groupBy("user_name", week_start(F.col("start_ts")).alias("week_start"))
        .agg(F.approx_count_distinct("meeting_id", rsd).alias("meetings"))
    )
    return weekly.select(
        "user_name", "week_start", week_label(F.col("week_start")).alias("week_label"), "meetings"
    )


def approx_cost_per_booking(view: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Exact spend over joined rows with approximate distinct bookings per channel."""
    totals = (
        view.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(
            F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,2)").alias("total_spend"),
            F.approx_count_distinct("booking_id", rsd).alias("total_bookings"),
        )
    )
    return totals.withColumn("cpb", safe_ratio(F.col("total_spend"), F.col("total_bookings")))
