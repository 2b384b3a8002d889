"""Channel reports: bookings per day, cost per booking and the leaderboard.

A booking is one scheduled event (``booking_id``); rows repeat it for
redeliveries, cancellations and spend fan-out, so booking counts are exact
distinct counts.  Spark computes them with a map-side partial aggregate on
(keys, booking_id) before the shuffle, so a booking with millions of rows
reaches the reducers as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.functions.numeric import safe_ratio

DEFAULT_SERIES_CHANNEL = "facebook_paid_ads"


def event_type_counts(events: DataFrame) -> DataFrame:
    """Rows per non-null event type, compared as exact text."""
    return (
        events.where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def tracked_event_type_counts(counts: DataFrame, channel_map: DataFrame) -> DataFrame:
    """The counts of event types the channel map lists, with their channel.

    A tracked type that never occurs has no row.
    """
    lookup = channel_map.select(F.col("event_type_uri").alias("event_type"), "channel")
    return counts.join(lookup, "event_type", "inner").select("event_type", "channel", "n")


def distinct_channels(view: DataFrame) -> DataFrame:
    """Channels present among the bookings: the choices of the channel selection."""
    return view.where(F.col("channel").isNotNull()).select("channel").distinct()


def filter_channels(view: DataFrame, channels: Sequence[str] | None = None) -> DataFrame:
    """Rows of the listed channels (exact text); ``None`` keeps every non-null channel."""
    if channels is None:
        return view.where(F.col("channel").isNotNull())
    return view.where(F.col("channel").isin(list(channels)))


def daily_bookings(view: DataFrame, channels: Sequence[str] | None = None) -> DataFrame:
    """Distinct bookings per meeting date and channel for the selected channels."""
    return (
        filter_channels(view, channels)
        .where(F.col("booking_date").isNotNull())
        .groupBy("booking_date", "channel")
        .agg(F.count_distinct("booking_id").alias("bookings"))
    )


def booking_trend(view: DataFrame) -> DataFrame:
    """Distinct bookings per meeting date and channel over all channels."""
    return daily_bookings(view)


def daily_totals(trend: DataFrame) -> DataFrame:
    """Per-date sum of the per-channel counts; a booking under two channels counts twice."""
    return trend.groupBy("booking_date").agg(F.sum("bookings").cast("long").alias("bookings"))


def cumulative_bookings(totals: DataFrame) -> DataFrame:
    """Running total of daily bookings up to and including each date.

    The window has no partition key, but its input holds one row per date.
    """
    running = Window.orderBy("booking_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.select(
        "booking_date", F.sum("bookings").over(running).cast("long").alias("cumulative_bookings")
    )


def channel_daily_series(trend: DataFrame, channel: str = DEFAULT_SERIES_CHANNEL) -> DataFrame:
    """One channel's daily booking series."""
    return trend.where(F.col("channel") == F.lit(channel)).select("booking_date", "bookings")


def with_cost_per_booking(totals: DataFrame) -> DataFrame:
    """Add ``cpb``, spend over bookings, to a table of channel totals; null with no bookings."""
    return totals.withColumn("cpb", safe_ratio(F.col("total_spend"), F.col("total_bookings")))


def cost_per_booking(view: DataFrame) -> DataFrame:
    """Spend summed over the channel's rows, distinct bookings, and their ratio.

    A day's spend is counted once per event row of that channel and day, as
    in the joined table; a channel without spend shows 0.
    """
    totals = (
        view.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(
            F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,2)").alias("total_spend"),
            F.count_distinct("booking_id").alias("total_bookings"),
        )
    )
    return with_cost_per_booking(totals)


def cost_per_booking_spend_once(view: DataFrame, spend: DataFrame) -> DataFrame:
    """Cost per booking with every snapshot record counted once.

    ``spend`` is one snapshot (``spend_channel``, ``spend``); its records
    are summed per channel before the join, so the join has one row per
    channel on each side.  Channels only the spend table names have no row.
    """
    bookings = (
        view.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(F.count_distinct("booking_id").alias("total_bookings"))
    )
    spent = spend.groupBy(F.col("spend_channel").alias("channel")).agg(
        F.sum("spend").alias("spent")
    )
    totals = bookings.join(spent, "channel", "left").select(
        "channel",
        F.coalesce(F.col("spent"), F.lit(0)).cast("decimal(28,2)").alias("total_spend"),
        "total_bookings",
    )
    return with_cost_per_booking(totals)


def overall_kpis(cpb: DataFrame) -> DataFrame:
    """One row: summed bookings and spend, and their ratio (not a mean of ratios)."""
    totals = cpb.agg(
        F.coalesce(F.sum("total_bookings"), F.lit(0)).cast("long").alias("total_bookings"),
        F.coalesce(F.sum("total_spend"), F.lit(0)).cast("decimal(38,2)").alias("total_spend"),
    )
    return totals.withColumn(
        "average_cpb", safe_ratio(F.col("total_spend"), F.col("total_bookings"))
    )


def channel_leaderboard(cpb: DataFrame) -> DataFrame:
    """Channels ranked by bookings, most first, ties by channel name in byte order."""
    rank = Window.orderBy(F.col("total_bookings").desc(), F.col("channel").asc())
    return cpb.select(
        F.row_number().over(rank).cast("int").alias("position"),
        "channel",
        "total_bookings",
        "total_spend",
        "cpb",
    )
