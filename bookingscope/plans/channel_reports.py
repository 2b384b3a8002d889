"""Channel attribution reports over the stored event log, channel map and spend snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bookingscope.operators import approx
from bookingscope.operators import channels as ch
from bookingscope.plans.common import ENRICHED_SQL, EVENTS_SQL, booking_rows
from bookingscope.session import use_utc
from bookingscope.sources.event_log import load_events
from bookingscope.sources.spend import DEFAULT_AS_OF, spend_snapshot
from bookingscope.sources.tables import read_table


def event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded documents per event type, before any spend join."""
    use_utc(spark)
    docs = load_events(read_table(spark, base_dir, "landed_events"))
    return ch.event_type_counts(docs)


def tracked_event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document counts of the event types the channel map tracks."""
    counts = event_type_counts(spark, base_dir)
    return ch.tracked_event_type_counts(counts, read_table(spark, base_dir, "channel_map"))


def distinct_channels(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Channels present among the bookings."""
    return ch.distinct_channels(booking_rows(spark, base_dir, as_of, spend=False))


def daily_bookings(
    spark: SparkSession,
    base_dir: str,
    channels: Sequence[str] | None = None,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Distinct bookings per meeting date and channel for the selected channels."""
    return ch.daily_bookings(booking_rows(spark, base_dir, as_of, spend=False), channels)


def booking_trend(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct bookings per meeting date and channel, all channels."""
    return ch.booking_trend(booking_rows(spark, base_dir, as_of, spend=False))


def daily_totals(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bookings per meeting date, adding up the per-channel counts."""
    return ch.daily_totals(booking_trend(spark, base_dir, as_of))


def cumulative_bookings(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Running total of bookings by meeting date."""
    return ch.cumulative_bookings(daily_totals(spark, base_dir, as_of))


def channel_daily_series(
    spark: SparkSession,
    base_dir: str,
    channel: str = ch.DEFAULT_SERIES_CHANNEL,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """One channel's daily booking series."""
    return ch.channel_daily_series(booking_trend(spark, base_dir, as_of), channel)


def cost_per_booking(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Spend over joined rows, distinct bookings and cost per booking per channel."""
    return ch.cost_per_booking(booking_rows(spark, base_dir, as_of))


def cost_per_booking_spend_once(
    spark: SparkSession, base_dir: str, as_of: str | dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Cost per booking with each snapshot record counted once."""
    view = booking_rows(spark, base_dir, as_of, spend=False)
    spend = spend_snapshot(read_table(spark, base_dir, "spend_snapshots"), as_of)
    return ch.cost_per_booking_spend_once(view, spend)


def overall_kpis(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headline bookings, spend and average cost per booking."""
    return ch.overall_kpis(cost_per_booking(spark, base_dir, as_of))


def overall_kpis_spend_once(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headline totals with spend counted once per snapshot record."""
    return ch.overall_kpis(cost_per_booking_spend_once(spark, base_dir, as_of))


def channel_leaderboard(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Channels ranked by booking volume with spend and cost per booking."""
    return ch.channel_leaderboard(cost_per_booking(spark, base_dir, as_of))


def approx_daily_bookings(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct bookings per meeting date and channel within a bounded error."""
    return approx.approx_daily_bookings(booking_rows(spark, base_dir, as_of, spend=False))


def approx_cost_per_booking(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cost per booking with exact spend and approximate distinct bookings."""
    return approx.approx_cost_per_booking(booking_rows(spark, base_dir, as_of))



# ---- reference SQL (DuckDB) -------------------------------------------------

EVENT_TYPE_COUNTS_SQL = f"""WITH {EVENTS_SQL}
SELECT event_type, CAST(count(*) AS BIGINT) AS n FROM events
WHERE event_type IS NOT NULL GROUP BY event_type"""

TRACKED_EVENT_TYPE_COUNTS_SQL = f"""WITH {EVENTS_SQL}
SELECT e.event_type, m.channel, CAST(count(*) AS BIGINT) AS n
FROM events e JOIN channel_map m ON e.event_type = m.event_type_uri
GROUP BY e.event_type, m.channel"""

DISTINCT_CHANNELS_SQL = f"""WITH {ENRICHED_SQL}
SELECT DISTINCT channel FROM booking_rows WHERE channel IS NOT NULL"""

BOOKING_TREND_SQL = f"""WITH {ENRICHED_SQL}
SELECT booking_date, channel, CAST(count(DISTINCT booking_id) AS BIGINT) AS bookings
FROM booking_rows WHERE booking_date IS NOT NULL AND channel IS NOT NULL
GROUP BY booking_date, channel"""

DAILY_BOOKINGS_SQL = BOOKING_TREND_SQL

DAILY_TOTALS_SQL = f"""WITH {ENRICHED_SQL},
trend AS (
  SELECT booking_date, channel, count(DISTINCT booking_id) AS bookings
  FROM booking_rows WHERE booking_date IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
)
SELECT booking_date, CAST(sum(bookings) AS BIGINT) AS bookings FROM trend GROUP BY booking_date"""

CUMULATIVE_BOOKINGS_SQL = f"""WITH {ENRICHED_SQL},
trend AS (
  SELECT booking_date, channel, count(DISTINCT booking_id) AS bookings
  FROM booking_rows WHERE booking_date IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
),
totals AS (SELECT booking_date, sum(bookings) AS bookings FROM trend GROUP BY booking_date)
SELECT booking_date,
  CAST(sum(bookings) OVER (ORDER BY booking_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_bookings
FROM totals"""

CHANNEL_DAILY_SERIES_SQL = f"""WITH {ENRICHED_SQL}
SELECT booking_date, CAST(count(DISTINCT booking_id) AS BIGINT) AS bookings
FROM booking_rows WHERE booking_date IS NOT NULL AND channel = 'facebook_paid_ads'
GROUP BY booking_date"""

_CPB_SQL = f"""{ENRICHED_SQL},
cpb AS (
  SELECT channel, CAST(coalesce(sum(spend), 0) AS DECIMAL(28,2)) AS total_spend,
    CAST(count(DISTINCT booking_id) AS BIGINT) AS total_bookings
  FROM booking_rows WHERE channel IS NOT NULL GROUP BY channel
)"""

COST_PER_BOOKING_SQL = f"""WITH {_CPB_SQL}
SELECT channel, total_spend, total_bookings,
  CAST(total_spend AS DOUBLE) / nullif(total_bookings, 0) AS cpb
FROM cpb"""

_CPB_ONCE_SQL = f"""{ENRICHED_SQL},
bookings AS (
  SELECT channel, CAST(count(DISTINCT booking_id) AS BIGINT) AS total_bookings
  FROM booking_rows WHERE channel IS NOT NULL GROUP BY channel
),
spent AS (SELECT spend_channel AS channel, sum(spend) AS spent FROM snapshot GROUP BY 1),
cpb AS (
  SELECT b.channel, CAST(coalesce(s.spent, 0) AS DECIMAL(28,2)) AS total_spend, b.total_bookings
  FROM bookings b LEFT JOIN spent s ON s.channel = b.channel
)"""

COST_PER_BOOKING_SPEND_ONCE_SQL = f"""WITH {_CPB_ONCE_SQL}
SELECT channel, total_spend, total_bookings,
  CAST(total_spend AS DOUBLE) / nullif(total_bookings, 0) AS cpb
FROM cpb"""

_KPIS = """
SELECT CAST(coalesce(sum(total_bookings), 0) AS BIGINT) AS total_bookings,
  CAST(coalesce(sum(total_spend), 0) AS DECIMAL(38,2)) AS total_spend,
  CAST(coalesce(sum(total_spend), 0) AS DOUBLE) / nullif(coalesce(sum(total_bookings), 0), 0) AS average_cpb
FROM cpb"""

OVERALL_KPIS_SQL = f"WITH {_CPB_SQL}{_KPIS}"

OVERALL_KPIS_SPEND_ONCE_SQL = f"WITH {_CPB_ONCE_SQL}{_KPIS}"

CHANNEL_LEADERBOARD_SQL = f"""WITH {_CPB_SQL}
SELECT CAST(row_number() OVER (ORDER BY total_bookings DESC, channel) AS INTEGER) AS position,
  channel, total_bookings, total_spend,
  CAST(total_spend AS DOUBLE) / nullif(total_bookings, 0) AS cpb
FROM cpb"""
