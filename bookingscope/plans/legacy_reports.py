"""The dashboard's reports rebuilt from an old flattened export.

Rows of the export already carry their day's spend, so cost per booking
sums the column as it is.  Host names have two readings: the faithful one
(``host_names``) and the dashboard's quote-swapping one
(``legacy_host_names``), which drops every host of a row whose list text
holds an apostrophe, ``None`` or ``True``.  The meeting-load tab uses the
dashboard's reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope.functions.jsontext import dashboard_host_names
from bookingscope.operators import channels as ch
from bookingscope.operators import hosts as hs
from bookingscope.operators import timeslots as ts
from bookingscope.plans.common import sql_heatmap, sql_histogram, sql_timestamp, sql_weekday_share
from bookingscope.session import use_utc
from bookingscope.sources.legacy import MEMBERSHIPS_COLUMN, import_legacy_export as to_booking_rows
from bookingscope.sources.tables import read_table


def _export(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "legacy_exports")


def import_legacy_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed booking rows with host names from the stored export."""
    return to_booking_rows(_export(spark, base_dir))


def _rows_without_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    # Reports that never read host names skip the membership parsing.
    return to_booking_rows(_export(spark, base_dir)).drop("host_names")


def _with_dashboard_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    export = _export(spark, base_dir).withColumn(
        "legacy_host_names", dashboard_host_names(F.col(MEMBERSHIPS_COLUMN))
    )
    return to_booking_rows(export, keep=["legacy_host_names"])


def parse_legacy_memberships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both readings of each row's membership text."""
    return _with_dashboard_hosts(spark, base_dir).select(
        "row_index", "host_names", "legacy_host_names"
    )


def legacy_daily_bookings(
    spark: SparkSession, base_dir: str, channels: Sequence[str] | None = None
) -> DataFrame:
    """Distinct bookings per meeting date and channel from the export."""
    return ch.daily_bookings(_rows_without_hosts(spark, base_dir), channels)


def legacy_cumulative_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of bookings by meeting date from the export."""
    return ch.cumulative_bookings(ch.daily_totals(legacy_daily_bookings(spark, base_dir)))


def legacy_cost_per_booking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend summed over export rows, distinct bookings and cost per booking per channel."""
    return ch.cost_per_booking(_rows_without_hosts(spark, base_dir))


def legacy_channel_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channels ranked by bookings from the export."""
    board = ch.channel_leaderboard(legacy_cost_per_booking(spark, base_dir))
    return board.select("position", "channel", "total_spend", "total_bookings", "cpb")


def legacy_weekday_hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled weekday by hour grid of distinct bookings from the export."""
    return ts.weekday_hour_heatmap(_rows_without_hosts(spark, base_dir))


def legacy_hour_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows in 24 equal bins over the observed start hours."""
    return ts.hour_histogram(_rows_without_hosts(spark, base_dir))


def legacy_weekday_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each weekday's share of export rows."""
    return ts.weekday_share(ts.weekday_counts(_rows_without_hosts(spark, base_dir)))


def _legacy_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _with_dashboard_hosts(spark, base_dir).drop("host_names")
    return hs.host_weekly_meetings(hs.host_view(rows, names_column="legacy_host_names"))


def legacy_host_weekly_meetings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly distinct meetings per host, hosts read the dashboard's way."""
    return _legacy_weekly(spark, base_dir)


def legacy_host_kpis(
    spark: SparkSession, base_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Per-host average, total, maximum and minimum weekly meetings from the export."""
    return hs.host_filtered_kpis(_legacy_weekly(spark, base_dir), names)


# ---- reference SQL (DuckDB) -------------------------------------------------

_SWAPPED = "replace(payload_scheduled_event_event_memberships, '''', '\"')"

LEGACY_ROWS_SQL = f"""
legacy AS (
  SELECT CAST(export_row AS BIGINT) AS row_index,
    CAST(try_strptime(created_at, '%Y-%m-%d') AS DATE) AS created_day,
    channel, payload_scheduled_event_uri AS booking_id, payload_uri AS meeting_id,
    {sql_timestamp('payload_scheduled_event_start_time')} AS start_ts,
    try_cast(spend AS DECIMAL(18,2)) AS spend,
    CASE WHEN coalesce(json_valid({_SWAPPED}), false)
          AND CASE WHEN json_valid({_SWAPPED}) THEN json_type({_SWAPPED}) = 'ARRAY' ELSE false END
      THEN list_filter(json_extract_string({_SWAPPED}, '$[*].user_name'), lambda x: x IS NOT NULL)
      ELSE []::VARCHAR[] END AS legacy_host_names
  FROM legacy_exports
),
legacy_rows AS (
  SELECT *, CAST(start_ts AS DATE) AS booking_date, CAST(hour(start_ts) AS INTEGER) AS hour
  FROM legacy
)"""

LEGACY_DAILY_BOOKINGS_SQL = f"""WITH {LEGACY_ROWS_SQL}
SELECT booking_date, channel, CAST(count(DISTINCT booking_id) AS BIGINT) AS bookings
FROM legacy_rows WHERE booking_date IS NOT NULL AND channel IS NOT NULL
GROUP BY booking_date, channel"""

LEGACY_CUMULATIVE_BOOKINGS_SQL = f"""WITH {LEGACY_ROWS_SQL},
trend AS (
  SELECT booking_date, channel, count(DISTINCT booking_id) AS bookings
  FROM legacy_rows WHERE booking_date IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
),
totals AS (SELECT booking_date, sum(bookings) AS bookings FROM trend GROUP BY booking_date)
SELECT booking_date,
  CAST(sum(bookings) OVER (ORDER BY booking_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_bookings
FROM totals"""

_LEGACY_CPB_SQL = f"""{LEGACY_ROWS_SQL},
cpb AS (
  SELECT channel, CAST(coalesce(sum(spend), 0) AS DECIMAL(28,2)) AS total_spend,
    CAST(count(DISTINCT booking_id) AS BIGINT) AS total_bookings
  FROM legacy_rows WHERE channel IS NOT NULL GROUP BY channel
)"""

LEGACY_COST_PER_BOOKING_SQL = f"""WITH {_LEGACY_CPB_SQL}
SELECT channel, total_spend, total_bookings,
  CAST(total_spend AS DOUBLE) / nullif(total_bookings, 0) AS cpb
FROM cpb"""

LEGACY_CHANNEL_LEADERBOARD_SQL = f"""WITH {_LEGACY_CPB_SQL}
SELECT CAST(row_number() OVER (ORDER BY total_bookings DESC, channel) AS INTEGER) AS position,
  channel, total_spend, total_bookings,
  CAST(total_spend AS DOUBLE) / nullif(total_bookings, 0) AS cpb
FROM cpb"""

LEGACY_WEEKDAY_HOUR_HEATMAP_SQL = f"WITH {LEGACY_ROWS_SQL}" + sql_heatmap("legacy_rows")

LEGACY_HOUR_HISTOGRAM_SQL = f"WITH {LEGACY_ROWS_SQL}" + sql_histogram("legacy_rows")

LEGACY_WEEKDAY_SHARE_SQL = f"WITH {LEGACY_ROWS_SQL}" + sql_weekday_share("legacy_rows")

_LEGACY_WEEKLY_SQL = f"""{LEGACY_ROWS_SQL},
host_rows AS (
  SELECT meeting_id, start_ts, unnest(legacy_host_names) AS user_name FROM legacy_rows
),
weekly AS (
  SELECT user_name, CAST(date_trunc('week', start_ts) AS DATE) AS week_start,
    CAST(count(DISTINCT meeting_id) AS BIGINT) AS meetings
  FROM host_rows WHERE start_ts IS NOT NULL GROUP BY ALL
)"""

LEGACY_HOST_WEEKLY_MEETINGS_SQL = f"""WITH {_LEGACY_WEEKLY_SQL}
SELECT user_name, week_start,
  strftime(week_start, '%Y-%m-%d') || '/' || strftime(week_start + 6, '%Y-%m-%d') AS week_label,
  meetings
FROM weekly"""

LEGACY_HOST_KPIS_SQL = f"""WITH {_LEGACY_WEEKLY_SQL}
SELECT user_name, avg(meetings) AS avg_meetings_per_week,
  CAST(sum(meetings) AS BIGINT) AS total_meetings,
  max(meetings) AS max_meetings, min(meetings) AS min_meetings
FROM weekly GROUP BY user_name"""
