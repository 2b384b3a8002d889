"""Meeting load reports per host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bookingscope.operators import approx
from bookingscope.operators import hosts as hs
from bookingscope.plans.common import HOSTS_SQL, booking_rows
from bookingscope.sources.spend import DEFAULT_AS_OF
from bookingscope.sources.tables import write_and_read


def host_view(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per event row and named host."""
    return hs.host_view(booking_rows(spark, base_dir, as_of))


def _weekly(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    # Distinct meetings per week depend on neither channel nor spend.
    return hs.host_weekly_meetings(
        hs.host_view(booking_rows(spark, base_dir, as_of, channel=False, spend=False))
    )


def host_weekly_meetings(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct meetings per host and week."""
    return _weekly(spark, base_dir, as_of)


def distinct_hosts(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Host names that have weekly meeting counts."""
    return hs.distinct_hosts(_weekly(spark, base_dir, as_of))


def host_avg_meetings(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Average meetings per active week per host."""
    return hs.host_avg_meetings(_weekly(spark, base_dir, as_of))


def host_kpis(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total, busiest and quietest active week per host."""
    return hs.host_kpis(_weekly(spark, base_dir, as_of))


def host_row_counts(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Host rows per name, spend fan-out included."""
    return hs.host_row_counts(host_view(spark, base_dir, as_of))


def host_filtered_kpis(
    spark: SparkSession,
    base_dir: str,
    names: Sequence[str] | None = None,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """KPIs of the selected hosts; all hosts by default."""
    return hs.host_filtered_kpis(_weekly(spark, base_dir, as_of), names)


def host_weekly_series(spark: SparkSession, base_dir: str, user_name: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One host's weekly series; a name without meetings gives no rows."""
    return hs.host_weekly_series(_weekly(spark, base_dir, as_of), user_name)


def busiest_host_weekly_series(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The weekly series of the host with the most meetings.

    Choosing the host reads the weekly table a second time, so that small
    aggregate is written rather than recomputed from the log.
    """
    weekly = write_and_read(_weekly(spark, base_dir, as_of), "host-weeks")
    return hs.host_weekly_series(weekly, hs.busiest_host(weekly))


def approx_host_weekly_meetings(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct meetings per host and week within a bounded error."""
    return approx.approx_host_weekly_meetings(
        hs.host_view(booking_rows(spark, base_dir, as_of, channel=False, spend=False))
    )


# ---- reference SQL (DuckDB) -------------------------------------------------

HOST_WEEKLY_MEETINGS_SQL = f"WITH {HOSTS_SQL}\nSELECT * FROM weekly_labelled"

DISTINCT_HOSTS_SQL = f"WITH {HOSTS_SQL}\nSELECT DISTINCT user_name FROM weekly"

HOST_AVG_MEETINGS_SQL = f"""WITH {HOSTS_SQL}
SELECT user_name, avg(meetings) AS avg_meetings_per_week FROM weekly GROUP BY user_name"""

HOST_KPIS_SQL = f"""WITH {HOSTS_SQL}
SELECT user_name, CAST(sum(meetings) AS BIGINT) AS total_meetings,
  max(meetings) AS max_meetings, min(meetings) AS min_meetings
FROM weekly GROUP BY user_name"""

HOST_FILTERED_KPIS_SQL = f"""WITH {HOSTS_SQL}
SELECT user_name, avg(meetings) AS avg_meetings_per_week,
  CAST(sum(meetings) AS BIGINT) AS total_meetings,
  max(meetings) AS max_meetings, min(meetings) AS min_meetings
FROM weekly GROUP BY user_name"""

HOST_ROW_COUNTS_SQL = f"""WITH {HOSTS_SQL}
SELECT user_name, CAST(count(*) AS BIGINT) AS n FROM host_rows GROUP BY user_name"""

BUSIEST_HOST_WEEKLY_SERIES_SQL = f"""WITH {HOSTS_SQL},
busiest AS (
  SELECT user_name FROM weekly GROUP BY user_name
  ORDER BY sum(meetings) DESC, user_name LIMIT 1
)
SELECT week_start, week_label, meetings FROM weekly_labelled
WHERE user_name = (SELECT user_name FROM busiest)"""

HOST_VIEW_SQL = f"""WITH {HOSTS_SQL}
SELECT object_key, meeting_id, start_ts, user_name FROM host_rows"""
