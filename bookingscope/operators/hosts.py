"""Meeting load per host.

Hosts are keyed by display name exactly as sent: namesakes merge and case
or spacing variants stay apart.  Each co-host gets full credit for a
meeting.  A few hosts (a recurring webinar's panel, say) can hold a large
share of all memberships; the distinct count's map-side partial aggregate
on (host, week, meeting) collapses their repeats before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.functions.timefmt import week_label, week_start


def host_view(view: DataFrame, names_column: str = "host_names") -> DataFrame:
    """One row per event row and named host; rows without hosts give none.

    Keeps ``object_key`` when the rows have one, with ``meeting_id`` and
    ``start_ts``.
    """
    carried = [c for c in ("object_key", "meeting_id", "start_ts") if c in view.columns]
    return view.select(*carried, F.explode(F.col(names_column)).alias("user_name"))


def host_weekly_meetings(hosts: DataFrame) -> DataFrame:
    """Distinct meetings per host and Monday-to-Sunday week of the start."""
    weekly = (
        hosts.where(F.col("start_ts").isNotNull())
        .groupBy("user_name", week_start(F.col("start_ts")).alias("week_start"))
        .agg(F.count_distinct("meeting_id").alias("meetings"))
    )
    return weekly.select(
        "user_name", "week_start", week_label(F.col("week_start")).alias("week_label"), "meetings"
    )


def distinct_hosts(weekly: DataFrame) -> DataFrame:
    """Host names with weekly counts: the choices of the host selection."""
    return weekly.select("user_name").distinct()


def filter_hosts(weekly: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Weekly rows of the listed hosts (exact text); ``None`` keeps all."""
    if names is None:
        return weekly
    return weekly.where(F.col("user_name").isin(list(names)))


def host_avg_meetings(weekly: DataFrame) -> DataFrame:
    """Mean weekly meetings over each host's active weeks."""
    return weekly.groupBy("user_name").agg(F.avg("meetings").alias("avg_meetings_per_week"))


def host_kpis(weekly: DataFrame) -> DataFrame:
    """Sum, busiest and quietest active week per host."""
    return weekly.groupBy("user_name").agg(
        F.sum("meetings").cast("long").alias("total_meetings"),
        F.max("meetings").alias("max_meetings"),
        F.min("meetings").alias("min_meetings"),
    )


def host_filtered_kpis(weekly: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Average, total, maximum and minimum weekly meetings of the selected hosts."""
    return filter_hosts(weekly, names).groupBy("user_name").agg(
        F.avg("meetings").alias("avg_meetings_per_week"),
        F.sum("meetings").cast("long").alias("total_meetings"),
        F.max("meetings").alias("max_meetings"),
        F.min("meetings").alias("min_meetings"),
    )


def host_row_counts(hosts: DataFrame) -> DataFrame:
    """Host rows per name, counting rows rather than distinct meetings."""
    return hosts.groupBy("user_name").agg(F.count(F.lit(1)).alias("n"))


def busiest_host(weekly: DataFrame) -> DataFrame:
    """The host with the most weekly meetings in total, ties to the first name; one row."""
    totals = weekly.groupBy("user_name").agg(F.sum("meetings").alias("total"))
    return totals.orderBy(F.col("total").desc(), F.col("user_name").asc()).limit(1).select(
        "user_name"
    )


def host_weekly_series(weekly: DataFrame, user_name: str | DataFrame) -> DataFrame:
    """One host's weekly series, labelled by week.

    ``user_name`` is a name, or a one-column DataFrame of names to keep.
    """
    if isinstance(user_name, DataFrame):
        weekly = weekly.join(user_name.select("user_name"), "user_name", "left_semi")
    else:
        weekly = weekly.where(F.col("user_name") == F.lit(user_name))
    return weekly.select("week_start", "week_label", "meetings")
