"""Every table behind the six dashboard tabs, from one set of booking rows.

The booking rows are narrowed to the columns the reports read and
written once, so the dozen reports share one scan and parse of the log.
Each selection (channels, hosts) applies to its own tab only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope.functions.jsontext import dashboard_host_names
from bookingscope.operators import channels as ch
from bookingscope.operators import hosts as hs
from bookingscope.operators import timeslots as ts
from bookingscope.plans.common import booking_rows
from bookingscope.session import use_utc
from bookingscope.sources.legacy import MEMBERSHIPS_COLUMN, import_legacy_export
from bookingscope.sources.spend import DEFAULT_AS_OF
from bookingscope.sources.tables import read_table, write_and_read

_REPORT_COLUMNS = [
    "booking_id",
    "meeting_id",
    "channel",
    "spend",
    "start_ts",
    "booking_date",
    "hour",
]


def report_tables(
    view: DataFrame,
    channels: Sequence[str] | None = None,
    hosts: Sequence[str] | None = None,
    names_column: str = "host_names",
) -> dict[str, DataFrame]:
    """The report tables of all six tabs, keyed by report name."""
    view = view.select(*_REPORT_COLUMNS, names_column)
    view = write_and_read(view, "report-view")
    trend = ch.booking_trend(view)
    cpb = ch.cost_per_booking(view)
    weekly = hs.host_weekly_meetings(hs.host_view(view, names_column=names_column))
    selected = hs.filter_hosts(weekly, hosts)
    counts = ts.weekday_counts(view)
    return {
        "daily_bookings": ch.daily_bookings(view, channels),
        "cost_per_booking": cpb,
        "overall_kpis": ch.overall_kpis(cpb),
        "booking_trend": trend,
        "cumulative_bookings": ch.cumulative_bookings(ch.daily_totals(trend)),
        "channel_leaderboard": ch.channel_leaderboard(cpb),
        "weekday_hour_heatmap": ts.weekday_hour_heatmap(view),
        "hour_histogram": ts.hour_histogram(view),
        "weekday_share": ts.weekday_share(counts),
        "host_avg_meetings": hs.host_avg_meetings(selected),
        "host_kpis": hs.host_kpis(selected),
        "host_weekly_meetings": selected,
    }


def as_long_table(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports in one DataFrame: ``report`` and each row as JSON text."""
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in reports.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_suite(
    spark: SparkSession,
    base_dir: str,
    channels: Sequence[str] | None = None,
    hosts: Sequence[str] | None = None,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Every dashboard report from the stored event log, as one long table."""
    return as_long_table(report_tables(booking_rows(spark, base_dir, as_of), channels, hosts))


def dashboard_reports(
    spark: SparkSession,
    base_dir: str,
    channels: Sequence[str] | None = None,
    hosts: Sequence[str] | None = None,
) -> DataFrame:
    """Every dashboard report from an old export, hosts read the dashboard's way."""
    use_utc(spark)
    export = read_table(spark, base_dir, "legacy_exports").withColumn(
        "legacy_host_names", dashboard_host_names(F.col(MEMBERSHIPS_COLUMN))
    )
    rows = import_legacy_export(export, keep=["legacy_host_names"])
    return as_long_table(
        report_tables(rows, channels, hosts, names_column="legacy_host_names")
    )
