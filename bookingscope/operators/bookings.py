"""The booking view: canonical columns every report reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.functions.timefmt import parse_iso_timestamp, weekday_name

BOOKING_VIEW_COLUMNS = [
    "object_key",
    "booking_id",
    "meeting_id",
    "channel",
    "created_day",
    "spend",
    "start_ts",
    "booking_date",
    "hour",
    "day_of_week",
    "host_names",
]


def booking_view(enriched: DataFrame) -> DataFrame:
    """Meeting start in UTC with its date, hour and weekday, beside ids, channel and spend.

    ``start_ts`` is null for missing or unreadable start times, and so are
    the columns derived from it.
    """
    start_ts = parse_iso_timestamp(F.col("start_time"))
    return enriched.select(
        "object_key",
        "booking_id",
        "meeting_id",
        "channel",
        "created_day",
        "spend",
        start_ts.alias("start_ts"),
        F.to_date(start_ts).alias("booking_date"),
        F.hour(start_ts).alias("hour"),
        weekday_name(start_ts).alias("day_of_week"),
        "host_names",
    )
