"""Timestamp, date and week helpers, all evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 as webhooks send it: date, 'T', time, an optional fraction of one
# to six digits, then 'Z' or a +HH:MM / -HH:MM offset.  \z anchors at the
# very end, so a trailing newline does not pass.
ISO_TIMESTAMP_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

# The time zone whose calendar names the daily spend snapshot.
SNAPSHOT_TIME_ZONE = "America/New_York"


def parse_iso_timestamp(text: Column) -> Column:
    """Timestamp text to a UTC instant; anything else, calendar-invalid included, is null."""
    return F.when(text.rlike(ISO_TIMESTAMP_REGEX), text.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant (the session zone is UTC)."""
    return F.to_date(ts)


def weekday_index(ts: Column) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(ts)


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, such as ``Monday``."""
    return F.date_format(ts, "EEEE")


def week_start(ts: Column) -> Column:
    """The Monday on or before the date of ``ts``."""
    return F.trunc(F.to_date(ts), "week")


def week_label(start: Column) -> Column:
    """``yyyy-MM-dd/yyyy-MM-dd`` for the Monday-to-Sunday week beginning at ``start``."""
    return F.concat_ws(
        "/",
        F.date_format(start, "yyyy-MM-dd"),
        F.date_format(F.date_add(start, 6), "yyyy-MM-dd"),
    )


def previous_local_day(as_of: Column, tz: str = SNAPSHOT_TIME_ZONE) -> Column:
    """The calendar day before ``as_of`` in ``tz``; names the spend snapshot to read."""
    return F.date_sub(F.to_date(F.from_utc_timestamp(as_of, tz)), 1)


def landing_key(received_at: Column) -> Column:
    """``events/<UTC second>_<32 hex>.json``; the hex part is random, so keys never repeat."""
    return F.concat(
        F.lit("events/"),
        F.date_format(received_at, "yyyyMMdd'T'HHmmss'Z'"),
        F.lit("_"),
        F.regexp_replace(F.expr("uuid()"), "-", ""),
        F.lit(".json"),
    )
