"""Loading the event rows the reports share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bookingscope.operators.bookings import booking_view
from bookingscope.operators.enrich import (
    attribute_channel,
    join_spend,
    prepare_events,
    without_channel,
    without_spend,
)
from bookingscope.session import use_utc
from bookingscope.sources.spend import DEFAULT_AS_OF, spend_snapshot
from bookingscope.sources.tables import read_table


def event_rows(
    spark: SparkSession,
    base_dir: str,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    channel: bool = True,
    spend: bool = True,
    keep_document: bool = False,
) -> DataFrame:
    """Enriched event rows from the tables under ``base_dir``.

    Reports whose result cannot depend on the channel or on spend fan-out
    (distinct counts, host loads) skip those joins; the rows they see are
    the same up to repeats.
    """
    use_utc(spark)
    events = prepare_events(read_table(spark, base_dir, "landed_events"), keep_document)
    if channel:
        events = attribute_channel(events, read_table(spark, base_dir, "channel_map"))
    else:
        events = without_channel(events)
    if spend:
        snapshot = spend_snapshot(read_table(spark, base_dir, "spend_snapshots"), as_of)
        events = join_spend(events, snapshot)
    else:
        events = without_spend(events)
    return events


def booking_rows(
    spark: SparkSession,
    base_dir: str,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    channel: bool = True,
    spend: bool = True,
) -> DataFrame:
    """The booking view over :func:`event_rows`."""
    return booking_view(event_rows(spark, base_dir, as_of, channel=channel, spend=spend))


# ---- reference SQL (DuckDB) -------------------------------------------------
# The same rows stated in plain SQL over tables registered under their own
# names.  Tests compare each job with the SQL next to it.


def sql_timestamp(text: str) -> str:
    """DuckDB expression: ISO 8601 text with Z or an offset to a UTC timestamp, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, "
        r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') "
        f"THEN timezone('UTC', try_cast({text} AS TIMESTAMPTZ)) END"
    )


def _sql_names(members: str) -> str:
    return (
        f"CASE WHEN json_type({members}) = 'ARRAY' THEN "
        f"list_filter(json_extract_string({members}, '$[*].user_name'), lambda x: x IS NOT NULL) "
        "ELSE []::VARCHAR[] END"
    )


# Retained documents and their parsed fields.
EVENTS_SQL = f"""
docs AS (
  SELECT object_key, document FROM landed_events
  WHERE starts_with(object_key, 'events/') AND ends_with(object_key, '.json')
    AND json_valid(document) AND json_type(document) = 'OBJECT'
),
parsed AS (
  SELECT object_key,
    json_extract_string(document, '$.created_at') AS created_at,
    json_extract_string(document, '$.event') AS event,
    json_extract_string(document, '$.payload.scheduled_event.event_type') AS event_type,
    json_extract_string(document, '$.payload.scheduled_event.uri') AS booking_id,
    json_extract_string(document, '$.payload.uri') AS meeting_id,
    json_extract_string(document, '$.payload.scheduled_event.start_time') AS start_time,
    json_extract(document, '$.payload.scheduled_event.event_memberships') AS members
  FROM docs
),
events AS (
  SELECT *, CAST({sql_timestamp('created_at')} AS DATE) AS created_day,
    {sql_timestamp('start_time')} AS start_ts,
    {_sql_names('members')} AS host_names
  FROM parsed
)"""

# The default spend snapshot is the one dated 2024-07-01 (as of 2024-07-02 12:00 UTC).
ENRICHED_SQL = f"""{EVENTS_SQL},
tagged AS (
  SELECT e.*, m.channel FROM events e LEFT JOIN channel_map m ON e.event_type = m.event_type_uri
),
snapshot AS (
  SELECT date AS spend_date, channel AS spend_channel, spend FROM spend_snapshots
  WHERE snapshot_date = DATE '2024-07-01'
),
enriched AS (
  SELECT t.*, s.spend_date, s.spend FROM tagged t LEFT JOIN snapshot s
    ON t.channel IS NOT DISTINCT FROM s.spend_channel
   AND t.created_day IS NOT DISTINCT FROM s.spend_date
),
booking_rows AS (
  SELECT *, CAST(start_ts AS DATE) AS booking_date, CAST(hour(start_ts) AS INTEGER) AS hour,
    dayname(start_ts) AS day_of_week, CAST(isodow(start_ts) - 1 AS INTEGER) AS weekday
  FROM enriched
)"""

# One row per event row and named host.
HOSTS_SQL = f"""{ENRICHED_SQL},
host_rows AS (
  SELECT object_key, meeting_id, start_ts, unnest(host_names) AS user_name FROM booking_rows
),
weekly AS (
  SELECT user_name, CAST(date_trunc('week', start_ts) AS DATE) AS week_start,
    CAST(count(DISTINCT meeting_id) AS BIGINT) AS meetings
  FROM host_rows WHERE start_ts IS NOT NULL GROUP BY ALL
),
weekly_labelled AS (
  SELECT user_name, week_start,
    strftime(week_start, '%Y-%m-%d') || '/' || strftime(week_start + 6, '%Y-%m-%d') AS week_label,
    meetings
  FROM weekly
)"""

# Weekday names, Monday first, for zero-filled weekday reports.
WEEKDAYS_SQL = """
weekdays AS (
  SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
    (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) AS w(weekday, day_of_week)
)"""


def sql_heatmap(rows: str) -> str:
    """Zero-filled 7 x 24 grid of distinct booking ids from a CTE with start_ts."""
    cells = ", ".join(
        f"CAST(coalesce(sum(CASE WHEN c.hour = {h} THEN c.n END), 0) AS BIGINT) AS h{h:02d}"
        for h in range(24)
    )
    return f""",{WEEKDAYS_SQL},
cells AS (
  SELECT CAST(isodow(start_ts) - 1 AS INTEGER) AS weekday, hour(start_ts) AS hour,
    count(DISTINCT booking_id) AS n
  FROM {rows} WHERE start_ts IS NOT NULL GROUP BY ALL
)
SELECT w.weekday, w.day_of_week, {cells}
FROM weekdays w LEFT JOIN cells c ON c.weekday = w.weekday
GROUP BY w.weekday, w.day_of_week"""


def sql_histogram(rows: str) -> str:
    """24 equal bins over the observed hour range, from a CTE with ``hour``."""
    return f""",
hours AS (SELECT hour FROM {rows} WHERE hour IS NOT NULL),
limits AS (SELECT min(hour) AS lo, max(hour) AS hi FROM hours HAVING count(*) > 0),
binned AS (
  SELECT CASE WHEN l.hi > l.lo THEN least(23, CAST(floor((h.hour - l.lo) * 24 / (l.hi - l.lo)) AS INTEGER))
    ELSE 12 END AS bin, count(*) AS n
  FROM hours h, limits l GROUP BY ALL
),
grid AS (SELECT CAST(b AS INTEGER) AS bin, lo, hi FROM limits, range(24) r(b))
SELECT g.bin,
  CASE WHEN g.hi > g.lo THEN g.lo + g.bin * (g.hi - g.lo) / 24.0 ELSE g.lo - 0.5 + g.bin / 24.0 END AS lower,
  CASE WHEN g.hi > g.lo THEN g.lo + (g.bin + 1) * (g.hi - g.lo) / 24.0 ELSE g.lo - 0.5 + (g.bin + 1) / 24.0 END AS upper,
  CAST(coalesce(b.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN binned b ON b.bin = g.bin"""


def sql_weekday_share(rows: str) -> str:
    """Rows per weekday of start_ts with percentage and label, from a CTE."""
    return f""",{WEEKDAYS_SQL},
counts AS (
  SELECT w.weekday, w.day_of_week, CAST(count(r.start_ts) AS BIGINT) AS n
  FROM weekdays w LEFT JOIN {rows} r ON CAST(isodow(r.start_ts) - 1 AS INTEGER) = w.weekday
  GROUP BY ALL
),
shares AS (SELECT *, 100.0 * n / nullif(sum(n) OVER (), 0) AS pct FROM counts)
SELECT weekday, day_of_week, n, pct, printf('%.1f%%', round_even(pct, 1)) AS label FROM shares"""
