"""Reports on invitees, their bookings and the hosts' calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope.operators import acquisition, host_conflicts, invitees
from bookingscope.operators.enrich import attribute_channel, prepare_events
from bookingscope.plans.common import ENRICHED_SQL, sql_timestamp
from bookingscope.session import use_utc
from bookingscope.sources.event_log import load_meetings
from bookingscope.sources.spend import DEFAULT_AS_OF, spend_snapshot
from bookingscope.sources.tables import read_table, write_and_read


def _meetings(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return load_meetings(read_table(spark, base_dir, "landed_events"))


def cancellation_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of bookings per channel and week whose invitees have all cancelled."""
    tagged = attribute_channel(_meetings(spark, base_dir), read_table(spark, base_dir, "channel_map"))
    narrow = tagged.select("booking_id", "meeting_id", "cancels", "channel", "start_ts").distinct()
    return invitees.cancellation_rate(write_and_read(narrow, "booked-meetings"))


def rebooked_cancellations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cancelled invitee with the same person's next booking, if there is one."""
    tagged = attribute_channel(_meetings(spark, base_dir), read_table(spark, base_dir, "channel_map"))
    columns = ["object_key", "created_ts", "cancels", "meeting_id", "email", "booking_id", "channel"]
    return invitees.rebooked_cancellations(write_and_read(tagged.select(columns), "dated-meetings"))


def host_double_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of time in which a host has two or more bookings at once, cancelled ones left out."""
    narrow = _meetings(spark, base_dir).select("booking_id", "meeting_id", "cancels", "start_ts", "end_ts", "hosts").distinct()
    meetings = write_and_read(narrow.where("booking_id is not null"), "host-meetings")
    live = meetings.join(invitees.cancelled_bookings(meetings), "booking_id", "left_anti")
    return host_conflicts.double_bookings(write_and_read(host_conflicts.occupied_times(live), "host-times"))


def first_touch_attribution(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """People per channel that first brought them, with bookings and spend per person."""
    tagged = attribute_channel(_meetings(spark, base_dir), read_table(spark, base_dir, "channel_map"))
    return acquisition.first_touch_attribution(tagged, spend_snapshot(read_table(spark, base_dir, "spend_snapshots"), as_of))


def trailing_cost_per_booking(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cost per new booking of each channel over the trailing seven days."""
    use_utc(spark)
    events = attribute_channel(prepare_events(read_table(spark, base_dir, "landed_events")), read_table(spark, base_dir, "channel_map"))
    return acquisition.trailing_cost_per_booking(events, spend_snapshot(read_table(spark, base_dir, "spend_snapshots"), as_of))


def snapshot_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each spend snapshot changed the provisional days of the one before."""
    use_utc(spark)
    return acquisition.snapshot_revisions(read_table(spark, base_dir, "spend_snapshots").withColumn("spend", F.col("spend").cast("decimal(18,2)")))


# ---- reference SQL (DuckDB) -------------------------------------------------

_CANCELLED_SQL = f"""{ENRICHED_SQL},
invitees AS (
  SELECT booking_id, meeting_id, coalesce(bool_or(event = 'invitee.canceled'), false) AS cancelled
  FROM tagged WHERE booking_id IS NOT NULL AND meeting_id IS NOT NULL GROUP BY ALL
),
cancelled AS (SELECT booking_id FROM invitees GROUP BY booking_id HAVING bool_and(cancelled))"""

CANCELLATION_RATE_SQL = f"""WITH {_CANCELLED_SQL},
booked AS (
  SELECT DISTINCT channel, CAST(date_trunc('week', start_ts) AS DATE) AS week_start, booking_id
  FROM tagged WHERE channel IS NOT NULL AND start_ts IS NOT NULL AND booking_id IS NOT NULL
)
SELECT b.channel, b.week_start, count(*) AS bookings, count(c.booking_id) AS cancelled_bookings,
  count(c.booking_id) / count(*) AS cancellation_rate
FROM booked b LEFT JOIN cancelled c ON c.booking_id = b.booking_id GROUP BY ALL"""

HOST_DOUBLE_BOOKINGS_SQL = f"""WITH {_CANCELLED_SQL},
members AS (
  SELECT e.booking_id, e.start_ts,
    {sql_timestamp("json_extract_string(d.document, '$.payload.scheduled_event.end_time')")} AS end_ts,
    unnest(json_extract(e.members, '$[*]')) AS member
  FROM events e JOIN docs d ON d.object_key = e.object_key
  WHERE json_type(e.members) = 'ARRAY' AND e.booking_id IS NOT NULL
    AND e.booking_id NOT IN (SELECT booking_id FROM cancelled)
),
times AS (
  SELECT DISTINCT json_extract_string(member, '$.user') AS host, booking_id, start_ts, end_ts FROM members
  WHERE end_ts > start_ts AND json_type(member, '$.user') = 'VARCHAR' AND json_type(member, '$.user_name') = 'VARCHAR'
),
moments AS (SELECT host, start_ts AS moment FROM times UNION SELECT host, end_ts FROM times),
spans AS (SELECT host, moment, lead(moment) OVER (PARTITION BY host ORDER BY moment) AS until FROM moments),
loads AS (
  SELECT s.host, s.moment, s.until, count(DISTINCT t.booking_id) AS load
  FROM spans s JOIN times t ON t.host = s.host AND t.start_ts <= s.moment AND t.end_ts > s.moment GROUP BY ALL
),
edges AS (
  SELECT *, CASE WHEN moment = lag(until) OVER (PARTITION BY host ORDER BY moment) THEN 0 ELSE 1 END AS opens
  FROM loads WHERE load > 1
),
stretches AS (
  SELECT host, min(moment) AS conflict_start, max(until) AS conflict_end, max(load) AS peak_bookings
  FROM (SELECT *, sum(opens) OVER (PARTITION BY host ORDER BY moment) AS stretch FROM edges) GROUP BY host, stretch
)
SELECT s.host, s.conflict_start, s.conflict_end, count(DISTINCT t.booking_id) AS bookings, s.peak_bookings
FROM stretches s JOIN times t ON t.host = s.host AND t.start_ts < s.conflict_end AND t.end_ts > s.conflict_start
GROUP BY ALL"""

_PEOPLE_SQL = f"""{ENRICHED_SQL},
known AS (
  SELECT lower(regexp_replace(json_extract_string(d.document, '$.payload.email'), '^\\s+|\\s+$', '', 'g')) AS person,
    t.object_key, t.meeting_id, t.event, t.booking_id, t.channel, {sql_timestamp('t.created_at')} AS created_ts
  FROM tagged t JOIN docs d ON d.object_key = t.object_key
)"""

REBOOKED_CANCELLATIONS_SQL = f"""WITH {_PEOPLE_SQL},
cancelled AS (
  SELECT * FROM known
  WHERE event = 'invitee.canceled' AND person <> '' AND meeting_id IS NOT NULL AND created_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY meeting_id ORDER BY created_ts, object_key) = 1
),
made AS (
  SELECT person, booking_id, min(created_ts) AS made_ts FROM known
  WHERE person <> '' AND booking_id IS NOT NULL AND created_ts IS NOT NULL GROUP BY ALL
)
SELECT c.meeting_id, c.booking_id, c.channel, c.created_ts AS cancelled_at,
  m.booking_id AS next_booking_id, m.made_ts AS next_booked_at
FROM cancelled c LEFT JOIN made m
  ON m.person = c.person AND m.made_ts >= c.created_ts AND m.booking_id IS DISTINCT FROM c.booking_id
QUALIFY row_number() OVER (PARTITION BY c.meeting_id ORDER BY m.made_ts, m.booking_id) = 1"""

FIRST_TOUCH_ATTRIBUTION_SQL = f"""WITH {_PEOPLE_SQL},
firsts AS (
  SELECT person, channel AS first_channel FROM known
  WHERE person <> '' AND channel IS NOT NULL AND created_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person ORDER BY created_ts, channel) = 1
),
people AS (
  SELECT f.person, f.first_channel, count(DISTINCT k.booking_id) AS bookings
  FROM firsts f JOIN known k ON k.person = f.person GROUP BY ALL
),
spent AS (SELECT spend_channel, sum(spend) AS spent FROM snapshot GROUP BY 1)
SELECT first_channel, count(*) AS people, count(*) FILTER (bookings > 1) AS repeat_people,
  CAST(sum(bookings) AS BIGINT) AS bookings, CAST(coalesce(any_value(spent), 0) AS DECIMAL(28,2)) AS total_spend,
  CAST(coalesce(any_value(spent), 0) AS DOUBLE) / count(*) AS cost_per_person
FROM people LEFT JOIN spent ON spend_channel = first_channel GROUP BY first_channel"""

TRAILING_COST_PER_BOOKING_SQL = f"""WITH {ENRICHED_SQL},
firsts AS (
  SELECT channel, booking_id, min(created_day) AS day FROM tagged
  WHERE channel IS NOT NULL AND booking_id IS NOT NULL AND created_day IS NOT NULL GROUP BY ALL
),
rows_of_day AS (
  SELECT channel, day, 0 AS spend, 1 AS new_bookings FROM firsts
  UNION ALL
  SELECT spend_channel, spend_date, coalesce(spend, 0), 0 FROM snapshot
  WHERE spend_channel IS NOT NULL AND spend_date IS NOT NULL
),
daily AS (
  SELECT channel, day, CAST(sum(spend) AS DECIMAL(28,2)) AS spend, CAST(sum(new_bookings) AS BIGINT) AS new_bookings
  FROM rows_of_day GROUP BY ALL
),
sums AS (
  SELECT a.channel, a.day, a.spend, a.new_bookings, CAST(sum(b.spend) AS DECIMAL(28,2)) AS spend_7d,
    CAST(sum(b.new_bookings) AS BIGINT) AS new_bookings_7d
  FROM daily a JOIN daily b ON a.channel = b.channel AND b.day BETWEEN a.day - 6 AND a.day GROUP BY ALL
)
SELECT *, CAST(spend_7d AS DOUBLE) / nullif(new_bookings_7d, 0) AS cost_per_booking_7d FROM sums"""

SNAPSHOT_REVISIONS_SQL = """WITH dates AS (SELECT DISTINCT snapshot_date FROM spend_snapshots),
pairs AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_snapshot_date FROM dates),
records AS (
  SELECT p.snapshot_date, p.previous_snapshot_date, s.channel, s.date, s.spend, s.snapshot_date = p.snapshot_date AS is_new
  FROM pairs p JOIN spend_snapshots s ON s.snapshot_date IN (p.snapshot_date, p.previous_snapshot_date)
  WHERE s.channel IS NOT NULL AND s.date BETWEEN p.previous_snapshot_date - 3 AND p.previous_snapshot_date - 1
)
SELECT channel, date, snapshot_date, previous_snapshot_date,
  CAST(sum(spend) FILTER (NOT is_new) AS DECIMAL(28,2)) AS previous_spend,
  CAST(sum(spend) FILTER (is_new) AS DECIMAL(28,2)) AS spend,
  CAST(sum(spend) FILTER (is_new) - sum(spend) FILTER (NOT is_new) AS DECIMAL(28,2)) AS change
FROM records GROUP BY ALL"""
