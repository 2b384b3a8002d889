"""Jobs that keep a table current as the event log grows, reading each stored object once.

Each run takes the objects that no completed run has looked at, adds a part to
the table, and records itself last (see :mod:`bookingscope.sources.runs`).  The
keys of all objects looked at are kept with the run, also of those that did not
load as rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bookingscope.operators.enrich import ENRICHED_COLUMNS, attribute_channel, enrich_event_log
from bookingscope.operators.invitees import invitee_states, invitee_status, merge_invitee_states
from bookingscope.plans.common import ENRICHED_SQL, sql_timestamp
from bookingscope.session import fresh_dir, use_utc
from bookingscope.sources.event_log import event_objects, load_meetings
from bookingscope.sources.runs import completed_runs, new_run_id, read_parts, record_run, unseen_objects
from bookingscope.sources.spend import DEFAULT_AS_OF
from bookingscope.sources.tables import read_table

KEYS, STATES = "_keys", "states"

# Parts of the invitee table that readers merge before a run makes them one.
MOST_PARTS = 20


def enrich_schema() -> str:
    return (
        "object_key string, created_day date, event_type string, channel string, "
        "booking_id string, meeting_id string, start_time string, spend_date date, "
        "spend decimal(18,2)"
    )


def read_enriched_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows of every completed run; parts of unfinished runs are ignored."""
    runs = completed_runs(spark, table_dir)
    if runs is None:
        return spark.createDataFrame([], enrich_schema())
    return read_parts(spark, table_dir, runs).select(*ENRICHED_COLUMNS)


def _new_objects(landed: DataFrame, table_dir: str) -> DataFrame:
    """Event objects that no completed run has looked at."""
    spark, objects = landed.sparkSession, event_objects(landed)
    runs = completed_runs(spark, table_dir)
    if runs is None:
        return objects
    seen = read_parts(spark, f"{table_dir}/{KEYS}", runs)
    if seen is None:  # a table whose runs kept no keys
        seen = read_enriched_table(spark, table_dir)
    return unseen_objects(objects, seen)


def run_incremental_enrichment(
    landed: DataFrame,
    channel_map: DataFrame,
    snapshots: DataFrame,
    table_dir: str,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
) -> str:
    """Enrich the objects of ``landed`` that no completed run looked at; return the run id."""
    spark = landed.sparkSession
    use_utc(spark)
    new = _new_objects(landed, table_dir)
    run_id = new_run_id()
    enrich_event_log(new, channel_map, snapshots, as_of).write.parquet(f"{table_dir}/run={run_id}")
    new.select("object_key").write.parquet(f"{table_dir}/{KEYS}/run={run_id}")
    record_run(spark, table_dir, run_id)
    return run_id


def incremental_enrich_event_log(
    spark: SparkSession,
    base_dir: str,
    table_dir: str | None = None,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Bring the enriched table up to date with the stored log and return it.

    ``table_dir`` defaults to a new folder under ``spark.checkpoint.dir``.
    """
    use_utc(spark)
    table_dir = table_dir or fresh_dir(spark, "enriched")
    run_incremental_enrichment(
        read_table(spark, base_dir, "landed_events"),
        read_table(spark, base_dir, "channel_map"),
        read_table(spark, base_dir, "spend_snapshots"),
        table_dir,
        as_of,
    )
    return read_enriched_table(spark, table_dir)


def read_invitee_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest state of every invitee, merged from the parts of all completed runs."""
    states = read_parts(spark, f"{table_dir}/{STATES}", completed_runs(spark, table_dir))
    return invitee_status(merge_invitee_states(states))


def update_invitee_status(landed: DataFrame, channel_map: DataFrame, table_dir: str, most_parts: int = MOST_PARTS) -> str:
    """Merge the objects of ``landed`` that no completed run looked at into the table; return the run id.

    A run adds one row per invitee that its objects mention, so its cost
    follows the new objects and not the table.  Once there are more than
    ``most_parts`` parts, they are merged into one.
    """
    spark = landed.sparkSession
    use_utc(spark)
    new = _new_objects(landed, table_dir)
    run_id = new_run_id()
    states = invitee_states(attribute_channel(load_meetings(new), channel_map))
    states.write.parquet(f"{table_dir}/{STATES}/run={run_id}")
    new.select("object_key").write.parquet(f"{table_dir}/{KEYS}/run={run_id}")
    record_run(spark, table_dir, run_id)
    if completed_runs(spark, table_dir).count() > most_parts:
        return compact_invitee_status(spark, table_dir)
    return run_id


def compact_invitee_status(spark: SparkSession, table_dir: str) -> str:
    """Merge all parts of the table into one new part, which then replaces them; return its run id.

    Replaced parts stay in place for readers that began earlier.
    """
    runs = completed_runs(spark, table_dir)
    run_id = new_run_id()
    merged = merge_invitee_states(read_parts(spark, f"{table_dir}/{STATES}", runs))
    merged.write.parquet(f"{table_dir}/{STATES}/run={run_id}")
    read_parts(spark, f"{table_dir}/{KEYS}", runs).write.parquet(f"{table_dir}/{KEYS}/run={run_id}")
    record_run(spark, table_dir, run_id, [row["run"] for row in runs.collect()])
    return run_id


def maintain_invitee_status(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the table of invitee states up to date with the stored log and return it.

    ``table_dir`` defaults to a new folder under ``spark.checkpoint.dir``.
    """
    use_utc(spark)
    table_dir = table_dir or fresh_dir(spark, "invitee-status")
    update_invitee_status(read_table(spark, base_dir, "landed_events"), read_table(spark, base_dir, "channel_map"), table_dir)
    return read_invitee_status(spark, table_dir)


# ---- reference SQL (DuckDB) -------------------------------------------------

INVITEE_STATUS_SQL = f"""WITH {ENRICHED_SQL},
ranked AS (
  SELECT *, {sql_timestamp('created_at')} AS created_ts FROM tagged WHERE meeting_id IS NOT NULL
),
latest AS (
  SELECT * FROM ranked
  QUALIFY row_number() OVER (PARTITION BY meeting_id ORDER BY created_ts DESC NULLS LAST, object_key DESC) = 1
),
seen AS (
  SELECT meeting_id, min(created_ts) AS first_created_at, coalesce(bool_or(event = 'invitee.canceled'), false) AS cancelled
  FROM ranked GROUP BY meeting_id
)
SELECT l.meeting_id, l.object_key, l.booking_id, l.channel, l.start_ts, s.first_created_at, s.cancelled
FROM latest l JOIN seen s ON s.meeting_id = l.meeting_id"""
