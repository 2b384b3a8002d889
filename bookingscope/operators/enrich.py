"""Channel attribution and the spend join.

The event log is the large side; the channel map (a handful of event
types) and one spend snapshot (channels times days) are small.  Neither
join carries a broadcast hint: Spark broadcasts a side only when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution re-checks the measured size at run time, falling back
to a shuffle join with skew splitting when a side is larger.  With the
lookups broadcast, events are never shuffled here: the scan, JSON parse,
lookup and join run in one stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.functions.timefmt import parse_iso_timestamp
from bookingscope.sources.event_log import load_events
from bookingscope.sources.spend import DEFAULT_AS_OF, spend_snapshot

ENRICHED_COLUMNS = [
    "object_key",
    "created_day",
    "event_type",
    "channel",
    "booking_id",
    "meeting_id",
    "start_time",
    "spend_date",
    "spend",
]


def prepare_events(landed: DataFrame, keep_document: bool = False) -> DataFrame:
    """Parsed retained documents with ``created_day``, the UTC date of ``created_at``."""
    events = load_events(landed, keep_document=keep_document)
    return events.withColumn("created_day", F.to_date(parse_iso_timestamp(F.col("created_at"))))


def without_channel(events: DataFrame) -> DataFrame:
    """A null ``channel`` for reports that count every event type alike."""
    return events.withColumn("channel", F.lit(None).cast("string"))


def without_spend(events: DataFrame) -> DataFrame:
    """Null spend columns for reports that distinct spend fan-out cannot change."""
    return events.withColumn("spend_date", F.lit(None).cast("date")).withColumn(
        "spend", F.lit(None).cast("decimal(18,2)")
    )


def attribute_channel(events: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Add ``channel``: the mapped channel of ``event_type`` by exact text, else null.

    Unmapped events stay in the table.
    """
    lookup = channel_map.select(
        F.col("event_type_uri").alias("_mapped_type"), F.col("channel")
    )
    return events.join(lookup, events["event_type"] == lookup["_mapped_type"], "left").drop(
        "_mapped_type"
    )


def join_spend(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Left-join spend records on channel and creation day, null matching null.

    ``spend`` has ``spend_date``, ``spend_channel`` and ``spend``.  Every
    matching record gives a row, so repeated records multiply event rows, as
    a plain merge of the two tables does.
    """
    cond = events["channel"].eqNullSafe(spend["spend_channel"]) & events["created_day"].eqNullSafe(
        spend["spend_date"]
    )
    return events.join(spend, cond, "left").drop("spend_channel")


def enriched_events(
    landed: DataFrame,
    channel_map: DataFrame,
    snapshots: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Retained documents with channel, creation day and the spend of one snapshot.

    Carries ``host_names`` and the raw ``created_at`` and ``event`` for the
    reports built on top.
    """
    events = attribute_channel(prepare_events(landed), channel_map)
    return join_spend(events, spend_snapshot(snapshots, as_of))


def enrich_event_log(
    landed: DataFrame,
    channel_map: DataFrame,
    snapshots: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """The enriched event table: one row per retained document and matching spend record."""
    return enriched_events(landed, channel_map, snapshots, as_of).select(*ENRICHED_COLUMNS)
