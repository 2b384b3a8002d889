"""Streaming versions of landing, enrichment and the distinct-count reports.

Distinct counts cannot be kept incrementally with ``count_distinct``, so
each report first drops repeats of (group keys, id) in streaming state and
then counts what is left; a replayed or redelivered id never raises a
count.  That state grows with the number of distinct ids, so the jobs use
the RocksDB state store, which keeps it on local disk rather than in the
JVM heap and checkpoints it incrementally.

The aggregate reports run in complete mode.  Each batch writes the whole
result, one row per group, as a new version, and readers take the latest
complete one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookingscope.functions.timefmt import parse_iso_timestamp, week_label, week_start, weekday_index
from bookingscope.operators.bookings import booking_view
from bookingscope.operators.channels import channel_leaderboard, with_cost_per_booking
from bookingscope.operators.enrich import (
    ENRICHED_COLUMNS,
    attribute_channel,
    join_spend,
    prepare_events,
    without_channel,
    without_spend,
)
from bookingscope.operators.hosts import host_view
from bookingscope.sources.raw_log import land_requests
from bookingscope.sources.spend import DEFAULT_AS_OF, spend_snapshot
from bookingscope.sources.storage import open_store

# States over which the rows of one booking or meeting are dealt.
STATE_SHARES = 16

# Complete results kept: the current one, and the one before it for readers that began earlier.
KEPT_VERSIONS = 2

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider already.

    With RocksDB, each batch's checkpoint also records only the changed keys
    (changelog checkpointing) unless the session set that itself, so the
    commit cost follows the batch, not the size of the distinct-id state.
    """
    current = spark.conf.get(_STATE_PROVIDER_CONF, _IN_MEMORY_PROVIDER)
    if current == _IN_MEMORY_PROVIDER:
        spark.conf.set(_STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
        if spark.conf.get(_CHANGELOG_CONF, None) is None:
            spark.conf.set(_CHANGELOG_CONF, "true")


# ---- transformations on streaming DataFrames -------------------------------


def landed_stream(requests: DataFrame) -> DataFrame:
    """Webhook requests to stored documents; a stateless projection."""
    return land_requests(requests)


def enriched_stream(
    landed: DataFrame,
    channel_map: DataFrame,
    snapshots: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Enriched rows of a stream of stored objects, joined to static lookups."""
    events = attribute_channel(prepare_events(landed), channel_map)
    return join_spend(events, spend_snapshot(snapshots, as_of)).select(*ENRICHED_COLUMNS)


def event_type_counts_stream(landed: DataFrame) -> DataFrame:
    """Running document count per event type.

    The checkpointed source offsets already guarantee that a stored object
    is counted once, so the only state is one counter per event type.
    """
    events = prepare_events(landed)
    return (
        events.where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def without_repeats(rows: DataFrame, keys: list[str], counted: str) -> DataFrame:
    """Each (``keys``, ``counted``) once over the whole stream.

    One booking or meeting may hold a large share of all rows, and a streaming
    state sees every row of its key.  So repeats are first dropped within
    ``STATE_SHARES`` shares of the stored objects, each with a state of its own,
    and what is left, at most one row per share, within the whole.
    """
    share = F.pmod(F.xxhash64("object_key"), F.lit(STATE_SHARES)).cast("int").alias("share")
    shares = rows.select(*keys, counted, share).dropDuplicates([*keys, counted, "share"])
    return shares.select(*keys, counted).dropDuplicates([*keys, counted])


def daily_bookings_stream(landed: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Running distinct bookings per meeting date and channel."""
    view = booking_view(without_spend(attribute_channel(prepare_events(landed), channel_map)))
    keys = ["booking_date", "channel"]
    return (
        without_repeats(view.where(F.col("booking_date").isNotNull() & F.col("channel").isNotNull()), keys, "booking_id")
        .groupBy(*keys)
        .agg(F.count("booking_id").alias("bookings"))
    )


def host_weekly_meetings_stream(landed: DataFrame) -> DataFrame:
    """Running distinct meetings per host and week."""
    view = booking_view(without_spend(without_channel(prepare_events(landed))))
    hosts = host_view(view).where(F.col("start_ts").isNotNull())
    keys = ["user_name", "week_start"]
    return (
        without_repeats(hosts.withColumn("week_start", week_start(F.col("start_ts"))), keys, "meeting_id")
        .groupBy(*keys)
        .agg(F.count("meeting_id").alias("meetings"))
    )


def weekday_hour_cells_stream(landed: DataFrame) -> DataFrame:
    """Running distinct bookings per (weekday, hour) of the start, in long form."""
    events = prepare_events(landed)
    start_ts = parse_iso_timestamp(F.col("start_time"))
    cells = events.select(
        "object_key", weekday_index(start_ts).alias("weekday"), F.hour(start_ts).alias("hour"), "booking_id"
    ).where(F.col("weekday").isNotNull())
    return (
        without_repeats(cells, ["weekday", "hour"], "booking_id")
        .groupBy("weekday", "hour")
        .agg(F.count("booking_id").alias("bookings"))
    )


def channel_bookings_stream(enriched: DataFrame) -> DataFrame:
    """Running distinct bookings per channel of an enriched stream."""
    return (
        without_repeats(enriched.where(F.col("channel").isNotNull()), ["channel"], "booking_id")
        .groupBy("channel")
        .agg(F.count("booking_id").alias("total_bookings"))
    )


def channel_spend_stream(enriched: DataFrame) -> DataFrame:
    """Running spend per channel, summed over the enriched rows as they join.

    The only state is one sum per channel; every row adds its joined spend,
    so a redelivered document adds its day's spend again, as in the batch
    report.
    """
    return (
        enriched.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(F.sum("spend").alias("spend"))
    )


def leaderboard_from_parts(bookings: DataFrame, spend: DataFrame) -> DataFrame:
    """Ranked leaderboard from the per-channel booking and spend tables.

    Both tables hold one row per channel, so the join is between two small
    tables and no event rows are read again.
    """
    totals = bookings.join(spend, "channel", "left").select(
        "channel",
        F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(28,2)").alias("total_spend"),
        "total_bookings",
    )
    return channel_leaderboard(with_cost_per_booking(totals))


def label_weeks(weekly: DataFrame) -> DataFrame:
    """Add ``week_label`` to a table of (user_name, week_start, meetings)."""
    return weekly.select(
        "user_name", "week_start", week_label(F.col("week_start")).alias("week_label"), "meetings"
    )


# ---- sinks ------------------------------------------------------------------


def complete_versions(path: str) -> list[str]:
    """Folders under ``path`` that hold a complete result, oldest first."""
    store, base = open_store(path)
    folders = sorted(info.base_name for info in store.get_file_info(FileSelector(base, allow_not_found=True)) if info.base_name.startswith("v"))
    marks = store.get_file_info([f"{base}/{name}/_SUCCESS" for name in folders])
    return [name for name, mark in zip(folders, marks, strict=True) if mark.type == FileType.File]


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete result that :func:`start_complete` keeps at ``path``."""
    versions = complete_versions(path)
    if not versions:
        raise FileNotFoundError(f"no complete result under {path}")
    return spark.read.parquet(f"{path}/{versions[-1]}")


def publish_version(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that adds each result as a new version under ``path``.

    Spark marks a version as complete when all its files are written, so a
    reader finds a whole result at any time, also after a stop.  The writer
    removes versions that it made itself once newer ones have taken their place.
    """
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        versions = complete_versions(path)
        number = int(versions[-1][1:].partition("-")[0]) + 1 if versions else 0
        name = f"v{number:012d}-{uuid.uuid4().hex}"
        batch.write.parquet(f"{path}/{name}")
        made.append(name)
        store, base = open_store(path)
        while len(made) > KEPT_VERSIONS:
            store.delete_dir(f"{base}/{made.pop(0)}")

    return write


def start_complete(
    result: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the full current result at ``table_path`` after every batch; see :func:`read_result`."""
    use_rocksdb_state(result.sparkSession)
    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(publish_version(table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_append(
    result: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append rows to a file table with exactly-once commits recorded in its metadata log."""
    writer = (
        result.writeStream.outputMode("append")
        .format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
