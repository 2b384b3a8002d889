"""Streaming jobs over stored tables, run until the input is drained.

Each job reads its table as a file stream, keeps its checkpoint and output
under new folders of ``spark.checkpoint.dir`` unless given paths, runs with
an available-now trigger and returns the output table as a batch
DataFrame.  Passing the same paths again resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookingscope.operators.timeslots import pivot_weekday_hours
from bookingscope.session import fresh_dir, use_utc
from bookingscope.sources.raw_log import read_raw_log
from bookingscope.sources.spend import DEFAULT_AS_OF
from bookingscope.sources.tables import read_table
from bookingscope.streaming import jobs

LANDED_COLUMNS = ["object_key", "ingest_date", "wrapped", "document"]


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over the table ``<base_dir>/<name>.parquet``, with its stored schema.

    A table stored as a single file is streamed through its folder with a
    file-name filter, since a file stream watches folders.
    """
    folder = base_dir.rstrip("/")
    path = f"{folder}/{name}.parquet"
    stored = spark.read.parquet(path)
    reader = spark.readStream.schema(stored.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = stored.inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _stored_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored event log as a stream."""
    return stream_table(spark, base_dir, "landed_events")


def _paths(spark: SparkSession, name: str, output: str | None, checkpoint: str | None):
    run = fresh_dir(spark, name) if output is None or checkpoint is None else None
    return output or f"{run}/output", checkpoint or f"{run}/checkpoint"


def stream_land_webhook_requests(
    spark: SparkSession, base_dir: str, log_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Land webhook requests continuously into the raw log, partitioned by ingest date."""
    use_utc(spark)
    log_dir, checkpoint = _paths(spark, "stream_land", log_dir, checkpoint)
    requests = stream_table(spark, base_dir, "webhook_requests")
    query = jobs.start_append(
        jobs.landed_stream(requests), log_dir, checkpoint, fmt="json", partition_by=["ingest_date"]
    )
    query.awaitTermination()
    return read_raw_log(spark, log_dir).select(*LANDED_COLUMNS)


def stream_enrich_event_log(
    spark: SparkSession,
    base_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Enrich stored objects as they arrive, against a fixed channel map and snapshot."""
    use_utc(spark)
    output, checkpoint = _paths(spark, "stream_enrich", output, checkpoint)
    rows = jobs.enriched_stream(
        _stored_log(spark, base_dir),
        read_table(spark, base_dir, "channel_map"),
        read_table(spark, base_dir, "spend_snapshots"),
        as_of,
    )
    jobs.start_append(rows, output, checkpoint).awaitTermination()
    return spark.read.parquet(output)


def _complete(spark: SparkSession, name: str, result: DataFrame, output, checkpoint) -> DataFrame:
    output, checkpoint = _paths(spark, name, output, checkpoint)
    jobs.start_complete(result, output, checkpoint).awaitTermination()
    return jobs.read_result(spark, output)


def stream_event_type_counts(
    spark: SparkSession, base_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Live document count per event type."""
    use_utc(spark)
    result = jobs.event_type_counts_stream(_stored_log(spark, base_dir))
    return _complete(spark, "stream_event_types", result, output, checkpoint)


def stream_daily_bookings(
    spark: SparkSession, base_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Live distinct bookings per meeting date and channel."""
    use_utc(spark)
    result = jobs.daily_bookings_stream(
        _stored_log(spark, base_dir), read_table(spark, base_dir, "channel_map")
    )
    return _complete(spark, "stream_daily_bookings", result, output, checkpoint)


def stream_host_weekly_meetings(
    spark: SparkSession, base_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Live distinct meetings per host and week."""
    use_utc(spark)
    result = jobs.host_weekly_meetings_stream(_stored_log(spark, base_dir))
    weekly = _complete(spark, "stream_host_weekly", result, output, checkpoint)
    return jobs.label_weeks(weekly)


def stream_weekday_hour_heatmap(
    spark: SparkSession, base_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Live weekday by hour grid of distinct bookings, zero-filled when read."""
    use_utc(spark)
    result = jobs.weekday_hour_cells_stream(_stored_log(spark, base_dir))
    cells = _complete(spark, "stream_heatmap", result, output, checkpoint)
    return pivot_weekday_hours(cells)


def stream_channel_leaderboard(
    spark: SparkSession,
    base_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Live channel leaderboard: distinct bookings, spend over joined rows, cost per booking.

    A distinct count and a plain sum over the same rows need different
    state, so two streams run side by side over the enriched rows: one
    drops repeats of (channel, booking) and counts, the other sums spend.
    Each keeps a one-row-per-channel table under ``output`` with its own
    checkpoint under ``checkpoint``; the ranking joins the two when read.
    """
    use_utc(spark)
    output, checkpoint = _paths(spark, "stream_leaderboard", output, checkpoint)
    channel_map = read_table(spark, base_dir, "channel_map")
    snapshots = read_table(spark, base_dir, "spend_snapshots")

    def enriched() -> DataFrame:
        landed = _stored_log(spark, base_dir)
        return jobs.enriched_stream(landed, channel_map, snapshots, as_of)

    parts = {
        "bookings": jobs.channel_bookings_stream(enriched()),
        "spend": jobs.channel_spend_stream(enriched()),
    }
    running = [
        jobs.start_complete(result, f"{output}/{name}", f"{checkpoint}/{name}")
        for name, result in parts.items()
    ]
    for query in running:
        query.awaitTermination()
    return jobs.leaderboard_from_parts(
        jobs.read_result(spark, f"{output}/bookings"), jobs.read_result(spark, f"{output}/spend")
    )
