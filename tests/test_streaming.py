"""Streams equal their batch reports after split batches, redeliveries and restarts."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from bookingscope.operators import channels as ch
from bookingscope.operators import hosts as hs
from bookingscope.operators import timeslots as ts
from bookingscope.operators.bookings import booking_view
from bookingscope.operators.enrich import attribute_channel, enrich_event_log, prepare_events, without_spend
from bookingscope.sources.raw_log import read_raw_log
from bookingscope.streaming import jobs
from tests.fixtures import CHANNEL_MAP, GOLDEN_DOCS, landed_rows

LANDED_SCHEMA = "object_key string, last_modified timestamp, document string"


def _drop_file(spark, rows, folder, schema=LANDED_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(result, table, checkpoint):
    jobs.start_complete(result, table, checkpoint).awaitTermination()


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_bookings_stream_survives_restart(spark, tmp_folder):
    src, table, cp = f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/cp"
    rows = landed_rows(GOLDEN_DOCS)
    cmap = spark.createDataFrame(CHANNEL_MAP, "event_type_uri string, channel string")
    _drop_file(spark, rows[:3], src)
    _drop_file(spark, rows[3:6], src)

    def stream():
        source = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        return jobs.daily_bookings_stream(source, cmap)

    _run(stream(), table, cp)
    first = {(r["booking_date"], r["channel"]): r["bookings"] for r in jobs.read_result(spark, table).collect()}
    # After a stop: the rest of the log plus a redelivery of the first booking under a new key.
    redelivered = ("events/20240105T000000Z_" + "f" * 32 + ".json", dt.datetime(2024, 1, 5), rows[0][2])
    _drop_file(spark, rows[6:] + [redelivered], src)
    _run(stream(), table, cp)
    final = jobs.read_result(spark, table)
    landed = spark.createDataFrame(rows + [redelivered], LANDED_SCHEMA)
    batch = ch.booking_trend(booking_view(without_spend(attribute_channel(prepare_events(landed), cmap))))
    assert _sorted(final.select("booking_date", "channel", "bookings")) == _sorted(batch)
    later = {(r["booking_date"], r["channel"]): r["bookings"] for r in final.collect()}
    assert all(later[k] >= v for k, v in first.items())


def test_host_and_heatmap_streams_match_batch(spark, tmp_folder):
    src = f"{tmp_folder}/src"
    rows = landed_rows(GOLDEN_DOCS) + landed_rows(GOLDEN_DOCS[:2])
    rows = [(f"events/x{i}.json", m, d) for i, (_, m, d) in enumerate(rows)]
    for part in (rows[:4], rows[4:]):
        _drop_file(spark, part, src)
    source = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    _run(jobs.host_weekly_meetings_stream(source), f"{tmp_folder}/hosts", f"{tmp_folder}/cp1")
    _run(jobs.weekday_hour_cells_stream(source), f"{tmp_folder}/cells", f"{tmp_folder}/cp2")
    _run(jobs.event_type_counts_stream(source), f"{tmp_folder}/types", f"{tmp_folder}/cp3")
    landed = spark.createDataFrame(rows, LANDED_SCHEMA)
    events = prepare_events(landed)
    view = booking_view(without_spend(events.withColumn("channel", F.lit(None).cast("string"))))
    weekly = jobs.label_weeks(jobs.read_result(spark, f"{tmp_folder}/hosts"))
    assert _sorted(weekly) == _sorted(hs.host_weekly_meetings(hs.host_view(view)))
    grid = ts.pivot_weekday_hours(jobs.read_result(spark, f"{tmp_folder}/cells"))
    assert _sorted(grid) == _sorted(ts.weekday_hour_heatmap(view))
    assert _sorted(jobs.read_result(spark, f"{tmp_folder}/types")) == _sorted(ch.event_type_counts(events))


# Webhook requests made up for the test.
REQUEST_SCHEMA = "delivery_id string, received_at timestamp, body string"


def test_landing_stream_restart_loses_and_repeats_nothing(spark, tmp_folder):
    src, log, cp = f"{tmp_folder}/requests", f"{tmp_folder}/log", f"{tmp_folder}/cp"
    reqs = [(f"d{i}", dt.datetime(2024, 1, 1 + i % 3, 8, i), json.dumps({"n": i}) if i % 4 else "bad")
            for i in range(12)]

    def run():
        source = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        jobs.start_append(jobs.landed_stream(source), log, cp, fmt="json",
                          partition_by=["ingest_date"]).awaitTermination()

    _drop_file(spark, reqs[:6], src, REQUEST_SCHEMA)
    run()
    _drop_file(spark, reqs[6:] + reqs[:1], src, REQUEST_SCHEMA)  # a retry of the first request
    run()
    run()
    rows = read_raw_log(spark, log).collect()
    assert len(rows) == 13 and len({r["object_key"] for r in rows}) == 13
    assert sum(r["wrapped"] for r in rows) == 4


def test_enrich_stream_matches_batch(spark, tmp_folder):
    src, out, cp = f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/cp"
    rows = landed_rows(GOLDEN_DOCS)
    _drop_file(spark, rows[:4], src)
    _drop_file(spark, rows[4:], src)
    cmap = spark.createDataFrame(CHANNEL_MAP, "event_type_uri string, channel string")
    spend = spark.createDataFrame(
        [(dt.date(2024, 7, 1), dt.date(2024, 1, 1), "facebook_paid_ads", 100),
         (dt.date(2024, 7, 1), dt.date(2024, 1, 1), "facebook_paid_ads", 100)],
        "snapshot_date date, date date, channel string, spend int",
    ).withColumn("spend", F.col("spend").cast("decimal(18,2)"))
    source = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.start_append(jobs.enriched_stream(source, cmap, spend), out, cp).awaitTermination()
    batch = enrich_event_log(spark.createDataFrame(rows, LANDED_SCHEMA), cmap, spend)
    assert _sorted(spark.read.parquet(out)) == _sorted(batch)
    assert spark.read.parquet(out).where(F.col("spend").isNotNull()).count() == 6


def test_landing_stream_feeds_enrichment_stream(spark, tmp_folder):
    from bookingscope.sources.raw_log import read_raw_log_stream

    src, log = f"{tmp_folder}/requests", f"{tmp_folder}/log"
    reqs = [(f"d{i}", dt.datetime(2024, 1, 2, 8, i), json.dumps(d)) for i, d in enumerate(GOLDEN_DOCS)]
    _drop_file(spark, reqs, src, REQUEST_SCHEMA)
    source = spark.readStream.schema(REQUEST_SCHEMA).parquet(src)
    jobs.start_append(jobs.landed_stream(source), log, f"{tmp_folder}/cp1", fmt="json",
                      partition_by=["ingest_date"]).awaitTermination()
    cmap = spark.createDataFrame(CHANNEL_MAP, "event_type_uri string, channel string")
    spend = spark.createDataFrame([], "snapshot_date date, date date, channel string, spend decimal(18,2)")
    landed = read_raw_log_stream(spark, log)
    jobs.start_append(jobs.enriched_stream(landed, cmap, spend), f"{tmp_folder}/out",
                      f"{tmp_folder}/cp2").awaitTermination()
    out = spark.read.parquet(f"{tmp_folder}/out")
    assert out.count() == 8
    assert out.where(F.col("channel").isNotNull()).count() == 6


def test_registered_stream_job_restarts_without_double_counting(spark, tmp_folder):
    from bookingscope.plans import stream_jobs
    from tests.fixtures import write_tables

    base = write_tables(spark, f"{tmp_folder}/tables")
    out, cp = f"{tmp_folder}/out", f"{tmp_folder}/cp"
    first = _sorted(stream_jobs.stream_event_type_counts(spark, base, out, cp))
    again = _sorted(stream_jobs.stream_event_type_counts(spark, base, out, cp))
    assert first == again and sum(r[1] for r in first) == 7


def test_leaderboard_streams_match_batch_after_restart(spark, tmp_folder):
    src = f"{tmp_folder}/src"
    rows = landed_rows(GOLDEN_DOCS)
    redelivered = ("events/20240105T000000Z_" + "e" * 32 + ".json", dt.datetime(2024, 1, 5), rows[0][2])
    cmap = spark.createDataFrame(CHANNEL_MAP, "event_type_uri string, channel string")
    spend = spark.createDataFrame(
        [(dt.date(2024, 7, 1), dt.date(2024, 1, 1), "facebook_paid_ads", 100),
         (dt.date(2024, 7, 1), dt.date(2024, 1, 2), "facebook_paid_ads", 40)],
        "snapshot_date date, date date, channel string, spend int",
    ).withColumn("spend", F.col("spend").cast("decimal(18,2)"))

    def run():
        source = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        enriched = jobs.enriched_stream(source, cmap, spend)
        _run(jobs.channel_bookings_stream(enriched), f"{tmp_folder}/bookings", f"{tmp_folder}/cp1")
        _run(jobs.channel_spend_stream(enriched), f"{tmp_folder}/spend", f"{tmp_folder}/cp2")
        return jobs.leaderboard_from_parts(
            jobs.read_result(spark, f"{tmp_folder}/bookings"), jobs.read_result(spark, f"{tmp_folder}/spend")
        )

    _drop_file(spark, rows[:3], src)
    run()
    _drop_file(spark, rows[3:] + [redelivered], src)
    live = run()
    batch_rows = enrich_event_log(spark.createDataFrame(rows + [redelivered], LANDED_SCHEMA), cmap, spend)
    batch = ch.channel_leaderboard(ch.cost_per_booking(batch_rows))
    assert live.columns == batch.columns
    assert live.collect() == batch.collect()


def test_registered_leaderboard_stream_equals_batch_and_resumes(spark, tmp_folder):
    from bookingscope.plans import channel_reports, stream_jobs
    from tests.fixtures import write_tables

    base = write_tables(spark, f"{tmp_folder}/tables")
    out, cp = f"{tmp_folder}/out", f"{tmp_folder}/cp"
    first = stream_jobs.stream_channel_leaderboard(spark, base, out, cp).collect()
    again = stream_jobs.stream_channel_leaderboard(spark, base, out, cp).collect()
    assert first == again == channel_reports.channel_leaderboard(spark, base).collect()


def test_readers_always_find_a_complete_result(spark, tmp_folder):
    table = f"{tmp_folder}/result"
    with pytest.raises(FileNotFoundError):
        jobs.read_result(spark, table)
    publish = jobs.publish_version(table)
    publish(spark.range(3), 0)
    early = jobs.read_result(spark, table)
    # A version that a stopped batch left without its mark of completion.
    os.makedirs(f"{table}/v000000000007-stopped")
    assert jobs.read_result(spark, table).count() == 3
    publish(spark.range(5), 1)
    assert (early.count(), jobs.read_result(spark, table).count()) == (3, 5)
    jobs.publish_version(table)(spark.range(7), 0)  # after a restart
    publish(spark.range(9), 2)
    assert jobs.read_result(spark, table).count() == 9
    assert len(jobs.complete_versions(table)) == 3


def test_rows_of_one_booking_fill_several_states(spark, tmp_folder):
    spark.range(400).selectExpr("concat('events/', id) object_key", "'c' channel", "'b' booking_id").write.parquet(f"{tmp_folder}/log")
    rows = spark.readStream.schema("object_key string, channel string, booking_id string").parquet(f"{tmp_folder}/log")
    query = jobs.start_complete(jobs.channel_bookings_stream(rows), f"{tmp_folder}/out", f"{tmp_folder}/checkpoint")
    query.awaitTermination()
    assert [tuple(row) for row in jobs.read_result(spark, f"{tmp_folder}/out").collect()] == [("c", 1)]
    kept = [state["numRowsTotal"] for state in query.lastProgress["stateOperators"]]
    assert sorted(kept) == [1, 1, jobs.STATE_SHARES]
