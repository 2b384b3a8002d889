"""Physical plans: lookups broadcast, filters pushed to the scan, no Python in report plans."""

import os

import pytest

from bookingscope.plans import channel_reports as ch
from bookingscope.plans import host_reports as hs
from bookingscope.plans import legacy_reports as lg
from bookingscope.plans import slot_reports as sl
from bookingscope.sources.tables import PARSE_PARTITIONS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_spend_join_is_broadcast_and_snapshot_filter_is_pushed(spark, data_dir):
    plan = _plan(ch.cost_per_booking(spark, os.path.join(data_dir, "sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "EqualTo(snapshot_date,2024-07-01)" in plan
    assert "StringStartsWith(object_key,events/)" in plan


def test_reports_stay_in_the_jvm(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    for df in (ch.booking_trend(spark, base), hs.host_kpis(spark, base), sl.weekday_share(spark, base),
               lg.legacy_cost_per_booking(spark, base), lg.legacy_host_kpis(spark, base)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_documents_are_parsed_once(spark, data_dir):
    plan = _plan(hs.host_row_counts(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("from_json(") == 1


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(ch.cost_per_booking(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<object_key:string,document:string>" in plan


def test_distinct_counts_combine_map_side_before_the_shuffle(spark, data_dir):
    plan = _plan(ch.booking_trend(spark, os.path.join(data_dir, "sf0.01")))
    lines = [line.strip() for line in plan.splitlines()]
    exchange = next(i for i, line in enumerate(lines) if "hashpartitioning(booking_date" in line and "booking_id" in line)
    partial = lines[exchange + 1]
    assert partial.startswith("+- HashAggregate(keys=[booking_date") and "booking_id" in partial


@pytest.fixture()
def spread_wide(spark):
    spark.conf.set(PARSE_PARTITIONS, "8")
    yield
    spark.conf.unset(PARSE_PARTITIONS)


def test_stored_log_stream_spreads_before_the_parse(spark, data_dir, tmp_folder, spread_wide):
    from bookingscope.plans.stream_jobs import stream_table
    from bookingscope.streaming import jobs

    landed = stream_table(spark, os.path.join(data_dir, "sf0.01"), "landed_events")
    query = jobs.start_complete(
        jobs.event_type_counts_stream(landed), f"{tmp_folder}/out", f"{tmp_folder}/cp"
    )
    query.awaitTermination()
    lines = query._jsq.explainInternal(False).splitlines()
    spread = next(i for i, line in enumerate(lines) if "RoundRobinPartitioning" in line)
    parse = next(i for i, line in enumerate(lines) if "Generate inline" in line)
    # Parents print above children: the parse runs in the stage after the spread.
    assert parse < spread
    scan = next(line for line in lines if "FileScan parquet" in line)
    assert "StartsWith(object_key" in scan


def test_unseen_objects_are_found_without_shuffling_documents(spark, data_dir):
    from bookingscope.plans.incremental import unseen_objects
    from bookingscope.sources.tables import read_table

    landed = read_table(spark, os.path.join(data_dir, "sf0.01"), "landed_events")
    seen = landed.where("object_key like '%1.json'")
    found = unseen_objects(landed, seen)
    plan = _plan(found)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert found.count() == landed.where("object_key not like '%1.json'").count()
