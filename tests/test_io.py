"""Reading and writing: event files, the raw log, old exports and spend files."""

import datetime as dt
import json
import os
import tracemalloc

from pyspark.sql import functions as F

from bookingscope.operators.enrich import enrich_event_log
from bookingscope.sources.event_log import list_event_files, read_event_files, retained_documents
from bookingscope.sources.legacy import import_legacy_export, read_export_csv
from bookingscope.sources.raw_log import append_to_raw_log, land_requests, read_raw_log
from bookingscope.sources.spend import read_spend_file
from bookingscope.sources.storage import folder_entries, open_store
from tests.fixtures import CHANNEL_MAP, GOLDEN_DOCS


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_event_files_at_any_depth_skip_other_suffixes(spark, tmp_folder):
    _write(f"{tmp_folder}/events/a.json", json.dumps(GOLDEN_DOCS[0], indent=2))
    _write(f"{tmp_folder}/events/2024/01/b.json", json.dumps(GOLDEN_DOCS[2]))
    _write(f"{tmp_folder}/events/c.txt", json.dumps(GOLDEN_DOCS[3]))
    listed = sorted(r["object_key"] for r in list_event_files(spark, tmp_folder).collect())
    assert listed == ["events/2024/01/b.json", "events/a.json"]
    log = read_event_files(spark, tmp_folder)
    assert sorted(r["object_key"] for r in log.collect()) == listed
    assert retained_documents(log).count() == 2


def test_a_folder_of_many_files_is_listed_in_little_memory(tmp_folder):
    for n in range(20_000):
        open(f"{tmp_folder}/{n}.json", "w").close()
    store, base = open_store(tmp_folder)
    tracemalloc.start()
    found = sum(1 for _ in folder_entries(store, base, whole=True))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found == 20_000 and most < 500_000


def test_event_files_feed_the_enrichment(spark, tmp_folder):
    _write(f"{tmp_folder}/events/a.json", json.dumps(GOLDEN_DOCS[0], indent=2))
    spend = spark.createDataFrame(
        [(dt.date(2024, 7, 1), dt.date(2024, 1, 1), "facebook_paid_ads", 5)],
        "snapshot_date date, date date, channel string, spend int",
    ).withColumn("spend", F.col("spend").cast("decimal(18,2)"))
    cmap = spark.createDataFrame(CHANNEL_MAP, "event_type_uri string, channel string")
    (row,) = enrich_event_log(read_event_files(spark, tmp_folder), cmap, spend).collect()
    assert row["channel"] == "facebook_paid_ads" and float(row["spend"]) == 5.0


# Webhook bodies made up for the test, including broken ones.
REQUESTS = [
    ("d1", dt.datetime(2024, 1, 1, 9, 30, 5), json.dumps(GOLDEN_DOCS[0])),
    ("d1", dt.datetime(2024, 1, 1, 9, 31, 0), json.dumps(GOLDEN_DOCS[0])),
    ("d2", dt.datetime(2024, 1, 2, 0, 0, 1), "not json"),
    (None, dt.datetime(2024, 1, 2, 0, 0, 1), None),
    ("d3", dt.datetime(2024, 1, 2, 0, 0, 1), '{\r\n  "a": 1\r\n}'),
]


def test_landing_appends_and_never_overwrites(spark, tmp_folder):
    requests = spark.createDataFrame(REQUESTS, "delivery_id string, received_at timestamp, body string")
    append_to_raw_log(land_requests(requests), tmp_folder)
    append_to_raw_log(land_requests(requests), tmp_folder)
    rows = read_raw_log(spark, tmp_folder).collect()
    assert len(rows) == 10
    assert len({r["object_key"] for r in rows}) == 10
    assert all(r["object_key"].startswith("events/2024010") and r["object_key"].endswith(".json") for r in rows)
    wrapped = sorted(json.loads(r["document"])["raw_body"] or "" for r in rows if r["wrapped"])
    assert wrapped == ["", "", "not json", "not json"]
    assert all("\n" not in r["document"] and "\r" not in r["document"] for r in rows)
    assert {r["ingest_date"] for r in rows} == {dt.date(2024, 1, 1), dt.date(2024, 1, 2)}
    assert os.path.isdir(f"{tmp_folder}/ingest_date=2024-01-01")


def test_export_csv_round_trip(spark, tmp_folder):
    # An export row with a line break and quotes inside fields; values are made up.
    header = ["", "created_at", "payload.uri", "payload.scheduled_event.uri",
              "payload.scheduled_event.start_time", "payload.scheduled_event.event_memberships",
              "channel", "date", "spend"]
    members = "[{'user_name': \"Pat O'Neil\"}, {'user_name': 'Bo'}]"
    values = ["0", "2024-01-01", "m1", "b1", "2024-01-08T10:00:00.000000Z", members,
              "facebook_paid_ads", "2024-01-01", "100.0"]
    spark.createDataFrame([tuple(values), ("1", "2024-01-02", "m2\nsecond line", "b2", None, None, None, None, None)],
                          ",".join(f"c{i} string" for i in range(len(header)))).toDF(*header) \
        .coalesce(1).write.option("header", "true").option("escape", '"').csv(f"{tmp_folder}/export")
    back = read_export_csv(spark, f"{tmp_folder}/export")
    assert back.columns[0] == "export_row" and "payload_scheduled_event_event_memberships" in back.columns
    rows = {r["row_index"]: r for r in import_legacy_export(back.withColumn("created_by", F.lit(None))).collect()}
    assert rows[0]["host_names"] == ["Pat O'Neil", "Bo"]
    assert rows[0]["hour"] == 10 and rows[0]["day_of_week"] == "Monday"
    assert rows[1]["meeting_id"] == "m2\nsecond line" and rows[1]["host_names"] == []


def test_spend_file_is_named_for_the_day_before(spark, tmp_folder):
    records = [{"date": "2024-01-01", "channel": "facebook_paid_ads", "spend": 12.5}]
    _write(f"{tmp_folder}/spend_data_2024-07-01.json", json.dumps(records, indent=1))
    _write(f"{tmp_folder}/spend_data_2024-06-30.json", json.dumps([]))
    (row,) = read_spend_file(spark, tmp_folder, "2024-07-02 12:00:00").collect()
    assert row["spend_channel"] == "facebook_paid_ads" and float(row["spend"]) == 12.5
