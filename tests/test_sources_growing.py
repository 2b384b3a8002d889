"""Files in any folder and of any accepted shape are read, and answers follow a log that grows."""

import datetime as dt
import os
import shutil

import pytest
from bookingscope.sources.event_log import list_event_files, read_event_files
from bookingscope.sources.raw_log import by_arrival_day
from bookingscope.sources.spend import read_spend_file, read_spend_files, snapshot_date

AS_OF = dt.datetime(2024, 7, 2, 12)


def test_event_files_in_hidden_folders_are_read_once(spark, tmp_folder):
    for key in ("events/a.json", "events/_tmp/b.json", "events/.c/_d/e.json", "events/2024/_x/f.json"):
        os.makedirs(os.path.dirname(f"{tmp_folder}/{key}"), exist_ok=True)
        with open(f"{tmp_folder}/{key}", "w") as file:
            file.write("{}")
    expected = ["events/.c/_d/e.json", "events/2024/_x/f.json", "events/_tmp/b.json", "events/a.json"]
    for read in (read_event_files, list_event_files):
        assert sorted(row.object_key for row in read(spark, tmp_folder).collect()) == expected


def test_hidden_event_files_are_read_at_any_depth(spark, tmp_folder):
    deep = "events/1/2/3/4/5/6/7/_x/y/.z"
    keys = ["events/_a.json", "events/.b.json", "events/_c=1.json", "events/_d=1/e.json", "events/_metadata.json", f"{deep}/f.json", f"{deep}/_g.json"]
    for key in [*keys, "events/_h.txt", "events/i.json"]:
        os.makedirs(os.path.dirname(f"{tmp_folder}/{key}"), exist_ok=True)
        with open(f"{tmp_folder}/{key}", "w") as file:
            file.write(f'{{\n"key": "{key}"}}')
    expected = sorted([*keys, "events/i.json"])
    read = sorted(read_event_files(spark, tmp_folder).collect())
    assert [row.object_key for row in read] == expected
    assert [row.document for row in read] == [f'{{\n"key": "{key}"}}' for key in expected]
    listed = sorted(list_event_files(spark, tmp_folder).collect())
    assert [(row.object_key, row.last_modified) for row in listed] == [(row.object_key, row.last_modified) for row in read]


# Made-up spend files that are broken in one way each.
BROKEN_SPEND = {
    "unequal arrays": '{"date": ["2024-01-01"], "channel": ["a", "b"], "spend": [1]}',
    "other field": '[{"day": "2024-01-01", "channel": "a", "spend": 1}]',
    "missing field": '[{"date": "2024-01-01", "channel": "a"}]',
    "unreadable amount": '[{"date": "2024-01-01", "channel": "a", "spend": "n/a"}]',
    "half a cent": '[{"date": "2024-01-01", "channel": "a", "spend": 1.005}]',
    "not a number": '[{"date": "2024-01-01", "channel": "a", "spend": NaN}]',
    "unreadable date": '[{"date": "soon", "channel": "a", "spend": 1}]',
    "truncated": '[{"date": "2024-01-01"',
    "empty": "",
}


@pytest.mark.parametrize("fault", BROKEN_SPEND)
def test_a_broken_spend_file_is_named(spark, tmp_folder, fault):
    for name, text in (("spend_data_2024-01-02.json", "[]"), ("spend_data_2024-01-03.json", BROKEN_SPEND[fault])):
        with open(f"{tmp_folder}/{name}", "w") as file:
            file.write(text)
    with pytest.raises(Exception, match="spend_data_2024-01-03.json"):
        read_spend_files(spark, tmp_folder).collect()


def test_spend_amounts_are_exact(spark, tmp_folder):
    with open(f"{tmp_folder}/spend_data_2024-01-02.json", "w") as file:
        file.write('{"date": [null, "2024-01-01"], "channel": [null, " A "], "spend": [null, 1234567890123456.78]}')
    rows = sorted(read_spend_files(spark, tmp_folder).collect(), key=lambda row: row.date is None)
    assert (rows[0].channel, str(rows[0].spend)) == (" A ", "1234567890123456.78")
    assert tuple(rows[1]) == (dt.date(2024, 1, 2), None, None, None)


def test_both_spend_file_shapes_give_the_same_rows(spark, tmp_folder):
    shapes = {
        "records": '\n[{"date": "2024-01-01", "channel": "a", "spend": 1.5}, {"date": "2024-01-02", "channel": "b", "spend": null}]',
        "columns": '{"date": ["2024-01-01", "2024-01-02"], "channel": ["a", "b"], "spend": [1.5, null]}',
        "other": '{"rows": 3}',
    }
    found = {}
    for name, text in shapes.items():
        os.makedirs(f"{tmp_folder}/{name}")
        with open(f"{tmp_folder}/{name}/spend_data_{snapshot_date(AS_OF)}.json", "w") as file:
            file.write(text)
        table = read_spend_file(spark, f"{tmp_folder}/{name}", AS_OF)
        if name == "other":
            with pytest.raises(Exception, match="records or column arrays"):
                table.collect()
        else:
            found[name] = [tuple(row) for row in table.collect()]
    assert len(found["records"]) == 2 and found["records"] == found["columns"]


def test_a_busy_day_is_split(spark):
    day = spark.range(20_000).selectExpr("timestamp_seconds(1704067200 + id) AS received_at", "id")
    # Spark puts partitions as small as these together otherwise.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [len(part) for part in by_arrival_day(day).rdd.glom().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 20_000
