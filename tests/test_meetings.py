"""Host conflicts against a minute-by-minute count, and the invitee table under any split of the log."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bookingscope.operators.host_conflicts import double_bookings, occupied_times
from bookingscope.operators.invitees import STATUS_COLUMNS, invitee_states, invitee_status, merge_invitee_states
from bookingscope.plans import incremental
from bookingscope.plans.incremental import compact_invitee_status, read_invitee_status, update_invitee_status
from bookingscope.sources.tables import write_and_read
from tests.fixtures import CHANNEL_MAP, FB, YT

START = dt.datetime(2024, 1, 1)


def at(minute):
    return START + dt.timedelta(minutes=minute)


def minute_by_minute(times):
    """Conflicts by counting the different bookings of each host in every minute."""
    busy = defaultdict(lambda: defaultdict(set))
    for host, booking, start, end in times:
        for minute in range(start, end):
            busy[host][minute].add(booking)
    found = set()
    for host, minutes in busy.items():
        crowded = sorted(minute for minute, bookings in minutes.items() if len(bookings) > 1)
        while crowded:
            first = last = crowded.pop(0)
            while crowded and crowded[0] == last + 1:
                last = crowded.pop(0)
            stretch = [minutes[minute] for minute in range(first, last + 1)]
            found.add((host, at(first), at(last + 1), len(set().union(*stretch)), max(map(len, stretch))))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_conflicts_equal_a_count_of_every_minute(spark, seed):
    # Made-up calendars: few bookings with several times each, so they leave and come back within a conflict.
    rng = random.Random(seed)
    times = []
    for _ in range(150):
        start = rng.randrange(120)
        times.append((rng.choice("abc"), f"b{rng.randrange(25)}", start, start + rng.choice([1, 2, 5, 10])))
    rows = [(booking, [host, host], at(start), at(end)) for host, booking, start, end in times]
    rows += [(None, ["a"], at(0), at(99)), ("b1", [], at(0), at(99)), ("b2", ["a"], at(5), at(5)), ("b3", ["a"], None, at(9)), ("b3", ["a"], at(9), None)]
    meetings = spark.createDataFrame(rows, "booking_id string, hosts array<string>, start_ts timestamp, end_ts timestamp")
    found = double_bookings(write_and_read(occupied_times(meetings), "times")).collect()
    assert len(found) == len({tuple(row) for row in found})
    assert {tuple(row) for row in found} == minute_by_minute(times)


def log_rows():
    """A made-up log: moved and cancelled meetings, equal and unreadable creation times, and objects that don't load."""
    def document(meeting, created, event="invitee.created", booking="b1", kind=FB, start="2024-02-01T10:00:00Z"):
        event_fields = {"uri": booking, "event_type": kind, "start_time": start}
        return json.dumps({"created_at": created, "event": event, "payload": {"uri": meeting, "scheduled_event": event_fields}})

    documents = [
        document("i1", "2024-01-01T10:00:00Z"),
        document("i1", "2024-01-03T10:00:00Z", booking=None, kind=YT),
        document("i1", "2024-01-02T10:00:00Z", event="invitee.canceled"),
        document("i2", "2024-01-02T10:00:00Z"),
        document("i2", "2024-01-02T10:00:00Z", booking="b2"),
        document("i3", "soon", start="TBD"),
        document("i3", None, event="invitee.canceled"),
        document(None, "2024-01-02T10:00:00Z"),
        "[1]",
        "not json",
    ]
    return [(f"events/{n:02d}.json", at(n), text) for n, text in enumerate(documents)]


LOG_SCHEMA = "object_key string, last_modified timestamp, document string"


def test_any_split_and_order_gives_the_same_invitee_table(spark, tmp_folder):
    channels = spark.createDataFrame(CHANNEL_MAP, "event_type_uri string, channel string")
    rows = log_rows()
    update_invitee_status(spark.createDataFrame(rows, LOG_SCHEMA), channels, f"{tmp_folder}/whole")
    expected = sorted(map(tuple, read_invitee_status(spark, f"{tmp_folder}/whole").collect()))
    assert expected == [
        ("i1", "events/01.json", None, "youtube_paid_ads", dt.datetime(2024, 2, 1, 10), dt.datetime(2024, 1, 1, 10), True),
        ("i2", "events/04.json", "b2", "facebook_paid_ads", dt.datetime(2024, 2, 1, 10), dt.datetime(2024, 1, 2, 10), False),
        ("i3", "events/06.json", "b1", "facebook_paid_ads", dt.datetime(2024, 2, 1, 10), None, True),
    ]
    random.Random(4).shuffle(rows)
    table = f"{tmp_folder}/split"
    for end in (3, 7, 10):
        update_invitee_status(spark.createDataFrame(rows[:end], LOG_SCHEMA), channels, table, most_parts=2)
    assert sorted(map(tuple, read_invitee_status(spark, table).collect())) == expected
    compact_invitee_status(spark, table)
    assert incremental.completed_runs(spark, table).count() == 1
    assert sorted(map(tuple, read_invitee_status(spark, table).collect())) == expected


def test_a_stopped_run_leaves_no_trace_and_is_made_up_for(spark, tmp_folder, monkeypatch):
    channels = spark.createDataFrame(CHANNEL_MAP, "event_type_uri string, channel string")
    landed, table = spark.createDataFrame(log_rows(), LOG_SCHEMA), f"{tmp_folder}/table"
    update_invitee_status(landed.limit(2), channels, table)
    before = sorted(map(tuple, read_invitee_status(spark, table).collect()))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "record_run", stop)
        with pytest.raises(KeyboardInterrupt):
            update_invitee_status(landed, channels, table)
    assert sorted(map(tuple, read_invitee_status(spark, table).collect())) == before
    update_invitee_status(landed, channels, table)
    assert read_invitee_status(spark, table).count() == 3


def test_objects_that_do_not_load_are_looked_at_once(spark, tmp_folder):
    channels = spark.createDataFrame(CHANNEL_MAP, "event_type_uri string, channel string")
    landed = spark.createDataFrame(log_rows(), LOG_SCHEMA)
    update_invitee_status(landed, channels, tmp_folder)
    assert incremental._new_objects(landed, tmp_folder).count() == 0


def test_merging_a_state_twice_changes_nothing(spark):
    rows = [("i1", "events/1.json", at(1), False, "b1", "c", at(5)), ("i1", "events/2.json", at(0), True, "b2", None, None)]
    columns = "meeting_id string, object_key string, created_ts timestamp, cancels boolean, booking_id string, channel string, start_ts timestamp"
    states = invitee_states(spark.createDataFrame(rows, columns))
    once, twice = (invitee_status(merge_invitee_states(found)) for found in (states, states.unionByName(states)))
    assert once.columns == STATUS_COLUMNS
    assert once.collect() == twice.collect()
    assert once.select(F.col("first_created_at") == F.lit(at(0))).first()[0]
