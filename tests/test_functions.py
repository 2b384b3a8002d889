"""Edge cases of the column helpers."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from bookingscope.functions.jsontext import (
    dashboard_host_names,
    export_host_names,
    is_json_object,
    is_valid_json,
    starts_as_object,
    stored_document,
)
from bookingscope.functions.numeric import percent_label, safe_ratio
from bookingscope.functions.timefmt import parse_iso_timestamp, week_label, week_start
from bookingscope.sources.spend import snapshot_date

BODIES = {
    "not json": False,
    "": False,
    '{"a":1} x': False,
    '{"a":1}]': False,
    '{"a":1}{"b":2}': False,
    "1,2": False,
    "NaN": False,
    '{"a":NaN}': False,
    '{"a":1,"a":2}': False,
    "{'a':1}": False,
    '{"a":[1,2}': False,
    "42": True,
    "[1,2]": True,
    "null": True,
    '"text"': True,
    ' {"a":1} \r\n': True,
    '{\r\n  "a": 1\r\n}': True,
}


def test_json_validity(spark):
    df = spark.createDataFrame([(b,) for b in BODIES] + [(None,)], "b string")
    got = {r["b"]: r["ok"] for r in df.select("b", is_valid_json(F.col("b")).alias("ok")).collect()}
    assert got.pop(None) is False
    assert got == BODIES


def test_object_check(spark):
    df = spark.createDataFrame([("42",), ("[1]",), ('  {"a": 1}',), ('{"a":1} x',)], "b string")
    got = [r[0] for r in df.select(is_json_object(F.col("b"))).collect()]
    assert got == [False, False, True, False]


def test_starts_as_object_is_never_null(spark):
    df = spark.createDataFrame([(" \t\r\n{",), ("x{",), ("",), (None,)], "b string")
    assert [r[0] for r in df.select(starts_as_object(F.col("b"))).collect()] == [True, False, False, False]


def test_quarantine_reasons_follow_validity_then_kind(spark):
    from bookingscope.sources.event_log import quarantine_bad_documents

    texts = [*BODIES, '{"a":1}', None]
    rows = [(f"events/k{i}.json", dt.datetime(2024, 1, 1), t) for i, t in enumerate(texts)]
    landed = spark.createDataFrame(rows, "object_key string, last_modified timestamp, document string")
    got = {r["object_key"]: r["reason"] for r in quarantine_bad_documents(landed).collect()}
    want = {}
    for key, _, text in rows:
        valid = text is not None and BODIES.get(text, True)
        if not valid:
            want[key] = "not_json"
        elif not text.lstrip(" \t\r\n").startswith("{"):
            want[key] = "not_object"
    assert got == want


def test_stored_document_wraps_invalid_bodies(spark):
    bodies = ["not json", "", '{"a":1} x', None, "42", "[1,2]", '{\r\n "a": 1\r\n}']
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    docs = [r[0] for r in df.select(stored_document(F.col("b"))).collect()]
    assert [json.loads(d) for d in docs[:4]] == [
        {"raw_body": "not json"}, {"raw_body": ""}, {"raw_body": '{"a":1} x'}, {"raw_body": None}]
    assert docs[4:6] == ["42", "[1,2]"]
    assert "\r" not in docs[6] and "\n" not in docs[6] and json.loads(docs[6]) == {"a": 1}


# Valid and invalid texts that the JVM's parser refuses for their depth or length.
LONG_BODIES = {
    "1" * 1200: True,
    "-0." + "1" * 1200 + "e5": True,
    "0" * 1200: False,
    "[" * 1500 + "]" * 1500: True,
    "[" * 1500 + "]" * 1499: False,
    '{"a":' * 1500 + "1" + "}" * 1500: True,
    '{"a":' * 1500 + '{"b":1,"b":2}' + "}" * 1500: False,
    "[" * 200_000 + '"x"' + "]" * 200_000: True,
}


def test_json_beyond_the_parsers_limits_lands_unwrapped(spark):
    from bookingscope.sources.event_log import quarantine_bad_documents
    from bookingscope.sources.raw_log import land_requests

    bodies = LONG_BODIES | BODIES
    requests = spark.createDataFrame([(dt.datetime(2024, 1, 1), body) for body in [*bodies, None]], "received_at timestamp, body string")
    landed = land_requests(requests).select("wrapped", "document").collect()
    assert [not row.wrapped for row in landed] == [*bodies.values(), False]
    assert landed[0].document == "1" * 1200
    rows = [(f"events/{n:02d}.json", body) for n, body in enumerate(LONG_BODIES)]
    log = spark.createDataFrame(rows, "object_key string, document string")
    reasons = [row.reason for row in quarantine_bad_documents(log).orderBy("object_key").collect()]
    assert reasons == ["not_object", "not_object", "not_json", "not_object", "not_json", "not_json", "not_object"]


def test_timestamps(spark):
    texts = {
        "2024-01-07T09:00:00Z": dt.datetime(2024, 1, 7, 9),
        "2024-01-07T09:00:00.123456Z": dt.datetime(2024, 1, 7, 9, 0, 0, 123456),
        "2024-01-07T09:00:00.000000-05:00": dt.datetime(2024, 1, 7, 14),
        "2024-01-07T09:00:00+02:00": dt.datetime(2024, 1, 7, 7),
        "2024-02-30T09:00:00Z": None,
        "2024-01-07 09:00:00Z": None,
        "2024-01-07T09:00:00.1234567Z": None,
        "2024-01-07T09:00:00Z\n": None,
        "TBD": None,
        "bad": None,
        "": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_iso_timestamp(F.col("t")).alias("ts")).collect()}
    expected = {k: v.replace(tzinfo=dt.timezone.utc) if v else None for k, v in texts.items()}
    assert {k: (v.astimezone(dt.timezone.utc) if v else None) for k, v in got.items()} == expected


def test_week_start_and_label(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 12),)], "ts timestamp")
    (row,) = df.select(week_start(F.col("ts")).alias("w")).select("w", week_label(F.col("w")).alias("l")).collect()
    assert row["w"] == dt.date(2024, 12, 30) and row["l"] == "2024-12-30/2025-01-05"


@pytest.mark.parametrize(
    "as_of, day",
    [("2024-03-11 03:30:00", dt.date(2024, 3, 9)), ("2024-03-11 04:30:00", dt.date(2024, 3, 10)),
     ("2024-07-02 12:00:00", dt.date(2024, 7, 1))],
)
def test_snapshot_is_named_for_the_eastern_day_before(as_of, day):
    assert snapshot_date(as_of) == day


def test_percent_label_rounds_halves_to_even(spark):
    df = spark.createDataFrame([(6.25,), (57.14285714,), (0.0,), (None,)], "p double")
    assert [r[0] for r in df.select(percent_label(F.col("p"))).collect()] == ["6.2%", "57.1%", "0.0%", None]


def test_safe_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(10.0, 0), (10.0, 4)], "a double, b long")
    assert [r[0] for r in df.select(safe_ratio(F.col("a"), F.col("b"))).collect()] == [None, 2.5]


# Membership text as an old export wrote it; the names are made up.
PY_TEXT = ("[{'user': 'u1', 'user_email': None, 'user_name': 'Kit Ash'}, "
           "{'user': 'u2', 'user_name': \"Pat O'Neil\", 'active': True}]")


def test_export_host_names_read_python_and_json_text(spark):
    texts = [PY_TEXT, '[{"user_name": "Z", "x": null}]', None, "[]", "junk", '{"user_name": "Z"}',
             "[{'user_name': None}]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(export_host_names(F.col("t"))).collect()]
    assert got == [["Kit Ash", "Pat O'Neil"], ["Z"], [], [], [], [], []]


def test_dashboard_reading_drops_rows_with_apostrophes_or_none(spark):
    texts = [PY_TEXT, "[{'user_name': 'Kit Ash'}, {'user_name': 'Bo'}]", None, "junk",
             "{'user_name': 'Z'}", "[{'user_name': 'Ann', 'x': None}]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(dashboard_host_names(F.col("t"))).collect()]
    assert got == [[], ["Kit Ash", "Bo"], [], [], [], []]


def test_host_names_keep_only_string_names_of_objects(spark):
    from bookingscope.sources.event_log import parse_documents

    def doc(members):
        return json.dumps({"payload": {"scheduled_event": {"event_memberships": members}}})

    # Membership lists made up for the test, with every odd element kind.
    cases = [
        ([1, {"user_name": 5}, {"user_name": "A"}, None, {"user_name": None}, "x", {"user_name": "B "}], ["A", "B "]),
        ({"user_name": "Z"}, []),
        ("[{'user_name': 'Z'}]", []),
        ([], []),
        (None, []),
    ]
    rows = [(f"events/{i}.json", doc(m)) for i, (m, _) in enumerate(cases)]
    rows.append(("events/absent.json", json.dumps({"payload": {"scheduled_event": {}}})))
    got = {r["object_key"]: r["host_names"] for r in
           parse_documents(spark.createDataFrame(rows, "object_key string, document string")).collect()}
    for i, (_, names) in enumerate(cases):
        assert got[f"events/{i}.json"] == names
    assert got["events/absent.json"] == []
