"""Jobs without reference SQL, checked against plain Python or NumPy over the same rows."""

import ast
import datetime as dt
import json
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bookingscope.functions.jsontext import is_one_json_value, is_valid_json
from bookingscope.operators import timeslots as ts
from bookingscope.plans import host_reports as hs
from bookingscope.plans import legacy_reports as lg


def strict_json(text):
    """Python's parser with repeated keys, NaN and Infinity rejected."""
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    def constant(name):
        raise ValueError(name)

    return json.loads(text, object_pairs_hook=pairs, parse_constant=constant)


def is_valid(text):
    if text is None:
        return False
    try:
        strict_json(text)
        return True
    except ValueError:
        return False


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=5)
    | st.floats(allow_nan=False, allow_infinity=False),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=8,
)
NOISE = st.sampled_from(["", " ", "\r\n", "x", "]", "}", ",0", "NaN", "'", '"a"', "{}", ","])


@settings(max_examples=60, deadline=None)
@given(value=JSON_VALUES, before=NOISE, after=NOISE)
def test_validity_agrees_with_python(spark, value, before, after):
    text = before + json.dumps(value) + after
    (row,) = spark.createDataFrame([(text,)], "b string").select(is_valid_json(F.col("b"))).collect()
    assert row[0] == is_valid(text), text
    assert is_one_json_value(text) == is_valid(text), text


@settings(max_examples=25, deadline=None)
@given(hours=st.lists(st.integers(min_value=0, max_value=23), min_size=1, max_size=40))
def test_hour_histogram_matches_numpy(spark, hours):
    view = spark.createDataFrame([(h,) for h in hours], "hour int")
    rows = sorted(ts.hour_histogram(view).collect())
    counts, edges = np.histogram(hours, bins=24)
    assert [r["n"] for r in rows] == counts.tolist()
    assert [r["lower"] for r in rows] == pytest.approx(edges[:-1].tolist())
    assert [r["upper"] for r in rows] == pytest.approx(edges[1:].tolist())


def python_names(text):
    if text is None:
        return []
    try:
        value = json.loads(text)
    except ValueError:
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            return []
    if not isinstance(value, list):
        return []
    return [m["user_name"] for m in value if isinstance(m, dict) and isinstance(m.get("user_name"), str)]


def dashboard_names(text):
    if text is None:
        return []
    try:
        value = strict_json(text.replace("'", '"'))
    except ValueError:
        return []
    if not isinstance(value, list):
        return []
    return [m["user_name"] for m in value if isinstance(m, dict) and isinstance(m.get("user_name"), str)]


def test_legacy_membership_readings_match_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    texts = {int(r["export_row"]): r["payload_scheduled_event_event_memberships"]
             for r in spark.read.parquet(f"{base}/legacy_exports.parquet").collect()}
    for r in lg.parse_legacy_memberships(spark, base).collect():
        assert r["host_names"] == python_names(texts[r["row_index"]])
        assert r["legacy_host_names"] == dashboard_names(texts[r["row_index"]])


def test_skewed_log_gives_exact_counts(spark, scratch):
    """One webinar holds a third of all rows and three hosts most memberships (made-up data)."""
    from tests.fixtures import FB, write_tables

    docs = []
    for i in range(300):
        hot = i % 3 == 0
        booking = "webinar" if hot else f"b{i % 40}"
        hosts = [{"user_name": n} for n in ("Ada", "Ben", "Cy")] if hot else [{"user_name": f"h{i % 7}"}]
        docs.append({
            "created_at": f"2024-01-{1 + i % 28:02d}T10:00:00Z",
            "payload": {"uri": f"m{i}", "scheduled_event": {
                "uri": booking, "event_type": FB, "start_time": f"2024-02-{1 + i % 20:02d}T{8 + i % 9:02d}:00:00Z",
                "event_memberships": hosts}}})
    base = write_tables(spark, f"{scratch}/skewed", docs=docs)
    weekly = {(r["user_name"], r["week_start"]): r["meetings"] for r in hs.host_weekly_meetings(spark, base).collect()}
    expected = {}
    for i, d in enumerate(docs):
        start = dt.datetime.fromisoformat(d["payload"]["scheduled_event"]["start_time"].replace("Z", "+00:00"))
        week = start.date() - dt.timedelta(days=start.weekday())
        for m in d["payload"]["scheduled_event"]["event_memberships"]:
            expected.setdefault((m["user_name"], week), set()).add(d["payload"]["uri"])
    assert weekly == {k: len(v) for k, v in expected.items()}
