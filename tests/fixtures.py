"""Small hand-made tables: eight webhook deliveries and five spend records.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

FB = "https://api.example.test/event_types/fb"
YT = "https://api.example.test/event_types/yt"
TT = "https://api.example.test/event_types/tt"
OTHER = "https://api.example.test/event_types/other"

CHANNEL_MAP = [(FB, "facebook_paid_ads"), (YT, "youtube_paid_ads"), (TT, "tiktok_paid_ads")]


def _doc(created_at, event_type, booking, meeting, start, hosts):
    return {
        "created_at": created_at,
        "created_by": "https://api.example.test/users/u1",
        "event": "invitee.created",
        "payload": {
            "uri": f"https://api.example.test/{booking}/invitees/{meeting}",
            "email": "someone@example.test",
            "scheduled_event": {
                "uri": f"https://api.example.test/{booking}",
                "event_type": event_type,
                "start_time": start,
                "event_memberships": hosts,
            },
        },
    }


def _hosts(*names):
    return [{"user": f"u-{n}", "user_name": n} for n in names]


GOLDEN_DOCS = [
    _doc("2024-01-01T10:00:00.000000Z", FB, "b1", "i1", "2024-01-07T09:00:00.000000Z", _hosts("Ann")),
    _doc("2024-01-01T10:00:00.000000Z", FB, "b1", "i1", "2024-01-07T09:00:00.000000Z", _hosts("Ann")),
    _doc("2024-01-01T23:30:00.000000Z", FB, "b2", "i2", "2024-01-08T10:00:00.000000Z", _hosts("Ann", "Bo")),
    _doc("2024-01-02T00:30:00.000000Z", FB, "b2", "i3", "2024-01-08T10:00:00.000000Z", _hosts("Ann", "Bo")),
    _doc("2024-01-01T12:00:00.000000Z", YT, "b3", "i4", "2024-01-08T17:00:00.000000Z", _hosts("Pat O'Neil", "Bo")),
    _doc("2024-01-03T12:00:00.000000Z", TT, "b4", "i5", "2024-01-22T13:00:00.000000Z", _hosts("Ann")),
    _doc("2024-01-01T12:00:00.000000Z", OTHER, "b5", "i6", "2024-01-09T13:00:00.000000Z", [{"user": "u-x"}]),
    {"raw_body": "not json at all"},
]

SNAPSHOT_DAY = dt.date(2024, 7, 1)

SPEND = [
    (dt.date(2024, 1, 1), "facebook_paid_ads", "100.00"),
    (dt.date(2024, 1, 2), "facebook_paid_ads", "50.00"),
    (dt.date(2024, 1, 1), "youtube_paid_ads", "80.00"),
    (dt.date(2024, 1, 2), "youtube_paid_ads", "40.00"),
    (dt.date(2024, 1, 2), "tiktok_paid_ads", "30.00"),
]


def landed_rows(docs, pretty_every: int = 0):
    """(object_key, last_modified, document) rows, keys in delivery order."""
    rows = []
    for i, d in enumerate(docs):
        text = json.dumps(d, indent=2 if pretty_every and i % pretty_every == 0 else None)
        written = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i)
        key = f"events/{written:%Y%m%dT%H%M%S}Z_{i:032x}.json"
        rows.append((key, written, text))
    return rows


def write_tables(spark, folder, docs=GOLDEN_DOCS, spend=SPEND, extra_landed=()):
    """Write landed_events, channel_map and spend_snapshots as Parquet under ``folder``."""
    from decimal import Decimal

    spark.createDataFrame(
        landed_rows(docs) + list(extra_landed),
        "object_key string, last_modified timestamp, document string",
    ).write.parquet(f"{folder}/landed_events.parquet")
    spark.createDataFrame(CHANNEL_MAP, "event_type_uri string, channel string").write.parquet(
        f"{folder}/channel_map.parquet"
    )
    records = [(SNAPSHOT_DAY, d, c, Decimal(s)) for d, c, s in spend]
    # An older snapshot with other amounts: it must never be read.
    records += [(dt.date(2024, 6, 30), d, c, Decimal("999.00")) for d, c, _ in spend]
    spark.createDataFrame(
        records, "snapshot_date date, date date, channel string, spend decimal(18,2)"
    ).write.parquet(f"{folder}/spend_snapshots.parquet")
    return folder
