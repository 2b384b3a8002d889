"""Hand-derived results on eight deliveries and five spend records."""

import datetime as dt
from decimal import Decimal

import pytest

from bookingscope.plans import channel_reports as ch
from bookingscope.plans import host_reports as hs
from bookingscope.plans import slot_reports as sl
from tests.fixtures import write_tables

D = dt.date


@pytest.fixture(scope="module")
def base(spark, scratch):
    return write_tables(spark, f"{scratch}/golden")


def as_dict(df, key, *values):
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in key) if isinstance(key, tuple) else r[key]
        out[k] = tuple(r[v] for v in values) if len(values) > 1 else r[values[0]]
    return out


def test_event_type_counts(spark, base):
    counts = {k.rsplit("/", 1)[1]: v for k, v in as_dict(ch.event_type_counts(spark, base), "event_type", "n").items()}
    assert counts == {"fb": 4, "yt": 1, "tt": 1, "other": 1}
    tracked = ch.tracked_event_type_counts(spark, base)
    assert sorted(r["channel"] for r in tracked.collect()) == [
        "facebook_paid_ads", "tiktok_paid_ads", "youtube_paid_ads"]


def test_daily_bookings(spark, base):
    got = as_dict(ch.booking_trend(spark, base), ("booking_date", "channel"), "bookings")
    assert got == {
        (D(2024, 1, 7), "facebook_paid_ads"): 1,
        (D(2024, 1, 8), "facebook_paid_ads"): 1,
        (D(2024, 1, 8), "youtube_paid_ads"): 1,
        (D(2024, 1, 22), "tiktok_paid_ads"): 1,
    }
    assert ch.daily_bookings(spark, base, channels=[]).count() == 0
    only = ch.daily_bookings(spark, base, channels=["youtube_paid_ads"]).collect()
    assert [(r["booking_date"], r["bookings"]) for r in only] == [(D(2024, 1, 8), 1)]


def test_cost_per_booking_fans_spend_out(spark, base):
    got = as_dict(ch.cost_per_booking(spark, base), "channel", "total_spend", "total_bookings", "cpb")
    assert got == {
        "facebook_paid_ads": (Decimal("350.00"), 2, 175.0),
        "youtube_paid_ads": (Decimal("80.00"), 1, 80.0),
        "tiktok_paid_ads": (Decimal("0.00"), 1, 0.0),
    }


def test_cost_per_booking_spend_once(spark, base):
    got = as_dict(ch.cost_per_booking_spend_once(spark, base), "channel", "total_spend", "total_bookings", "cpb")
    assert got == {
        "facebook_paid_ads": (Decimal("150.00"), 2, 75.0),
        "youtube_paid_ads": (Decimal("120.00"), 1, 120.0),
        "tiktok_paid_ads": (Decimal("30.00"), 1, 30.0),
    }


def test_overall_kpis_is_a_ratio_of_sums(spark, base):
    (row,) = ch.overall_kpis(spark, base).collect()
    assert (row["total_bookings"], row["total_spend"], row["average_cpb"]) == (4, Decimal("430.00"), 107.5)


def test_leaderboard_order_breaks_ties_by_name(spark, base):
    rows = sorted(ch.channel_leaderboard(spark, base).collect(), key=lambda r: r["position"])
    assert [r["channel"] for r in rows] == ["facebook_paid_ads", "tiktok_paid_ads", "youtube_paid_ads"]
    assert [r["position"] for r in rows] == [1, 2, 3]


def test_cumulative_bookings(spark, base):
    got = as_dict(ch.cumulative_bookings(spark, base), "booking_date", "cumulative_bookings")
    assert got == {D(2024, 1, 7): 1, D(2024, 1, 8): 3, D(2024, 1, 22): 4}


def test_heatmap_counts_every_channel(spark, base):
    rows = {r["day_of_week"]: r for r in sl.weekday_hour_heatmap(spark, base).collect()}
    assert len(rows) == 7
    ones = {(d, h) for d, r in rows.items() for h in range(24) if r[f"h{h:02d}"] == 1}
    assert ones == {("Monday", 10), ("Monday", 13), ("Monday", 17), ("Tuesday", 13), ("Sunday", 9)}
    assert all(r[f"h{h:02d}"] in (0, 1) for r in rows.values() for h in range(24))


def test_hour_histogram(spark, base):
    rows = {r["bin"]: r for r in sl.hour_histogram(spark, base).collect()}
    assert len(rows) == 24
    assert {b: r["n"] for b, r in rows.items() if r["n"]} == {0: 2, 3: 2, 12: 2, 23: 1}
    assert rows[0]["lower"] == 9.0 and rows[23]["upper"] == 17.0


def test_weekday_share(spark, base):
    rows = {r["day_of_week"]: r for r in sl.weekday_share(spark, base).collect()}
    assert {d: r["n"] for d, r in rows.items() if r["n"]} == {"Monday": 4, "Sunday": 2, "Tuesday": 1}
    assert rows["Monday"]["label"] == "57.1%" and rows["Sunday"]["label"] == "28.6%"
    assert rows["Tuesday"]["label"] == "14.3%" and rows["Friday"]["label"] == "0.0%"


def test_host_weekly_meetings_and_kpis(spark, base):
    weekly = as_dict(hs.host_weekly_meetings(spark, base), ("user_name", "week_start"), "meetings")
    assert weekly == {
        ("Ann", D(2024, 1, 1)): 1,
        ("Ann", D(2024, 1, 8)): 2,
        ("Ann", D(2024, 1, 22)): 1,
        ("Bo", D(2024, 1, 8)): 3,
        ("Pat O'Neil", D(2024, 1, 8)): 1,
    }
    kpis = as_dict(hs.host_filtered_kpis(spark, base), "user_name",
                   "avg_meetings_per_week", "total_meetings", "max_meetings", "min_meetings")
    assert kpis["Ann"] == pytest.approx((4 / 3, 4, 2, 1))
    assert kpis["Bo"] == (3.0, 3, 3, 3) and kpis["Pat O'Neil"] == (1.0, 1, 1, 1)
    assert hs.host_filtered_kpis(spark, base, names=[]).count() == 0
    labels = {r["week_label"] for r in hs.host_weekly_meetings(spark, base).collect()}
    assert "2024-01-08/2024-01-14" in labels


def test_host_row_counts_count_rows(spark, base):
    assert as_dict(hs.host_row_counts(spark, base), "user_name", "n") == {"Ann": 5, "Bo": 3, "Pat O'Neil": 1}


def test_host_series(spark, base):
    with pytest.raises(TypeError):
        hs.host_weekly_series(spark, base)
    rows = hs.busiest_host_weekly_series(spark, base).collect()
    # Ann has 4 meetings in total, Bo 3.
    assert sorted((r["week_start"], r["meetings"]) for r in rows) == [
        (D(2024, 1, 1), 1), (D(2024, 1, 8), 2), (D(2024, 1, 22), 1)]
    ann = hs.host_weekly_series(spark, base, user_name="Ann").collect()
    assert sorted((r["week_start"], r["meetings"]) for r in ann) == [
        (D(2024, 1, 1), 1), (D(2024, 1, 8), 2), (D(2024, 1, 22), 1)]
    assert hs.host_weekly_series(spark, base, user_name="Nobody").count() == 0


def test_presentation_orders(spark, base):
    from bookingscope.operators import ordering

    board = ordering.sort_by_volume(ch.channel_leaderboard(spark, base)).collect()
    assert [r["position"] for r in board] == [1, 2, 3]
    counts = ordering.sort_by_frequency(hs.host_row_counts(spark, base), "n", "user_name").collect()
    assert [r["user_name"] for r in counts] == ["Ann", "Bo", "Pat O'Neil"]
    days = ordering.sort_by_weekday(sl.weekday_counts(spark, base)).collect()
    assert [r["day_of_week"] for r in days][:2] == ["Monday", "Tuesday"]
    trend = ordering.sort_by_key(ch.booking_trend(spark, base), "booking_date", "channel").collect()
    assert [r["booking_date"] for r in trend] == sorted(r["booking_date"] for r in trend)
