"""Report suite, approximate variants, strict checks and the dashboard's host reading."""

import json
import os

import pytest
from pyspark.sql import functions as F

from bookingscope.plans import channel_reports as ch
from bookingscope.plans import host_reports as hs
from bookingscope.plans import legacy_reports as lg
from bookingscope.plans import suite


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _within(approx, exact):
    return abs(approx - exact) <= max(1, 0.05 * exact)


def test_approximate_counts_stay_within_bounds(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in ch.booking_trend(spark, sf001).collect()}
    approx = {(r[0], r[1]): r[2] for r in ch.approx_daily_bookings(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)
    exact = {(r[0], r[1]): r[3] for r in hs.host_weekly_meetings(spark, sf001).collect()}
    approx = {(r[0], r[1]): r[3] for r in hs.approx_host_weekly_meetings(spark, sf001).collect()}
    assert approx.keys() == exact.keys() and all(_within(approx[k], exact[k]) for k in exact)
    exact = {r["channel"]: r for r in ch.cost_per_booking(spark, sf001).collect()}
    approx = {r["channel"]: r for r in ch.approx_cost_per_booking(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for c, r in exact.items():
        assert approx[c]["total_spend"] == r["total_spend"]
        assert _within(approx[c]["total_bookings"], r["total_bookings"])


def test_report_suite_matches_the_single_reports(spark, sf001):
    long = suite.report_suite(spark, sf001)
    reports = {r["report"] for r in long.select("report").distinct().collect()}
    assert {"cost_per_booking", "weekday_hour_heatmap", "host_kpis", "cumulative_bookings"} <= reports
    got = sorted(json.loads(r["row"])["total_bookings"]
                 for r in long.where(F.col("report") == "channel_leaderboard").collect())
    assert got == sorted(r["total_bookings"] for r in ch.channel_leaderboard(spark, sf001).collect())
    chosen = suite.report_suite(spark, sf001, channels=["tiktok_paid_ads"], hosts=[])
    daily = [json.loads(r["row"]) for r in chosen.where(F.col("report") == "daily_bookings").collect()]
    assert daily and {d["channel"] for d in daily} == {"tiktok_paid_ads"}
    assert chosen.where(F.col("report") == "host_kpis").count() == 0
    assert chosen.where(F.col("report") == "cost_per_booking").count() == 3


def test_dashboard_reports_use_the_dashboard_host_reading(spark, sf001):
    long = suite.dashboard_reports(spark, sf001)
    weekly = sorted(json.loads(r["row"])["meetings"]
                    for r in long.where(F.col("report") == "host_weekly_meetings").collect())
    assert weekly == sorted(r["meetings"] for r in lg.legacy_host_weekly_meetings(spark, sf001).collect())


def test_legacy_memberships_both_readings(spark, sf001):
    rows = lg.parse_legacy_memberships(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/legacy_exports.parquet").count()
    # The dashboard's reading never finds a name the faithful one misses.
    assert all(set(r["legacy_host_names"]) <= set(r["host_names"]) for r in rows)
    assert any(r["host_names"] and not r["legacy_host_names"] for r in rows)
