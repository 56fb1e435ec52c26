"""Device refresh, pay periods, revenue shares and late revenue on small tables made up here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adpulse.operators import click_revenue as ops
from adpulse.plans import device_calls, revenue
from adpulse.sources.tables import Tables

UTC = dt.timezone.utc
DAY = dt.date(2026, 12, 1)


def test_a_second_refresh_changes_nothing(spark, odd_root):
    t = Tables(spark, odd_root)
    columns = ["id", "date_lastcall_in", "date_lastcall_out", "ip_lastcall", "uptime_lastday", "uptime_lastweek"]
    once = device_calls.refresh_calls(t.device, t.device_event).checkpoint()
    twice = device_calls.refresh_calls(once, t.device_event)
    assert once.columns == t.device.columns
    assert once.select(columns).exceptAll(twice.select(columns)).count() == 0 and twice.count() == t.device.count()


def test_pay_periods(spark):
    devices = spark.createDataFrame(
        [(1, 1, "Weekly ", dt.date(2026, 12, 14)), (2, 1, "monthly", dt.date(2026, 8, 31)), (3, 1, None, dt.date(2026, 12, 24)),
         (4, 1, "yearly", dt.date(2026, 1, 1)), (5, 0, "daily", dt.date(2026, 12, 1)), (6, 1, "daily", dt.date(2026, 12, 30)),
         (7, 1, "daily", None), (8, 1, "monthly", dt.date(2027, 3, 1))],
        "id long, status int, paid_timeline string, paid_until date").withColumn("vpn_lead_id", F.lit(None).cast("long"))
    call = (1, 6, "call_in", dt.datetime(2026, 12, 31, 23, 59, tzinfo=UTC))
    events = spark.createDataFrame([call, call, (2, 6, "call_out", call[3]), (3, 6, "call_in", dt.datetime(2027, 1, 1, tzinfo=UTC))],
                                   "id long, vpn_id long, kind string, created_at timestamp")
    got = sorted((r.device_id, r.period_start.strftime("%m%d"), r.period_end.strftime("%m%d"), r.calls, r.uptime)
                 for r in device_calls.payments_due(devices, events).collect())
    assert got == [(1, "1215", "1221", 0, 0), (1, "1222", "1228", 0, 0), (2, "0901", "0930", 0, 0), (2, "1001", "1031", 0, 0),
                   (2, "1101", "1130", 0, 0), (2, "1201", "1231", 0, 0), (3, "1225", "1231", 0, 0), (6, "1231", "1231", 1, 1 / 360)]


CLICK = "id long, created_at long, potential_click int, adgroup_id long"
REPORT = "click_cost_id long, revenue_estimate decimal(18,4), created_at long"


def test_revenue_follows_estimates(spark):
    confirmed = spark.createDataFrame([(1, DAY, 6.0), (2, DAY, 4.0), (3, DAY, 5.0)], "adgroup_id long, date date, revenue double")
    at = int(dt.datetime(2026, 12, 1, 12, tzinfo=UTC).timestamp())
    clicks = spark.createDataFrame([(n, at, 1, 1) for n in (1, 2, 3)] + [(4, at, 1, 2), (5, at, 1, 2), (6, at, 0, 3)], CLICK)
    reports = spark.createDataFrame([(1, Decimal(1), at), (2, Decimal(3), at), (2, Decimal(-1), at), (3, None, at), (4, Decimal(-2), at)], REPORT)
    got = {(r.adgroup_id, r.click_id): r.revenue for r in ops.click_revenue_shares(confirmed, clicks, reports).collect()}
    assert got == {(1, 1): 2, (1, 2): 4, (1, 3): 0, (2, 4): 2, (2, 5): 2, (3, None): 5}


def test_growth_of_late_revenue(spark):
    """Yesterday's revenue grows as the day before did: by a tenth from the first day to the second."""
    last = dt.date(2026, 12, 31)
    sums = spark.createDataFrame(
        [(1, last, 0, Decimal(50)), (1, last - dt.timedelta(1), 0, Decimal(100)), (2, last - dt.timedelta(1), 1, Decimal(10))],
        "account_id long, date date, lag int, estimate decimal(38,4)")
    got = {(r.account_id, r.date.day): r.forecast for r in ops.late_revenue_forecast(sums, F.lit(last)).collect()}
    assert got == {(1, 31): pytest.approx(55), (1, 30): 100, (2, 30): 10}
