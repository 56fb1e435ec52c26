"""Spend beside clicks per account and local day, on rows built here."""

import datetime as dt
from decimal import Decimal

from adpulse.operators.allocation import account_daily_spend_per_click
from adpulse.schemas import ACCOUNT

COST = ("file_id long, account_id long, date date, date_epoch long, campaign_name string, "
        "adgroup_name string, adgroup_id long, cost decimal(18,4), clicks long, impressions long, qs double")
SUMMARY = "account_id long, hour long, potential_clicks long, clicks_cost long, revenue_estimate decimal(38,4)"


def test_latest_upload_and_local_days(spark):
    d = dt.date(2026, 12, 1)
    cost = spark.createDataFrame([
        (1, 7, d, 0, "c", "g", None, Decimal("10"), 5, 50, None),
        (2, 7, d, 0, "c", "g", None, Decimal("8"), 4, 40, None),
        (2, 7, d, 0, "c", "h", None, Decimal("2"), 1, 10, None),
    ], COST)
    # 2026-12-01 07:00 UTC is 23:00 on Nov 30 in Vancouver; 09:00 UTC is Dec 1.
    h1 = int(dt.datetime(2026, 12, 1, 7, tzinfo=dt.timezone.utc).timestamp())
    h2 = int(dt.datetime(2026, 12, 1, 9, tzinfo=dt.timezone.utc).timestamp())
    summary = spark.createDataFrame([(7, h1, 3, 1, Decimal("1")), (7, h2, 6, 5, Decimal("2")),
                                     (0, h2, 9, 9, Decimal("9"))], SUMMARY)
    account = spark.createDataFrame([(7, 1, "bing", "n", "America/Vancouver", None, None, "f", "l", 1, "s", [])],
                                    ACCOUNT)
    rows = {r.date: r for r in account_daily_spend_per_click(cost, summary, account).collect()}
    dec1 = rows[d]
    assert (dec1.spend, dec1.vendor_clicks, dec1.paid_clicks, dec1.cost_per_paid_click) == (
        Decimal("10.0000"), 5, 5, Decimal("2.0000"))
    nov30 = rows[dt.date(2026, 11, 30)]
    assert (nov30.spend, nov30.paid_clicks, nov30.potential_clicks) == (None, 1, 3)
