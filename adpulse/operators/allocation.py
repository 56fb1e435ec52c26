"""Spend beside clicks: the input of cost allocation.

Imported vendor spend is per account and local calendar day (the day of the
account's time zone); the funnel counts clicks per UTC hour. Both are reduced
to (account_id, local day) and joined, giving spend per paid click and how
the vendor's click count compares with the clicks the funnel saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.spend import latest_per_key


def local_day(epoch_col, zone_col):
    """Calendar day of an epoch second in a zone (NULL zone = UTC)."""
    ts = F.timestamp_seconds(epoch_col)
    local = F.from_utc_timestamp(ts, F.coalesce(zone_col, F.lit("UTC")))
    offset = F.unix_seconds(local) - epoch_col
    return F.date_from_unix_date(F.floor((epoch_col + offset) / 86400).cast("int"))


def account_daily_spend_per_click(cost_rows: DataFrame, hourly_summary: DataFrame,
                                  account: DataFrame) -> DataFrame:
    """Per (account_id, local day): spend, vendor clicks and impressions from
    the latest upload of each (day, campaign, ad group), and the funnel's
    potential and paid clicks and revenue estimate in that local day;
    cost_per_paid_click is NULL without paid clicks."""
    spend = latest_per_key(cost_rows).groupBy("account_id", "date").agg(
        F.sum("cost").cast("decimal(38,4)").alias("spend"), F.sum("clicks").cast("long").alias("vendor_clicks"),
        F.sum("impressions").cast("long").alias("vendor_impressions"))
    per_hour = hourly_summary.filter(F.col("account_id") != 0).groupBy("account_id", "hour").agg(
        F.sum("potential_clicks").alias("potential_clicks"), F.sum("clicks_cost").alias("paid_clicks"),
        F.sum("revenue_estimate").alias("revenue_estimate"))
    zones = account.select(F.col("id").alias("account_id"), "timezone")
    clicks = per_hour.join(zones, "account_id", "left").groupBy(
        "account_id", local_day(F.col("hour"), F.col("timezone")).alias("date")).agg(
        F.sum("potential_clicks").cast("long").alias("potential_clicks"),
        F.sum("paid_clicks").cast("long").alias("paid_clicks"),
        F.sum("revenue_estimate").cast("decimal(38,4)").alias("revenue_estimate"))
    j = spend.join(clicks, ["account_id", "date"], "full_outer")
    paid = F.col("paid_clicks")
    return j.select(
        "account_id", "date", "spend", "vendor_clicks", "vendor_impressions",
        F.coalesce("potential_clicks", F.lit(0)).alias("potential_clicks"),
        F.coalesce(paid, F.lit(0)).alias("paid_clicks"), "revenue_estimate",
        F.when(paid > 0, (F.col("spend") / paid).cast("decimal(38,4)")).alias("cost_per_paid_click"))
