"""Imported spend brought down to ad groups and single clicks.

Vendors report spend per campaign and ad group name and per calendar day of the
account. Clicks are dated by the same calendar, so spend and clicks meet per
(account, ad group, local day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.allocation import local_day
from adpulse.operators.funnel import adgroup_owners
from adpulse.operators.joins import join_dimension

KEYS = ["account_id", "adgroup_id", "date"]


def dates_of_midnights(epochs: list[int]) -> list[dt.date]:
    """Calendar days that begin at one of the given epoch seconds in some time
    zone (12 hours behind UTC to 14 ahead). A second can begin two of them."""
    days = {day for e in epochs for day in range(-(-(e - 12 * 3600) // 86400), (e + 14 * 3600) // 86400 + 1)}
    return sorted(dt.date(1970, 1, 1) + dt.timedelta(days=day) for day in days)


def dated_clicks(click_cost: DataFrame, adgroup: DataFrame, account: DataFrame) -> DataFrame:
    """Potential clicks with their account (0 if unknown), the local `date` in its
    time zone, and the ad group's `cpc` setting."""
    zones = account.select(F.col("id").alias("account_id"), "timezone")
    groups = (adgroup_owners(adgroup, account).join(zones, "account_id", "left")
              .join(adgroup.select(F.col("id").alias("adgroup_id"), "cpc"), "adgroup_id"))
    clicks = click_cost.filter(F.col("potential_click") == 1).select(
        F.col("id").alias("click_id"), "created_at", "status", "adgroup_id")
    return join_dimension(clicks, groups, ["adgroup_id"], ["click_id"]).select(
        "click_id", "status", F.coalesce("account_id", F.lit(0)).cast("long").alias("account_id"), "adgroup_id",
        local_day(F.col("created_at"), F.col("timezone")).alias("date"), "cpc")


def adgroup_daily_spend(summary: DataFrame, resolved: DataFrame) -> DataFrame:
    """Spend per account, ad group and day from the per-account daily summary.
    All names of an ad group add up; names without one share a row with a null ad group."""
    named = summary.select("account_id", "date", "campaign_name", "adgroup_name", "cost").join(
        resolved, ["account_id", "campaign_name", "adgroup_name"], "left")
    return named.groupBy(*KEYS).agg(F.sum("cost").cast("decimal(38,4)").alias("cost"))


def adgroup_daily_spend_per_click(spend: DataFrame, clicks: DataFrame, click_revenue: DataFrame) -> DataFrame:
    """Spend beside clicks: one row per (account, ad group, day) with either.

    `clicks` are those of `dated_clicks`. Revenue reports are summed per click
    first, so each click and each report counts once.
    """
    revenue = click_revenue.groupBy(F.col("click_cost_id").alias("click_id")).agg(F.sum("revenue_estimate").alias("estimate"))
    seen = clicks.join(revenue, "click_id", "left").groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("potential_clicks"), F.count_if(F.col("status") == 1).alias("paid_clicks"),
        F.sum("estimate").alias("revenue_estimate"))
    paid = F.coalesce("paid_clicks", F.lit(0))
    return spend.join(seen, KEYS, "full_outer").select(
        *KEYS, "cost", F.coalesce("potential_clicks", F.lit(0)).alias("potential_clicks"), paid.alias("paid_clicks"),
        F.coalesce("revenue_estimate", F.lit(0)).cast("decimal(38,4)").alias("revenue_estimate"),
        F.when(paid > 0, F.col("cost").cast("double") / paid).alias("spend_per_paid_click"))


def click_costs(paid_clicks: DataFrame, spend: DataFrame) -> DataFrame:
    """The cost of each paid click of `dated_clicks`: an equal part of its ad
    group's spend of the day, or the ad group's CPC setting where none was imported.

    `paid_clicks` must hold all paid clicks of the days it has.
    """
    shares = (paid_clicks.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n")).join(spend.filter(F.col("cost").isNotNull()), KEYS)
              .select(*KEYS, (F.col("cost").cast("double") / F.col("n")).alias("share")))
    cost = F.coalesce("share", F.col("cpc").cast("double"))
    source = F.when(F.col("share").isNotNull(), "spend").when(F.col("cpc").isNotNull(), "cpc")
    return join_dimension(paid_clicks, shares, KEYS, ["click_id"]).select(
        "click_id", *KEYS, cost.alias("cost"), source.alias("source"))
