"""Confirmed revenue brought down to single clicks, and revenue still to come.

Confirmed revenue is known per ad group and hour; clicks only have estimates,
reported minutes to weeks later. All days here are UTC days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.funnel import adgroup_owners
from adpulse.operators.joins import join_dimension


def utc_day(epoch: str) -> F.Column:
    """UTC calendar day of an epoch second."""
    return F.date_from_unix_date(F.floor(F.col(epoch) / 86400).cast("int"))


def confirmed_revenue(facts: DataFrame) -> DataFrame:
    """Confirmed revenue per ad group and day; without any confirmed hour a day has no row."""
    return facts.filter(F.col("revenue").isNotNull()).groupBy("adgroup_id", utc_day("hour").alias("date")).agg(
        F.sum("revenue").cast("double").alias("revenue"))


def click_revenue_shares(confirmed: DataFrame, click_cost: DataFrame, click_revenue: DataFrame) -> DataFrame:
    """`confirmed` revenue shared among the ad group's potential clicks of the day.

    Shares are in proportion to each click's estimates, or equal where no click
    has a positive one. Revenue of a day without clicks is kept in one row with
    a null click_id, so shares always add up to the confirmed revenue.
    """
    keys = ["adgroup_id", "date"]
    estimates = click_revenue.groupBy(F.col("click_cost_id").alias("click_id")).agg(F.sum("revenue_estimate").alias("estimate"))
    clicks = (click_cost.filter(F.col("potential_click") == 1)
              .select(F.col("id").alias("click_id"), "adgroup_id", utc_day("created_at").alias("date"))
              .join(estimates, "click_id", "left")
              .withColumn("estimate", F.greatest(F.coalesce("estimate", F.lit(0)), F.lit(0)).cast("double")))
    totals = confirmed.join(clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("clicks"), F.sum("estimate").alias("estimates")), keys, "left")
    part = F.when(F.col("estimates") > 0, F.col("estimate") / F.col("estimates")).otherwise(1 / F.col("clicks"))
    shared = join_dimension(clicks, totals.filter(F.col("clicks").isNotNull()), keys, ["click_id"], "inner").select(
        *keys, "click_id", (F.col("revenue") * part).alias("revenue"))
    return shared.unionByName(totals.filter(F.col("clicks").isNull()).select(
        *keys, F.lit(None).cast("long").alias("click_id"), "revenue"))


def reports_by_lag(click_cost: DataFrame, click_revenue: DataFrame, adgroup: DataFrame, account: DataFrame, as_of: int) -> DataFrame:
    """Estimates reported before `as_of` per account (0 if unknown), click `date`
    and `lag`, the days from the click to its report."""
    clicks = click_cost.filter((F.col("potential_click") == 1) & (F.col("created_at") < as_of)).select(
        F.col("id").alias("click_cost_id"), "adgroup_id", utc_day("created_at").alias("date"))
    reports = click_revenue.filter(F.col("revenue_estimate").isNotNull() & (F.col("created_at") < as_of)).select(
        "click_cost_id", "revenue_estimate", utc_day("created_at").alias("reported_on"))
    lag = F.greatest(F.datediff("reported_on", "date"), F.lit(0))
    per_group = reports.join(clicks, "click_cost_id").groupBy("adgroup_id", "date", lag.alias("lag")).agg(
        F.sum("revenue_estimate").alias("estimate"))
    return (per_group.join(adgroup_owners(adgroup, account), "adgroup_id", "left")
            .groupBy(F.coalesce("account_id", F.lit(0)).cast("long").alias("account_id"), "date", "lag")
            .agg(F.sum("estimate").cast("decimal(38,4)").alias("estimate")))


def growth_to_come(by_lag: DataFrame, last_day: F.Column) -> DataFrame:
    """For each `age` in days of a click date at `last_day`, the factor by which
    its revenue will still grow.

    Growth from lag k - 1 to k is taken over all accounts and all dates at least
    k days old; the factor multiplies the growth of all lags above the age. There
    is one row per age, so the last step's single window sees days, not reports.
    """
    days = by_lag.groupBy(F.datediff(last_day, "date").alias("age"), "lag").agg(F.sum("estimate").alias("estimate"))
    seen = days.withColumn("k", F.explode(F.sequence("lag", "age"))).groupBy("k").agg(
        F.sum("estimate").cast("double").alias("now"),
        F.sum(F.when(F.col("lag") < F.col("k"), F.col("estimate"))).cast("double").alias("before"))
    growth = F.when(F.col("before") > 0, F.col("now") / F.col("before")).otherwise(1.0)
    older = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return seen.withColumn("growth", growth).select(
        F.col("k").alias("age"), F.coalesce(F.product("growth").over(older), F.lit(1.0)).alias("factor"))


def late_revenue_forecast(by_lag: DataFrame, last_day: F.Column) -> DataFrame:
    """Reported and expected final revenue per account and click date, from `reports_by_lag`."""
    reported = by_lag.groupBy("account_id", "date").agg(F.sum("estimate").cast("decimal(38,4)").alias("reported"))
    return reported.withColumn("age", F.datediff(last_day, "date")).join(growth_to_come(by_lag, last_day), "age").select(
        "account_id", "date", "reported", (F.col("reported").cast("double") * F.col("factor")).alias("forecast"))
