"""Revenue jobs: the income of every click, and a forecast of late reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import click_revenue as ops
from adpulse.operators.fleet import DEFAULT_AS_OF
from adpulse.session import job_folder, work_dir
from adpulse.sources.partitions import PartitionedTable, distinct_values
from adpulse.sources.tables import Tables

CLICK_REVENUE_SCHEMA = "adgroup_id long, date date, click_id long, revenue double"


def run_revenue_allocation(table: PartitionedTable, t: Tables, days: list | None = None) -> DataFrame:
    """Allocates the confirmed revenue of `days` (all days if none are given) and
    returns all stored shares. The shares that a day had before are replaced,
    also when its revenue is no longer confirmed."""
    confirmed = ops.confirmed_revenue(t.click_summary_revkw)
    if days is None:
        days = sorted({*distinct_values(confirmed, "date"), *distinct_values(table.read(), "date")})
    shares = ops.click_revenue_shares(confirmed.filter(F.col("date").isin(days)), t.click_cost, t.click_revenue)
    table.replace(shares, days)
    return table.read()


def allocate_click_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Spreads all confirmed revenue over clicks and returns the revenue of every click."""
    path = f"{job_folder(spark, 'click_revenue', root)}/shares"
    return run_revenue_allocation(PartitionedTable(spark, path, CLICK_REVENUE_SCHEMA, "date"), Tables(spark, root))


def forecast_late_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Reported and expected final revenue of every account and click date, as of the start of 2027."""
    t = Tables(spark, root)
    work_dir(spark)  # the sums are read twice; a checkpoint joins clicks and reports once
    by_lag = ops.reports_by_lag(t.click_cost, t.click_revenue, t.adgroup, t.account, DEFAULT_AS_OF).checkpoint()
    return ops.late_revenue_forecast(by_lag, F.date_from_unix_date(F.lit(DEFAULT_AS_OF // 86400 - 1)))


ALLOCATE_CLICK_REVENUE_SQL = """
WITH confirmed AS (
  SELECT adgroup_id, DATE '1970-01-01' + CAST(hour // 86400 AS INTEGER) AS date, CAST(sum(revenue) AS DOUBLE) AS revenue
  FROM click_summary_revkw WHERE revenue IS NOT NULL GROUP BY ALL),
clicks AS (
  SELECT c.id, c.adgroup_id, DATE '1970-01-01' + CAST(c.created_at // 86400 AS INTEGER) AS date,
         CAST(greatest(coalesce(r.estimate, 0), 0) AS DOUBLE) AS estimate
  FROM click_cost c LEFT JOIN (SELECT click_cost_id, sum(revenue_estimate) AS estimate FROM click_revenue GROUP BY ALL) r
    ON r.click_cost_id = c.id
  WHERE c.potential_click = 1)
SELECT f.adgroup_id, f.date, c.id AS click_id,
       CASE WHEN c.id IS NULL THEN f.revenue
            WHEN sum(c.estimate) OVER d > 0 THEN f.revenue * c.estimate / sum(c.estimate) OVER d
            ELSE f.revenue / count(*) OVER d END AS revenue
FROM confirmed f LEFT JOIN clicks c ON c.adgroup_id = f.adgroup_id AND c.date = f.date
WINDOW d AS (PARTITION BY f.adgroup_id, f.date)
"""

FORECAST_LATE_REVENUE_SQL = """
WITH owners AS (
  SELECT s.account_story_id, min(id) AS account_id FROM (SELECT id, unnest(stories) AS s FROM account) GROUP BY ALL),
counted AS (
  SELECT coalesce(o.account_id, 0) AS account_id, c.created_at // 86400 AS day,
         greatest(r.created_at // 86400 - c.created_at // 86400, 0) AS lag, r.revenue_estimate AS estimate
  FROM click_revenue r JOIN click_cost c ON c.id = r.click_cost_id
  LEFT JOIN adgroup g ON g.id = c.adgroup_id LEFT JOIN owners o ON o.account_story_id = g.account_story_id
  WHERE r.revenue_estimate IS NOT NULL AND c.potential_click = 1 AND r.created_at < 1798761600 AND c.created_at < 1798761600),
sums AS (SELECT 20818 - day AS age, lag, sum(estimate) AS estimate FROM counted GROUP BY ALL),
growth AS (
  SELECT k, sum(estimate) FILTER (lag <= k) AS now, sum(estimate) FILTER (lag < k) AS before
  FROM range(1, (SELECT max(age) + 1 FROM sums)) r(k) JOIN sums ON age >= k GROUP BY k),
reported AS (SELECT account_id, day, sum(estimate) AS reported FROM counted GROUP BY ALL)
SELECT account_id, DATE '1970-01-01' + CAST(day AS INTEGER) AS date, CAST(any_value(reported) AS DECIMAL(38,4)) AS reported,
       CAST(any_value(reported) AS DOUBLE)
         * coalesce(product(CASE WHEN before > 0 THEN CAST(now AS DOUBLE) / CAST(before AS DOUBLE) ELSE 1 END), 1) AS forecast
FROM reported LEFT JOIN growth ON k > 20818 - day GROUP BY account_id, day
"""
