"""Late-data rule of the hourly summary.

Revenue for a click can arrive days after the click. Each run recomputes a
window of click hours: from the earlier of the checkpoint and UTC midnight
14 days before day D (D is the run's UTC date from 13:00 UTC on, else the day
before), to the last second of the run's hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.schemas import SUMMARY_KEYS

HISTORY_DAYS = 14
DAY_BOUNDARY_HOUR = 13
DAY = 86400
HOUR = 3600


def window_bounds(now: int, checkpoint: int | None = None) -> tuple[int, int]:
    """(start, end) epoch seconds, both inclusive, for a run at `now`."""
    t = dt.datetime.fromtimestamp(now, dt.timezone.utc)
    day = t.date() if t.hour >= DAY_BOUNDARY_HOUR else t.date() - dt.timedelta(days=1)
    floor_day = day - dt.timedelta(days=HISTORY_DAYS)
    floor = int(dt.datetime.combine(floor_day, dt.time(0), dt.timezone.utc).timestamp())
    start = floor if checkpoint is None else min(checkpoint, floor)
    end = now - now % HOUR + HOUR - 1
    return start, end


def restatement_window(click_cost: DataFrame, now: int, checkpoint: int | None = None) -> DataFrame:
    """Potential clicks a run at `now` recomputes, with the window bounds."""
    start, end = window_bounds(now, checkpoint)
    return click_cost.filter((F.col("potential_click") == 1) & F.col("created_at").between(start, end)).select(
        "id", "created_at", F.lit(start).cast("long").alias("window_start"),
        F.lit(end).cast("long").alias("window_end"))


def first_run_at(created_at: Column) -> Column:
    """The first hour start at or after an epoch second."""
    return created_at + F.pmod(-created_at, F.lit(HOUR))


def window_start_expr(run_at: Column) -> Column:
    """Window start of a run at `run_at` whose checkpoint is the previous
    hour (the 14-day floor is always earlier)."""
    day = F.floor(run_at / DAY)
    d = F.when(F.pmod(run_at, F.lit(DAY)) >= DAY_BOUNDARY_HOUR * HOUR, day).otherwise(day - 1)
    floor = (d - HISTORY_DAYS) * DAY
    return F.least(run_at - HOUR, floor).cast("long")


def late_revenue_outside_window(click_cost: DataFrame, click_revenue: DataFrame) -> DataFrame:
    """Revenue rows whose click lies before the window of the first hourly
    run that sees them, so no run ever counts them."""
    rev = click_revenue.select(F.col("id").alias("revenue_id"), "click_cost_id",
                               F.col("created_at").alias("revenue_created_at"))
    rev = rev.withColumn("run_at", first_run_at(F.col("revenue_created_at"))).withColumn(
        "window_start", window_start_expr(F.col("run_at")))
    clicks = click_cost.filter(F.col("potential_click") == 1).select(
        F.col("id").alias("click_cost_id"), F.col("created_at").alias("click_created_at"))
    j = rev.join(clicks, "click_cost_id").filter(F.col("click_created_at") < F.col("window_start"))
    return j.select("revenue_id", "click_cost_id", "click_created_at", "revenue_created_at", "run_at",
                    "window_start")


def upsert_by_key(stored: DataFrame, batch: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every batch row, plus stored rows whose keys (compared null-safe) match
    no batch row. Measures of matched keys are replaced, never added; stored
    rows are never deleted. Applying a batch twice changes nothing.

    Both sides are read once: rows of equal keys meet in a window, which treats
    nulls as equal, and those of the batch win.
    """
    rows = stored.withColumn("_fresh", F.lit(False)).unionByName(
        batch.select(*stored.columns).withColumn("_fresh", F.lit(True)))
    replaced = F.max("_fresh").over(Window.partitionBy(*(keys or SUMMARY_KEYS)))
    return rows.withColumn("_replaced", replaced).filter(F.col("_fresh") | ~F.col("_replaced")).select(*stored.columns)
