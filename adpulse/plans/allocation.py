"""Cost allocation: imported spend per ad group and per paid click."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import click_costs as ops
from adpulse.operators.spend import adgroup_names, resolve_adgroups
from adpulse.plans.spend import QUEUE_SCHEMA, run_import, stored_summary
from adpulse.sources.partitions import PartitionedTable, distinct_values
from adpulse.sources.store import TableStore
from adpulse.sources.tables import Tables

CLICK_COST_SCHEMA = "click_id long, account_id long, adgroup_id long, date date, cost double, source string"


def _daily_spend(store: TableStore, t: Tables) -> DataFrame:
    """Stored spend per account, ad group and day."""
    summary = stored_summary(store)
    return ops.adgroup_daily_spend(summary, resolve_adgroups(summary, adgroup_names(t.adgroup, t.account)))


def adgroup_daily_spend_per_click(spark: SparkSession, root: str) -> DataFrame:
    """Runs the spend import and shows each ad group's spend beside its clicks and revenue by local day."""
    t = Tables(spark, root)
    clicks = ops.dated_clicks(t.click_cost, t.adgroup, t.account)
    return ops.adgroup_daily_spend_per_click(_daily_spend(run_import(spark, root), t), clicks, t.click_revenue)


def click_cost_table(store: TableStore) -> PartitionedTable:
    """Stored click costs, by the click's local day."""
    return PartitionedTable(store.spark, f"{store.base}/click_costs", CLICK_COST_SCHEMA, "date")


def changed_days(clicks: DataFrame, stored: DataFrame) -> DataFrame:
    """Days (`date`) with another number of clicks than costs: new days, and those with late clicks."""
    now = clicks.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    before = stored.groupBy("date").agg(F.count(F.lit(1)).alias("stored"))
    return now.join(before, "date", "full_outer").filter(~F.col("n").eqNullSafe(F.col("stored"))).select("date")


def run_allocation(store: TableStore, t: Tables) -> DataFrame:
    """One run of the allocation job on the import's tables in `store`; returns all stored click costs.

    The days to do are those in the allocation queue and those with clicks that
    have no cost yet. Their costs are written first, in place of earlier ones, and
    only then do the days leave the queue. So a run that is stopped in between is
    simply repeated. Days queued while it runs stay for the next one.
    """
    table = click_cost_table(store)
    paid = ops.dated_clicks(t.click_cost, t.adgroup, t.account).filter(F.col("status") == 1)
    queued = distinct_values(store.read_or_empty("allocation_queue", QUEUE_SCHEMA), "date")  # epoch seconds of local midnights
    days = sorted({*ops.dates_of_midnights(queued), *distinct_values(changed_days(paid, table.read()), "date")})
    table.replace(ops.click_costs(paid.filter(F.col("date").isin(days)), _daily_spend(store, t)), days)
    waiting = store.read_or_empty("allocation_queue", QUEUE_SCHEMA)
    store.write("allocation_queue", waiting.filter(~F.col("date").isin(queued)))
    return table.read()


def allocate_click_costs(spark: SparkSession, root: str) -> DataFrame:
    """Runs the spend import, spreads the spend over paid clicks and returns the cost of every paid click."""
    return run_allocation(run_import(spark, root), Tables(spark, root))
