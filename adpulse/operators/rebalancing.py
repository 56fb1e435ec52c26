"""Proposals for a map's next weight set, from what its keywords earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.changes import with_fresh_ids
from adpulse.operators.joins import join_dimension
from adpulse.operators.keywords import COST_KEYWORD_TEXT

_KEYWORD = ["map_master_id", "typetag_id", "keyword"]


def earnings_per_click(facts: DataFrame, adgroup: DataFrame) -> DataFrame:
    """Confirmed revenue per potential click (`epc`) of each map's keywords; 0 if
    negative, null without clicks.

    Facts are summed per ad group and keyword before they are repeated for each
    map that the ad group is in.
    """
    keyword = F.when(F.col("rev_keyword_id") == 0, COST_KEYWORD_TEXT).otherwise(F.col("rev_keyword"))
    sums = facts.filter(F.col("revenue").isNotNull()).groupBy("adgroup_id", "typetag_id", keyword.alias("keyword")).agg(
        F.sum("revenue").alias("revenue"), F.sum("potential_clicks").alias("clicks"))
    maps = adgroup.select(F.col("id").alias("adgroup_id"), F.array_distinct("map_master_ids").alias("maps"))
    epc = F.sum("revenue").cast("double") / F.nullif(F.sum("clicks"), F.lit(0))
    return (join_dimension(sums, maps, ["adgroup_id"], ["typetag_id", "keyword"], "inner")
            .withColumn("map_master_id", F.explode("maps")).groupBy(*_KEYWORD)
            .agg(F.when(epc.isNotNull(), F.greatest(epc, F.lit(0.0))).alias("epc")))


def rebalanced_weights(current: DataFrame, epc: DataFrame) -> DataFrame:
    """Each row of the `current` sets with its exact and its whole new weight.

    Locked rows and rows without clicks keep their weight. The others share the
    sum of theirs in proportion to `epc`, or keep them if none earned anything.
    Whole weights are rounded down, and the rest of the map's total goes, one
    each, to the largest fractions, so a map's total never changes.
    """
    rows = current.withColumn("old_weight", F.col("weight_end") - F.col("weight_start") + 1).join(epc, _KEYWORD, "left")
    of_map = Window.partitionBy("map_master_id")
    free = (F.col("weight_locked") == 0) & F.col("epc").isNotNull()
    rows = rows.withColumn("pool", F.sum(F.when(free, F.col("old_weight"))).over(of_map)).withColumn(
        "all_epc", F.sum(F.when(free, F.col("epc"))).over(of_map))
    target = F.when(free & (F.col("all_epc") > 0), F.col("pool") * (F.col("epc") / F.col("all_epc"))).otherwise(
        F.col("old_weight").cast("double"))
    rows = rows.withColumn("target_weight", target).withColumn("whole", F.floor("target_weight"))
    largest = of_map.orderBy((F.col("target_weight") - F.col("whole")).desc(), "weight_start")
    left = F.sum(F.col("old_weight") - F.col("whole")).over(of_map)
    more = (F.row_number().over(largest) <= left).cast("long")
    return rows.select("map_master_id", "weight_start", "typetag_id", "keyword", "weight_locked", "old_weight", "epc",
                       "target_weight", (F.col("whole") + more).alias("new_weight"))


def as_submissions(proposed: DataFrame, earlier: DataFrame, submitted_at: int, user_id: int = 0) -> DataFrame:
    """`rebalanced_weights` as one weight-set submission per map, with ids that no
    submission in `earlier` has; a row's place is its place in the current set."""
    ids = with_fresh_ids(proposed.select("map_master_id").distinct(), earlier, ["map_master_id"], "submission_id")
    place = F.row_number().over(Window.partitionBy("map_master_id").orderBy("weight_start"))
    return proposed.withColumn("pos", place).join(ids, "map_master_id").select(
        "submission_id", "map_master_id", F.lit(submitted_at).cast("long").alias("submitted_at"),
        F.lit(user_id).cast("long").alias("user_id"), "pos", "typetag_id", F.col("keyword").alias("revkw"),
        F.col("new_weight").alias("weight"), "weight_locked")
