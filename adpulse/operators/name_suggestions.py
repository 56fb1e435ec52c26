"""Suggestions for uploaded ad-group names that match nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.joins import join_dimension
from adpulse.sources.report_csv import strip_ws


def _plain(name: str) -> F.Column:
    return F.lower(strip_ws(F.coalesce(name, F.lit(""))))


def suggest_adgroups(unmatched: DataFrame, names: DataFrame) -> DataFrame:
    """The most similar ad group of the account for each name pair of `unmatched`
    (account_id, campaign_name, adgroup_name).

    `names` are all current and old name pairs (`adgroup_names`). The distance
    counts inserted, deleted and replaced characters of both names, blind to case
    and surrounding white space. Ties go to a current name, then to the lowest id.
    An account's names travel as one list, and a pair picks its best from the list
    where it is, so pairs are not multiplied by names. An account without ad
    groups gives nulls.
    """
    known = names.groupBy("account_id", _plain("campaign_name").alias("campaign"), _plain("adgroup_name").alias("adgroup")).agg(
        F.min(F.struct((~F.col("is_current")).alias("is_old"), "adgroup_id")).alias("of"))
    lists = known.groupBy("account_id").agg(F.collect_list(F.struct("campaign", "adgroup", "of")).alias("known"))
    wanted = unmatched.select("account_id", "campaign_name", "adgroup_name").withColumn(
        "campaign", _plain("campaign_name")).withColumn("adgroup", _plain("adgroup_name"))
    best = F.array_min(F.transform("known", lambda name: F.struct(
        (F.levenshtein(F.col("campaign"), name["campaign"]) + F.levenshtein(F.col("adgroup"), name["adgroup"])).alias("distance"),
        name["of"].alias("of"))))
    current = names.filter("is_current").groupBy("account_id", F.col("adgroup_id").alias("suggested_adgroup_id")).agg(
        F.min(F.struct(F.col("campaign_name").alias("campaign"), F.col("adgroup_name").alias("adgroup"))).alias("current"))
    return (join_dimension(wanted, lists, ["account_id"], ["campaign", "adgroup"]).withColumn("best", best)
            .withColumn("suggested_adgroup_id", F.col("best.of.adgroup_id"))
            .join(current, ["account_id", "suggested_adgroup_id"], "left")
            .select("account_id", "campaign_name", "adgroup_name", "suggested_adgroup_id",
                    F.col("current.campaign").alias("suggested_campaign"), F.col("current.adgroup").alias("suggested_adgroup"),
                    F.col("best.distance").alias("distance")))
