"""What was delivered, against what was configured and what is owed: clicks per
keyword beside the weights in force, and the monthly statement of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators.funnel import adgroup_owners
from adpulse.operators.joins import join_dimension
from adpulse.operators.keywords import COST_KEYWORD_TEXT
from adpulse.operators.weights import normalized_rows, submission_status
from adpulse.session import work_dir
from adpulse.sources.tables import Tables

_KEYWORD = ["map_master_id", "typetag_id", "keyword"]


def clicks_by_map(facts: DataFrame, adgroup: DataFrame) -> DataFrame:
    """Potential clicks per master map, hour, type tag and keyword. A fact counts
    once for each map that its ad group is in."""
    keyword = F.when(F.col("rev_keyword_id") == 0, COST_KEYWORD_TEXT).otherwise(F.col("rev_keyword"))
    rows = facts.select("hour", "adgroup_id", "typetag_id", keyword.alias("keyword"), "potential_clicks")
    maps = adgroup.select(F.col("id").alias("adgroup_id"), F.array_distinct("map_master_ids").alias("maps"))
    return (join_dimension(rows, maps, ["adgroup_id"], ["hour", "typetag_id", "keyword"], "inner")
            .select(F.explode("maps").alias("map_master_id"), "hour", "typetag_id", "keyword", "potential_clicks")
            .groupBy("map_master_id", "hour", "typetag_id", "keyword").agg(F.sum("potential_clicks").alias("clicks")))


def sets_in_force(hours: DataFrame, applied: DataFrame) -> DataFrame:
    """`hours` (map_master_id, hour, ...) with the submission whose weights held at
    that hour: the last of `applied` (map_master_id, submitted_at, submission_id)
    at or before it. Hours before a map's first set are left out.

    Hours and submissions are lined up by time, and each hour takes the last
    submission it has passed, so no hour is paired with every set.
    """
    line = hours.withColumn("at", F.col("hour")).withColumn("is_hour", F.lit(1)).unionByName(
        applied.select("map_master_id", F.col("submitted_at").alias("at"), F.lit(0).alias("is_hour"), "submission_id"),
        allowMissingColumns=True)
    passed = Window.partitionBy("map_master_id").orderBy("at", "is_hour", "submission_id")
    return (line.withColumn("set_id", F.last("submission_id", ignorenulls=True).over(passed))
            .filter((F.col("is_hour") == 1) & F.col("set_id").isNotNull()).select(*hours.columns, "set_id"))


def weight_delivery(facts: DataFrame, adgroup: DataFrame, weight_submission: DataFrame) -> DataFrame:
    """Clicks of each map's keywords beside those that the weights called for.

    All clicks that a map got under one set are shared among the set's rows in
    proportion to weight, so both columns add up to the same total per map.
    """
    work_dir(facts.sparkSession)  # clicks and submissions are read twice
    rows = normalized_rows(weight_submission).checkpoint()
    applied = submission_status(rows).filter(F.col("status") == "applied")
    clicks = clicks_by_map(facts, adgroup).checkpoint()
    hours = sets_in_force(clicks.groupBy("map_master_id", "hour").agg(F.sum("clicks").alias("clicks")), applied).checkpoint()
    delivered = (clicks.join(hours.select("map_master_id", "hour"), ["map_master_id", "hour"], "left_semi")
                 .groupBy(*_KEYWORD).agg(F.sum("clicks").alias("clicks")))
    weights = rows.filter(F.col("weight") > 0).groupBy(F.col("submission_id").alias("set_id"), "typetag_id", "keyword").agg(
        F.sum("weight").alias("weight"))
    totals = weights.groupBy("set_id").agg(F.sum("weight").alias("all_weights"))
    expected = (hours.groupBy("map_master_id", "set_id").agg(F.sum("clicks").alias("set_clicks"))
                .join(totals, "set_id").join(weights, "set_id").groupBy(*_KEYWORD)
                .agg(F.sum(F.col("set_clicks") * F.col("weight") / F.col("all_weights")).alias("expected_clicks")))
    return (delivered.join(expected, _KEYWORD, "full_outer").na.fill(0, ["clicks", "expected_clicks"])
            .filter((F.col("clicks") > 0) | (F.col("expected_clicks") > 0)))


def keyword_weight_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and expected clicks of every map's keywords."""
    t = Tables(spark, root)
    return weight_delivery(t.click_summary_revkw, t.adgroup, t.weight_submission)


def revenue_statement(facts: DataFrame, adgroup: DataFrame, account: DataFrame) -> DataFrame:
    """Per UTC month and account: clicks, net and gross revenue, cost and the
    estimate that is still unconfirmed. Ad groups of no account are account 0.

    Facts are summed per ad group before owners are looked up. Without a cost, a
    fact's clicks are charged at the ad group's CPC setting.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("hour") / 86400).cast("int")), "month")
    gross = F.when(F.col("revshare") != 0, F.col("revenue").cast("double") / F.col("revshare").cast("double") * 100)
    sums = facts.groupBy(month.alias("month"), "adgroup_id").agg(
        F.sum("potential_clicks").alias("potential_clicks"), F.sum("revenue").alias("net_revenue"), F.sum(gross).alias("gross_revenue"),
        F.sum("cost").alias("known_cost"), F.sum(F.when(F.col("cost").isNull(), F.col("potential_clicks"))).alias("uncosted_clicks"),
        F.sum(F.when(F.col("revenue").isNull(), F.col("revenue_estimate"))).alias("unconfirmed_estimate"))
    owners = (adgroup_owners(adgroup, account).join(account.select(F.col("id").alias("account_id"), "supplier_id"), "account_id", "left")
              .join(adgroup.select(F.col("id").alias("adgroup_id"), "cpc"), "adgroup_id"))

    def money(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)").alias(c)

    return (sums.join(owners, "adgroup_id", "left")
            .withColumn("cost", F.coalesce("known_cost", F.lit(0)) + F.coalesce(F.col("cpc") * F.col("uncosted_clicks"), F.lit(0)))
            .groupBy("month", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("account_id", "user_id", "supplier_id")))
            .agg(F.sum("potential_clicks").alias("potential_clicks"), money("net_revenue"),
                 F.coalesce(F.sum("gross_revenue"), F.lit(0.0)).alias("gross_revenue"), money("cost"), money("unconfirmed_estimate")))


def monthly_revenue_statement(spark: SparkSession, root: str) -> DataFrame:
    """The statement of every account and month."""
    t = Tables(spark, root)
    return revenue_statement(t.click_summary_revkw, t.adgroup, t.account)


MONTHLY_REVENUE_STATEMENT_SQL = """
WITH owners AS (
  SELECT s.account_story_id, min(id) AS account_id FROM (SELECT id, unnest(stories) AS s FROM account) GROUP BY ALL
)
SELECT CAST(date_trunc('month', to_timestamp(f.hour) AT TIME ZONE 'UTC') AS DATE) AS month,
       coalesce(a.id, 0) AS account_id, coalesce(a.user_id, 0) AS user_id, coalesce(a.supplier_id, 0) AS supplier_id,
       CAST(sum(f.potential_clicks) AS BIGINT) AS potential_clicks,
       CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(38,4)) AS net_revenue,
       coalesce(sum(CASE WHEN f.revshare <> 0 THEN CAST(f.revenue AS DOUBLE) / CAST(f.revshare AS DOUBLE) * 100 END), 0) AS gross_revenue,
       CAST(coalesce(sum(coalesce(f.cost, g.cpc * f.potential_clicks)), 0) AS DECIMAL(38,4)) AS cost,
       CAST(coalesce(sum(CASE WHEN f.revenue IS NULL THEN f.revenue_estimate END), 0) AS DECIMAL(38,4)) AS unconfirmed_estimate
FROM click_summary_revkw f
LEFT JOIN adgroup g ON g.id = f.adgroup_id
LEFT JOIN owners o ON o.account_story_id = g.account_story_id
LEFT JOIN account a ON a.id = o.account_id
GROUP BY ALL
"""
