"""Keyword-map jobs: weight-set replay and the keyword performance report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import keywords as kw
from adpulse.operators import weights as wt
from adpulse.session import job_folder
from adpulse.sources.store import TableStore
from adpulse.sources.tables import Tables

REPORT_START = dt.date(2026, 12, 1)
REPORT_END = dt.date(2026, 12, 31)
REPORT_ZONE = "America/New_York"
SCOPE_TYPETAGS = [1, 2, 3]


def _facts(t: Tables) -> DataFrame:
    return t.click_summary_revkw


def _listed(spark: SparkSession, t: Tables) -> DataFrame:
    """The current keyword lists, checkpointed to the shared folder: the
    report reads them three times and the replay behind them is many
    stages, so they are computed once and read back."""
    from adpulse.session import work_dir
    work_dir(spark)
    return wt.keyword_weights(t.weight_submission).checkpoint(eager=True)


# --- weight sets -------------------------------------------------------------

def replace_weight_sets(spark: SparkSession, root: str) -> DataFrame:
    """Replays all submissions and returns each map's stored weight rows.

    The job's shared folder then holds the current rows, the snapshots of the
    rows that were replaced, and the keyword dictionary with ids for new texts.
    A replay writes the same tables; texts that the dictionary has keep their ids.
    """
    t = Tables(spark, root)
    store = TableStore(spark, job_folder(spark, "weight_sets", root))
    known = wt.known_keywords(t.click_summary_revkw)
    if (stored := store.read("keywords")) is not None:
        known = known.unionByName(stored.select("keyword_id", "keyword")).distinct()
    replayed = wt.replay(t.weight_submission, store=True)
    submitted = wt.encode_keywords(replayed["rows"], known)
    store.write("keywords", known.unionByName(submitted.select("keyword_id", "keyword")).distinct())
    store.write("weight_history", replayed["history"])
    store.write("weight_sets", replayed["current"])
    return store.read("weight_sets")


def weight_history(spark: SparkSession, root: str) -> DataFrame:
    """History snapshots written by the replay."""
    return wt.weight_history(Tables(spark, root).weight_submission)


def changed_weight_sets(spark: SparkSession, root: str) -> DataFrame:
    """Status of every weight-set submission."""
    return wt.changed_weight_sets(Tables(spark, root).weight_submission)


def assign_weight_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Weight ranges of every submitted row with a positive weight."""
    rows = wt.normalized_rows(Tables(spark, root).weight_submission)
    return wt.assign_weight_ranges(rows).select("submission_id", "pos", "weight_start", "weight_end")


def encode_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every submitted keyword text, known or new."""
    t = Tables(spark, root)
    return wt.encode_keywords(wt.normalized_rows(t.weight_submission),
                              wt.known_keywords(t.click_summary_revkw))


def list_keyword_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each map's current keywords in report order with previous weights."""
    return wt.keyword_weights(Tables(spark, root).weight_submission)


def keyword_lookup_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per map, its distinct current keywords as one URL-encoded string."""
    return wt.keyword_lookup_terms(wt.keyword_weights(Tables(spark, root).weight_submission))


# --- keyword facts -------------------------------------------------------------

def local_day_range(spark: SparkSession, root: str) -> DataFrame:
    """Keyword facts of December 2026 in New York time."""
    facts = kw.local_day_range(_facts(Tables(spark, root)), REPORT_START, REPORT_END, REPORT_ZONE)
    return facts.select(*kw.FACT_KEYS)


def scope_to_maps(spark: SparkSession, root: str) -> DataFrame:
    """Facts of type tags 1-3 in a master map with an odd id (the viewer's
    permitted maps among all requested ones)."""
    t = Tables(spark, root)
    maps = t.adgroup.select(F.explode("map_master_ids").alias("map_master_id")).filter(
        F.pmod("map_master_id", F.lit(2)) == 1).distinct()
    return kw.scope_to_maps(_facts(t), t.adgroup, maps, SCOPE_TYPETAGS).select(*kw.FACT_KEYS)


def attach_cpc_setting(spark: SparkSession, root: str) -> DataFrame:
    """Keyword facts of known ad groups with their CPC setting."""
    t = Tables(spark, root)
    return kw.attach_cpc_setting(_facts(t), t.adgroup).select(*kw.FACT_KEYS, "cpc")


def revenue_for_viewer(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of every keyword fact for admins and for others."""
    return kw.revenue_for_viewer(_facts(Tables(spark, root)))


def keyword_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Keyword fact sums per type tag and keyword, with a grand total."""
    return kw.keyword_rollup(_facts(Tables(spark, root)))


def keyword_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Keyword KPIs per type tag and keyword, with a grand total."""
    t = Tables(spark, root)
    return kw.keyword_kpis(kw.attach_cpc_setting(_facts(t), t.adgroup))


def percent_text(spark: SparkSession, root: str) -> DataFrame:
    """Click-through rates as whole-percent text per type tag and keyword."""
    t = Tables(spark, root)
    return kw.percent_text(kw.attach_cpc_setting(_facts(t), t.adgroup))


def densify_keyword_report(spark: SparkSession, root: str) -> DataFrame:
    """Per master map, its requested keywords over all facts, with a total."""
    t = Tables(spark, root)
    return kw.densify_keyword_report(kw.attach_cpc_setting(_facts(t), t.adgroup), t.adgroup, _listed(spark, t))


def keyword_performance(spark: SparkSession, root: str) -> DataFrame:
    """The whole keyword report for a non-admin viewer permitted every map,
    December 2026 in New York time, with percentage text and totals."""
    t = Tables(spark, root)
    facts = kw.local_day_range(_facts(t), REPORT_START, REPORT_END, REPORT_ZONE)
    return kw.densify_keyword_report(kw.attach_cpc_setting(facts, t.adgroup), t.adgroup, _listed(spark, t),
                                     admin=False, with_text=True)


# Reference SQL (DuckDB) for the fact-level keyword queries.
_FACTS = "(SELECT DISTINCT * FROM click_summary_revkw)"


LOCAL_DAY_RANGE_SQL = """
SELECT hour, adgroup_id, typetag_id, rev_keyword_id FROM {facts}
WHERE hour BETWEEN epoch(TIMESTAMPTZ '2026-12-01 00:00:00 America/New_York')
               AND epoch(TIMESTAMPTZ '2026-12-31 23:59:59 America/New_York')
""".format(facts=_FACTS)

SCOPE_TO_MAPS_SQL = f"""
SELECT hour, adgroup_id, typetag_id, rev_keyword_id FROM {_FACTS} f
WHERE typetag_id IN (1, 2, 3)
  AND adgroup_id IN (SELECT id FROM adgroup WHERE len(list_filter(map_master_ids, lambda x: x % 2 = 1)) > 0)
"""

ATTACH_CPC_SETTING_SQL = f"""
SELECT f.hour, f.adgroup_id, f.typetag_id, f.rev_keyword_id, g.cpc
FROM {_FACTS} f JOIN adgroup g ON g.id = f.adgroup_id
"""

REVENUE_FOR_VIEWER_SQL = f"""
SELECT hour, adgroup_id, typetag_id, rev_keyword_id,
       CAST(CASE WHEN revshare IS NOT NULL AND revshare <> 0
                 THEN round(CAST(revenue AS DECIMAL(38,10)) * 100 / revshare, 6) END AS DECIMAL(38,6))
         AS revenue_admin,
       revenue AS revenue_other
FROM {_FACTS}
"""

KEYWORD_ROLLUP_SQL = f"""
SELECT GROUPING(typetag_id, rev_keyword_id) <> 0 AS is_total, typetag_id, rev_keyword_id,
       CAST(sum(potential_clicks) AS BIGINT) AS potential_clicks,
       CAST(sum(clicks_cost) AS BIGINT) AS clicks_cost,
       CAST(sum(impressions_count) AS BIGINT) AS impressions_count,
       CAST(sum(clicks_landing) AS BIGINT) AS clicks_landing,
       CAST(sum(clicks_parked) AS BIGINT) AS clicks_parked,
       CAST(sum(clicks_revenue) AS BIGINT) AS clicks_revenue,
       CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(revenue_estimate) AS DECIMAL(38,4)) AS revenue_estimate,
       CAST(sum(cost) AS DECIMAL(38,4)) AS cost
FROM {_FACTS}
GROUP BY GROUPING SETS ((typetag_id, rev_keyword_id), ())
HAVING count(*) > 0
"""

_KPI_SUMS = f"""
SELECT GROUPING(typetag_id, rev_keyword_id) <> 0 AS is_total, typetag_id, rev_keyword_id,
       sum(potential_clicks) AS sp, sum(clicks_landing) AS sl, sum(clicks_parked) AS spk,
       sum(impressions_count) AS si, sum(clicks_revenue) AS sr, sum(clicks) AS sc,
       sum(coalesce(clicks, clicks_revenue)) AS sco, sum(revenue) AS rs,
       sum(clicks_cost) AS scost,
       count(*) FILTER (WHERE revenue_estimate > 0) AS ep,
       count(*) FILTER (WHERE revenue_estimate > 0 AND revenue IS NOT NULL) AS epc_ok,
       sum(coalesce(f.cost, g.cpc * potential_clicks)) AS cs
FROM {_FACTS} f JOIN adgroup g ON g.id = f.adgroup_id
GROUP BY GROUPING SETS ((typetag_id, rev_keyword_id), ())
HAVING count(*) > 0
"""

KEYWORD_KPIS_SQL = f"""
SELECT is_total, typetag_id, rev_keyword_id,
       CASE WHEN coalesce(sl, 0) = 0 THEN 0.0 ELSE spk / sl END AS lp_ctr,
       CASE WHEN coalesce(sp, 0) = 0 THEN 0.0 ELSE sco / sp END AS po_ctr,
       CASE WHEN coalesce(si, 0) = 0 THEN 0.0 ELSE sr / si END AS i_ctr,
       CAST(sc AS BIGINT) AS verified_clicks,
       CAST(round(rs, 2) AS DECIMAL(38,2)) AS verified_revenue,
       CAST(CASE WHEN ep = 0 THEN 100 ELSE round(CAST(epc_ok * 100 AS DECIMAL(38,10)) / ep, 0) END AS INTEGER)
         AS revenue_incomplete_pct,
       CASE WHEN coalesce(sc, 0) = 0 THEN 0.0 ELSE coalesce(CAST(rs AS DOUBLE), 0) / sc END AS rpc,
       CASE WHEN coalesce(sp, 0) = 0 THEN 0.0 ELSE coalesce(CAST(rs AS DOUBLE), 0) / sp END AS epc,
       CASE WHEN rs > 0 THEN CASE WHEN coalesce(sp, 0) = 0 OR coalesce(cs, 0) = 0 THEN NULL
                                  ELSE CAST(rs AS DOUBLE) / CAST(cs AS DOUBLE) END
            ELSE 0.0 END AS r_ratio
FROM ({_KPI_SUMS})
"""

PERCENT_TEXT_SQL = f"""
SELECT is_total, typetag_id, rev_keyword_id,
       CASE WHEN coalesce(sl, 0) = 0 THEN '0%'
            ELSE CAST(CAST(round(CAST(spk AS DECIMAL(38,10)) / sl, 2) * 100 AS BIGINT) AS VARCHAR) || '%' END
         AS lp_ctr_text,
       CASE WHEN coalesce(sp, 0) = 0 THEN '0%'
            ELSE CAST(CAST(round(CAST(sco AS DECIMAL(38,10)) / sp, 2) * 100 AS BIGINT) AS VARCHAR) || '%' END
         AS po_ctr_text,
       CASE WHEN coalesce(si, 0) = 0 THEN '0%'
            ELSE CAST(CAST(round(CAST(sr AS DECIMAL(38,10)) / si, 2) * 100 AS BIGINT) AS VARCHAR) || '%' END
         AS i_ctr_text
FROM ({_KPI_SUMS})
"""

ASSIGN_WEIGHT_RANGES_SQL = """
SELECT submission_id, pos,
       CAST(sum(weight) OVER w - weight + 1 AS BIGINT) AS weight_start,
       CAST(sum(weight) OVER w AS BIGINT) AS weight_end
FROM (SELECT DISTINCT submission_id, pos, weight FROM weight_submission WHERE weight > 0)
WINDOW w AS (PARTITION BY submission_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def keyword_weight_drift(spark: SparkSession, root: str) -> DataFrame:
    """Weight change per keyword at every replacement of a map's weight set."""
    return wt.keyword_weight_drift(Tables(spark, root).weight_submission)
