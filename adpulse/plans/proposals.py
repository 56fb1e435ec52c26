"""Proposals that people confirm: next weight sets, and ad groups for unmatched names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.fleet import DEFAULT_AS_OF
from adpulse.operators.name_suggestions import suggest_adgroups
from adpulse.operators.rebalancing import as_submissions, earnings_per_click, rebalanced_weights
from adpulse.operators.spend import adgroup_names
from adpulse.operators.weights import replace_weight_sets
from adpulse.plans.spend import resolve_adgroups
from adpulse.session import job_folder
from adpulse.sources.store import TableStore
from adpulse.sources.tables import Tables


def rebalance_keyword_weights(spark: SparkSession, root: str) -> DataFrame:
    """Proposes every map's next weight set and returns it beside the current one.

    The proposals are also stored as weight-set submissions (table `submissions`
    in the job's folder), ready to be applied like any other.
    """
    t = Tables(spark, root)
    store = TableStore(spark, job_folder(spark, "weight_proposals", root))
    current = replace_weight_sets(t.weight_submission)
    store.write("weights", rebalanced_weights(current, earnings_per_click(t.click_summary_revkw, t.adgroup)))
    proposed = store.read("weights")
    store.write("submissions", as_submissions(proposed, t.weight_submission, DEFAULT_AS_OF))
    return proposed


def suggest_adgroup_names(spark: SparkSession, root: str) -> DataFrame:
    """The most similar ad group for every uploaded name pair that matches none."""
    t = Tables(spark, root)
    unmatched = resolve_adgroups(spark, root).filter(F.col("adgroup_id").isNull())
    return suggest_adgroups(unmatched, adgroup_names(t.adgroup, t.account))
