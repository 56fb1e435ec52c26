"""Behaviour that must not depend on data size, partitioning or the order of runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.operators import spend
from adpulse.plans import spend as spend_jobs
from adpulse.sources.report_csv import split_fields
from adpulse.sources.tables import Tables


def test_quoted_fields(spark):
    lines = ['a,"b,c",""', '"say ""hi""",,', 'x', "", ",".join(['"1,5"'] * 20_000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    found = [r.f for r in df.select("i", split_fields(F.col("t"), F.lit(",")).alias("f")).orderBy("i").collect()]
    assert found == [["a", "b,c", ""], ['say "hi"', "", ""], ["x"], [""], ["1,5"] * 20_000]


def test_whole_numbers_with_decimals(spark):
    df = spark.createDataFrame([("12.0",), ("12.5",), ("7",), ("x",)], "t string")
    assert [r[0] for r in df.select(spend._number(F.col("t"), "long")).collect()] == [12, None, 7, None]


def test_score_weights(spark):
    """Without clicks a row weighs its impressions, also when these are 0."""
    day = dt.date(2026, 12, 1)
    rows = [(1, n, True, day, "c", "a", 1, 0, None, qs, None, shown) for n, (qs, shown) in enumerate([(4, 0), (8, 2)])]
    rows.append((1, 9, True, day, "c", "b", 1, 0, None, 5, None, 0))
    dated = spark.createDataFrame(rows, "file_id long, line_no int, valid_date boolean, date_value date, "
                                  "campaign_name string, adgroup_name string, account_id long, date_epoch long, "
                                  "cost decimal(18,4), qs int, clicks long, impressions long")
    assert {r.adgroup_name: r.qs for r in spend.daily_cost_rollup(dated).collect()} == {"a": 8.0, "b": None}


def test_import_tables(spark, odd_root):
    """A first and a second run give the same summary with one row per key, the
    quarantine holds every raw line of rejected files, and no cached table is left."""
    runs = [sorted(map(tuple, spend_jobs.write_cost_tables(spark, odd_root).collect()), key=str) for _ in range(2)]
    assert runs[0] == runs[1] and len({r[:4] for r in runs[0]}) == len(runs[0])
    rejected = {r.file_id for r in spend_jobs.import_manifest(spark, odd_root).filter("status = 'rejected'").collect()}
    raw = Tables(spark, odd_root).cost_report_line.filter(F.col("file_id").isin(*rejected))
    kept = spend_jobs.quarantine_uploads(spark, odd_root)
    assert rejected and sorted((r.file_id, r.line_no, r.text) for r in kept.collect()) == sorted(
        (r.file_id, r.line_no, r.text) for r in raw.collect())
    spend_jobs.infer_date_format(spark, odd_root).collect()
    assert not spark.sparkContext._jsc.getPersistentRDDs()
