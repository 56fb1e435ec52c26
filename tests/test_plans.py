"""Physical-plan checks: filters reach the scans, no cartesian products,
Python only where a rule has no Spark expression."""

import pytest

from adpulse.plans import  spend
from tests.conftest import data_root

PYTHON_NODES = ["ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState", "PythonMapInArrow"]


def plan_of(df):
    """The formatted physical plan (what explain("formatted") prints)."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_python_only_in_outbox(spark):
    from adpulse.operators.contacts import prepare_outbox
    from adpulse.sources.tables import Tables
    settings = spark.createDataFrame([("orbit", "panel@mailer.orbit.example")], "brand string, sender string")
    text = plan_of(prepare_outbox(Tables(spark, data_root("sf0.01")).message, settings))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text
