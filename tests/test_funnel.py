from decimal import Decimal


def test_display_host_examples(spark):
    from adpulse.functions.scalars import display_host
    df = spark.createDataFrame(
        [("WWW.Example.com/Shoes",), (None,), ("http://a.com/x",), ("/abc",), ("wwwx.a.com",)],
        "u string")
    got = [r[0] for r in df.select(display_host("u")).collect()]
    assert got == ["example.com", "", "http:", "/abc", "wwwx.a.com"]


def test_upsert_reads_each_side_once(spark):
    from adpulse.operators.restatement import upsert_by_key
    stored = spark.createDataFrame([(1, None, 10), (1, "a", 11), (2, "a", 12)], "hour long, host string, clicks long")
    batch = spark.createDataFrame([(1, None, 20), (3, "a", 21)], "hour long, host string, clicks long")
    merged = upsert_by_key(stored, batch, ["hour", "host"])
    assert sorted(map(tuple, merged.collect()), key=repr) == [(1, "a", 11), (1, None, 20), (2, "a", 12), (3, "a", 21)]
    assert merged._jdf.queryExecution().sparkPlan().toString().count("Scan ExistingRDD") == 2
