"""Spend import: parsing, date formats, numbers, scores and verdicts on small
uploads built here (made-up report lines in the vendors' layouts)."""

import datetime as dt
from decimal import Decimal

import pytest

from adpulse.operators import spend as ops
from adpulse.schemas import ACCOUNT, ADGROUP, COST_REPORT_LINE
from adpulse.sources.report_csv import read_report_csv


def lines(spark, files):
    """files: {file_id: (vendor, zone, named_format, [text, ...])}"""
    rows = []
    for fid, (vendor, zone, fmt, texts) in files.items():
        rows += [(fid, i + 1, t, 100, vendor, zone, fmt) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COST_REPORT_LINE)


def bing(dates, extra=None):
    body = [f"{d},Camp A,Group 1,1.00,5,2,10" for d in dates]
    return ["﻿Report title\r", "", "Gregorian date,Campaign name,Ad group,Spend,Quality score,Clicks,Impressions\r",
            *body, *(extra or []), "Total,,,9.99,,,", "Footer line"]


def run(spark, files):
    adgroup = spark.createDataFrame([], ADGROUP)
    account = spark.createDataFrame([], ACCOUNT)
    return ops.import_all(lines(spark, files), adgroup, account)


@pytest.mark.parametrize("dates,fmt,guessed", [
    (["2015-05-01", "2015-05-02"], "Y-m-d", False),
    (["5/1/2015", "5/2/2015"], "n/j/Y", False),
    (["30/04/15", "01/05/15"], "d/m/y", False),
    (["04/30/2015", "05/01/2015"], "m/d/Y", False),
    (["01/05/2015", "01/06/2015"], "m/d/Y", False),
    (["01/02/2015", "02/03/2015"], "m/d/Y", True),
    (["2015-05-01"], "Y-m-d", True),
])
def test_date_format_cases(spark, dates, fmt, guessed):
    r = run(spark, {1: ("bing", None, None, bing(dates))})
    row = r["formats"].collect()[0]
    assert (row.format, row.guessed) == (fmt, guessed)


def test_named_format_wins_and_dates_are_checked(spark):
    r = run(spark, {1: ("bing", "America/Vancouver", "Y-m-d", bing(["2015-05-01", "2015-02-30"]))})
    f = r["formats"].collect()[0]
    assert (f.format, f.guessed) == ("Y-m-d", False)
    bad = [x.date for x in ops.invalid_date_rows(r["dated"]).collect()]
    assert bad == ["2015-02-30"]
    m = r["manifest"].collect()[0]
    assert (m.status, m.reasons) == ("rejected", ["bad_date"])


def test_local_midnight_epochs(spark):
    r = run(spark, {1: ("bing", None, None, bing(["2015-05-01", "2015-05-02"])),
                    2: ("bing", "America/Vancouver", None, bing(["2015-05-01", "2015-05-02"]))})
    got = {(x.file_id, x.date): x.date_epoch for x in ops.report_date_to_epoch(r["dated"]).collect()}
    assert got[(1, dt.date(2015, 5, 1))] == 1430438400
    assert got[(2, dt.date(2015, 5, 1))] == 1430463600


def test_rollup_sums_and_weighted_score(spark):
    texts = ["Gregorian date,Campaign name,Ad group,Spend,Quality score,Clicks,Impressions",
             "2015-05-01,A - B,C,0.04,6,1,5", "2015-05-01,A - B,C,0.10,8,3,10",
             "2015-05-02,A - B,C,\"1,234.50\",0,,--"]
    r = run(spark, {1: ("bing", None, None, texts)})
    got = {x.date: x for x in r["rollup"].collect()}
    a = got[dt.date(2015, 5, 1)]
    assert (a.cost, a.clicks, a.impressions, a.qs) == (Decimal("0.1400"), 4, 15, 7.5)
    b = got[dt.date(2015, 5, 2)]
    assert (b.cost, b.clicks, b.impressions, b.qs) == (Decimal("1234.5000"), None, None, None)
    assert a.campaign_name == "A - B"


def test_csv_quotes_separators_and_repeated_headers(spark):
    texts = ["title only", "Day;Campaign;Ad group;Cost;Cost", '2015-05-01;"x;y";" g ""q""";1;2',
             "2015-05-02;c"]
    cells = read_report_csv(lines(spark, {1: ("adwords", None, None, texts)})).orderBy("line_no").collect()
    assert dict(cells[0].cells) == {"Day": "2015-05-01", "Campaign": "x;y", "Ad group": 'g "q"', "Cost": "2"}
    assert dict(cells[1].cells) == {"Day": "2015-05-02", "Campaign": "c"}


def test_header_needs_few_empty_cells(spark):
    texts = ["Account,418615,,,,,,,,", "Day,Cost,Campaign,Ad group", "2015-05-01,1,c,g"]
    cells = read_report_csv(lines(spark, {1: ("adwords", None, None, texts)})).collect()
    assert [(c.line_no, dict(c.cells)["Cost"]) for c in cells] == [(3, "1")]


def test_verdict_reasons(spark):
    r = run(spark, {
        1: ("bing", None, None, bing(["2015-05-01", "2015-05-02"])),
        2: ("gemini", None, None, bing(["2015-05-01"])),
        3: ("adwords", None, None, ["Day,Campaign,Clicks", "2015-05-01,c,1"]),
        4: ("bing", None, None, bing(["2015-05-01", "2015-05-02"], ["2015-05-03,Camp A,Group 1,abc,5,2,10"])),
        5: ("bing", None, None, ["nothing here"]),
    })
    got = {m.file_id: (m.status, m.reasons) for m in r["manifest"].collect()}
    assert got[1] == ("accepted", [])
    assert got[2] == ("rejected", ["unknown_vendor", "no_rows"])
    assert got[3] == ("rejected", ["missing_columns"])
    assert got[4] == ("rejected", ["bad_number"])
    assert got[5] == ("rejected", ["no_header", "missing_columns", "no_rows"])
    missing = {m.file_id: m.missing for m in r["missing"].collect()}
    assert missing == {3: ["adgroup_name", "cost"], 5: ["date", "campaign_name", "adgroup_name", "cost"]}
    assert {x.file_id for x in r["cost"].collect()} == {1}


def test_names_resolve_current_before_alias(spark):
    account = spark.createDataFrame([(1, 1, "bing", "n", None, None, None, "f", "l", 1, "s",
                                      [(10, 10, "d.com", None)])], ACCOUNT)
    adgroup = spark.createDataFrame([
        (5, 10, "A - B", "C", [], None, []),
        (4, 10, "Old", "C", [("A - B", "C")], None, []),
        (3, 10, "X", "Y", [("A - B", "Kids ")], None, []),
    ], ADGROUP)
    names = ops.adgroup_names(adgroup, account)
    pairs = spark.createDataFrame([(1, "A - B", "C"), (1, "A - B", "Kids"), (1, "a - b", "c")],
                                  "account_id long, campaign_name string, adgroup_name string")
    got = {(r.campaign_name, r.adgroup_name): r.adgroup_id for r in ops.resolve_adgroups(pairs, names).collect()}
    assert got == {("A - B", "C"): 5, ("A - B", "Kids"): 3, ("a - b", "c"): None}


def test_latest_upload_wins_in_summary(spark):
    schema = ("account_id long, date date, campaign_name string, adgroup_name string, file_id long, "
              "cost decimal(18,4), clicks long, impressions long, qs double")
    d = dt.date(2015, 5, 1)
    old = spark.createDataFrame([(1, d, "c", "g", 1, Decimal("1"), 1, 1, None)], schema)
    new = spark.createDataFrame([(1, d, "c", "g", 2, Decimal("2"), 2, 2, None)], schema)
    out = ops.latest_per_key(old.unionByName(new)).collect()
    assert [(r.file_id, r.cost) for r in out] == [(2, Decimal("2.0000"))]
    again = ops.latest_per_key(new.unionByName(old).unionByName(new)).collect()
    assert [(r.file_id, r.cost) for r in again] == [(2, Decimal("2.0000"))]


def test_case_blind_matching_and_first_score(spark):
    account = spark.createDataFrame([(1, 1, "bing", "n", None, None, None, "f", "l", 1, "s",
                                      [(10, 10, "d.com", None)])], ACCOUNT)
    adgroup = spark.createDataFrame([(5, 10, "Camp", "Kids ", [], None, [])], ADGROUP)
    pairs = spark.createDataFrame([(1, "camp", "KIDS")], "account_id long, campaign_name string, adgroup_name string")
    names = ops.adgroup_names(adgroup, account)
    assert ops.resolve_adgroups(pairs, names).collect()[0].adgroup_id is None
    assert ops.resolve_adgroups(pairs, names, case_blind=True).collect()[0].adgroup_id == 5
    texts = ["Gregorian date,Campaign name,Ad group,Spend,Quality score,Clicks,Impressions",
             "2015-05-01,A,C,0.04,6,1,5", "2015-05-01,A,C,0.10,8,3,10"]
    r = run(spark, {1: ("bing", None, None, texts)})
    assert ops.daily_cost_rollup(r["dated"], qs_mode="first").collect()[0].qs == 6.0
