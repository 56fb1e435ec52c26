"""The Spark spend import against the file-by-file Python import."""

import pyarrow.parquet as pq
import pytest

from adpulse.operators import spend as ops
from adpulse.sources.tables import Tables
from tests.conftest import data_root
from tests.spend_by_file import import_files


def _round(v):
    return round(v, 9) if isinstance(v, float) else v


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def both(request, spark):
    root = data_root(request.param)
    read = lambda n: pq.read_table(f"{root}/{n}.parquet").to_pylist()
    lines = {(r["file_id"], r["line_no"]): r for r in read("cost_report_line")}
    want = import_files(list(lines.values()), read("adgroup"), read("account"))
    t = Tables(spark, root)
    got = ops.import_all(t.cost_report_line, t.adgroup, t.account)
    yield want, got


def test_manifest(both):
    want, got = both
    rows = {r.file_id: (r.account_id, r.vendor, r.status, list(r.reasons), r.format, r.guessed, r.min_date,
                        r.max_date) for r in got["manifest"].collect()}
    assert rows == {k: (v[0], v[1], v[2], v[3], v[4], v[5], v[6], v[7]) for k, v in want["manifest"].items()}


def test_cost_rows(both):
    want, got = both
    rows = sorted((tuple(_round(x) for x in r) for r in got["cost"].collect()), key=repr)
    assert rows == sorted((tuple(_round(x) for x in r) for r in want["cost"]), key=repr)


def test_invalid_dates(both):
    want, got = both
    rows = sorted(tuple(r) for r in ops.invalid_date_rows(got["dated"]).collect())
    assert rows == sorted(want["invalid"])


def test_unmapped_pairs_and_sample(both):
    want, got = both
    rows = {(r.file_id, r.campaign_name, r.adgroup_name): r.first_line_no for r in got["unmapped"].collect()}
    assert rows == want["unmapped"]
    sample = ops.unmapped_sample(got["unmapped"]).collect()
    by_file = {}
    for (f, c, a), line in want["unmapped"].items():
        by_file.setdefault(f, []).append((line, c, a))
    expect = set()
    for f, pairs in by_file.items():
        pairs.sort(key=lambda p: (p[0], p[1].encode(), p[2].encode()))
        for i, (_, c, a) in enumerate(pairs[:30], start=1):
            expect.add((f, i, c, a, len(pairs) > 30))
    assert {tuple(r) for r in sample} == expect


def test_date_spans_and_queue(both):
    want, got = both
    spans = {r.file_id: (r.min_date, r.max_date, list(r.dates)) for r in ops.date_span(got["dated"], got["accepted"]).collect()}
    days = {}
    for row in want["cost"]:
        days.setdefault(row[0], set()).add(row[2])
    assert spans == {f: (min(d), max(d), sorted(d)) for f, d in days.items()}
    queue = {r.date for r in ops.enqueue_dates(got["cost"].sparkSession.createDataFrame([], "date long"),
                                                got["cost"].select(got["cost"].date_epoch.alias("date"))).collect()}
    assert queue == {row[3] for row in want["cost"]}
