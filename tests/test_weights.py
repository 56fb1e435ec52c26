"""Weight-set replay checked against a plain sequential replay in Python."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from adpulse.plans import keywords as plans
from tests.conftest import data_root


def sequential_replay(rows):
    """Apply submissions one by one, as a user of the maps would see it."""
    seen = {}
    for r in rows:
        seen[(r["submission_id"], r["pos"])] = r
    subs = {}
    for r in seen.values():
        subs.setdefault(r["submission_id"], []).append(r)
    order = sorted(subs, key=lambda s: (subs[s][0]["submitted_at"], s))
    stored, status, history = {}, {}, []
    for sid in order:
        items = sorted(subs[sid], key=lambda r: r["pos"])
        m = items[0]["map_master_id"]

        def key(r):
            t = r["revkw"].strip(" ")
            return ("" if t == "null" else t, r["typetag_id"], r["weight"], r["weight_locked"] or 0)
        kept = [r for r in items if r["weight"] != 0]
        if not kept:
            status[sid] = "rejected"
            continue
        proposal = Counter(key(r) for r in kept)
        if m in stored and Counter((x[6], x[5], x[2] - x[1] + 1, x[7]) for x in stored[m]) == proposal:
            status[sid] = "unchanged"
            continue
        status[sid] = "applied"
        new, start = [], 1
        for r in kept:
            k = key(r)
            new.append((m, start, start + r["weight"] - 1, sid, r["pos"], r["typetag_id"], k[0], k[3]))
            start += r["weight"]
        if m in stored:
            history += [(sid, items[0]["submitted_at"], *x[:3], x[5], x[6], x[7]) for x in stored[m]]
        stored[m] = new
    current = sorted(x for v in stored.values() for x in v)
    return status, current, sorted(history)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = data_root(request.param) if request.param != "odd" else data_root("odd")
    rows = pq.read_table(f"{root}/weight_submission.parquet").to_pylist()
    return root, sequential_replay(rows)


def test_status_matches_sequential_replay(spark, case):
    root, (status, _, _) = case
    got = {r.submission_id: r.status for r in plans.changed_weight_sets(spark, root).collect()}
    assert got == status


def test_current_sets_match_sequential_replay(spark, case):
    root, (_, current, _) = case
    got = sorted(tuple(r) for r in plans.replace_weight_sets(spark, root).collect())
    assert got == current


def test_history_matches_sequential_replay(spark, case):
    root, (_, _, history) = case
    got = sorted(tuple(r) for r in plans.weight_history(spark, root).collect())
    assert got == history


def test_ranges_tile_each_submission(spark, root):
    ranges = plans.assign_weight_ranges(spark, root).collect()
    by_sub = {}
    for r in ranges:
        by_sub.setdefault(r.submission_id, []).append((r.weight_start, r.weight_end))
    for spans in by_sub.values():
        spans.sort()
        assert spans[0][0] == 1
        for (a, b), (c, d) in zip(spans, spans[1:]):
            assert c == b + 1


def test_keyword_list_matches_sequential_replay(spark, case):
    root, (_, current, history) = case
    latest_by_map = {}
    for h in history:
        replaced_by, at, m = h[0], h[1], h[2]
        if m not in latest_by_map or (at, replaced_by) > latest_by_map[m][0]:
            latest_by_map[m] = ((at, replaced_by), [])
    for h in history:
        m = h[2]
        if latest_by_map[m][0] == (h[1], h[0]):
            latest_by_map[m][1].append(h)
    # Only the snapshot replaced by the map's current set counts.
    current_sub = {x[0]: x[3] for x in current}
    want = []
    by_map = {}
    for x in current:
        by_map.setdefault(x[0], []).append(x)
    for m, rows in by_map.items():
        snap = {}
        key, snap_rows = latest_by_map.get(m, (None, []))
        if key is not None and key[1] == current_sub[m]:
            for h in sorted(snap_rows, key=lambda h: h[3]):
                snap.setdefault((h[5], h[6]), h[4] - h[3] + 1)
        ordered = sorted(rows, key=lambda x: (x[5], -(x[2] - x[1] + 1), x[6].encode("utf-8"), x[1]))
        for i, x in enumerate(ordered, start=1):
            want.append((m, i, x[5], x[6], x[2] - x[1] + 1, x[7], snap.get((x[5], x[6]))))
    got = sorted(tuple(r) for r in plans.list_keyword_weights(spark, root).collect())
    assert got == sorted(want)


def test_lookup_terms_are_form_encoded(spark, root):
    from urllib.parse import quote
    listed = plans.list_keyword_weights(spark, root).collect()
    want = {}
    for r in sorted(listed, key=lambda r: (r.map_master_id, r.position)):
        terms = want.setdefault(r.map_master_id, [])
        if r.keyword not in terms:
            terms.append(r.keyword)
    encode = lambda s: quote(s, safe="-_.").replace("%20", "+")
    got = {r.map_master_id: r.terms for r in plans.keyword_lookup_terms(spark, root).collect()}
    assert got == {m: encode("\r\n".join(t)) for m, t in want.items()}


def test_known_keywords_keep_their_ids(spark, root):
    import pyarrow.parquet as pq
    known = {}
    for f in pq.read_table(f"{root}/click_summary_revkw.parquet").to_pylist():
        if f["rev_keyword"] is not None:
            known[f["rev_keyword"]] = min(known.get(f["rev_keyword"], f["rev_keyword_id"]), f["rev_keyword_id"])
    rows = plans.encode_keywords(spark, root).collect()
    ids = [r.keyword_id for r in rows]
    assert len(ids) == len(set(ids))
    top = max(known.values())
    for r in rows:
        if r.keyword in known:
            assert (r.keyword_id, r.is_new) == (known[r.keyword], False)
        else:
            assert r.is_new and r.keyword_id > top


def test_weight_drift_matches_sequential_replay(spark, case):
    root, (_, current, history) = case
    rows = pq.read_table(f"{root}/weight_submission.parquet").to_pylist()
    status, _, _ = sequential_replay(rows)
    subs = {}
    for r in {(x["submission_id"], x["pos"]): x for x in rows}.values():
        subs.setdefault(r["submission_id"], []).append(r)
    order = sorted(subs, key=lambda s: (subs[s][0]["submitted_at"], s))
    last = {}
    want = set()

    def totals(sid):
        t = {}
        for r in subs[sid]:
            if r["weight"] > 0:
                k = r["revkw"].strip(" ")
                k = "" if k == "null" else k
                t[(r["typetag_id"], k)] = t.get((r["typetag_id"], k), 0) + r["weight"]
        return t
    for sid in order:
        if status[sid] != "applied":
            continue
        m = subs[sid][0]["map_master_id"]
        if m in last:
            old, new = totals(last[m]), totals(sid)
            for key in set(old) | set(new):
                o, n = old.get(key, 0), new.get(key, 0)
                want.add((sid, m, subs[sid][0]["submitted_at"], key[0], key[1], o, n, n - o))
        last[m] = sid
    got = {tuple(r) for r in plans.keyword_weight_drift(spark, root).collect()}
    assert got == want
