"""Keyword KPIs, percent text and the densified report on small facts."""

from decimal import Decimal


def fact(hour, adgroup, tag, kw_id, text, potential=0, cost_clicks=0, impressions=0, landing=0, parked=0,
         rev_clicks=0, clicks=None, revenue=None, revshare=None, estimate="0", cost=None):
    dec = lambda v: None if v is None else Decimal(str(v))
    return (hour, adgroup, tag, kw_id, text, potential, cost_clicks, impressions, landing, parked, rev_clicks,
            clicks, dec(revenue), dec(revshare), dec(estimate), dec(cost))


def test_rollup_total_equals_sum_of_leaves(spark, root):
    from adpulse.plans import keywords as plans
    rows = plans.keyword_rollup(spark, root).collect()
    total = [r for r in rows if r.is_total][0]
    leaves = [r for r in rows if not r.is_total]
    for m in ["potential_clicks", "clicks_cost", "impressions_count", "clicks_landing", "clicks_parked",
              "clicks_revenue", "revenue_estimate"]:
        assert getattr(total, m) == sum(getattr(r, m) for r in leaves)


def brute_report(root, listed, bounds=None):
    """The keyword report computed row by row in Python."""
    from decimal import ROUND_HALF_UP

    import pyarrow.parquet as pq
    facts = {}
    for f in pq.read_table(f"{root}/click_summary_revkw.parquet").to_pylist():
        facts[(f["hour"], f["adgroup_id"], f["typetag_id"], f["rev_keyword_id"])] = f
    groups = {g["id"]: g for g in pq.read_table(f"{root}/adgroup.parquet").to_pylist()}
    facts = [f for f in facts.values() if f["adgroup_id"] in groups
             and (bounds is None or bounds[0] <= f["hour"] <= bounds[1])]

    def text(f):
        return "{{costkw}}" if f["rev_keyword_id"] == 0 else f["rev_keyword"]

    def ratio(a, b):
        return 0.0 if not b else float(a or 0) / float(b)

    def half_up(n, d):
        return int((Decimal(n) * 100 / Decimal(d)).quantize(Decimal(1), ROUND_HALF_UP))

    def kpis(rows):
        s = lambda k: sum(r[k] for r in rows)
        clicks = [r["clicks"] for r in rows if r["clicks"] is not None]
        rev = [r["revenue"] for r in rows if r["revenue"] is not None]
        sr = sum(rev) if rev else None
        cpc = lambda r: groups[r["adgroup_id"]]["cpc"]
        costs = [r["cost"] if r["cost"] is not None else (cpc(r) * r["potential_clicks"] if cpc(r) is not None
                 else None) for r in rows]
        costs = [c for c in costs if c is not None]
        sc = sum(costs) if costs else None
        pos = [r for r in rows if r["revenue_estimate"] > 0]
        comp = 100 if not pos else half_up(sum(1 for r in pos if r["revenue"] is not None), len(pos))
        sp = s("potential_clicks")
        if sr is not None and sr > 0:
            rr = None if (not sp or not sc) else float(sr) / float(sc)
        else:
            rr = 0.0
        return (sp, sum(clicks) if clicks else None,
                None if sr is None else sr.quantize(Decimal("0.01"), ROUND_HALF_UP),
                ratio(s("clicks_parked"), s("clicks_landing")),
                ratio(sum(r["clicks"] if r["clicks"] is not None else r["clicks_revenue"] for r in rows), sp),
                ratio(s("clicks_revenue"), s("impressions_count")), comp,
                ratio(sr, sum(clicks) if clicks else None), ratio(sr, sp), rr,
                bool(s("clicks_cost") > 0 and comp < 100))

    out = []
    by_map = {}
    for r in listed:
        by_map.setdefault(r.map_master_id, []).append(r)
    for m, reqs in by_map.items():
        tags = {r.typetag_id for r in reqs}
        fm = [f for f in facts if m in groups[f["adgroup_id"]]["map_master_ids"] and f["typetag_id"] in tags]
        if not fm:
            continue
        for r in reqs:
            sel = [f for f in fm if f["typetag_id"] == r.typetag_id and text(f) == r.keyword]
            vals = kpis(sel) if sel else (0, 0, Decimal("0.00"), 0.0, 0.0, 0.0, 100, 0.0, 0.0, 0.0, False)
            out.append((m, r.position, False, r.typetag_id, r.keyword, *vals))
        out.append((m, len(reqs) + 1, True, None, None, *kpis(fm)))
    return out


def _norm(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_densified_report_matches_row_by_row(spark, root):
    from adpulse.plans import keywords as plans
    listed = plans.list_keyword_weights(spark, root).collect()
    got = [tuple(r) for r in plans.densify_keyword_report(spark, root).collect()]
    assert _norm(got) == _norm(brute_report(root, listed))
