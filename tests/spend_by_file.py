"""The spend import computed file by file in plain Python, as an independent
check of the Spark jobs (same rules, written the straightforward way)."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from zoneinfo import ZoneInfo

HEADERS = {
    "bing": {"date": "Gregorian date", "campaign_name": "Campaign name", "adgroup_name": "Ad group",
             "cost": "Spend", "qs": "Quality score", "clicks": "Clicks", "impressions": "Impressions"},
    "adwords": {"date": "Day", "campaign_name": "Campaign", "adgroup_name": "Ad group", "cost": "Cost",
                "qs": "Quality score", "clicks": "Clicks", "impressions": "Impressions"},
}
WS = " \t\n\r\x0b\x0c"


def strip(s):
    return s.strip(WS) if s is not None else None


def outside_quotes(line):
    return re.sub(r'"[^"]*("|$)', "", line)


def split(line, sep):
    fields = next(csv.reader([line], delimiter=sep, quotechar='"', doublequote=True, strict=False))
    return fields


def parse_file(lines):
    lines = [(n, re.sub("\r+$", "", re.sub("^\ufeff", "", t))) for n, t in sorted(lines)]
    counts = [sum(outside_quotes(t).count(s) for _, t in lines) for s in [",", "\t", ";"]]
    sep = [",", "\t", ";"][max(range(3), key=lambda i: (counts[i], -i))]
    parsed = [(n, split(t, sep)) for n, t in lines]
    parsed = [(n, f) for n, f in parsed if len(f) >= 2]
    header, out = None, []
    for n, f in parsed:
        if header is None:
            if sum(1 for c in f if strip(c) in ("", "0")) <= 4:
                header = (n, [strip(c) for c in f])
            continue
        cells = {}
        for i in range(min(len(header[1]), len(f))):
            cells[header[1][i]] = strip(f[i])
        out.append((n, cells))
    return header, out


def number(text, kind):
    if text is None:
        return None, False
    t = text.replace(",", "")
    if t in ("", "--"):
        return None, False
    try:
        if kind == "decimal":
            v = Decimal(t)
            if not v.is_finite():
                raise InvalidOperation
            return v.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP), False
        if not re.fullmatch(r"[+-]?\d+", t.strip(" ")):
            return None, True
        return int(t), False
    except InvalidOperation:
        return None, True


def infer(dates):
    rows = []
    for d in dates:
        m = re.search(r"([0-9]+)([^0-9])([0-9]+)[^0-9]([0-9]+)", d)
        if m:
            rows.append(m.groups())
    if not rows:
        return None, None
    sep = rows[-1][1]
    parts = [[r[0] for r in rows], [r[2] for r in rows], [r[3] for r in rows]]
    nums = [[int(x) for x in p] for p in parts]
    years = [i for i in range(3) if len(parts[i][0]) == 4]
    roles = [None, None, None]
    if len(years) == 1:
        roles[years[0]] = "year"
    months = [i for i in range(3) if roles[i] is None and max(nums[i]) == min(nums[i]) and nums[i][-1] <= 12]
    if len(months) == 1:
        roles[months[0]] = "month"

    def complete(r):
        r = list(r)
        known = [x for x in r if x]
        if len(known) == 2:
            missing = [x for x in ("day", "month", "year") if x not in known][0]
            r = [x or missing for x in r]
        ok = all(r) and len(set(r)) == 3
        return r, ok
    first, ok1 = complete(roles)
    r2 = list(roles)
    nd = [len(set(n)) for n in nums]
    for i in range(3):
        if r2[i] is None and all(nd[i] > nd[j] for j in range(3) if j != i):
            r2[i] = "day"
    for i in range(3):
        if r2[i] is None and max(nums[i]) > 12:
            r2[i] = "day" if max(nums[i]) - min(nums[i]) > 1 else "year"
    second, ok2 = complete(r2)
    final = first if ok1 else second if ok2 else None
    if final is None:
        fb = "Y-m-d" if len(parts[0][0]) == 4 else "m/d/Y" if sep == "/" else "d-m-Y"
        return fb, True
    letters = []
    for i, role in enumerate(final):
        if role == "year":
            letters.append("Y" if any(len(x) == 4 for x in parts[i]) else "y")
        elif role == "month":
            letters.append("n" if any(len(x) == 1 for x in parts[i]) else "m")
        else:
            letters.append("j" if any(len(x) == 1 for x in parts[i]) else "d")
    return sep.join(letters), False


def parse_date(text, fmt):
    pattern = ""
    order = []
    for ch in fmt:
        if ch == "Y":
            pattern += "([0-9]{4})"
        elif ch in "ymd":
            pattern += "([0-9]{2})"
        elif ch in "nj":
            pattern += "([0-9]{1,2})"
        else:
            pattern += re.escape(ch)
            continue
        order.append(ch)
    m = re.fullmatch(pattern, strip(text))
    if not m:
        return None
    vals = dict(zip(order, m.groups()))
    y = vals.get("Y") or vals.get("y")
    mo = vals.get("m") or vals.get("n")
    d = vals.get("d") or vals.get("j")
    if y is None or mo is None or d is None:
        return None
    year = int(y)
    if len(y) == 2:
        year += 1900 if year >= 70 else 2000
    try:
        return dt.date(year, int(mo), int(d))
    except ValueError:
        return None


def import_files(line_rows, adgroups, accounts):
    """line_rows: dicts of cost_report_line. Returns dict of outputs."""
    files = {}
    for r in line_rows:
        files.setdefault(r["file_id"], {})[r["line_no"]] = r
    names = {}
    for a in accounts:
        for s in a["stories"] or []:
            names.setdefault(s["account_story_id"], a["id"])
    candidates = {}
    for g in adgroups:
        acc = names.get(g["account_story_id"])
        if acc is None:
            continue
        pairs = [(g["campaign_name"], g["adgroup_name"], True)] + [
            (al["campaign_name"], al["adgroup_name"], False) for al in g["aliases"] or []]
        for c, a, current in pairs:
            key = (acc, strip(c), strip(a))
            cand = (not current, g["id"])
            candidates[key] = min(candidates.get(key, cand), cand)

    manifest, cost, formats, invalid, unmapped = {}, [], {}, [], {}
    for fid, by_line in files.items():
        rec = next(iter(by_line.values()))
        vendor, zone, named = rec["account_type"], rec["account_timezone"], rec["date_format"]
        header, rows = parse_file([(n, r["text"]) for n, r in by_line.items()])
        reasons = []
        known = vendor in HEADERS
        if not known:
            reasons.append("unknown_vendor")
        if header is None:
            reasons.append("no_header")
        if known:
            present = header[1] if header else []
            if any(HEADERS[vendor][c] not in present for c in ["date", "campaign_name", "adgroup_name", "cost"]):
                reasons.append("missing_columns")
        norm = []
        if known and header is not None:
            first = header[1][0]
            for n, cells in rows:
                v = cells.get(first)
                if v is None or not re.match(r"[0-9]", strip(v)):
                    continue
                h = HEADERS[vendor]
                rowv = {k: cells.get(h[k]) for k in ["date", "campaign_name", "adgroup_name"]}
                bad = False
                for k, kind in [("cost", "decimal"), ("qs", "int"), ("clicks", "int"), ("impressions", "int")]:
                    rowv[k], b = number(cells.get(h[k]), kind)
                    bad = bad or b
                rowv["bad"], rowv["line_no"] = bad, n
                norm.append(rowv)
        if any(r["bad"] for r in norm):
            reasons.append("bad_number")
        digit_rows = [r for r in norm if r["date"] is not None and re.match(r"[0-9]", strip(r["date"]))]
        fmt, guessed = infer([strip(r["date"]) for r in digit_rows])
        if named is not None:
            fmt, guessed = named, False
        if fmt is not None:
            formats[fid] = (fmt, guessed)
        valid = []
        for r in digit_rows:
            d = parse_date(r["date"], fmt)
            if d is None:
                invalid.append((fid, r["line_no"], r["date"]))
            else:
                valid.append((r, d))
        if len(valid) < len(digit_rows):
            reasons.append("bad_date")
        if not valid:
            reasons.append("no_rows")
        accepted = not reasons
        days = [d for _, d in valid]
        manifest[fid] = (rec["account_id"], vendor, "accepted" if accepted else "rejected", reasons,
                         fmt, guessed, min(days) if accepted else None, max(days) if accepted else None)
        for r, d in valid:
            key = (rec["account_id"], strip(r["campaign_name"]), strip(r["adgroup_name"]))
            if r["campaign_name"] is None or r["adgroup_name"] is None or key not in candidates:
                pair = (fid, r["campaign_name"], r["adgroup_name"])
                unmapped[pair] = min(unmapped.get(pair, r["line_no"]), r["line_no"])
        if not accepted:
            continue
        groups = {}
        for r, d in valid:
            groups.setdefault((d, r["campaign_name"], r["adgroup_name"]), []).append(r)
        tz = ZoneInfo(zone or "UTC")
        for (d, c, a), rs in groups.items():
            def total(k):
                vals = [x[k] for x in rs if x[k] is not None]
                return sum(vals) if vals else None
            num = den = 0
            for x in rs:
                if x["qs"] in (None, 0):
                    continue
                w = max(x["clicks"], 1) if x["clicks"] is not None else (
                    x["impressions"] if x["impressions"] is not None else 1)
                num += w * x["qs"]
                den += w
            epoch = int(dt.datetime.combine(d, dt.time(0), tz).timestamp())
            hit = candidates.get((rec["account_id"], strip(c), strip(a)))
            cost.append((fid, rec["account_id"], d, epoch, c, a, hit[1] if hit else None, total("cost"),
                         total("clicks"), total("impressions"), num / den if den else None))
    return {"manifest": manifest, "cost": cost, "formats": formats, "invalid": invalid, "unmapped": unmapped}
