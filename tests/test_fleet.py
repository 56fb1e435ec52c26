"""Hand-worked fleet cases and order numbering."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq

from adpulse.operators import fleet as ops
from adpulse.plans import fleet as plans
from adpulse.schemas import DEVICE, DEVICE_EVENT
from tests.conftest import data_root

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def ago(minutes=0, seconds=0):
    return NOW - dt.timedelta(minutes=minutes, seconds=seconds)


def device_row(id_, **kw):
    row = {f.name: None for f in DEVICE.fields}
    row.update(id=id_, status=1, verified=1, command_bit=0, shell_shock_patch=0, identities=[])
    row.update(kw)
    return tuple(row[f.name] for f in DEVICE.fields)


def test_ready_device_status_by_call_ages(spark):
    rows = [device_row(i, state="Ready", date_lastcall_in=ago(a), date_lastcall_out=ago(b))
            for i, (a, b) in enumerate([(10, 1), (6, 12), (6, 1), (5, 11)], start=1)]
    got = {r.id: (r.status_id, r.status_name) for r in
           ops.device_status(spark.createDataFrame(rows, DEVICE)).collect()}
    assert got == {1: (3, "Down"), 2: (5, "VPN Issues"), 3: (4, "Down"), 4: (13, "Ready")}


def test_status_rules_in_order(spark):
    rows = [
        device_row(1, command_bit=1, state="Lost"),
        device_row(2, verified=0, state="Ready"),
        device_row(3, state="Activated", pi_id=1, psu_id=1, sd_id=1, cable_id=None),
        device_row(4, state="Activated", pi_id=1, psu_id=1, sd_id=1, cable_id=1),
        device_row(5, state="Ready", date_lastcall_in=ago(1), date_lastcall_out=ago(1),
                   lead_ip_address=1, ip_lastcall=2),
        device_row(6, state=""),
        device_row(7, state=None),
        device_row(8, state="Collections"),
    ]
    got = {r.id: r.status_id for r in ops.device_status(spark.createDataFrame(rows, DEVICE)).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 8, 5: 7, 6: 18, 7: 18, 8: 16}


def test_downtime_and_uptime(spark):
    rows = [
        device_row(1, date_lastcall_out=ago(90), date_lastcall_in=ago(300)),
        device_row(2, date_shipped=ago(5000), date_activated=ago(seconds=2400), callcount_in=9),
        device_row(3, date_shipped=ago(5000), date_activated=ago(seconds=2400), callcount_in=12),
        device_row(4, date_shipped=ago(5000), date_activated=ago(seconds=2400), callcount_in=None),
        device_row(5, date_shipped=ago(1), date_activated=ago(seconds=2400), callcount_in=9),
    ]
    df = spark.createDataFrame(rows, DEVICE)
    down = {r.id: r.down_time for r in ops.downtime_hours(df).collect()}
    assert down[1] == Decimal("1.5")
    up = {r.id: r.uptime_pct for r in ops.uptime_ratios(df).collect()}
    assert up[2] == 0.9 and up[3] == 1.0 and up[4] is None and up[5] is None
    band = {r.id: r.band for r in ops.uptime_band(df).collect()}
    assert band[2] == "good" and band[4] == "none"


def test_loss_rate_two_places(spark):
    rows = [device_row(i, date_shipped=ago(99), state=s) for i, s in enumerate(["Lost", "Ready", "Ready"])]
    r = ops.fleet_loss_rate(spark.createDataFrame(rows, DEVICE)).collect()[0]
    assert (r.loss, r.devices) == (Decimal("0.33"), 3)


def test_ipv4_text(spark):
    rows = [device_row(1, ip_lastcall=3232235777, ip_activated=-1, lead_ip_address=None)]
    r = ops.ipv4_strings(spark.createDataFrame(rows, DEVICE)).collect()[0]
    assert (r.ip_lastcall, r.ip_activated, r.lead_ip) == ("192.168.1.1", None, None)


def test_state_log_ready_ready_lost(spark):
    events = [(1, 7, "state", ago(30), "Ready", None, None), (2, 7, "state", ago(20), "Ready", None, None),
              (2, 7, "state", ago(20), "Ready", None, None), (3, 7, "state", ago(10), "Lost", None, None)]
    got = sorted((r.event_id, r.state, r.prev_state) for r in
                 ops.state_transitions(spark.createDataFrame(events, DEVICE_EVENT)).collect())
    assert got == [(1, "Ready", None), (3, "Lost", "Ready")]


def test_state_log_carries_state_across_days(spark):
    events = [(1, 7, "state", ago(60 * 24 * 3), "Ready", None, None),
              (2, 7, "state", ago(60 * 24 * 2), "Ready", None, None),
              (3, 7, "state", ago(60 * 24), "", None, None)]
    got = sorted((r.event_id, r.state, r.prev_state) for r in
                 ops.state_transitions(spark.createDataFrame(events, DEVICE_EVENT)).collect())
    assert got == [(1, "Ready", None), (3, "", "Ready")]


def test_fleet_overview_positions_follow_report_order(spark):
    rows = plans.fleet_overview(spark, data_root("sf0.01")).collect()
    key = lambda r: (r.status_id, r.device_id, -1 if r.identity_id is None else r.identity_id,
                     -1 if r.account_story_id is None else r.account_story_id)
    assert [r.position for r in sorted(rows, key=key)] == list(range(1, len(rows) + 1))
    live = [d for d in pq.read_table(f"{data_root('sf0.01')}/device.parquet").to_pylist()
            if d["status"] == 1 and d["cost"] is not None]
    assert {r.device_id for r in rows} == {d["id"] for d in live}


def test_last_check_time_examples(spark):
    from pyspark.sql import functions as F
    # Down devices at 08:37 with outbound older, and at 08:34 with inbound older.
    cases = [(1, dt.datetime(2026, 7, 1, 8, 37, tzinfo=dt.timezone.utc), ago(5), ago(50), "08:30"),
             (2, dt.datetime(2026, 7, 1, 8, 34, tzinfo=dt.timezone.utc), ago(50), ago(5), "08:32")]
    for sid, now, cin, cout, want in cases:
        df = spark.createDataFrame([(sid, 1, 0, cin, cout)],
                                   "account_story_id long, device_id long, is_up int, "
                                   "date_lastcall_in timestamp, date_lastcall_out timestamp")
        r = ops.last_check_time(df, as_of=int(now.timestamp())).collect()[0]
        assert r.last_check.strftime("%H:%M") == want
        assert r.last_check_text.endswith("PDT")


def brute_dashboard_slots(root):
    """Slots per live device computed row by row in Python."""
    devices = pq.read_table(f"{root}/device.parquet").to_pylist()
    accounts = {a["id"]: a for a in pq.read_table(f"{root}/account.parquet").to_pylist()}
    out = {}
    for d in devices:
        if d["status"] != 1 or d["cost"] is None:
            continue
        slots = {}
        best = {}
        for i in d["identities"] or []:
            if i["account_id"] is None:
                slot = i["account_type"]
                vals = (None, None, None, "placeholder", 20 if i["status"] in ("reclaiming", "reclaimed") else 10)
            else:
                a = accounts.get(i["account_id"])
                if a is None:
                    continue
                slot = a["type"]
                state = "suspended" if a["suspended_at"] is not None else (
                    "dormant" if a["dormant_at"] is not None else "ready")
                name = None if None in (a["first_name"], a["last_name"], a["supplier_name"]) else \
                    f"{a['first_name']} {a['last_name']} ({a['supplier_name']})"
                vals = (a["id"], name, a["name"], state, None)
            if slot is None:
                continue
            if slot not in best or i["id"] > best[slot][0]:
                best[slot] = (i["id"], vals)
            domains = slots.setdefault(slot, {})
            if i["account_id"] is not None:
                for s in accounts[i["account_id"]]["stories"] or []:
                    if s["story_id"] is not None:
                        dom = None if s["domain"] is None else s["domain"].replace(".com", "")
                        domains[s["story_id"]] = max(domains.get(s["story_id"]) or "", dom or "") or dom
        out[d["id"]] = {k: (*best[k][1], slots.get(k, {})) for k in best}
    return out


def test_dashboard_slots_match_row_by_row(spark):
    root = data_root("sf0.01")
    want = brute_dashboard_slots(root)
    rows = plans.fleet_dashboard(spark, root).collect()
    got = {r.device_id: {k: (v.account_id, v.user_name, v.account_name, v.state, v.code, dict(v.domains))
                         for k, v in r.slots.items()} for r in rows}
    assert got == want
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))


def test_state_catalogue_by_role(spark):
    assert ops.state_catalogue(spark, "admin").count() == 19
    assert sorted(r.id for r in ops.state_catalogue(spark, "vpn_user").collect()) == [1, 2, 8, 9, 10, 14]
    assert ops.state_catalogue(spark, "supervisor").count() == 0
    assert sorted(r.id for r in ops.state_catalogue(spark, "admin", selectable_only=True).collect()) == \
        [6, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17]


def test_listing_options(spark):
    from pyspark.sql import functions as F
    root = data_root("sf0.01")
    t = __import__("adpulse.sources.tables", fromlist=["Tables"]).Tables(spark, root)
    ready = ops.fleet_rows(t.device, t.device_event, t.account, active=True).select("device_id").distinct()
    ready_ids = {r.id for r in t.device.filter((F.col("status") == 1) & (F.col("state") == "Ready")
                                               & F.col("cost").isNotNull()).select("id").collect()}
    assert {r.device_id for r in ready.collect()} == ready_ids
    dash = ops.fleet_dashboard(t.device, t.device_event, t.account, grade_bands=[(0, "C"), (50, "B"), (90, "A")])
    for r in dash.filter(F.col("score_percent").isNotNull()).collect():
        want = "A" if r.score_percent >= 90 else "B" if r.score_percent >= 50 else "C"
        assert r.grade == want
    ids = spark.createDataFrame([(11420,), (1,)], "id long")
    assert [r.id for r in ops.device_details(t.device, ids=ids).collect()] == [11420]
