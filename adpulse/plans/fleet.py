"""Fleet jobs over the stored tables (device, device_event, account)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.scalars import phone_digits
from adpulse.operators import fleet as ops
from adpulse.operators.access import Viewer, scope_rows as scope
from adpulse.session import job_folder
from adpulse.sources.store import TableStore
from adpulse.sources.tables import Tables


def device_status(spark: SparkSession, root: str) -> DataFrame:
    """Display status of every device as of 2027-01-01."""
    return ops.device_status(Tables(spark, root).device)


def device_is_up(spark: SparkSession, root: str) -> DataFrame:
    """Up flag of every device as of 2027-01-01."""
    return ops.device_is_up(Tables(spark, root).device)


def downtime_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours out of contact of every device as of 2027-01-01."""
    return ops.downtime_hours(Tables(spark, root).device)


def uptime_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Uptime ratios of every device as of 2027-01-01."""
    return ops.uptime_ratios(Tables(spark, root).device)


def uptime_band(spark: SparkSession, root: str) -> DataFrame:
    """Uptime band of every device."""
    return ops.uptime_band(Tables(spark, root).device)


def ipv4_to_string(spark: SparkSession, root: str) -> DataFrame:
    """IPv4 text of every device's addresses."""
    return ops.ipv4_strings(Tables(spark, root).device)


def unpatched_devices(spark: SparkSession, root: str) -> DataFrame:
    """Live Ready devices without the shell security patch."""
    return ops.unpatched_devices(Tables(spark, root).device)


def filter_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Live devices that are not Ready (and have a state)."""
    return ops.filter_fleet(Tables(spark, root).device, active=False)


def device_details(spark: SparkSession, root: str) -> DataFrame:
    """Detail record of every device, retired ones included."""
    return ops.device_details(Tables(spark, root).device)


def label_states(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue id, selectability and vpn_user visibility of every device's state."""
    return ops.label_states(Tables(spark, root).device)


def device_id_family(spark: SparkSession, root: str) -> DataFrame:
    """Device ids grouped by their prefix."""
    return ops.device_id_family(Tables(spark, root).device)


def allocate_free_ids(spark: SparkSession, root: str) -> DataFrame:
    """Candidate new device ids from unused four-digit prefixes."""
    return ops.allocate_free_ids(Tables(spark, root).device)


def display_fields(spark: SparkSession, root: str) -> DataFrame:
    """Owner and domain display text of every account story."""
    return ops.display_fields(Tables(spark, root).account)


def account_slot_state(spark: SparkSession, root: str) -> DataFrame:
    """Account slot state of every device identity."""
    t = Tables(spark, root)
    return ops.account_slot_state(t.device, t.account)


def latest_score(spark: SparkSession, root: str) -> DataFrame:
    """Newest health score per device from the call-home log."""
    return ops.latest_score(Tables(spark, root).device_event)


def daily_call_uptime(spark: SparkSession, root: str) -> DataFrame:
    """Inbound calls and implied uptime per device and UTC day."""
    return ops.daily_call_uptime(Tables(spark, root).device_event)


def state_transitions(spark: SparkSession, root: str) -> DataFrame:
    """State-change log from the observed state events."""
    return ops.state_transitions(Tables(spark, root).device_event)


def fleet_overview(spark: SparkSession, root: str) -> DataFrame:
    """Wide fleet listing of live devices with info, in report order."""
    t = Tables(spark, root)
    return ops.fleet_overview(t.device, t.device_event, t.account)


def fleet_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One dashboard row per live device with account slots."""
    t = Tables(spark, root)
    return ops.fleet_dashboard(t.device, t.device_event, t.account)


def scope_rows(spark: SparkSession, root: str, viewer: Viewer | None = None) -> DataFrame:
    """Fleet rows a supervisor of supplier 31 may see."""
    t = Tables(spark, root)
    viewer = viewer or Viewer(role="supervisor", user_id=None, supplier_id=31)
    rows = ops.with_fleet_position(ops.fleet_rows(t.device, t.device_event, t.account))
    return scope(rows, viewer).select("position", "device_id", "account_id")


def account_devices(spark: SparkSession, root: str) -> DataFrame:
    """Unsuspended accounts with their stories and live ready devices."""
    t = Tables(spark, root)
    return ops.account_devices(t.device, t.account)


def account_domains(spark: SparkSession, root: str) -> DataFrame:
    """Per account, its lowest-id device and all its domains."""
    t = Tables(spark, root)
    return ops.account_domains(ops.account_devices(t.device, t.account))


def last_check_time(spark: SparkSession, root: str) -> DataFrame:
    """When each account story's first device was last checked."""
    t = Tables(spark, root)
    return ops.last_check_time(ops.account_devices(t.device, t.account))


def fleet_uptime(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide mean last-day uptime of Ready devices in use."""
    t = Tables(spark, root)
    return ops.fleet_uptime(t.device, t.account)


def fleet_loss_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of live shipped devices that are Lost or in Collections."""
    return ops.fleet_loss_rate(Tables(spark, root).device)


def device_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the live devices with info."""
    device = Tables(spark, root).device
    return ops.device_labels(device.filter((F.col("status") == 1) & F.col("cost").isNotNull()))


# Reference SQL (DuckDB) for the per-device rules, as of 2027-01-01 00:00 UTC.
_NOW = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"

DEVICE_STATUS_SQL = f"""
SELECT id, status_id,
       ['Resetting','Activating','Activated, Needs Components','Down','Down','VPN Issues',
        'Tech Support','IP Changed','Activated','Shipped','Returning','Unreachable','Killing',
        'Ready','Returned','Reuse','Collections','Lost',''][status_id + 1] AS status_name
FROM (
  SELECT id, CAST(CASE
    WHEN command_bit > 0 THEN 0
    WHEN verified = 0 THEN 1
    WHEN state = 'Killing' THEN 12 WHEN state = 'Unreachable' THEN 11
    WHEN state = 'Tech Support' THEN 6 WHEN state = 'Returning' THEN 10
    WHEN state = 'Shipped' THEN 9 WHEN state = 'Returned' THEN 14 WHEN state = 'Reuse' THEN 15
    WHEN state = 'Collections' THEN 16 WHEN state = 'Lost' THEN 17
    WHEN state = 'Activated' THEN
      CASE WHEN pi_id IS NULL OR psu_id IS NULL OR sd_id IS NULL OR cable_id IS NULL THEN 2 ELSE 8 END
    WHEN state = 'Ready' THEN CASE
      WHEN date_lastcall_in IS NULL OR date_lastcall_in < {_NOW} - INTERVAL 9 MINUTE THEN 3
      WHEN date_lastcall_out IS NULL OR date_lastcall_out < {_NOW} - INTERVAL 11 MINUTE THEN 5
      WHEN date_lastcall_in < {_NOW} - INTERVAL 5 MINUTE THEN 4
      WHEN lead_ip_address IS NOT NULL AND ip_lastcall IS NOT NULL
           AND lead_ip_address <> ip_lastcall THEN 7
      ELSE 13 END
    ELSE 18 END AS INTEGER) AS status_id
  FROM device)
"""

DEVICE_IS_UP_SQL = f"""
SELECT id, CAST(CASE WHEN date_shipped IS NOT NULL AND state = 'Ready'
                      AND date_lastcall_in >= {_NOW} - INTERVAL 10 MINUTE
                      AND date_lastcall_out >= {_NOW} - INTERVAL 10 MINUTE
                 THEN 1 ELSE 0 END AS INTEGER) AS is_up
FROM device
"""

DOWNTIME_HOURS_SQL = f"""
SELECT id, CAST(CASE
  WHEN date_lastcall_out IS NULL OR date_lastcall_out < {_NOW} - INTERVAL 11 MINUTE THEN
    round(CAST(epoch({_NOW}) - epoch(coalesce(date_lastcall_out, date_activated)) AS DECIMAL(20,0)) / 3600, 1)
  WHEN date_lastcall_in IS NULL OR date_lastcall_in < {_NOW} - INTERVAL 9 MINUTE THEN
    round(CAST(epoch({_NOW}) - epoch(coalesce(date_lastcall_in, date_activated)) AS DECIMAL(20,0)) / 3600, 1)
  END AS DECIMAL(10,1)) AS down_time
FROM device
"""

UPTIME_RATIOS_SQL = f"""
SELECT id,
  CASE WHEN date_activated >= date_shipped AND callcount_in IS NOT NULL
            AND ceil((epoch({_NOW}) - epoch(date_activated)) / 240) <> 0
       THEN least(1.0, callcount_in / ceil((epoch({_NOW}) - epoch(date_activated)) / 240)) END
    AS uptime_pct,
  CASE WHEN (paid_timeline IS NULL OR paid_timeline = 'weekly') AND date_activated_weekly IS NOT NULL
            AND callcount_weekly IS NOT NULL
            AND ceil((epoch({_NOW}) - epoch(date_activated_weekly)) / 240) <> 0
       THEN least(1.0, callcount_weekly / ceil((epoch({_NOW}) - epoch(date_activated_weekly)) / 240)) END
    AS weekly_uptime_this,
  CASE WHEN (paid_timeline IS NULL OR paid_timeline = 'weekly') AND date_activated_weekly IS NOT NULL
       THEN CAST(uptime_lastweek AS DOUBLE) / 100 END AS weekly_uptime_last
FROM device
"""

UNPATCHED_DEVICES_SQL = """
SELECT id FROM device WHERE status = 1 AND state = 'Ready' AND shell_shock_patch = 0
"""

FILTER_FLEET_SQL = """
SELECT id, state FROM device WHERE status = 1 AND state IS NOT NULL AND state <> 'Ready'
"""

IPV4_TO_STRING_SQL = """
SELECT id,
  CASE WHEN ip_lastcall BETWEEN 0 AND 4294967295 THEN concat_ws('.', ip_lastcall // 16777216 % 256,
       ip_lastcall // 65536 % 256, ip_lastcall // 256 % 256, ip_lastcall % 256) END AS ip_lastcall,
  CASE WHEN ip_activated BETWEEN 0 AND 4294967295 THEN concat_ws('.', ip_activated // 16777216 % 256,
       ip_activated // 65536 % 256, ip_activated // 256 % 256, ip_activated % 256) END AS ip_activated,
  CASE WHEN lead_ip_address BETWEEN 0 AND 4294967295 THEN concat_ws('.', lead_ip_address // 16777216 % 256,
       lead_ip_address // 65536 % 256, lead_ip_address // 256 % 256, lead_ip_address % 256) END AS lead_ip
FROM device
"""

FLEET_LOSS_RATE_SQL = """
SELECT CAST(coalesce(round(CAST(count(*) FILTER (WHERE state IN ('Lost', 'Collections')) AS DECIMAL(20,4))
                           / nullif(count(*), 0), 2), 0) AS DECIMAL(4,2)) AS loss,
       count(*) AS devices
FROM device WHERE status = 1 AND date_shipped IS NOT NULL
"""

DEVICE_ID_FAMILY_SQL = """
SELECT id // 10 AS prefix, list(id ORDER BY id) AS ids FROM device WHERE id >= 10 GROUP BY id // 10
"""

DISPLAY_FIELDS_SQL = """
SELECT account_id, s.account_story_id AS account_story_id, user_name,
       replace(s.domain, '.com', '') AS domain
FROM (SELECT id AS account_id,
             first_name || ' ' || last_name || ' (' || supplier_name || ')' AS user_name,
             unnest(stories) AS s FROM account)
"""

LATEST_SCORE_SQL = """
SELECT vpn_id, arg_max(id, (created_at, id)) AS score_id,
       arg_max(score_percent, (created_at, id)) AS score_percent,
       max(created_at) AS created_at
FROM (SELECT DISTINCT * FROM device_event WHERE kind = 'score' AND score_percent IS NOT NULL)
GROUP BY vpn_id
"""

DAILY_CALL_UPTIME_SQL = """
SELECT vpn_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS calls,
       least(1.0, count(*) / 360.0) AS uptime
FROM (SELECT DISTINCT id, vpn_id, created_at FROM device_event WHERE kind = 'call_in')
GROUP BY ALL
"""

STATE_TRANSITIONS_SQL = """
SELECT event_id, vpn_id, state, prev_state, created_at FROM (
  SELECT id AS event_id, vpn_id, state, created_at,
         lag(state) OVER (PARTITION BY vpn_id ORDER BY created_at, id) AS prev_state,
         row_number() OVER (PARTITION BY vpn_id ORDER BY created_at, id) AS rn
  FROM (SELECT DISTINCT id, vpn_id, state, created_at FROM device_event
        WHERE kind = 'state' AND state IS NOT NULL))
WHERE rn = 1 OR prev_state <> state
"""

ACCOUNT_DEVICES_SQL = f"""
WITH acc AS (
  SELECT id AS account_id, name AS account_name, type AS account_type, unnest(stories) AS s
  FROM account WHERE suspended_at IS NULL
), dev AS (
  SELECT id AS device_id, state AS device_state,
         CAST(CASE WHEN date_shipped IS NOT NULL AND state = 'Ready'
                    AND date_lastcall_in >= {_NOW} - INTERVAL 10 MINUTE
                    AND date_lastcall_out >= {_NOW} - INTERVAL 10 MINUTE
               THEN 1 ELSE 0 END AS INTEGER) AS is_up,
         date_lastcall_in, date_lastcall_out, unnest(identities) AS i
  FROM device WHERE status = 1
)
SELECT DISTINCT a.account_id, a.account_name, a.account_type, a.s.account_story_id AS account_story_id,
       a.s.domain AS domain, d.device_id, d.device_state, d.is_up, d.date_lastcall_in, d.date_lastcall_out
FROM acc a JOIN dev d ON d.i.account_id = a.account_id
WHERE a.s.reclaimed_at IS NULL AND d.i.status = 'ready'
"""

ACCOUNT_DOMAINS_SQL = f"""
SELECT account_id, arg_min(device_id, device_id) AS device_id, arg_min(is_up, device_id) AS is_up,
       arg_min(device_state, device_id) AS device_state, list(domain ORDER BY domain) AS domains
FROM ({ACCOUNT_DEVICES_SQL}) GROUP BY account_id
"""

FLEET_UPTIME_SQL = """
WITH rows AS (
  SELECT d.uptime_lastday
  FROM (SELECT uptime_lastday, unnest(identities) AS i FROM device WHERE state = 'Ready') d
  JOIN (SELECT id AS account_id, unnest(stories) AS s FROM account WHERE suspended_at IS NULL) a
    ON a.account_id = d.i.account_id
  WHERE d.i.status = 'ready' AND a.s.reclaimed_at IS NULL
)
SELECT CAST(coalesce(round(CAST(coalesce(sum(uptime_lastday), 0) AS DECIMAL(30,8)) / nullif(count(*), 0), 2), 0)
            AS DECIMAL(10,2)) AS uptime,
       count(*) AS rows
FROM rows
"""

LABEL_STATES_SQL = """
SELECT id, CAST(coalesce(CASE state
    WHEN 'Resetting' THEN 0 WHEN 'Activating' THEN 1 WHEN 'Activated, Needs Components' THEN 2
    WHEN 'Down' THEN 3 WHEN 'VPN Issues' THEN 5 WHEN 'Tech Support' THEN 6 WHEN 'IP Changed' THEN 7
    WHEN 'Activated' THEN 8 WHEN 'Shipped' THEN 9 WHEN 'Returning' THEN 10 WHEN 'Unreachable' THEN 11
    WHEN 'Killing' THEN 12 WHEN 'Ready' THEN 13 WHEN 'Returned' THEN 14 WHEN 'Reuse' THEN 15
    WHEN 'Collections' THEN 16 WHEN 'Lost' THEN 17 WHEN '' THEN 18 END, -1) AS INTEGER) AS state_id,
  coalesce(state IN ('Tech Support','Activated','Shipped','Returning','Unreachable','Killing','Ready',
                     'Returned','Reuse','Collections','Lost'), false) AS selectable,
  coalesce(state IN ('Activating','Activated, Needs Components','Activated','Shipped','Returning',
                     'Returned'), false) AS vpn_user_visible
FROM device
"""

DEVICE_DETAILS_SQL = f"""
SELECT id, status, state,
       CAST(CASE WHEN date_shipped IS NOT NULL AND state = 'Ready'
                  AND date_lastcall_in >= {_NOW} - INTERVAL 10 MINUTE
                  AND date_lastcall_out >= {_NOW} - INTERVAL 10 MINUTE
             THEN 1 ELSE 0 END AS INTEGER) AS is_up,
       lead_name, lead_city || ', ' || lead_state AS location, lead_isp,
       CASE WHEN lead_ip_address BETWEEN 0 AND 4294967295 THEN concat_ws('.', lead_ip_address // 16777216 % 256,
            lead_ip_address // 65536 % 256, lead_ip_address // 256 % 256, lead_ip_address % 256) END AS lead_ip,
       paid_timeline, paid_until
FROM device
"""


# --- device table changes ----------------------------------------------------------

def write_device_version(spark: SparkSession, root: str, job: str, device: DataFrame) -> DataFrame:
    """Write a new version of the device table in the job's shared folder and
    return it as stored."""
    from adpulse.session import job_folder
    from adpulse.sources.store import TableStore
    store = TableStore(spark, job_folder(spark, job, root))
    version = store.write("device", device)
    return spark.read.schema(device.schema).parquet(store.path("device", version))


def apply_patches(spark: SparkSession, root: str) -> DataFrame:
    """Sets each device's state from its latest observed state event (NULL
    included), writes the new device table version with a flag for changed
    devices and returns states and flags."""
    from adpulse.operators.changes import apply_patches as patch, latest_state_changes
    t = Tables(spark, root)
    patched = patch(t.device, latest_state_changes(t.device_event))
    return write_device_version(spark, root, "device_patches", patched).select("id", "state", "patched")


def accept_ip_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accepts the new IP of every device showing IP Changed."""
    from adpulse.operators.changes import accept_ip_changes as accept
    stored = write_device_version(spark, root, "device_ip_changes", accept(Tables(spark, root).device))
    return stored.select("id", "ip_activated", "lead_ip_address", "date_ip_changed")


def rekey_devices(spark: SparkSession, root: str, mapping: DataFrame) -> DataFrame:
    """Moves devices by a mapping (old_id, new_id), writes the device table
    (identities and info travel inside it, so they change together) and
    returns id, status, state, cost, identity ids and lead of every device."""
    from adpulse.operators.changes import device_keys, rekey_devices as rekey
    result = rekey(Tables(spark, root).device, mapping)
    stored = write_device_version(spark, root, "device_rekey", result["device"])
    return device_keys(stored)


def append_leads(spark: SparkSession, root: str, leads: DataFrame, viewer: Viewer) -> DataFrame:
    """Adds `leads` (phone digits, address) whose phone no stored lead has to the
    stored leads, each with an id of its own, and returns those added. For
    anyone but an admin nothing is added."""
    from adpulse.operators.changes import append_with_ids, lead_table
    stored = lead_table(Tables(spark, root).device).select(
        phone_digits(F.col("lead_phone")).alias("phone"), F.lit(None).cast("string").alias("address"),
        F.col("id").alias("lead_id"), F.lit(False).alias("added"))
    if not viewer.is_admin:
        return stored.filter("added").drop("added")
    new = leads.join(stored, "phone", "left_anti").withColumn("added", F.lit(True))
    store = TableStore(spark, job_folder(spark, "leads", root))
    store.write("leads", append_with_ids(stored, new, ["phone"], "lead_id", viewer))
    return store.read("leads").filter("added").select("phone", "address", "lead_id")


ALLOCATE_FREE_IDS_SQL = """
SELECT CAST(p * 10 AS BIGINT) AS id FROM range(1000, 10000) t(p)
WHERE p NOT IN (SELECT TRY_CAST(substr(CAST(id AS VARCHAR), 1, 4) AS INTEGER) FROM device
                WHERE status = 1 AND TRY_CAST(substr(CAST(id AS VARCHAR), 1, 4) AS INTEGER) IS NOT NULL)
"""

APPLY_PATCHES_SQL = """
WITH ev AS (SELECT DISTINCT id, vpn_id, created_at, state FROM device_event WHERE kind = 'state'),
latest AS (SELECT vpn_id, state, true AS hit FROM (
  SELECT *, row_number() OVER (PARTITION BY vpn_id ORDER BY created_at DESC, id DESC) AS rn FROM ev)
  WHERE rn = 1)
SELECT d.id, CASE WHEN l.hit THEN l.state ELSE d.state END AS state, coalesce(l.hit, false) AS patched
FROM device d LEFT JOIN latest l ON l.vpn_id = d.id
"""

_STATUS_ID = DEVICE_STATUS_SQL[DEVICE_STATUS_SQL.index("CAST(CASE"):DEVICE_STATUS_SQL.index("AS status_id")]
_DOWN_TIME = DOWNTIME_HOURS_SQL[DOWNTIME_HOURS_SQL.index("CAST(CASE"):DOWNTIME_HOURS_SQL.index("AS down_time")]

FLEET_ROWS_SQL = f"""
WITH dev AS (
  SELECT d.*, {_STATUS_ID} AS status_id, {_DOWN_TIME} AS down_time FROM device d
  WHERE status = 1 AND cost IS NOT NULL
), ratios AS ({UPTIME_RATIOS_SQL}),
score AS ({LATEST_SCORE_SQL}),
ids AS (SELECT id AS device_id, unnest(identities) AS i FROM dev),
acc AS (SELECT a.*, unnest(CASE WHEN len(stories) = 0 THEN [NULL] ELSE stories END) AS s FROM account a)
SELECT DISTINCT d.id AS device_id, d.status_id,
       ['Resetting','Activating','Activated, Needs Components','Down','Down','VPN Issues',
        'Tech Support','IP Changed','Activated','Shipped','Returning','Unreachable','Killing',
        'Ready','Returned','Reuse','Collections','Lost',''][d.status_id + 1] AS status_name,
       d.down_time, r.uptime_pct, r.weekly_uptime_this, r.weekly_uptime_last,
       d.lead_city || ', ' || d.lead_state AS location, d.lead_name AS owner, d.lead_isp AS isp,
       CASE WHEN d.lead_ip_address BETWEEN 0 AND 4294967295 THEN concat_ws('.', d.lead_ip_address // 16777216 % 256,
            d.lead_ip_address // 65536 % 256, d.lead_ip_address // 256 % 256, d.lead_ip_address % 256) END AS lead_ip,
       d.paid_until, sc.score_percent,
       x.i.id AS identity_id, x.i.account_type AS identity_account_type, x.i.status AS identity_status,
       a.id AS account_id, a.type AS account_type, a.name AS account_name,
       a.first_name || ' ' || a.last_name || ' (' || a.supplier_name || ')' AS user_name,
       a.s.account_story_id AS account_story_id, replace(a.s.domain, '.com', '') AS domain,
       a.supplier_id AS account_supplier_id, a.user_id AS account_user_id
FROM dev d
JOIN ratios r ON r.id = d.id
LEFT JOIN score sc ON sc.vpn_id = d.id
LEFT JOIN ids x ON x.device_id = d.id
LEFT JOIN acc a ON a.id = x.i.account_id
"""

FLEET_POSITIONED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY status_id, device_id, identity_id NULLS FIRST,
                                     account_story_id NULLS FIRST) AS INTEGER) AS position, *
FROM ({FLEET_ROWS_SQL})
"""

FLEET_OVERVIEW_SQL = f"""
SELECT position, device_id, status_id, status_name, down_time, uptime_pct, weekly_uptime_this,
       weekly_uptime_last, location, owner, isp, lead_ip, paid_until, score_percent, identity_id,
       identity_account_type, identity_status, account_id, account_type, account_name, user_name,
       account_story_id, domain
FROM ({FLEET_POSITIONED_SQL})
"""

SCOPE_ROWS_SQL = f"""
SELECT position, device_id, account_id FROM ({FLEET_POSITIONED_SQL})
WHERE account_id IS NOT NULL AND account_supplier_id = 31
"""

DEVICE_LABELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY label, id) AS INTEGER) AS position, id, label FROM (
  SELECT id, CAST(id AS VARCHAR) || ' | ' || coalesce(lead_city || ', ' || lead_state, '') AS label
  FROM device WHERE status = 1 AND cost IS NOT NULL)
"""

ACCOUNT_SLOT_STATE_SQL = """
WITH ids AS (SELECT id AS device_id, unnest(identities) AS i FROM device)
SELECT x.device_id, x.i.id AS identity_id,
       CASE WHEN x.i.account_id IS NULL THEN x.i.account_type ELSE a.type END AS slot_type,
       CASE WHEN x.i.account_id IS NULL THEN 'placeholder' WHEN a.suspended_at IS NOT NULL THEN 'suspended'
            WHEN a.dormant_at IS NOT NULL THEN 'dormant' ELSE 'ready' END AS state,
       CAST(CASE WHEN x.i.account_id IS NULL THEN
            CASE WHEN x.i.status IN ('reclaiming', 'reclaimed') THEN 20 ELSE 10 END END AS INTEGER) AS code
FROM ids x LEFT JOIN account a ON a.id = x.i.account_id
"""

UPTIME_BAND_SQL = f"""
SELECT id, CASE WHEN uptime_pct IS NULL OR uptime_pct = 0 THEN 'none' WHEN uptime_pct >= 0.9 THEN 'good'
                ELSE 'bad' END AS band
FROM ({UPTIME_RATIOS_SQL})
"""

ACCEPT_IP_CHANGES_SQL = f"""
WITH st AS ({DEVICE_STATUS_SQL}),
t AS (SELECT d.id, d.ip_lastcall, d.vpn_lead_id FROM device d JOIN st ON st.id = d.id WHERE st.status_id = 7),
leads AS (SELECT vpn_lead_id, arg_max(ip_lastcall, id) AS ip FROM t WHERE vpn_lead_id IS NOT NULL
          GROUP BY vpn_lead_id)
SELECT d.id,
       CASE WHEN t.id IS NOT NULL THEN t.ip_lastcall ELSE d.ip_activated END AS ip_activated,
       CASE WHEN l.vpn_lead_id IS NOT NULL THEN l.ip ELSE d.lead_ip_address END AS lead_ip_address,
       CASE WHEN t.id IS NOT NULL THEN {_NOW} ELSE d.date_ip_changed END AS date_ip_changed
FROM device d LEFT JOIN t ON t.id = d.id LEFT JOIN leads l ON l.vpn_lead_id = d.vpn_lead_id
"""


def device_state_durations(spark: SparkSession, root: str) -> DataFrame:
    """Time per device and state from the state-change log, as of 2027-01-01."""
    log = ops.state_transitions(Tables(spark, root).device_event)
    return ops.device_state_durations(log)


DEVICE_STATE_DURATIONS_SQL = f"""
WITH log AS ({STATE_TRANSITIONS_SQL}),
spans AS (
  SELECT vpn_id, state, epoch(created_at) AS s,
         lead(epoch(created_at)) OVER (PARTITION BY vpn_id ORDER BY created_at, event_id) AS e
  FROM log)
SELECT vpn_id, state, CAST(sum(greatest(coalesce(e, epoch({_NOW})) - s, 0)) AS BIGINT) AS seconds,
       count(*) AS entries
FROM spans GROUP BY vpn_id, state
"""
