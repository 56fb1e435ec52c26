"""Device fleet: status, contact, uptime and account views of call-home devices.

All rules compare call times with an explicit `as_of` instant (epoch
seconds), never the clock, so a report can be re-run for any moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.scalars import (
    domain_text, epoch_seconds, ipv4_to_string, location_text, owner_text,
)
from adpulse.operators.common import div_round_half_away, global_position, latest_by

# 2027-01-01 00:00:00 UTC, the instant the stored fleet describes.
DEFAULT_AS_OF = 1798761600
CALL_PERIOD_SECONDS = 240

# Display status catalogue; the position in the list is the status id and the
# sort rank. Both Down states share the name "Down".
STATUS_NAMES = [
    "Resetting", "Activating", "Activated, Needs Components", "Down", "Down", "VPN Issues",
    "Tech Support", "IP Changed", "Activated", "Shipped", "Returning", "Unreachable", "Killing",
    "Ready", "Returned", "Reuse", "Collections", "Lost", "",
]
SELECTABLE_STATUS_IDS = (6, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17)
VPN_USER_STATUS_IDS = (1, 2, 8, 9, 10, 14)

# Stored states shown as they are, with their status ids.
PASS_THROUGH_STATES = {
    "Killing": 12, "Unreachable": 11, "Tech Support": 6, "Returning": 10, "Shipped": 9,
    "Returned": 14, "Reuse": 15, "Collections": 16, "Lost": 17,
}

READY = "Ready"


def _age(ts: str, as_of: int) -> Column:
    """Seconds between a timestamp column and as_of (NULL if the time is NULL)."""
    return F.lit(as_of) - epoch_seconds(ts)


def status_id_expr(as_of: int = DEFAULT_AS_OF) -> Column:
    """Display status id by ordered rules; the first match wins and a missing
    call time counts as stale."""
    in_age, out_age = _age("date_lastcall_in", as_of), _age("date_lastcall_out", as_of)
    in_stale_major = F.col("date_lastcall_in").isNull() | (in_age > 9 * 60)
    out_stale = F.col("date_lastcall_out").isNull() | (out_age > 11 * 60)
    in_stale_minor = in_age > 5 * 60
    ip_changed = (F.col("lead_ip_address").isNotNull() & F.col("ip_lastcall").isNotNull()
                  & (F.col("lead_ip_address") != F.col("ip_lastcall")))
    parts_missing = (F.col("pi_id").isNull() | F.col("psu_id").isNull()
                     | F.col("sd_id").isNull() | F.col("cable_id").isNull())
    rule = F.when(F.col("command_bit") > 0, 0).when(F.col("verified") == 0, 1)
    for state, sid in PASS_THROUGH_STATES.items():
        rule = rule.when(F.col("state") == state, sid)
    rule = rule.when(F.col("state") == "Activated", F.when(parts_missing, 2).otherwise(8))
    rule = rule.when(F.col("state") == READY,
                     F.when(in_stale_major, 3).when(out_stale, 5).when(in_stale_minor, 4)
                     .when(ip_changed, 7).otherwise(13))
    return rule.otherwise(18).cast("int")


def status_name_expr(status_id: Column) -> Column:
    """Catalogue name of a status id."""
    return F.element_at(F.array(*[F.lit(n) for n in STATUS_NAMES]), status_id + 1)


def is_up_expr(as_of: int = DEFAULT_AS_OF) -> Column:
    """1 if shipped, Ready and both calls are present and at most 10 minutes old."""
    cutoff = F.lit(as_of - 10 * 60)
    up = (F.col("date_shipped").isNotNull() & (F.col("state") == READY)
          & (epoch_seconds("date_lastcall_in") >= cutoff)
          & (epoch_seconds("date_lastcall_out") >= cutoff))
    return F.when(F.coalesce(up, F.lit(False)), 1).otherwise(0).cast("int")


def _hours_since(ts: Column, as_of: int) -> Column:
    seconds = (F.lit(as_of) - F.unix_seconds(ts)).cast("decimal(20,0)")
    return F.round(seconds / F.lit(3600), 1).cast("decimal(10,1)")


def downtime_expr(as_of: int = DEFAULT_AS_OF) -> Column:
    """Hours out of contact: from a stale outbound call (over 11 minutes),
    else a stale inbound one (over 9); a missing call counts from
    activation. NULL when neither is stale. The stored state is ignored."""
    out_stale = F.col("date_lastcall_out").isNull() | (_age("date_lastcall_out", as_of) > 11 * 60)
    in_stale = F.col("date_lastcall_in").isNull() | (_age("date_lastcall_in", as_of) > 9 * 60)
    return (F.when(out_stale, _hours_since(F.coalesce("date_lastcall_out", "date_activated"), as_of))
            .when(in_stale, _hours_since(F.coalesce("date_lastcall_in", "date_activated"), as_of))
            .cast("decimal(10,1)"))


def _call_ratio(calls: str, since: str, as_of: int) -> Column:
    expected = F.ceil((F.lit(as_of) - epoch_seconds(since)) / F.lit(CALL_PERIOD_SECONDS))
    ratio = F.col(calls).cast("double") / expected.cast("double")
    return F.when(F.col(calls).isNotNull() & expected.isNotNull() & (expected != 0),
                  F.least(F.lit(1.0), ratio))


def uptime_exprs(as_of: int = DEFAULT_AS_OF) -> dict[str, Column]:
    """Lifetime and weekly uptime ratios (calls against one per 240 s)."""
    lifetime = F.when(F.col("date_activated") >= F.col("date_shipped"),
                      _call_ratio("callcount_in", "date_activated", as_of))
    weekly = (F.col("paid_timeline").isNull() | (F.col("paid_timeline") == "weekly")) & \
        F.col("date_activated_weekly").isNotNull()
    return {
        "uptime_pct": lifetime.cast("double"),
        "weekly_uptime_this": F.when(weekly, _call_ratio("callcount_weekly", "date_activated_weekly", as_of))
        .cast("double"),
        "weekly_uptime_last": F.when(weekly, F.col("uptime_lastweek").cast("double") / 100.0),
    }


def uptime_band_expr(ratio: Column) -> Column:
    """'good' at 0.9 or above, 'none' when empty or 0, else 'bad'."""
    return F.when(ratio.isNull() | (ratio == 0), "none").when(ratio >= 0.9, "good").otherwise("bad")


# --- per-device reports -----------------------------------------------------

def device_status(device: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Display status id and name of every device."""
    sid = status_id_expr(as_of)
    return device.select("id", sid.alias("status_id"), status_name_expr(sid).alias("status_name"))


def device_is_up(device: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Whether each device is up (1) or not (0)."""
    return device.select("id", is_up_expr(as_of).alias("is_up"))


def downtime_hours(device: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Hours each device has been out of contact, or NULL."""
    return device.select("id", downtime_expr(as_of).alias("down_time"))


def uptime_ratios(device: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Lifetime and weekly uptime ratios of every device."""
    e = uptime_exprs(as_of)
    return device.select("id", *[v.alias(k) for k, v in e.items()])


def uptime_band(device: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Good, bad or none for each device's lifetime uptime."""
    return device.select("id", uptime_band_expr(uptime_exprs(as_of)["uptime_pct"]).alias("band"))


def ipv4_strings(device: DataFrame) -> DataFrame:
    """Dotted-quad text of each device's last, activated and lead IP."""
    return device.select("id", ipv4_to_string("ip_lastcall").alias("ip_lastcall"),
                         ipv4_to_string("ip_activated").alias("ip_activated"),
                         ipv4_to_string("lead_ip_address").alias("lead_ip"))


def unpatched_devices(device: DataFrame) -> DataFrame:
    """Live Ready devices still missing the shell security patch."""
    return device.filter((F.col("status") == 1) & (F.col("state") == READY)
                         & (F.col("shell_shock_patch") == 0)).select("id")


def filter_fleet(device: DataFrame, active: bool | None = False,
                 account_id: int | None = None) -> DataFrame:
    """Live devices; `active` True keeps Ready ones, False the others with a
    state (NULL is in neither), None all. `account_id` keeps devices with an
    identity of that account."""
    cond = F.col("status") == 1
    if active is True:
        cond = cond & (F.col("state") == READY)
    elif active is False:
        cond = cond & F.col("state").isNotNull() & (F.col("state") != READY)
    if account_id is not None:
        cond = cond & F.exists("identities", lambda i: i["account_id"] == F.lit(account_id))
    return device.filter(cond).select("id", "state")


def device_details(device: DataFrame, as_of: int = DEFAULT_AS_OF, ids: DataFrame | None = None) -> DataFrame:
    """Detail record for every device (or those whose id is in `ids`),
    retired ones included."""
    if ids is not None:
        device = device.join(ids.select(F.col(ids.columns[0]).alias("id")), "id", "left_semi")
    return device.select(
        "id", "status", "state", is_up_expr(as_of).alias("is_up"), "lead_name",
        location_text("lead_city", "lead_state").alias("location"), "lead_isp",
        ipv4_to_string("lead_ip_address").alias("lead_ip"), "paid_timeline", "paid_until")


def label_states(device: DataFrame) -> DataFrame:
    """Catalogue id of each stored state (first id with that exact name,
    -1 if none), whether it is selectable and whether vpn_user sees it."""
    first_id: dict[str, int] = {}
    for i, name in enumerate(STATUS_NAMES):
        first_id.setdefault(name, i)
    lookup = F.create_map(*[x for name, i in first_id.items() for x in (F.lit(name), F.lit(i))])
    sid = F.coalesce(F.try_element_at(lookup, F.col("state")), F.lit(-1)).cast("int")
    return device.select(
        "id", sid.alias("state_id"),
        sid.isin(*SELECTABLE_STATUS_IDS).alias("selectable"),
        sid.isin(*VPN_USER_STATUS_IDS).alias("vpn_user_visible"))


def state_catalogue(spark, viewer_role: str, selectable_only: bool = False) -> DataFrame:
    """The status catalogue as a viewer may list it: (id, name, selectable).
    Admins and fleet managers see every entry, vpn_user a fixed few, other
    roles none; `selectable_only` keeps the entries a user may set."""
    from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType
    if viewer_role in ("admin", "fleet_manager", "system"):
        visible = set(range(len(STATUS_NAMES)))
    elif viewer_role == "vpn_user":
        visible = set(VPN_USER_STATUS_IDS)
    else:
        visible = set()
    rows = [(i, n, i in SELECTABLE_STATUS_IDS) for i, n in enumerate(STATUS_NAMES)
            if i in visible and (not selectable_only or i in SELECTABLE_STATUS_IDS)]
    schema = StructType([StructField("id", IntegerType()), StructField("name", StringType()),
                         StructField("selectable", BooleanType())])
    return spark.createDataFrame(rows, schema)


def device_id_family(device: DataFrame) -> DataFrame:
    """Ids grouped by prefix = id div 10: for a positive id its decimal text
    is exactly the prefix's text plus one digit. Groups hold at most ten ids."""
    return (device.filter(F.col("id") >= 10)
            .groupBy(F.floor(F.col("id") / 10).cast("long").alias("prefix"))
            .agg(F.sort_array(F.collect_list("id")).alias("ids")))


def allocate_free_ids(device: DataFrame) -> DataFrame:
    """Each four-digit prefix 1000-9999 that starts no live device id, times 10.

    The used-prefix set has at most 9,000 rows, so it is broadcast."""
    spark = device.sparkSession
    used = (device.filter(F.col("status") == 1)
            .select(F.substring(F.col("id").cast("string"), 1, 4).try_cast("int").alias("p"))
            .filter(F.col("p").between(1000, 9999)).distinct())
    prefixes = spark.range(1000, 10000).select(F.col("id").cast("int").alias("p"))
    return prefixes.join(F.broadcast(used), "p", "left_anti").select(
        (F.col("p").cast("long") * 10).alias("id"))


# --- accounts, identities, stories ------------------------------------------

def account_stories(account: DataFrame) -> DataFrame:
    """One row per (account, story)."""
    return account.select(
        F.col("id").alias("account_id"), F.explode("stories").alias("s"),
    ).select("account_id", F.col("s.account_story_id").alias("account_story_id"),
             F.col("s.story_id").alias("story_id"), F.col("s.domain").alias("domain"),
             F.col("s.reclaimed_at").alias("reclaimed_at"))


def display_fields(account: DataFrame) -> DataFrame:
    """Owner text 'first last (supplier)' and story domain without '.com'."""
    return account.select(
        F.col("id").alias("account_id"),
        owner_text("first_name", "last_name", "supplier_name").alias("user_name"),
        F.explode("stories").alias("s"),
    ).select("account_id", F.col("s.account_story_id").alias("account_story_id"), "user_name",
             domain_text(F.col("s.domain")).alias("domain"))


def device_identities(device: DataFrame, outer: bool = False) -> DataFrame:
    """One row per (device, identity); with `outer`, devices with no identity
    keep one row with NULL identity columns."""
    explode = F.explode_outer if outer else F.explode
    return device.select(F.col("id").alias("device_id"), explode("identities").alias("i")).select(
        "device_id", F.col("i.id").alias("identity_id"),
        F.col("i.account_id").alias("identity_account_id"),
        F.col("i.account_type").alias("identity_account_type"),
        F.col("i.status").alias("identity_status"))


def slot_state_exprs(account_id: Column, identity_status: Column, identity_type: Column,
                     account_type: Column, suspended: Column, dormant: Column) -> dict[str, Column]:
    """Slot type, state and placeholder code of an identity's account slot."""
    placeholder = account_id.isNull()
    return {
        "slot_type": F.when(placeholder, identity_type).otherwise(account_type),
        "state": F.when(placeholder, "placeholder").when(suspended.isNotNull(), "suspended")
        .when(dormant.isNotNull(), "dormant").otherwise("ready"),
        "code": F.when(placeholder, F.when(identity_status.isin("reclaiming", "reclaimed"), 20)
                       .otherwise(10)).cast("int"),
    }


def account_slot_state(device: DataFrame, account: DataFrame) -> DataFrame:
    """State of each identity's account slot: ready, suspended, dormant, or a
    placeholder (code 20 while reclaiming, else 10) when no account is linked."""
    ids = device_identities(device)
    acc = account.select(F.col("id").alias("identity_account_id"), F.col("type").alias("account_type"),
                         "suspended_at", "dormant_at")
    j = ids.join(acc, "identity_account_id", "left")
    e = slot_state_exprs(F.col("identity_account_id"), F.col("identity_status"),
                         F.col("identity_account_type"), F.col("account_type"),
                         F.col("suspended_at"), F.col("dormant_at"))
    return j.select("device_id", "identity_id", *[v.alias(k) for k, v in e.items()])


# --- call-home log ----------------------------------------------------------

def distinct_events(device_event: DataFrame) -> DataFrame:
    """Exact repeats share an id; keep one of each. Filter first: then only
    the events in question are shuffled."""
    return device_event.dropDuplicates(["id"])


def latest_score(device_event: DataFrame) -> DataFrame:
    """Newest score per vpn_id (latest created_at, then highest id)."""
    scores = distinct_events(device_event.filter(
        (F.col("kind") == "score") & F.col("score_percent").isNotNull())).select("vpn_id", F.col("id").alias("score_id"), "score_percent", "created_at")
    return latest_by(scores, ["vpn_id"], ["created_at", "score_id"], "s").select(
        "vpn_id", "score_id", "score_percent", "created_at")


def daily_call_uptime(device_event: DataFrame) -> DataFrame:
    """Inbound calls per device and UTC day, and min(1, calls / 360)."""
    calls = distinct_events(device_event.filter(F.col("kind") == "call_in"))
    day = F.date_from_unix_date(F.floor(epoch_seconds("created_at") / 86400).cast("int"))
    out = calls.groupBy("vpn_id", day.alias("day")).agg(F.count(F.lit(1)).alias("calls"))
    return out.withColumn("uptime", F.least(F.lit(1.0), F.col("calls") / F.lit(86400 / CALL_PERIOD_SECONDS)))


def state_transitions(device_event: DataFrame) -> DataFrame:
    """Log of state changes per device from observed states.

    The previous event of each event is found within (device, UTC day)
    windows; the first event of a day takes the last state of the device's
    latest earlier day, found from one summary row per (device, day). So a
    device with a huge share of the events is still spread over many tasks.
    """
    ev = distinct_events(device_event.filter(
        (F.col("kind") == "state") & F.col("state").isNotNull())).select(F.col("id").alias("event_id"), "vpn_id", "state", "created_at",
             F.floor(epoch_seconds("created_at") / 86400).alias("day"))
    in_day = Window.partitionBy("vpn_id", "day").orderBy("created_at", "event_id")
    ev = ev.withColumn("prev_in_day", F.lag("state").over(in_day)).withColumn(
        "rn", F.row_number().over(in_day))
    day_last = ev.groupBy("vpn_id", "day").agg(
        F.max_by("state", F.struct("created_at", "event_id")).alias("last_state"))
    by_day = Window.partitionBy("vpn_id").orderBy("day")
    carry = day_last.select("vpn_id", "day", F.lag("last_state").over(by_day).alias("carry_state"))
    ev = ev.join(carry, ["vpn_id", "day"], "left")
    prev = F.when(F.col("rn") == 1, F.col("carry_state")).otherwise(F.col("prev_in_day"))
    # An event is logged when it is the device's first (no previous state) or differs.
    first_overall = (F.col("rn") == 1) & F.col("carry_state").isNull()
    logged = ev.withColumn("prev_state", prev).filter(
        first_overall | (F.col("prev_state") != F.col("state")))
    return logged.select("event_id", "vpn_id", "state", "prev_state", "created_at")


# --- fleet listing and the views built on it --------------------------------

def fleet_rows(device: DataFrame, device_event: DataFrame, account: DataFrame,
               as_of: int = DEFAULT_AS_OF, active: bool | None = None,
               account_id: int | None = None) -> DataFrame:
    """Wide fleet rows: each live device with info, left-joined to each of its
    identities, the identity's account and each story of that account;
    distinct. `active` and `account_id` narrow the devices as in
    `filter_fleet`. Extra columns support scoping and the dashboard."""
    live = device.filter((F.col("status") == 1) & F.col("cost").isNotNull())
    if active is not None or account_id is not None:
        live = live.join(filter_fleet(device, active, account_id).select("id"), "id", "left_semi")
    sid = status_id_expr(as_of)
    up = uptime_exprs(as_of)
    dev = live.select(
        F.col("id").alias("device_id"), sid.alias("status_id"),
        status_name_expr(sid).alias("status_name"), downtime_expr(as_of).alias("down_time"),
        up["uptime_pct"].alias("uptime_pct"), up["weekly_uptime_this"].alias("weekly_uptime_this"),
        up["weekly_uptime_last"].alias("weekly_uptime_last"),
        location_text("lead_city", "lead_state").alias("location"),
        F.col("lead_name").alias("owner"), F.col("lead_isp").alias("isp"),
        ipv4_to_string("lead_ip_address").alias("lead_ip"), "paid_until",
        "uptime_lastday", "uptime_lastweek",
        F.explode_outer("identities").alias("i"))
    dev = dev.select("*", F.col("i.id").alias("identity_id"),
                     F.col("i.account_type").alias("identity_account_type"),
                     F.col("i.status").alias("identity_status"),
                     F.col("i.account_id").alias("identity_account_id")).drop("i")
    acc = account.select(
        F.col("id").alias("identity_account_id"), F.col("id").alias("account_id"),
        F.col("type").alias("account_type"), F.col("name").alias("account_name"),
        owner_text("first_name", "last_name", "supplier_name").alias("user_name"),
        F.col("user_id").alias("account_user_id"), F.col("supplier_id").alias("account_supplier_id"),
        F.col("dormant_at").alias("account_dormant_at"),
        F.col("suspended_at").alias("account_suspended_at"),
        F.explode_outer("stories").alias("s"),
    ).select("*", F.col("s.account_story_id").alias("account_story_id"),
             F.col("s.story_id").alias("story_id"),
             domain_text(F.col("s.domain")).alias("domain")).drop("s")
    scores = latest_score(device_event).select(F.col("vpn_id").alias("device_id"), "score_percent")
    rows = dev.join(acc, "identity_account_id", "left").join(scores, "device_id", "left")
    return rows.distinct()


FLEET_OVERVIEW_COLUMNS = [
    "position", "device_id", "status_id", "status_name", "down_time", "uptime_pct",
    "weekly_uptime_this", "weekly_uptime_last", "location", "owner", "isp", "lead_ip",
    "paid_until", "score_percent", "identity_id", "identity_account_type", "identity_status",
    "account_id", "account_type", "account_name", "user_name", "account_story_id", "domain",
]

FLEET_ORDER = ["status_id", "device_id", "identity_id", "account_story_id"]


def with_fleet_position(rows: DataFrame) -> DataFrame:
    """Report order: status id, device id, then identity and story (NULLs first)."""
    order = [F.col(c).asc_nulls_first() for c in FLEET_ORDER]
    return global_position(rows, order)


def fleet_overview(device: DataFrame, device_event: DataFrame, account: DataFrame,
                   as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The wide fleet listing with report positions."""
    return with_fleet_position(fleet_rows(device, device_event, account, as_of)).select(
        *FLEET_OVERVIEW_COLUMNS)


SLOTS_TYPE = ("map<string,struct<account_id:bigint,user_name:string,account_name:string,state:string,"
              "code:int,domains:map<bigint,string>>>")
DASHBOARD_METRICS = ["status_id", "isp", "location", "owner", "lead_ip", "uptime_pct", "uptime_lastday",
                     "uptime_lastweek", "weekly_uptime_this", "weekly_uptime_last", "down_time", "paid_until",
                     "score_percent"]


def grade_expr(score: Column, bands: list[tuple[float, str]] | None) -> Column:
    """Grade of a score from bands (lowest score, grade); the band with the
    highest lower bound not above the score wins. NULL without bands."""
    if not bands:
        return F.lit(None).cast("string")
    expr = None
    for low, grade in sorted(bands, reverse=True):
        cond = score >= F.lit(low)
        expr = F.when(cond, F.lit(grade)) if expr is None else expr.when(cond, F.lit(grade))
    return expr


def fleet_dashboard(device: DataFrame, device_event: DataFrame, account: DataFrame,
                    as_of: int = DEFAULT_AS_OF, grade_bands: list[tuple[float, str]] | None = None) -> DataFrame:
    """One row per live device with info: device metrics, a grade from
    `grade_bands` (NULL without bands) and one slot per account type. A slot holds
    the values of the device's highest identity of that type and a story id
    -> domain map from all its rows with an account; placeholders add no
    domains. Devices are numbered 1..n in fleet report order (status id,
    device id), which is the order of their first fleet row."""
    live = device.filter((F.col("status") == 1) & F.col("cost").isNotNull())
    sid = status_id_expr(as_of)
    up = uptime_exprs(as_of)
    scores = latest_score(device_event).select(F.col("vpn_id").alias("device_id"), "score_percent")
    metrics = live.select(
        F.col("id").alias("device_id"), sid.alias("status_id"), F.col("lead_isp").alias("isp"),
        location_text("lead_city", "lead_state").alias("location"), F.col("lead_name").alias("owner"),
        ipv4_to_string("lead_ip_address").alias("lead_ip"), up["uptime_pct"].alias("uptime_pct"),
        "uptime_lastday", "uptime_lastweek", up["weekly_uptime_this"].alias("weekly_uptime_this"),
        up["weekly_uptime_last"].alias("weekly_uptime_last"), downtime_expr(as_of).alias("down_time"),
        "paid_until").join(scores, "device_id", "left")
    identities = device_identities(live)
    acc = account.select(
        F.col("id").alias("identity_account_id"), F.col("id").alias("account_id"),
        F.col("type").alias("account_type"), F.col("name").alias("account_name"),
        owner_text("first_name", "last_name", "supplier_name").alias("user_name"),
        F.col("suspended_at").alias("account_suspended_at"), F.col("dormant_at").alias("account_dormant_at"),
        F.explode_outer("stories").alias("s"),
    ).select("*", F.col("s.story_id").alias("story_id"), domain_text(F.col("s.domain")).alias("domain")).drop("s")
    rows = identities.join(acc, "identity_account_id", "left")
    e = slot_state_exprs(F.col("identity_account_id"), F.col("identity_status"),
                         F.col("identity_account_type"), F.col("account_type"),
                         F.col("account_suspended_at"), F.col("account_dormant_at"))
    typed = rows.select(
        "device_id", "identity_id", "account_id", "user_name", "account_name", "story_id", "domain",
        e["slot_type"].alias("slot_type"), e["state"].alias("state"), e["code"].alias("code"),
    ).filter(F.col("slot_type").isNotNull())
    slot_values = typed.groupBy("device_id", "slot_type").agg(
        F.max_by(F.struct("account_id", "user_name", "account_name", "state", "code"), "identity_id").alias("v"))
    story_domains = typed.filter(F.col("account_id").isNotNull() & F.col("story_id").isNotNull()).groupBy(
        "device_id", "slot_type", "story_id").agg(F.max("domain").alias("domain"))
    domain_maps = story_domains.groupBy("device_id", "slot_type").agg(
        F.map_from_entries(F.collect_list(F.struct("story_id", "domain"))).alias("domains"))
    slots = slot_values.join(domain_maps, ["device_id", "slot_type"], "left").select(
        "device_id", "slot_type",
        F.struct("v.account_id", "v.user_name", "v.account_name", "v.state", "v.code",
                 F.coalesce("domains", F.create_map().cast("map<bigint,string>")).alias("domains"))
        .alias("slot"))
    slot_maps = slots.groupBy("device_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot_type", "slot"))).alias("slots"))
    out = metrics.join(slot_maps, "device_id", "left")
    out = global_position(out, [F.col("status_id"), F.col("device_id")])
    return out.select("position", "device_id", *DASHBOARD_METRICS[:-1], "score_percent",
                      grade_expr(F.col("score_percent"), grade_bands).alias("grade"),
                      F.coalesce("slots", F.create_map().cast(SLOTS_TYPE)).alias("slots")).select(
        "position", "device_id", "status_id", "isp", "location", "owner", "lead_ip", "uptime_pct",
        "uptime_lastday", "uptime_lastweek", "weekly_uptime_this", "weekly_uptime_last", "down_time",
        "paid_until", "score_percent", "grade", "slots")


def device_labels(fleet_devices: DataFrame, pinned: DataFrame | None = None) -> DataFrame:
    """Pick-list labels 'id | location' (empty tail without a location),
    ordered by label, then id. `pinned` optionally adds devices (id,
    lead_city, lead_state) the same way."""
    rows = fleet_devices.select(F.col("id"), "lead_city", "lead_state")
    if pinned is not None:
        rows = rows.unionByName(pinned.select("id", "lead_city", "lead_state"))
    labels = rows.select("id", F.concat(F.col("id").cast("string"), F.lit(" | "),
                                         F.coalesce(location_text("lead_city", "lead_state"), F.lit("")))
                         .alias("label")).distinct()
    return global_position(labels, [F.col("label"), F.col("id")]).select("position", "id", "label")


def account_devices(device: DataFrame, account: DataFrame, as_of: int = DEFAULT_AS_OF,
                    account_story_id: int | None = None, account_id: int | None = None) -> DataFrame:
    """Unsuspended accounts x unreclaimed stories x live devices of their
    'ready' identities, with whether each device is up."""
    acc = account.filter(F.col("suspended_at").isNull()).select(
        F.col("id").alias("account_id"), F.col("name").alias("account_name"),
        F.col("type").alias("account_type"), F.explode("stories").alias("s"),
    ).filter(F.col("s.reclaimed_at").isNull()).select(
        "account_id", "account_name", "account_type",
        F.col("s.account_story_id").alias("account_story_id"), F.col("s.domain").alias("domain"))
    if account_story_id is not None:
        acc = acc.filter(F.col("account_story_id") == account_story_id)
    if account_id is not None:
        acc = acc.filter(F.col("account_id") == account_id)
    dev = device.filter(F.col("status") == 1).select(
        F.col("id").alias("device_id"), F.col("state").alias("device_state"),
        is_up_expr(as_of).alias("is_up"), "date_lastcall_in", "date_lastcall_out",
        F.explode("identities").alias("i"),
    ).filter(F.col("i.status") == "ready").select(
        "device_id", "device_state", "is_up", "date_lastcall_in", "date_lastcall_out",
        F.col("i.account_id").alias("account_id"))
    rows = acc.join(dev, "account_id").select(
        "account_id", "account_name", "account_type", "account_story_id", "domain", "device_id",
        "device_state", "is_up", "date_lastcall_in", "date_lastcall_out")
    return rows.distinct()


def account_domains(account_device_rows: DataFrame) -> DataFrame:
    """Per account: its lowest-id device and every row's domain, sorted."""
    return account_device_rows.groupBy("account_id").agg(
        F.min_by(F.struct("device_id", "is_up", "device_state"), "device_id").alias("d"),
        F.sort_array(F.collect_list("domain")).alias("domains"),
    ).select("account_id", F.col("d.device_id").alias("device_id"), F.col("d.is_up").alias("is_up"),
             F.col("d.device_state").alias("device_state"), "domains")


def jvm_zone_names(spark, zone: str) -> dict[int, str]:
    """{UTC offset in hours: short name} of a zone's standard and daylight
    time, as the JVM's time-zone rules name them."""
    tz = spark.sparkContext._jvm.java.util.TimeZone.getTimeZone(zone)
    short = spark.sparkContext._jvm.java.util.TimeZone.SHORT
    raw = tz.getRawOffset() // 3_600_000
    names = {raw: tz.getDisplayName(False, short)}
    if tz.getDSTSavings():
        names[raw + tz.getDSTSavings() // 3_600_000] = tz.getDisplayName(True, short)
    return names


def last_check_time(account_device_rows: DataFrame, as_of: int = DEFAULT_AS_OF,
                    zone: str = "America/Vancouver",
                    zone_names: dict[int, str] | None = None) -> DataFrame:
    """When each account story's first device (lowest id) was last checked.

    Up: the older of the two calls. Down: as_of floored to 4 minutes if the
    inbound call is older than the outbound one (a missing call is oldest),
    else to 10 minutes. Truncated to the minute and shown in `zone` with its
    abbreviation. `zone_names` maps a UTC offset in hours to the
    abbreviation; by default the names come from the JVM's zone rules, the
    same rules Spark uses to convert the time."""
    zone_names = zone_names or jvm_zone_names(account_device_rows.sparkSession, zone)
    first = account_device_rows.groupBy("account_story_id").agg(
        F.min_by(F.struct("device_id", "is_up", "date_lastcall_in", "date_lastcall_out"),
                 "device_id").alias("d"),
    ).select("account_story_id", "d.*")
    cin, cout = epoch_seconds("date_lastcall_in"), epoch_seconds("date_lastcall_out")
    in_older = F.coalesce(cin < cout, cin.isNull() & cout.isNotNull())
    floor4 = as_of - as_of % 240
    floor10 = as_of - as_of % 600
    secs = F.when(F.col("is_up") == 1, F.least(cin, cout)).when(in_older, F.lit(floor4)).otherwise(
        F.lit(floor10))
    minute = secs - F.pmod(secs, F.lit(60))
    ts = F.timestamp_seconds(minute)
    local = F.from_utc_timestamp(ts, zone)
    offset_h = ((F.unix_seconds(local) - minute) / 3600).cast("int")
    abbr = F.try_element_at(F.create_map(*[x for k, v in zone_names.items()
                                           for x in (F.lit(k), F.lit(v))]), offset_h)
    text = F.concat(F.date_format(local, "yyyy-MM-dd HH:mm"), F.lit(" "), abbr)
    return first.select("account_story_id", "device_id", ts.alias("last_check"),
                        text.alias("last_check_text"))


def fleet_uptime(device: DataFrame, account: DataFrame) -> DataFrame:
    """Mean last-day uptime over (Ready device, ready identity, unsuspended
    account, unreclaimed story) rows, to 2 places half up; 0 with no rows.
    NULL uptimes add nothing but their rows count."""
    dev = device.filter(F.col("state") == READY).select(
        "uptime_lastday", F.explode("identities").alias("i"),
    ).filter(F.col("i.status") == "ready").select("uptime_lastday", F.col("i.account_id").alias("account_id"))
    acc = account.filter(F.col("suspended_at").isNull()).select(
        F.col("id").alias("account_id"), F.explode("stories").alias("s"),
    ).filter(F.col("s.reclaimed_at").isNull()).select("account_id")
    rows = dev.join(acc, "account_id")
    agg = rows.agg(F.sum((F.col("uptime_lastday") * 100).cast("long")).alias("cents"),
                   F.count(F.lit(1)).alias("rows"))
    cents = F.coalesce(div_round_half_away(F.coalesce("cents", F.lit(0)), F.col("rows")), F.lit(0))
    return agg.select((cents.cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("uptime"), "rows")


def fleet_loss_rate(device: DataFrame) -> DataFrame:
    """Share of live shipped devices that are Lost or in Collections, to 2 places."""
    live = device.filter((F.col("status") == 1) & F.col("date_shipped").isNotNull())
    agg = live.agg(F.count_if(F.col("state").isin("Lost", "Collections")).alias("lost"),
                   F.count(F.lit(1)).alias("devices"))
    hundredths = F.coalesce(div_round_half_away(F.col("lost") * 100, F.col("devices")), F.lit(0))
    return agg.select((hundredths.cast("decimal(20,0)") / 100).cast("decimal(4,2)").alias("loss"), "devices")


def device_state_durations(state_log: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Seconds each device spent in each state: a logged state lasts until
    the device's next logged change, the last one until `as_of`."""
    w = Window.partitionBy("vpn_id").orderBy("created_at", "event_id")
    start = epoch_seconds("created_at")
    spans = state_log.select("vpn_id", "state", start.alias("start"),
                             F.lead(start).over(w).alias("next_start"))
    seconds = F.greatest(F.coalesce(F.col("next_start"), F.lit(as_of)) - F.col("start"), F.lit(0))
    return spans.groupBy("vpn_id", "state").agg(
        F.sum(seconds).cast("long").alias("seconds"), F.count(F.lit(1)).alias("entries"))
