"""What the call-home log says about devices: their last calls, and the pay periods owed to their hosts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.fleet import DEFAULT_AS_OF, distinct_events
from adpulse.plans.fleet import write_device_version
from adpulse.sources.report_csv import strip_ws
from adpulse.sources.tables import Tables

CALLS_A_DAY = 360  # one expected call every 240 seconds
LAST_DUE_DAY = dt.date(2026, 12, 31)


def refresh_calls(device: DataFrame, device_event: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The device table with last call times, last-seen IP and recent uptime brought up to date.

    Stored values stay where they are newer than the log. Uptime covers the last
    whole UTC day, and the last seven, before `as_of`. Running again over the same
    log changes nothing. Newest calls need no removal of repeated events, so only
    the calls of the last week are shuffled; the rest is reduced to a row per
    device first.
    """
    inbound, outbound = F.col("kind") == "call_in", F.col("kind") == "call_out"
    calls = device_event.filter((inbound | outbound) & (F.col("created_at") <= F.timestamp_seconds(F.lit(as_of))))
    newest = calls.groupBy(F.col("vpn_id").alias("id")).agg(
        F.max(F.when(inbound, F.col("created_at"))).alias("newest_in"),
        F.max(F.when(outbound, F.col("created_at"))).alias("newest_out"),
        F.max(F.when(F.col("ip").isNotNull(), F.struct("created_at", "id", "ip"))).alias("seen"))
    midnight = as_of - as_of % 86400

    def since(days: int) -> F.Column:
        return F.col("created_at") >= F.timestamp_seconds(F.lit(midnight - days * 86400))

    week = distinct_events(calls.filter(inbound & since(7) & (F.col("created_at") < F.timestamp_seconds(F.lit(midnight)))))
    counts = week.groupBy(F.col("vpn_id").alias("id")).agg(
        F.count_if(since(1)).alias("day_calls"), F.count(F.lit(1)).alias("week_calls"))

    def uptime(count: str, days: int) -> F.Column:
        percent = F.round(F.coalesce(count, F.lit(0)) * 100 / (CALLS_A_DAY * days), 2)
        return F.least(percent, F.lit(100.0)).cast("decimal(5,2)")

    stored = F.greatest("date_lastcall_in", "date_lastcall_out")
    is_newer = F.col("seen").isNotNull() & (stored.isNull() | (F.col("seen.created_at") > stored))
    new = {
        "date_lastcall_in": F.greatest("date_lastcall_in", "newest_in"),
        "date_lastcall_out": F.greatest("date_lastcall_out", "newest_out"),
        "ip_lastcall": F.when(is_newer, F.col("seen.ip")).otherwise(F.col("ip_lastcall")),
        "uptime_lastday": uptime("day_calls", 1),
        "uptime_lastweek": uptime("week_calls", 7),
    }
    return device.join(newest, "id", "left").join(counts, "id", "left").select(
        *(new[c].alias(c) if c in new else F.col(c) for c in device.columns))


def refresh_device_calls(spark: SparkSession, root: str) -> DataFrame:
    """Writes the refreshed device table as a new version and returns the refreshed columns of every device."""
    t = Tables(spark, root)
    stored = write_device_version(spark, root, "device_calls", refresh_calls(t.device, t.device_event))
    return stored.select("id", "date_lastcall_in", "date_lastcall_out", "ip_lastcall", "uptime_lastday", "uptime_lastweek")


def due_periods(device: DataFrame, last_day: dt.date = LAST_DUE_DAY) -> DataFrame:
    """Pay periods of live devices that ended by `last_day` and are not paid.

    The nth period ends n days, weeks or calendar months after the last paid day,
    counted from that day, so a month that lacks it doesn't shift later ones.
    Devices without a plan are paid weekly; unknown plans give no periods.
    """
    paid, end = F.col("paid_until"), F.lit(last_day)
    plan = F.coalesce(F.lower(strip_ws(F.col("paid_timeline"))), F.lit("weekly"))
    most = (F.when(plan == "daily", F.datediff(end, paid)).when(plan == "weekly", F.floor(F.datediff(end, paid) / 7))
            .when(plan == "monthly", F.ceil(F.months_between(end, paid))).cast("int"))

    def period_end(n: F.Column) -> F.Column:
        return (F.when(F.col("plan") == "daily", F.date_add("paid_until", n))
                .when(F.col("plan") == "weekly", F.date_add("paid_until", n * 7)).otherwise(F.add_months("paid_until", n)))

    return (device.filter((F.col("status") == 1) & paid.isNotNull())
            .select(F.col("id").alias("device_id"), "vpn_lead_id", "paid_until", plan.alias("plan"), most.alias("most"))
            .filter("most > 0").withColumn("n", F.explode(F.sequence(F.lit(1), F.col("most"))))
            .select("device_id", "vpn_lead_id", F.date_add(period_end(F.col("n") - 1), 1).alias("period_start"),
                    period_end(F.col("n")).alias("period_end"))
            .filter(F.col("period_end") <= end))


def payments_due(device: DataFrame, device_event: DataFrame, last_day: dt.date = LAST_DUE_DAY) -> DataFrame:
    """`due_periods` with the inbound calls and the uptime of each.

    Calls are counted per device and day, and periods meet them day by day, so
    no call is compared with every period of its device.
    """
    periods = due_periods(device, last_day)
    day = F.to_date("created_at")
    calls = (distinct_events(device_event.filter((F.col("kind") == "call_in") & (day <= F.lit(last_day))))
             .groupBy(F.col("vpn_id").alias("device_id"), day.alias("day")).agg(F.count(F.lit(1)).alias("n")))
    length = F.datediff("period_end", "period_start") + 1
    return (periods.withColumn("day", F.explode(F.sequence("period_start", "period_end"))).join(calls, ["device_id", "day"], "left")
            .groupBy(*periods.columns).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("calls"))
            .withColumn("uptime", F.least(F.lit(1.0), F.col("calls") / (CALLS_A_DAY * length))))


def device_payments_due(spark: SparkSession, root: str) -> DataFrame:
    """Pay periods that are due at the end of 2026."""
    t = Tables(spark, root)
    return payments_due(t.device, t.device_event)


REFRESH_DEVICE_CALLS_SQL = """
WITH calls AS (
  SELECT DISTINCT id, vpn_id, kind, created_at, ip FROM device_event
  WHERE kind IN ('call_in', 'call_out') AND created_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00'),
per_device AS (
  SELECT vpn_id, max(created_at) FILTER (kind = 'call_in') AS newest_in, max(created_at) FILTER (kind = 'call_out') AS newest_out,
         count(*) FILTER (kind = 'call_in' AND created_at >= TIMESTAMPTZ '2026-12-31 00:00:00+00'
                          AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00') AS day_calls,
         count(*) FILTER (kind = 'call_in' AND created_at >= TIMESTAMPTZ '2026-12-25 00:00:00+00'
                          AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00') AS week_calls
  FROM calls GROUP BY vpn_id),
seen AS (
  SELECT vpn_id, ip, created_at FROM calls WHERE ip IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vpn_id ORDER BY created_at DESC, id DESC) = 1)
SELECT d.id, greatest(d.date_lastcall_in, p.newest_in) AS date_lastcall_in, greatest(d.date_lastcall_out, p.newest_out) AS date_lastcall_out,
       CASE WHEN s.created_at > coalesce(greatest(d.date_lastcall_in, d.date_lastcall_out), TIMESTAMPTZ '1900-01-01 00:00:00+00')
            THEN s.ip ELSE d.ip_lastcall END AS ip_lastcall,
       CAST(least(100, round(coalesce(p.day_calls, 0) * 100 / 360.0, 2)) AS DECIMAL(5,2)) AS uptime_lastday,
       CAST(least(100, round(coalesce(p.week_calls, 0) * 100 / 2520.0, 2)) AS DECIMAL(5,2)) AS uptime_lastweek
FROM device d LEFT JOIN per_device p ON p.vpn_id = d.id LEFT JOIN seen s ON s.vpn_id = d.id
"""

DEVICE_PAYMENTS_DUE_SQL = """
WITH plans AS (
  SELECT id AS device_id, vpn_lead_id, paid_until,
         CASE coalesce(lower(trim(paid_timeline)), 'weekly') WHEN 'daily' THEN INTERVAL 1 DAY
              WHEN 'weekly' THEN INTERVAL 7 DAY WHEN 'monthly' THEN INTERVAL 1 MONTH END AS step
  FROM device WHERE status = 1 AND paid_until IS NOT NULL),
periods AS (
  SELECT device_id, vpn_lead_id, CAST(paid_until + step * (n - 1) AS DATE) + 1 AS period_start,
         CAST(paid_until + step * n AS DATE) AS period_end
  FROM plans, range(1, 5000) r(n)
  WHERE step IS NOT NULL AND paid_until + step * n <= DATE '2026-12-31'),
calls AS (SELECT DISTINCT id, vpn_id, CAST(created_at AS DATE) AS day FROM device_event WHERE kind = 'call_in')
SELECT device_id, vpn_lead_id, period_start, period_end, count(c.id) AS calls,
       least(1.0, count(c.id) / (360.0 * any_value(period_end - period_start + 1))) AS uptime
FROM periods p LEFT JOIN calls c ON c.vpn_id = p.device_id AND c.day BETWEEN p.period_start AND p.period_end
GROUP BY device_id, vpn_lead_id, period_start, period_end
"""
