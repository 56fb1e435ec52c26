"""Declared schemas of the input tables.

Reading with a declared schema avoids schema inference over many files and
fixes column types (money is decimal(18,4), times are epoch seconds unless a
column is a timestamp).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

MONEY = DecimalType(18, 4)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STORY = _struct(("account_story_id", LongType()), ("story_id", LongType()),
                ("domain", StringType()), ("reclaimed_at", LongType()))

ACCOUNT = _struct(
    ("id", LongType()), ("user_id", LongType()), ("type", StringType()), ("name", StringType()),
    ("timezone", StringType()), ("dormant_at", LongType()), ("suspended_at", LongType()),
    ("first_name", StringType()), ("last_name", StringType()), ("supplier_id", LongType()),
    ("supplier_name", StringType()), ("stories", ArrayType(STORY)),
)

ALIAS = _struct(("campaign_name", StringType()), ("adgroup_name", StringType()))

ADGROUP = _struct(
    ("id", LongType()), ("account_story_id", LongType()), ("campaign_name", StringType()),
    ("adgroup_name", StringType()), ("aliases", ArrayType(ALIAS)), ("cpc", MONEY),
    ("map_master_ids", ArrayType(LongType())),
)

CLICK_COST = _struct(
    ("id", LongType()), ("created_at", LongType()), ("status", IntegerType()),
    ("potential_click", IntegerType()), ("adgroup_id", LongType()), ("typetag_id", LongType()),
    ("device_type", StringType()), ("matchtype", StringType()), ("template_id", LongType()),
    ("landing_template_id", LongType()), ("creative", StringType()), ("parked_id", LongType()),
)

CLICK_LANDING = _struct(("click_cost_id", LongType()))

CLICK_IMPRESSION = _struct(("click_cost_id", LongType()), ("impression", IntegerType()))

CLICK_REVENUE = _struct(
    ("id", LongType()), ("click_cost_id", LongType()), ("revenue_estimate", MONEY),
    ("ad_displayurl", StringType()), ("created_at", LongType()),
)

COST_REPORT_LINE = _struct(
    ("file_id", LongType()), ("line_no", IntegerType()), ("text", StringType()),
    ("account_id", LongType()), ("account_type", StringType()),
    ("account_timezone", StringType()), ("date_format", StringType()),
)

CLICK_SUMMARY_REVKW = _struct(
    ("hour", LongType()), ("adgroup_id", LongType()), ("typetag_id", LongType()),
    ("rev_keyword_id", LongType()), ("rev_keyword", StringType()),
    ("potential_clicks", LongType()), ("clicks_cost", LongType()),
    ("impressions_count", LongType()), ("clicks_landing", LongType()),
    ("clicks_parked", LongType()), ("clicks_revenue", LongType()), ("clicks", LongType()),
    ("revenue", MONEY), ("revshare", DecimalType(9, 4)), ("revenue_estimate", MONEY),
    ("cost", MONEY),
)

WEIGHT_SUBMISSION = _struct(
    ("submission_id", LongType()), ("map_master_id", LongType()), ("submitted_at", LongType()),
    ("user_id", LongType()), ("pos", IntegerType()), ("typetag_id", LongType()),
    ("revkw", StringType()), ("weight", LongType()), ("weight_locked", IntegerType()),
)

IDENTITY = _struct(("id", LongType()), ("account_id", LongType()),
                   ("account_type", StringType()), ("status", StringType()))

DEVICE = _struct(
    ("id", LongType()), ("status", IntegerType()), ("state", StringType()),
    ("verified", IntegerType()), ("command_bit", IntegerType()),
    ("shell_shock_patch", IntegerType()), ("date_shipped", TimestampType()),
    ("date_activated", TimestampType()), ("date_activated_weekly", TimestampType()),
    ("date_lastcall_in", TimestampType()), ("date_lastcall_out", TimestampType()),
    ("date_ip_changed", TimestampType()), ("ip_lastcall", LongType()),
    ("ip_activated", LongType()), ("callcount_in", LongType()), ("callcount_weekly", LongType()),
    ("uptime_lastday", DecimalType(5, 2)), ("uptime_lastweek", DecimalType(5, 2)),
    ("vpn_lead_id", LongType()), ("pi_id", LongType()), ("psu_id", LongType()),
    ("sd_id", LongType()), ("cable_id", LongType()), ("paid_timeline", StringType()),
    ("paid_until", DateType()), ("cost", MONEY), ("lead_name", StringType()),
    ("lead_city", StringType()), ("lead_state", StringType()), ("lead_isp", StringType()),
    ("lead_ip_address", LongType()), ("lead_phone", StringType()),
    ("identities", ArrayType(IDENTITY)),
)

DEVICE_EVENT = _struct(
    ("id", LongType()), ("vpn_id", LongType()), ("kind", StringType()),
    ("created_at", TimestampType()), ("state", StringType()), ("ip", LongType()),
    ("score_percent", DecimalType(5, 2)),
)

MESSAGE = _struct(
    ("id", LongType()), ("sent_at", LongType()), ("address", StringType()),
    ("phone", StringType()), ("brand", StringType()), ("body", StringType()),
    ("event_status", IntegerType()),
)

TABLES: dict[str, StructType] = {
    "account": ACCOUNT,
    "adgroup": ADGROUP,
    "click_cost": CLICK_COST,
    "click_landing": CLICK_LANDING,
    "click_impression": CLICK_IMPRESSION,
    "click_revenue": CLICK_REVENUE,
    "cost_report_line": COST_REPORT_LINE,
    "click_summary_revkw": CLICK_SUMMARY_REVKW,
    "weight_submission": WEIGHT_SUBMISSION,
    "device": DEVICE,
    "device_event": DEVICE_EVENT,
    "message": MESSAGE,
}

# Key columns of the hourly click summary.
SUMMARY_KEYS = [
    "hour", "user_id", "account_id", "adgroup_id", "typetag_id", "device_type", "matchtype",
    "template_id", "landing_template_id", "creative_id", "parked_id", "ad_displayurl",
]
