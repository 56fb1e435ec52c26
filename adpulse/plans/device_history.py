"""History of the device fleet from its call-home log: time per state and day, and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.fleet import DEFAULT_AS_OF, distinct_events, state_transitions
from adpulse.operators.joins import with_next_time
from adpulse.plans.fleet import STATE_TRANSITIONS_SQL
from adpulse.sources.tables import Tables

LONGEST_SILENCE = 540  # seconds between inbound calls
_DAY_MICROS = 86_400_000_000


def state_time_by_day(log: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Seconds that each device of a state-change log (event_id, vpn_id, state,
    created_at) spent in each state on each UTC day, up to `as_of`.

    A stay lasts until the device's next entry and is split at midnights, so all
    whole days after a device's first entry add up to 86,400 seconds.
    """
    stays = with_next_time(log.filter(F.unix_micros("created_at") < as_of * 1_000_000), "vpn_id", "event_id").select(
        "vpn_id", "state", F.unix_micros("created_at").alias("start"),
        F.coalesce(F.unix_micros("next_at"), F.lit(as_of * 1_000_000)).alias("end")).filter("end > start")
    days = F.sequence(F.floor(F.col("start") / _DAY_MICROS), F.floor((F.col("end") - 1) / _DAY_MICROS))
    begin = F.col("day") * _DAY_MICROS
    inside = F.least("end", begin + _DAY_MICROS) - F.greatest("start", begin)
    return (stays.withColumn("day", F.explode(days))
            .groupBy("vpn_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "state")
            .agg((F.sum(inside) / 1e6).alias("seconds")))


def device_state_durations_daily(spark: SparkSession, root: str) -> DataFrame:
    """Time per device, UTC day and logged state until 2027-01-01."""
    return state_time_by_day(state_transitions(Tables(spark, root).device_event))


def outages(device_event: DataFrame, as_of: int = DEFAULT_AS_OF, longest: int = LONGEST_SILENCE) -> DataFrame:
    """Stretches of more than `longest` seconds without an inbound call, from one
    call to the next; `ended_at` is null while an outage lasts at `as_of`. Calls
    count by their own time, whenever they arrive."""
    calls = distinct_events(device_event.filter((F.col("kind") == "call_in") & (F.col("created_at") <= F.timestamp_seconds(F.lit(as_of)))))
    gaps = with_next_time(calls.select("id", "vpn_id", "created_at"), "vpn_id", "id")
    end = F.coalesce(F.unix_micros("next_at"), F.lit(as_of * 1_000_000))
    return gaps.select("vpn_id", F.col("created_at").alias("started_at"), F.col("next_at").alias("ended_at"),
                       ((end - F.unix_micros("created_at")) / 1e6).alias("seconds")).filter(F.col("seconds") > longest)


def device_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outages of every device up to 2027-01-01."""
    return outages(Tables(spark, root).device_event)


DEVICE_STATE_DURATIONS_DAILY_SQL = f"""
WITH log AS ({STATE_TRANSITIONS_SQL}),
stays AS (
  SELECT vpn_id, state, created_at AS s,
         least(coalesce(lead(created_at) OVER (PARTITION BY vpn_id ORDER BY created_at, event_id),
                        TIMESTAMPTZ '2027-01-01 00:00:00+00'), TIMESTAMPTZ '2027-01-01 00:00:00+00') AS e
  FROM log),
days AS (
  SELECT *, unnest(generate_series(epoch_us(s) // 86400000000, (epoch_us(e) - 1) // 86400000000)) AS d
  FROM stays WHERE e > s)
SELECT vpn_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, state,
       sum(least(epoch_us(e), (d + 1) * 86400000000) - greatest(epoch_us(s), d * 86400000000)) / 1e6 AS seconds
FROM days GROUP BY ALL
"""

DEVICE_OUTAGES_SQL = f"""
SELECT vpn_id, created_at AS started_at, next_at AS ended_at,
       (epoch_us(coalesce(next_at, TIMESTAMPTZ '2027-01-01 00:00:00+00')) - epoch_us(created_at)) / 1e6 AS seconds
FROM (SELECT *, lead(created_at) OVER (PARTITION BY vpn_id ORDER BY created_at, id) AS next_at
      FROM (SELECT DISTINCT id, vpn_id, created_at FROM device_event
            WHERE kind = 'call_in' AND created_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00'))
WHERE epoch_us(coalesce(next_at, TIMESTAMPTZ '2027-01-01 00:00:00+00')) - epoch_us(created_at) > {LONGEST_SILENCE} * 1000000
"""
