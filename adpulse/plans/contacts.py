"""Contact jobs over the stored message and device tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import contacts as ops
from adpulse.sources.tables import Tables


def phone_digits(spark: SparkSession, root: str) -> DataFrame:
    """Digits of every message phone and device lead phone."""
    t = Tables(spark, root)
    return ops.phone_digits(t.message, t.device)


def email_status_label(spark: SparkSession, root: str) -> DataFrame:
    """Delivery status label of every message."""
    return ops.email_status_label(Tables(spark, root).message)


def latest_messages(spark: SparkSession, root: str) -> DataFrame:
    """The two newest messages."""
    return ops.latest_messages(Tables(spark, root).message, 2)


def search_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct (trimmed, lower-cased) address searched, two newest each."""
    return ops.search_messages(Tables(spark, root).message, None, 2)


PHONE_DIGITS_SQL = """
SELECT 'message' AS source, id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM message
UNION ALL
SELECT 'lead' AS source, id, regexp_replace(lead_phone, '[^0-9]', '', 'g') AS digits FROM device
"""

EMAIL_STATUS_LABEL_SQL = """
SELECT id, CASE event_status
  WHEN -3 THEN 'Customer complained (spam)'
  WHEN -2 THEN 'Mailgun could not deliver the email to the recipient email server'
  WHEN -1 THEN 'Mailgun rejected the request to send/forward the email'
  WHEN 1 THEN 'Delivered' WHEN 2 THEN 'Read' WHEN 3 THEN 'Link clicked' END AS label
FROM message
"""

LATEST_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sent_at DESC, id DESC) AS INTEGER) AS rank, id, sent_at, address
FROM message ORDER BY sent_at DESC, id DESC LIMIT 2
"""

SEARCH_MESSAGES_SQL = """
SELECT term, rank, id, sent_at FROM (
  SELECT lower(trim(address)) AS term, id, sent_at,
         CAST(row_number() OVER (PARTITION BY lower(trim(address)) ORDER BY sent_at DESC, id DESC)
              AS INTEGER) AS rank
  FROM message) WHERE rank <= 2
"""
