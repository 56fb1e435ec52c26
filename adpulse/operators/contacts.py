"""Contacts: phone cleaning, delivery labels, carrier enrichment, outgoing
message rows and message search. Nothing here sends anything; outgoing rows
are built for a delivery service to pick up."""

from __future__ import annotations

import html.entities
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from adpulse.functions.scalars import email_status_label as status_label
from adpulse.functions.scalars import phone_digits as digits_of


def phone_digits(message: DataFrame, device: DataFrame) -> DataFrame:
    """Digits of every message phone and device lead phone, tagged by source."""
    return message.select(F.lit("message").alias("source"), "id",
                          digits_of("phone").alias("digits")).unionByName(
        device.select(F.lit("lead").alias("source"), "id", digits_of("lead_phone").alias("digits")))


def email_status_label(message: DataFrame) -> DataFrame:
    """Delivery status label of each message."""
    return message.select("id", status_label("event_status").alias("label"))


def enrich_phone_carrier(message: DataFrame, carriers: DataFrame) -> DataFrame:
    """Carrier name and line type of each message's phone from a carrier table
    keyed by phone digits (`digits`, `carrier`, `line_type`). Unknown numbers
    and messages without a phone get NULLs."""
    msgs = message.select("id", digits_of("phone").alias("digits"))
    table = carriers.select("digits", "carrier", "line_type").dropDuplicates(["digits"])
    return msgs.join(table, "digits", "left").select("id", "digits", "carrier", "line_type")


_REFERENCE = re.compile(r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);")


def _decode_reference(m: re.Match) -> str:
    ref = m.group(1)
    if ref[0] == "#":
        try:
            code = int(ref[2:], 16) if ref[1] in "xX" else int(ref[1:])
            return chr(code) if 0 < code < 0x110000 else m.group(0)
        except ValueError:
            return m.group(0)
    return html.entities.html5.get(ref + ";", m.group(0))


def decode_html_references_text(text: str | None) -> str | None:
    """Decode named and numeric character references ('&amp;', '&#39;',
    '&#x27;'); text that is not a complete reference is left alone."""
    if text is None:
        return None
    return _REFERENCE.sub(_decode_reference, text)


@pandas_udf(StringType())
def decode_html_references(texts: pd.Series) -> pd.Series:
    """Arrow-batched decoding of character references in a text column."""
    return texts.map(decode_html_references_text)


def html_line_breaks(body) -> F.Column:
    """'<br />' before every line break (CRLF, LFCR, LF or CR), keeping it."""
    return F.regexp_replace(body, "(\r\n|\n\r|\n|\r)", "<br />$1")


def prepare_outbox(message: DataFrame, brand_settings: DataFrame) -> DataFrame:
    """Email and SMS rows for messages of known brands (`brand`, `sender`).

    Email: to the stored address, from the brand's sender, with HTML line
    breaks. SMS (only with a phone): to the phone's digits, with character
    references decoded. Unknown brands give no rows; brand names match exactly.
    """
    settings = brand_settings.select("brand", "sender").dropDuplicates(["brand"])
    known = message.join(settings, "brand")
    email = known.select("id", F.lit("email").alias("channel"), F.col("address").alias("recipient"),
                         "sender", html_line_breaks(F.col("body")).alias("body"))
    sms = known.filter(F.col("phone").isNotNull()).select(
        "id", F.lit("sms").alias("channel"), digits_of("phone").alias("recipient"),
        F.lit(None).cast("string").alias("sender"), decode_html_references("body").alias("body"))
    return email.unionByName(sms)


def latest_messages(message: DataFrame, n: int = 2) -> DataFrame:
    """The n newest messages (latest sent_at, then highest id); rank 1 newest.
    A distributed top-k: each partition keeps its n best before merging."""
    top = message.select("id", "sent_at", "address").orderBy(
        F.col("sent_at").desc(), F.col("id").desc()).limit(n)
    w = Window.orderBy(F.col("sent_at").desc(), F.col("id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "sent_at", "address")


def normalized_address(address) -> F.Column:
    """An e-mail address trimmed and lower-cased, as searches match it."""
    return F.lower(F.trim(address))


def search_messages(message: DataFrame, terms: DataFrame | None = None, n: int = 2) -> DataFrame:
    """Per search term (an address, matched trimmed and case-blind), up to n
    newest matching messages. Without `terms`, every distinct address is
    searched. The per-term limit is applied before and after the shuffle."""
    msgs = message.select("id", "sent_at", normalized_address(F.col("address")).alias("term"))
    if terms is not None:
        wanted = terms.select(normalized_address(F.col("term")).alias("term")).distinct()
        msgs = msgs.join(wanted, "term", "left_semi")
    w = Window.partitionBy("term").orderBy(F.col("sent_at").desc(), F.col("id").desc())
    ranked = msgs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("term", "rank", "id", "sent_at")
