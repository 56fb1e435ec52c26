"""Domain column expressions. All are built-in Spark expressions, so they run
inside whole-stage code generation with no Python on the hot path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_host(url: Column | str) -> Column:
    """Host shown in summaries for a display URL.

    NULL becomes ''. The text is lower-cased (not trimmed); a leading literal
    'www.' is dropped; if the lower-cased text has a slash after some
    non-slash character, the result is cut before its first slash. A scheme
    is kept, so 'http://a.com/x' gives 'http:'.
    """
    lowered = F.lower(F.coalesce(_col(url), F.lit("")))
    stripped = F.when(lowered.startswith("www."), F.substring(lowered, 5, 1 << 30)).otherwise(lowered)
    return F.when(lowered.rlike("[^/]/"), F.substring_index(stripped, "/", 1)).otherwise(stripped)


def hour_start(epoch: Column | str) -> Column:
    """Start of the UTC hour holding an epoch second."""
    c = _col(epoch)
    return c - F.pmod(c, F.lit(SECONDS_PER_HOUR))


def epoch_seconds(ts: Column | str) -> Column:
    """Epoch seconds of a timestamp (independent of the session zone)."""
    return F.unix_seconds(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def ipv4_to_string(ip: Column | str) -> Column:
    """Dotted quad of an integer IPv4 address; NULL outside 0..2^32-1."""
    c = _col(ip)
    octets = [F.shiftright(c, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)]
    return F.when((c >= 0) & (c <= 4294967295), F.concat_ws(".", *octets))


def owner_text(first: Column | str, last: Column | str, supplier: Column | str) -> Column:
    """'first last (supplier)'; NULL if any part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last), F.lit(" ("), _col(supplier), F.lit(")"))


def location_text(city: Column | str, state: Column | str) -> Column:
    """'city, state'; NULL if either part is NULL."""
    return F.concat(_col(city), F.lit(", "), _col(state))


def domain_text(domain: Column | str) -> Column:
    """A story domain with every '.com' removed (case-sensitive)."""
    return F.replace(_col(domain), F.lit(".com"), F.lit(""))


def phone_digits(phone: Column | str) -> Column:
    """Only the ASCII digits of a phone number; NULL stays NULL."""
    return F.regexp_replace(_col(phone), "[^0-9]", "")


# Delivery status labels by event status code, as the mail provider reports them.
EMAIL_STATUS_LABELS = {
    -3: "Customer complained (spam)",
    -2: "Mailgun could not deliver the email to the recipient email server",
    -1: "Mailgun rejected the request to send/forward the email",
    1: "Delivered",
    2: "Read",
    3: "Link clicked",
}


def email_status_label(code: Column | str) -> Column:
    """Label for a delivery status code; NULL for any other code."""
    pairs = []
    for key, label in EMAIL_STATUS_LABELS.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), _col(code).cast("int"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, 0 when the divisor is 0 or NULL."""
    n, d = _col(num), _col(den)
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(
        F.coalesce(n.cast("double"), F.lit(0.0)) / d.cast("double"))


def whole_percent_text(num: Column | str, den: Column | str) -> Column:
    """The exact ratio num/den rounded half up to 2 places, as whole-percent
    text ('40%'). Uses integer arithmetic, so no binary rounding creeps in;
    a zero or NULL divisor reads '0%'."""
    n = F.coalesce(_col(num).cast("long"), F.lit(0))
    d = _col(den).cast("long")
    top = F.lit(200) * n + d
    bottom = F.lit(2) * d
    # (top - top mod bottom) is an exact multiple of bottom, so the quotient is exact.
    pct = F.when(d.isNull() | (d == 0), F.lit(0)).otherwise(
        ((top - F.pmod(top, bottom)) / bottom).cast("long"))
    return F.concat(pct.cast("string"), F.lit("%"))


def form_url_encode(text: Column | str) -> Column:
    """Form-value URL encoding: letters, digits and - _ . kept, space as '+',
    every other UTF-8 byte as upper-case %XX (including '*')."""
    return F.replace(F.url_encode(_col(text)), F.lit("*"), F.lit("%2A"))
