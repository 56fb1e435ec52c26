"""Spend import: vendor report lines -> validated daily cost per ad group.

Each file (upload) is judged as a unit; all files run in one plan keyed by
file_id. Per-file facts (date format, verdict) are aggregates joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.sources.report_csv import ParsedReports, strip_ws

# Our column -> header text, per vendor (matched exactly after trimming).
VENDOR_HEADERS = {
    "bing": {
        "date": "Gregorian date", "campaign_name": "Campaign name", "adgroup_name": "Ad group",
        "cost": "Spend", "qs": "Quality score", "clicks": "Clicks", "impressions": "Impressions",
    },
    "adwords": {
        "date": "Day", "campaign_name": "Campaign", "adgroup_name": "Ad group",
        "cost": "Cost", "qs": "Quality score", "clicks": "Clicks", "impressions": "Impressions",
    },
}
REQUIRED_COLUMNS = ["date", "campaign_name", "adgroup_name", "cost"]
NUMERIC_TYPES = {"cost": "decimal(18,4)", "qs": "int", "clicks": "long", "impressions": "long"}
EMPTY_NUMBERS = ("", "--")
UNMAPPED_SAMPLE_SIZE = 30

REASONS = ["unknown_vendor", "no_header", "missing_columns", "bad_number", "bad_date", "no_rows"]


def upload_records(cost_report_line: DataFrame) -> DataFrame:
    """One row per file with the upload record repeated on its lines."""
    return cost_report_line.groupBy("file_id").agg(
        F.max("account_id").alias("account_id"), F.max("account_type").alias("account_type"),
        F.max("account_timezone").alias("account_timezone"),
        F.max("date_format").alias("date_format"))


def starts_with_digit(c: Column) -> Column:
    """True when the trimmed text starts with an ASCII digit."""
    return F.coalesce(strip_ws(c).rlike("^[0-9]"), F.lit(False))


def drop_non_data_rows(cells_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Keep lines whose cell under the file's first header column starts
    with an ASCII digit (drops titles, totals and footers)."""
    first_col = headers.select("file_id", F.get("header", 0).alias("first_header"))
    joined = cells_rows.join(first_col, "file_id")
    return joined.filter(starts_with_digit(F.try_element_at("cells", F.col("first_header")))).select(
        "file_id", "line_no", "cells")


def _vendor_value(field: str, headers: dict[str, dict[str, str]]) -> Column:
    expr = None
    for vendor, names in headers.items():
        value = F.try_element_at("cells", F.lit(names[field]))
        expr = F.when(F.col("account_type") == vendor, value) if expr is None else expr.when(
            F.col("account_type") == vendor, value)
    return expr


def _number(text: Column, kind: str) -> Column:
    """The text as a number of type `kind`, or NULL. Whole numbers may be written as 12.0."""
    if kind not in ("int", "long", "bigint"):
        return text.try_cast(kind)
    exact = text.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact.try_cast(kind))


def normalize_vendor_columns(data_rows: DataFrame, uploads: DataFrame,
                             headers: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """The seven spend columns under our names, typed. Grouping commas are
    removed; '', '--' or an absent column give NULL; anything else that is not
    a number gives NULL and sets bad_number. Other vendors give no rows."""
    headers = headers or VENDOR_HEADERS
    rows = data_rows.join(uploads.select("file_id", "account_id", "account_type"), "file_id").filter(
        F.col("account_type").isin(*headers))
    fields = ["date", "campaign_name", "adgroup_name", *NUMERIC_TYPES]
    raw = rows.select("file_id", "line_no", "account_id",
                      *[_vendor_value(f, headers).alias(f"_raw_{f}") for f in fields])
    typed = raw.select(
        "file_id", "line_no", "account_id",
        *[F.col(f"_raw_{f}").alias(f) for f in ["date", "campaign_name", "adgroup_name"]],
        *[F.replace(F.col(f"_raw_{f}"), F.lit(","), F.lit("")).alias(f"_num_{f}") for f in NUMERIC_TYPES])
    blank = {f: F.col(f"_num_{f}").isNull() | F.col(f"_num_{f}").isin(*EMPTY_NUMBERS) for f in NUMERIC_TYPES}
    typed = typed.select(
        "file_id", "line_no", "account_id", "date", "campaign_name", "adgroup_name",
        *[F.when(~blank[f], _number(F.col(f"_num_{f}"), t)).alias(f) for f, t in NUMERIC_TYPES.items()],
        *[(~blank[f]).alias(f"_has_{f}") for f in NUMERIC_TYPES])
    bad = [F.col(f"_has_{f}") & F.col(f).isNull() for f in NUMERIC_TYPES]
    bad_number = bad[0] | bad[1] | bad[2] | bad[3]
    return typed.select("file_id", "line_no", "account_id", "date", "campaign_name", "adgroup_name",
                        "cost", "qs", "clicks", "impressions", bad_number.alias("bad_number"))


def missing_required_columns(header_rows: DataFrame, uploads: DataFrame,
                             headers: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Per file of a known vendor, the required columns its header lacks (all
    four without a header). Only files missing something are listed."""
    headers = headers or VENDOR_HEADERS
    h = header_rows.select("file_id", "header")
    files = uploads.filter(F.col("account_type").isin(*headers)).join(h, "file_id", "left")
    absent = []
    for f in REQUIRED_COLUMNS:
        name = None
        for vendor, names in headers.items():
            v = F.lit(names[f])
            name = F.when(F.col("account_type") == vendor, v) if name is None else name.when(
                F.col("account_type") == vendor, v)
        present = F.coalesce(F.array_contains("header", name), F.lit(False))
        absent.append(F.when(~present, F.lit(f)))
    missing = F.filter(F.array(*absent), lambda x: x.isNotNull())
    return files.select("file_id", missing.alias("missing")).filter(F.size("missing") > 0)


# --- dates ---------------------------------------------------------------------

_DATE_PARTS = r"([0-9]+)([^0-9])([0-9]+)[^0-9]([0-9]+)"


def date_parts(date: Column) -> list[Column]:
    """(p1, separator, p2, p3) of the first digits-sep-digits-sep-digits run."""
    return [F.regexp_extract(date, _DATE_PARTS, i) for i in (1, 2, 3, 4)]


def infer_date_format(normalized: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per file, the date format from its date values (those starting with a
    digit), or the format the upload names.

    Year: the one part whose first value has 4 digits; month: the one other
    part that is constant and at most 12. A role two parts could take is
    left open. With two roles known, the open part takes the third.
    Otherwise a part with strictly the most distinct values is the day, and
    an open part whose maximum is over 12 is the day if its range exceeds 1,
    else the year. Roles must end up distinct; if unresolved, a guess:
    Y-m-d for a 4-digit first part, m/d/Y for slashes, else d-m-Y.
    """
    rows = normalized.filter(starts_with_digit(F.col("date"))).select(
        "file_id", "line_no", *[c.alias(n) for c, n in zip(date_parts(strip_ws(F.col("date"))),
                                                          ["p1", "sep", "p2", "p3"])])
    rows = rows.filter(F.col("p1") != "")
    stats = []
    for p in ("p1", "p2", "p3"):
        v = F.col(p).cast("long")
        stats += [
            F.min_by(F.length(p), "line_no").alias(f"{p}_first_len"),
            F.min(v).alias(f"{p}_min"), F.max(v).alias(f"{p}_max"),
            F.max_by(v, "line_no").alias(f"{p}_last"),
            F.count_distinct(v).alias(f"{p}_nd"),
            F.max((F.length(p) == 4).cast("int")).alias(f"{p}_has4"),
            F.min(F.length(p)).alias(f"{p}_minlen"),
        ]
    per_file = rows.groupBy("file_id").agg(F.max_by("sep", "line_no").alias("sep"), *stats)

    parts = ["p1", "p2", "p3"]
    # Each step adds independent columns at once (one analysis per step).
    df = per_file.withColumn("n_year", sum(F.when(F.col(f"{p}_first_len") == 4, 1).otherwise(0)
                                            for p in parts))
    df = df.withColumns({f"year_{p}": (F.col(f"{p}_first_len") == 4) & (F.col("n_year") == 1) for p in parts})
    df = df.withColumns({f"month_{p}": ~F.col(f"year_{p}") & (F.col(f"{p}_max") == F.col(f"{p}_min"))
                         & (F.col(f"{p}_last") <= 12) for p in parts})
    df = df.withColumn("n_month", sum(F.when(F.col(f"month_{p}"), 1).otherwise(0) for p in parts))
    df = df.withColumns({f"r1_{p}": F.when(F.col(f"year_{p}"), "year").when(
        F.col(f"month_{p}") & (F.col("n_month") == 1), "month") for p in parts})
    df = _complete_roles(df, "r1", "c1")
    df = df.withColumns({f"r2_{p}": F.when(F.col(f"r1_{p}").isNotNull(), F.col(f"r1_{p}")).when(
        F.greatest(*[F.col(f"{q}_nd") for q in parts if q != p]) < F.col(f"{p}_nd"), "day") for p in parts})
    df = df.withColumns({f"r3_{p}": F.when(F.col(f"r2_{p}").isNotNull(), F.col(f"r2_{p}")).when(
        (F.col(f"{p}_max") > 12) & (F.col(f"{p}_max") - F.col(f"{p}_min") > 1), "day").when(
        F.col(f"{p}_max") > 12, "year") for p in parts})
    df = _complete_roles(df, "r3", "c2")
    df = df.withColumns({"ok1": _distinct_roles("c1"), "ok2": _distinct_roles("c2")})
    df = df.withColumns({f"f_{p}": F.when(F.col("ok1"), F.col(f"c1_{p}")).when(F.col("ok2"), F.col(f"c2_{p}"))
                         for p in parts})

    def letter(p: str) -> Column:
        r = F.col(f"f_{p}")
        four = F.col(f"{p}_has4") == 1
        one = F.col(f"{p}_minlen") == 1
        return (F.when(r == "year", F.when(four, "Y").otherwise("y"))
                .when(r == "month", F.when(one, "n").otherwise("m"))
                .when(r == "day", F.when(one, "j").otherwise("d")))
    inferred = F.concat(letter("p1"), F.col("sep"), letter("p2"), F.col("sep"), letter("p3"))
    fallback = F.when(F.col("p1_first_len") == 4, "Y-m-d").when(F.col("sep") == "/", "m/d/Y").otherwise("d-m-Y")
    resolved = F.col("ok1") | F.col("ok2")
    guessed_fmt = df.select("file_id", F.when(resolved, inferred).otherwise(fallback).alias("format"),
                            (~resolved).alias("guessed"))
    named = uploads.filter(F.col("date_format").isNotNull()).select(
        "file_id", F.col("date_format").alias("named"))
    return guessed_fmt.join(named, "file_id", "full_outer").select(
        "file_id", F.coalesce("named", "format").alias("format"),
        F.when(F.col("named").isNotNull(), F.lit(False)).otherwise(F.col("guessed")).alias("guessed"))


def _complete_roles(df: DataFrame, src: str, dst: str) -> DataFrame:
    """With exactly two parts holding roles, the open part takes the missing one."""
    parts = ["p1", "p2", "p3"]
    roles = [F.col(f"{src}_{p}") for p in parts]
    n_known = sum(F.when(r.isNotNull(), 1).otherwise(0) for r in roles)
    has = {r: F.coalesce((roles[0] == r) | (roles[1] == r) | (roles[2] == r), F.lit(False))
           for r in ("day", "month", "year")}
    df = df.withColumns({
        f"{dst}_missing": F.when(~has["day"], "day").when(~has["month"], "month").otherwise("year"),
        f"{dst}_n": n_known})
    df = df.withColumns({f"{dst}_{p}": F.when(F.col(f"{dst}_n") == 2, F.coalesce(
        F.col(f"{src}_{p}"), F.col(f"{dst}_missing"))).otherwise(F.col(f"{src}_{p}")) for p in parts})
    return df


def _distinct_roles(prefix: str) -> Column:
    a, b, c = (F.col(f"{prefix}_{p}") for p in ("p1", "p2", "p3"))
    return F.coalesce(a.isNotNull() & b.isNotNull() & c.isNotNull() & (a != b) & (a != c) & (b != c),
                      F.lit(False))


def format_pattern(fmt: Column) -> Column:
    """Regex of a format in letters Y y m n d j (other characters literal):
    Y four digits, y/m/d two, n/j one or two."""
    quoted = F.regexp_replace(fmt, r"([^A-Za-z0-9])", r"\\$1")
    body = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        quoted, "Y", "([0-9]{4})"), "y", "([0-9]{2})"), "[md]", "([0-9]{2})"), "[nj]", "([0-9]{1,2})")
    return F.concat(F.lit("^"), body, F.lit("$"))


def _role_index(fmt: Column, letters: str) -> Column:
    """1-based group number of the part whose letter is in `letters`."""
    only = F.regexp_replace(fmt, "[^YymndjYy]", "")
    return F.coalesce(*[F.when(F.substring(only, i, 1).rlike(f"[{letters}]"), F.lit(i)) for i in (1, 2, 3)])


def format_parts(formats: DataFrame) -> DataFrame:
    """Per file: the regex of its format and the group numbers of year,
    month and day (computed once per file, not per row)."""
    return formats.select(
        "file_id", "format", "guessed", format_pattern(F.col("format")).alias("_pat"),
        _role_index(F.col("format"), "Yy").alias("_yi"), _role_index(F.col("format"), "mn").alias("_mi"),
        _role_index(F.col("format"), "dj").alias("_di"))


def dated_rows(normalized: DataFrame, formats: DataFrame, uploads: DataFrame) -> DataFrame:
    """Every normalized row, flagged `digit_date` when its date starts with a
    digit, with the parsed calendar date (NULL when it does not fit the
    file's format or is not a real date: two-digit years 70-99 are 19xx,
    else 20xx) and the epoch of local midnight in the account's zone."""
    rows = normalized.withColumn("digit_date", starts_with_digit(F.col("date"))).join(
        format_parts(formats), "file_id", "left").join(uploads.select("file_id", "account_timezone"), "file_id")
    text = strip_ws(F.col("date"))
    fits = F.col("digit_date") & F.coalesce(F.regexp_like(text, F.col("_pat")), F.lit(False))

    def part(idx: str) -> Column:
        return F.when(fits & F.col(idx).isNotNull(),
                      F.call_function("regexp_extract", text, F.col("_pat"), F.col(idx)))
    rows = rows.select("*", part("_yi").alias("_ys"), part("_mi").alias("_ms"), part("_di").alias("_ds"))
    yv = F.col("_ys").cast("int")
    year = F.when(F.length("_ys") == 2, F.when(yv >= 70, yv + 1900).otherwise(yv + 2000)).otherwise(yv)
    text_date = F.format_string("%04d-%02d-%02d", year, F.col("_ms").cast("int"), F.col("_ds").cast("int"))
    rows = rows.select("*", F.try_to_date(text_date, "yyyy-MM-dd").alias("_cal"))
    cal = F.col("_cal")
    zone = F.coalesce("account_timezone", F.lit("UTC"))
    midnight = F.try_make_timestamp(F.year(cal), F.month(cal), F.dayofmonth(cal), F.lit(0), F.lit(0),
                                F.lit(0).cast("decimal(8,6)"), zone)
    # An unknown time zone makes a file's dates invalid, and leaves other files alone.
    rows = rows.select("*", F.unix_seconds(midnight).alias("date_epoch"))
    out = rows.select("*", F.col("date_epoch").isNotNull().alias("valid_date"),
                      F.when(F.col("date_epoch").isNotNull(), cal).alias("date_value"))
    return out.drop("_pat", "_yi", "_mi", "_di", "_ys", "_ms", "_ds", "_cal")


def invalid_date_rows(dated: DataFrame) -> DataFrame:
    """Data rows whose date does not fit the file's format as a real date."""
    return dated.filter(F.col("digit_date") & ~F.col("valid_date")).select("file_id", "line_no", "date")


def report_date_to_epoch(dated: DataFrame) -> DataFrame:
    """Calendar date and local-midnight epoch of every valid row."""
    return dated.filter("valid_date").select("file_id", "line_no", F.col("date_value").alias("date"),
                                             "date_epoch")


def daily_cost_rollup(dated: DataFrame, qs_mode: str = "weighted") -> DataFrame:
    """Cost, clicks and impressions summed per (file, day, campaign, ad group)
    with a click-weighted quality score: weight max(clicks, 1), or
    impressions without clicks, 1 without both; rows with no or a 0 score are
    skipped, and a group whose weights are all 0 has no score. `qs_mode="first"` takes the score of the group's first
    line instead (NULL if that score is missing or 0)."""
    rows = dated.filter("valid_date")
    # greatest() skips NULLs, so the fall-backs are explicit.
    weight = (F.when(F.col("clicks").isNotNull(), F.greatest(F.col("clicks"), F.lit(1)))
              .when(F.col("impressions").isNotNull(), F.col("impressions"))
              .otherwise(F.lit(1)))
    scored = F.col("qs").isNotNull() & (F.col("qs") != 0)
    agg = rows.groupBy("file_id", F.col("date_value").alias("date"), "campaign_name", "adgroup_name").agg(
        F.max("account_id").alias("account_id"), F.max("date_epoch").alias("date_epoch"),
        F.sum("cost").cast("decimal(18,4)").alias("cost"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum(F.when(scored, weight * F.col("qs"))).alias("_wq"),
        F.sum(F.when(scored, weight)).alias("_w"),
        F.min("line_no").alias("first_line_no"))
    if qs_mode == "first":
        first = rows.groupBy("file_id", F.col("date_value").alias("date"), "campaign_name", "adgroup_name").agg(
            F.min_by("qs", "line_no").alias("_first"))
        agg = agg.join(first, ["file_id", "date", "campaign_name", "adgroup_name"])
        qs = F.when(F.col("_first") != 0, F.col("_first").cast("double"))
    else:
        qs = F.try_divide(F.col("_wq").cast("double"), F.col("_w").cast("double"))
    return agg.select("file_id", "account_id", "date", "date_epoch", "campaign_name", "adgroup_name",
                      "cost", "clicks", "impressions", qs.alias("qs"), "first_line_no")


# --- ad group names --------------------------------------------------------------

def adgroup_names(adgroup: DataFrame, account: DataFrame) -> DataFrame:
    """Every name pair an ad group answers to in its account: current names
    (is_current) and aliases, exactly as stored."""
    stories = account.select(F.col("id").alias("account_id"), F.explode("stories").alias("s")).select(
        "account_id", F.col("s.account_story_id").alias("account_story_id"))
    g = adgroup.join(stories, "account_story_id")
    current = g.select("account_id", F.col("id").alias("adgroup_id"), "campaign_name", "adgroup_name",
                       F.lit(True).alias("is_current"))
    aliases = g.select("account_id", F.col("id").alias("adgroup_id"), F.explode("aliases").alias("a")).select(
        "account_id", "adgroup_id", F.col("a.campaign_name").alias("campaign_name"),
        F.col("a.adgroup_name").alias("adgroup_name"), F.lit(False).alias("is_current"))
    return current.unionByName(aliases).distinct()


def resolve_adgroups(pairs: DataFrame, names: DataFrame, case_blind: bool = False) -> DataFrame:
    """Ad group of each (account_id, campaign_name, adgroup_name): exact match
    after trimming surrounding white space (with `case_blind`, also ignoring
    case); a current name beats an alias, then the lowest id; NULL when
    nothing matches."""
    def key(c):
        k = strip_ws(F.col(c))
        return F.lower(k) if case_blind else k
    wanted = pairs.select("account_id", "campaign_name", "adgroup_name").distinct()
    keyed = wanted.withColumn("_c", key("campaign_name")).withColumn("_a", key("adgroup_name"))
    cands = names.select("account_id", key("campaign_name").alias("_c"),
                         key("adgroup_name").alias("_a"), "adgroup_id", "is_current")
    best = cands.groupBy("account_id", "_c", "_a").agg(
        F.min_by("adgroup_id", F.struct((~F.col("is_current")).alias("alias"), F.col("adgroup_id")))
        .alias("adgroup_id"))
    return keyed.join(best, ["account_id", "_c", "_a"], "left").select(
        "account_id", "campaign_name", "adgroup_name", "adgroup_id")


def unmapped_adgroups(rollup: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per file, distinct name pairs with no ad group, with their first line."""
    j = rollup.join(resolved, ["account_id", "campaign_name", "adgroup_name"], "left")
    return j.filter(F.col("adgroup_id").isNull()).groupBy("file_id", "campaign_name", "adgroup_name").agg(
        F.min("first_line_no").cast("int").alias("first_line_no"))


def unmapped_sample(unmapped: DataFrame, size: int = UNMAPPED_SAMPLE_SIZE) -> DataFrame:
    """The first `size` unmapped pairs per file (by first line, then names)
    and whether the file has more."""
    order = Window.partitionBy("file_id").orderBy("first_line_no", "campaign_name", "adgroup_name")
    counts = unmapped.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = unmapped.withColumn("rank", F.row_number().over(order).cast("int")).filter(
        F.col("rank") <= size)
    return ranked.join(counts, "file_id").select(
        "file_id", "rank", "campaign_name", "adgroup_name", (F.col("n") > size).alias("has_more"))


# --- verdicts ---------------------------------------------------------------------

def import_manifest(uploads: DataFrame, headers_found: DataFrame, missing: DataFrame,
                    dated: DataFrame, formats: DataFrame,
                    vendors: list[str] | None = None) -> DataFrame:
    """One verdict per file: reasons in a fixed order, status, vendor, date
    format and the span of valid dates (NULL for rejected files). Number and
    date checks come from one aggregation over the dated rows."""
    vendors = vendors or list(VENDOR_HEADERS)
    row_stats = dated.groupBy("file_id").agg(
        F.max(F.col("bad_number").cast("int")).alias("bn"),
        F.count_if(F.col("digit_date") & ~F.col("valid_date")).alias("n_bad"),
        F.count_if("valid_date").alias("n_ok"),
        F.min("date_value").alias("min_d"), F.max("date_value").alias("max_d"))
    j = (uploads.join(headers_found.select("file_id", F.lit(True).alias("has_header")), "file_id", "left")
         .join(missing.select("file_id", F.lit(True).alias("has_missing")), "file_id", "left")
         .join(row_stats, "file_id", "left").join(formats, "file_id", "left"))
    checks = {
        "unknown_vendor": ~F.coalesce(F.col("account_type").isin(*vendors), F.lit(False)),
        "no_header": F.col("has_header").isNull(),
        "missing_columns": F.col("has_missing").isNotNull(),
        "bad_number": F.coalesce(F.col("bn") == 1, F.lit(False)),
        "bad_date": F.coalesce(F.col("n_bad") > 0, F.lit(False)),
        "no_rows": F.coalesce(F.col("n_ok"), F.lit(0)) == 0,
    }
    reasons = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in REASONS]), lambda x: x.isNotNull())
    rejected = F.size(reasons) > 0
    return j.select(
        "file_id", "account_id", F.col("account_type").alias("vendor"),
        F.when(rejected, "rejected").otherwise("accepted").alias("status"), reasons.alias("reasons"),
        "format", "guessed", F.when(~rejected, F.col("min_d")).alias("min_date"),
        F.when(~rejected, F.col("max_d")).alias("max_date"))


def date_span(dated: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per accepted file, its sorted distinct valid dates with first and last."""
    rows = dated.filter("valid_date").join(accepted.select("file_id"), "file_id", "left_semi")
    return rows.groupBy("file_id").agg(
        F.min("date_value").alias("min_date"), F.max("date_value").alias("max_date"),
        F.sort_array(F.collect_set("date_value")).alias("dates"))


def enqueue_dates(queue: DataFrame, dates: DataFrame) -> DataFrame:
    """Add dates (`date`, epoch of local midnight) to a work set without repeats."""
    return queue.select("date").unionByName(dates.select("date")).distinct()


def cost_of(rollup: DataFrame, accepted: DataFrame, resolved: DataFrame) -> DataFrame:
    """Rolled-up rows of accepted files with their ad group, if it is known."""
    return rollup.join(accepted, "file_id", "left_semi").join(
        resolved, ["account_id", "campaign_name", "adgroup_name"], "left").select(
        "file_id", "account_id", "date", "date_epoch", "campaign_name", "adgroup_name", "adgroup_id",
        "cost", "clicks", "impressions", "qs")


def latest_per_key(cost_rows: DataFrame) -> DataFrame:
    """Per (account, date, campaign, ad group), the row of the highest file_id."""
    keys = ["account_id", "date", "campaign_name", "adgroup_name"]
    others = ["file_id", "cost", "clicks", "impressions", "qs"]
    best = cost_rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "file_id").alias("r"))
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in others])


def import_all(cost_report_line: DataFrame, adgroup: DataFrame, account: DataFrame,
               headers: dict[str, dict[str, str]] | None = None) -> dict[str, DataFrame]:
    """The whole import of text reports as named DataFrames sharing one plan."""
    reports = ParsedReports(cost_report_line)
    uploads = reports.files.select("file_id", "account_id", "account_type", "account_timezone", "date_format")
    out = import_parsed(reports.cells, reports.headers, uploads, adgroup, account, headers)
    return out


def import_parsed(cells: DataFrame, header_rows: DataFrame, uploads: DataFrame, adgroup: DataFrame,
                  account: DataFrame, headers: dict[str, dict[str, str]] | None = None) -> dict[str, DataFrame]:
    """Checks, dates, rollup, names and verdicts over header-keyed cells."""
    headers = headers or VENDOR_HEADERS
    data = drop_non_data_rows(cells, header_rows)
    normalized = normalize_vendor_columns(data, uploads, headers).checkpoint()
    # Every output below reads these, so they are stored once.
    formats = infer_date_format(normalized, uploads).checkpoint()
    dated = dated_rows(normalized, formats, uploads).checkpoint()
    rollup = daily_cost_rollup(dated).checkpoint()
    names = adgroup_names(adgroup, account)
    resolved = resolve_adgroups(rollup, names)
    missing = missing_required_columns(header_rows, uploads, headers)
    headers_found = header_rows.select("file_id")
    manifest = import_manifest(uploads, headers_found, missing, dated, formats, list(headers))
    accepted = manifest.filter(F.col("status") == "accepted").select("file_id")
    cost = cost_of(rollup, accepted, resolved)
    unmapped = unmapped_adgroups(rollup, resolved)
    return {
        "uploads": uploads, "cells": cells, "data": data, "normalized": normalized,
        "formats": formats, "dated": dated, "rollup": rollup, "names": names,
        "resolved": resolved, "missing": missing, "manifest": manifest, "accepted": accepted,
        "cost": cost, "unmapped": unmapped, "headers": header_rows,
    }
