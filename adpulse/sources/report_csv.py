"""Vendor spend reports stored as raw lines: (file_id, line_no, text).

Each file is parsed independently but all files are processed in one plan:
per-file facts (separator, header line) are small aggregates joined back to
the lines, so no file is ever collected and a huge file is spread over many
tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.session import work_dir

SEPARATORS = [",", "\t", ";"]  # tie order: comma, then tab, then semicolon
MAX_EMPTY_HEADER_CELLS = 4


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_line(text: Column) -> Column:
    """Drop a leading byte-order mark and trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(text, "^\ufeff", ""), "\r+$", "")


def _count(c: Column, ch: str) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def unquoted_text(line: Column) -> Column:
    """The line with double-quoted segments removed (for counting separators
    outside quotes; '""' inside quotes is two adjacent segments)."""
    return F.regexp_replace(line, '"[^"]*("|$)', "")


def split_fields(line: Column, sep: Column) -> Column:
    """Split on the separator outside double quotes, then unquote fields that
    start with a quote ('""' reads as one quote, or as an empty field if alone)."""
    def split_on(ch: str) -> Column:
        # Each field with the separator before it. Possessive, so long lines take linear time.
        return F.regexp_extract_all(F.concat(F.lit(ch), line), F.lit(f'{ch}((?:[^"{ch}]++|"[^"]*+"?)*+)'), F.lit(1))
    raw = F.when(sep == ",", split_on(",")).when(sep == "\t", split_on("\t")).otherwise(split_on(";"))
    return F.transform(raw, lambda f: F.when(strip_ws(f) == '""', "").when(
        F.ltrim(f).startswith('"'), F.regexp_replace(strip_ws(f), '"("?)', "$1")).otherwise(f))


UPLOAD_FIELDS = ["account_id", "account_type", "account_timezone", "date_format"]


def file_facts(lines: DataFrame) -> DataFrame:
    """One row per file: its upload record (repeated on every line) and its
    separator, the most frequent of comma, tab and semicolon counted outside
    quotes over the whole file. One aggregation serves both."""
    counted = lines.select("file_id", *[c for c in UPLOAD_FIELDS if c in lines.columns],
                           unquoted_text(clean_line(F.col("text"))).alias("u"))
    sums = counted.groupBy("file_id").agg(
        *[F.max(c).alias(c) for c in UPLOAD_FIELDS if c in lines.columns],
        *[F.sum(_count(F.col("u"), s)).alias(f"n{i}") for i, s in enumerate(SEPARATORS)])
    n0, n1, n2 = F.col("n0"), F.col("n1"), F.col("n2")
    sep = F.when((n0 >= n1) & (n0 >= n2), ",").when(n1 >= n2, "\t").otherwise(";")
    return sums.select("file_id", *[c for c in UPLOAD_FIELDS if c in lines.columns], sep.alias("sep"))


def parsed_lines(cost_report_line: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Every line of at least 2 fields, as (file_id, line_no, fields)."""
    seps = (facts if facts is not None else file_facts(cost_report_line)).select("file_id", "sep")
    fields = cost_report_line.join(seps, "file_id").select(
        "file_id", "line_no", split_fields(clean_line(F.col("text")), F.col("sep")).alias("fields"))
    return fields.filter(F.size("fields") >= 2)


def header_lines(parsed: DataFrame) -> DataFrame:
    """(file_id, header_line_no, header): the first line with at most 4 empty
    cells (a cell trimmed to '' or '0' is empty); header texts trimmed."""
    empties = F.size(F.filter("fields", lambda c: strip_ws(c).isin("", "0")))
    candidates = parsed.filter(empties <= MAX_EMPTY_HEADER_CELLS)
    first = candidates.groupBy("file_id").agg(
        F.min_by(F.struct("line_no", "fields"), "line_no").alias("h"))
    return first.select("file_id", F.col("h.line_no").alias("header_line_no"),
                        F.transform("h.fields", strip_ws).alias("header"))


def keyed_cells(header: Column, fields: Column) -> Column:
    """Map of header text -> trimmed cell for the positions the line has; a
    header repeated among those positions keeps its last value."""
    n = F.least(F.size(header), F.size(fields))
    idx = F.sequence(F.lit(0), n - 1)
    entries = F.transform(idx, lambda i: F.struct(F.get(header, i).alias("key"),
                                                  strip_ws(F.get(fields, i)).alias("value")))
    last_only = F.filter(entries, lambda e, i: ~F.array_contains(
        F.slice(header, i + 2, F.greatest(n - i - 1, F.lit(0))), e["key"]))
    return F.when(n > 0, F.map_from_entries(last_only)).otherwise(F.create_map().cast("map<string,string>"))


def cells_after_header(parsed: DataFrame, headers: DataFrame) -> DataFrame:
    """Header-keyed cells of the lines after each file's header line."""
    body = parsed.join(headers, "file_id").filter(F.col("line_no") > F.col("header_line_no"))
    return body.select("file_id", "line_no", keyed_cells(F.col("header"), F.col("fields")).alias("cells"))


def read_report_csv(cost_report_line: DataFrame) -> DataFrame:
    """(file_id, line_no, cells) for every line after each file's header.
    Files without a header give no rows."""
    parsed = parsed_lines(cost_report_line)
    return cells_after_header(parsed, header_lines(parsed))


class ParsedReports:
    """Parsed lines, headers and header-keyed cells of a set of report lines.

    The parsed lines and cells are stored in the shared folder once and read by
    every check and output of an import, so each line is split once, and plans
    built on them stay short.
    """

    def __init__(self, cost_report_line: DataFrame):
        work_dir(cost_report_line.sparkSession)
        self.files = file_facts(cost_report_line).checkpoint()
        parsed = parsed_lines(cost_report_line, self.files).checkpoint()
        self.headers = header_lines(parsed).checkpoint()
        self.cells = cells_after_header(parsed, self.headers).checkpoint()
