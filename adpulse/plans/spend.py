"""Spend-import jobs: vendor report lines -> validated daily cost per ad group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from adpulse.operators import spend as ops
from adpulse.session import job_folder
from adpulse.sources import report_csv
from adpulse.sources.partitions import PartitionedTable, distinct_values
from adpulse.sources.store import TableStore
from adpulse.sources.tables import Tables

QUEUE_SCHEMA = StructType([StructField("date", LongType(), False)])
ROLLUP_COLUMNS = ["file_id", "account_id", "date", "date_epoch", "campaign_name", "adgroup_name",
                  "cost", "clicks", "impressions", "qs"]
COST_SCHEMA = ("file_id long, account_id long, date date, date_epoch long, campaign_name string, adgroup_name string, "
               "adgroup_id long, cost decimal(18,4), clicks long, impressions long, qs double")
SUMMARY_SCHEMA = ("account_id long, date date, campaign_name string, adgroup_name string, file_id long, "
                  "cost decimal(18,4), clicks long, impressions long, qs double")


def _import(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return ops.import_all(t.cost_report_line, t.adgroup, t.account)


def _checked(spark: SparkSession, root: str, output: Callable[[dict[str, DataFrame]], DataFrame]) -> DataFrame:
    """One output of the import's checks."""
    return output(_import(spark, root))


def read_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Header-keyed cells of every report line after its file's header."""
    return report_csv.read_report_csv(Tables(spark, root).cost_report_line)


def drop_non_data_rows(spark: SparkSession, root: str) -> DataFrame:
    """Report lines whose first column starts with a digit."""
    return _checked(spark, root, lambda r: r["data"])


def normalize_vendor_columns(spark: SparkSession, root: str) -> DataFrame:
    """The seven spend columns of every data line, typed."""
    return _checked(spark, root, lambda r: r["normalized"])


def missing_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Files whose header lacks required spend columns."""
    return _checked(spark, root, lambda r: r["missing"])


def infer_date_format(spark: SparkSession, root: str) -> DataFrame:
    """Date format of every file."""
    return _checked(spark, root, lambda r: r["formats"])


def invalid_date_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data lines whose date does not fit their file's format."""
    return _checked(spark, root, lambda r: ops.invalid_date_rows(r["dated"]))


def report_date_to_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date and local-midnight epoch of every valid line."""
    return _checked(spark, root, lambda r: ops.report_date_to_epoch(r["dated"]))


def daily_cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily cost, clicks, impressions and score per file and ad group name."""
    return _checked(spark, root, lambda r: r["rollup"].select(*ROLLUP_COLUMNS))


def adgroup_names(spark: SparkSession, root: str) -> DataFrame:
    """Every name pair each ad group answers to, per account."""
    t = Tables(spark, root)
    return ops.adgroup_names(t.adgroup, t.account)


def resolve_adgroups(spark: SparkSession, root: str) -> DataFrame:
    """Ad group of every reported name pair, or NULL."""
    return _checked(spark, root, lambda r: r["resolved"])


def unmapped_adgroups(spark: SparkSession, root: str) -> DataFrame:
    """Per file, the name pairs that match no ad group."""
    return _checked(spark, root, lambda r: r["unmapped"])


def unmapped_sample(spark: SparkSession, root: str) -> DataFrame:
    """The first 30 unmapped name pairs per file."""
    return _checked(spark, root, lambda r: ops.unmapped_sample(r["unmapped"]))


def import_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Runs the import, which quarantines rejected files, and returns the verdict of every file."""
    return run_import(spark, root).read("manifest")


def quarantine_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Runs the import and returns every raw line of the rejected files, to be mended and sent again."""
    return run_import(spark, root).read("quarantine")


def date_span(spark: SparkSession, root: str) -> DataFrame:
    """Distinct report dates of every accepted file."""
    return _checked(spark, root, lambda r: ops.date_span(r["dated"], r["accepted"]))


def quarantined_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every uploaded line of the rejected files, as it came, with the reasons."""
    rejected = manifest.filter(F.col("status") == "rejected").select("file_id", "reasons")
    return lines.select("file_id", "line_no", "account_id", "text").join(rejected, "file_id")


def stored_cost_rows(store: TableStore) -> PartitionedTable:
    """Cost rows of every accepted upload, by date."""
    return PartitionedTable(store.spark, f"{store.base}/cost_rows_by_date", COST_SCHEMA, "date")


def _summary_table(store: TableStore) -> PartitionedTable:
    return PartitionedTable(store.spark, f"{store.base}/cost_summary_by_date", SUMMARY_SCHEMA, "date")


def stored_summary(store: TableStore) -> DataFrame:
    """The per-account daily summary."""
    return _summary_table(store).read()


def merge_cost_rows(store: TableStore, cost: DataFrame, files: DataFrame) -> None:
    """Store the cost rows of `files` (file_id) in place of what the same files
    brought before, and bring the daily summary up to date. Only dates that these
    files have or had are read and written; doing it twice changes nothing."""
    table = stored_cost_rows(store)
    cost = cost.checkpoint()
    earlier = table.read().join(files.select("file_id"), "file_id", "left_semi")
    dates = distinct_values(cost.select("date").unionByName(earlier.select("date")), "date")
    others = table.read(dates).join(files.select("file_id"), "file_id", "left_anti")
    table.replace(cost.select(*others.columns).unionByName(others), dates)
    _summary_table(store).replace(ops.latest_per_key(table.read(dates)), dates)
    queue = store.read_or_empty("allocation_queue", QUEUE_SCHEMA)
    store.write("allocation_queue", ops.enqueue_dates(queue, cost.select(F.col("date_epoch").alias("date"))))


def store_import(store: TableStore, lines: DataFrame, r: dict[str, DataFrame]) -> None:
    """Write one import: cost rows and summary merged by date, dates added to the
    allocation queue, quarantined lines of rejected files, then the manifest last."""
    manifest = r["manifest"].checkpoint()  # one row per file; all other outputs depend on it
    accepted = manifest.filter(F.col("status") == "accepted").select("file_id")
    merge_cost_rows(store, ops.cost_of(r["rollup"], accepted, r["resolved"]), manifest)
    store.write("quarantine", quarantined_lines(lines, manifest))
    store.write("manifest", manifest)


def run_import(spark: SparkSession, root: str) -> TableStore:
    """The whole import over every file under `root`, written to the job's
    shared folder. Re-running over the same input gives the same tables."""
    store = TableStore(spark, job_folder(spark, "cost_import", root))
    r = _import(spark, root)
    store_import(store, Tables(spark, root).cost_report_line, r)
    return store


def import_cost_reports(spark: SparkSession, root: str) -> DataFrame:
    """Runs the import and returns the stored cost rows of accepted files."""
    return stored_cost_rows(run_import(spark, root)).read()


def enqueue_dates(spark: SparkSession, root: str) -> DataFrame:
    """Runs the import and returns the allocation queue."""
    return run_import(spark, root).read("allocation_queue")


def write_cost_tables(spark: SparkSession, root: str) -> DataFrame:
    """Runs the import and returns the per-account daily summary."""
    return stored_summary(run_import(spark, root))


ADGROUP_NAMES_SQL = """
WITH g AS (
  SELECT a.account_id, g.* FROM adgroup g
  JOIN (SELECT id AS account_id, unnest(stories).account_story_id AS account_story_id FROM account) a
    ON a.account_story_id = g.account_story_id
)
SELECT DISTINCT * FROM (
  SELECT account_id, id AS adgroup_id, campaign_name, adgroup_name, true AS is_current FROM g
  UNION ALL
  SELECT account_id, id AS adgroup_id, al.campaign_name, al.adgroup_name, false AS is_current
  FROM (SELECT account_id, id, unnest(aliases) AS al FROM g)
)
"""


def account_daily_spend_per_click(spark: SparkSession, root: str) -> DataFrame:
    """Imported spend beside the funnel's clicks per account and local day."""
    from adpulse.operators.allocation import account_daily_spend_per_click as per_click
    from adpulse.operators.funnel import hourly_click_summary
    t = Tables(spark, root)
    r = _import(spark, root)
    summary = hourly_click_summary(t.click_cost, t.click_landing, t.click_impression, t.click_revenue,
                                   t.adgroup, t.account)
    return per_click(r["cost"], summary, t.account)
