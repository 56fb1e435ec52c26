"""Spend import run continuously as uploads land.

cost_report_line is read as a stream; a file's lines arrive together, so
every file in a micro-batch is complete. Per batch, files not judged by an
earlier batch are imported exactly as the batch import does. Cost rows and the
daily summary are merged by date, which a replayed batch repeats without effect;
manifest and quarantine are written under a folder for the batch id, which it
overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import spend as ops
from adpulse.plans.spend import merge_cost_rows, quarantined_lines, stored_cost_rows
from adpulse.sources.partitions import path_exists
from adpulse.sources.store import TableStore
from adpulse.sources.tables import Tables, read_stream


class BatchImporter:
    def __init__(self, spark: SparkSession, folder: str, adgroup: DataFrame, account: DataFrame):
        self.spark = spark
        self.folder = folder
        self.adgroup = adgroup
        self.account = account
        self.store = TableStore(spark, f"{folder}/tables")

    def judged_before(self, batch_id: int) -> DataFrame | None:
        path = f"{self.folder}/manifest"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).filter(F.col("batch") < batch_id).select("file_id")

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        batch = lines.persist()
        earlier = self.judged_before(batch_id)
        lines = batch if earlier is None else batch.join(earlier, "file_id", "left_anti")
        r = ops.import_all(lines, self.adgroup, self.account)
        manifest = r["manifest"].checkpoint()
        accepted = manifest.filter(F.col("status") == "accepted").select("file_id")
        merge_cost_rows(self.store, ops.cost_of(r["rollup"], accepted, r["resolved"]), manifest)
        for name, rows in {"quarantine": quarantined_lines(lines, manifest), "manifest": manifest}.items():
            rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch_id}")
        batch.unpersist()


def run_cost_import_stream(spark: SparkSession, root: str, folder: str, max_files: int | None = None) -> BatchImporter:
    """Consumes all available report lines under `root` with the streaming import."""
    t = Tables(spark, root)
    importer = BatchImporter(spark, folder, t.adgroup, t.account)
    query = (read_stream(spark, root, "cost_report_line", max_files).writeStream.foreachBatch(importer)
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return importer


def stream_import_cost_reports(spark: SparkSession, root: str) -> DataFrame:
    """Runs the streaming import over all available uploads and returns the
    cost rows written so far (as the batch import returns them)."""
    from adpulse.session import job_folder
    folder = job_folder(spark, "cost_import_stream", root)
    return stored_cost_rows(run_cost_import_stream(spark, root, folder).store).read()
