"""State-change log kept current while call-home events stream in.

Events are taken in arrival order (id order): an id not above the last one seen
of a device is a repeat and skipped; an event older than the device's kept event
is dropped; otherwise it is logged when its state differs from the kept state
(the first with no previous state) and becomes the kept event. The log does not
depend on how events are split into batches.

What is kept at any moment follows from maxima: an event is dropped exactly when
some earlier one is younger. So a batch is reduced to state changes with windows
over short blocks of a device's events and one row per block, and a device with
very many events is spread over tasks. One kept row per device is carried from
batch to batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators.joins import join_dimension
from adpulse.session import job_folder, work_dir
from adpulse.sources.partitions import PartitionedTable, distinct_values, path_exists
from adpulse.sources.tables import read_stream

LOG_SCHEMA = "event_id long, vpn_id long, state string, prev_state string, created_at timestamp"
LOG_COLUMNS = ["event_id", "vpn_id", "state", "prev_state", "created_at"]
_KEPT = "struct<last_id: long, state: string, created_at: timestamp>"
KEPT_SCHEMA = f"vpn_id long, batch long, kept {_KEPT}, before {_KEPT}, bucket int"
BLOCK = 100_000  # consecutive event ids of a device in one window
BUCKETS = 64  # of devices, in the table of kept events


def state_changes(events: DataFrame, kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The log rows of new `events` (event_id, vpn_id, state, created_at) and the
    devices' kept events after them, given those before: (vpn_id, kept), where
    kept is (last_id, state, created_at)."""
    new = join_dimension(events.dropDuplicates(["event_id"]), kept, ["vpn_id"], ["event_id"]).filter(
        F.col("kept").isNull() | (F.col("event_id") > F.col("kept.last_id"))).withColumn("block", F.floor(F.col("event_id") / BLOCK))
    earlier_blocks = Window.partitionBy("vpn_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("vpn_id", "block").orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    youngest = new.groupBy("vpn_id", "block").agg(F.max("created_at").alias("youngest")).select(
        "vpn_id", "block", F.max("youngest").over(earlier_blocks).alias("youngest_before"))
    # greatest() skips nulls.
    limit = F.greatest(F.max("created_at").over(earlier), F.col("youngest_before"), F.col("kept.created_at"))
    taken = (new.join(youngest, ["vpn_id", "block"]).withColumn("limit", limit)
             .filter(F.col("limit").isNull() | (F.col("created_at") >= F.col("limit"))).drop("limit", "youngest_before"))
    ends = taken.groupBy("vpn_id", "block").agg(F.max_by("state", "event_id").alias("end_state")).select(
        "vpn_id", "block", F.last("end_state").over(earlier_blocks).alias("state_before"))
    prev = F.coalesce(F.lag("state").over(Window.partitionBy("vpn_id", "block").orderBy("event_id")), F.col("state_before"), F.col("kept.state"))
    log = (taken.join(ends, ["vpn_id", "block"]).withColumn("prev_state", prev)
           .filter(F.col("prev_state").isNull() | (F.col("prev_state") != F.col("state"))).select(*LOG_COLUMNS))
    seen = new.groupBy("vpn_id").agg(F.max("event_id").alias("last_id"))
    last = taken.groupBy("vpn_id").agg(F.max_by(F.struct("state", "created_at"), "event_id").alias("last"))
    after = seen.join(last, "vpn_id", "left").join(kept, "vpn_id", "left").select("vpn_id", F.struct(
        "last_id", F.coalesce("last.state", "kept.state").alias("state"),
        F.coalesce("last.created_at", "kept.created_at").alias("created_at")).alias("kept"))
    return log, after


class StateLogger:
    """foreachBatch handler that keeps the log and the kept events in `folder`.

    A kept row also holds what was kept before its batch. If a batch is repeated
    after a stop, it starts from there, and replaces its part of the log.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = f"{folder}/log"
        self.table = PartitionedTable(spark, f"{folder}/kept", KEPT_SCHEMA, "bucket")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        work_dir(self.spark)
        events = batch.filter((F.col("kind") == "state") & F.col("state").isNotNull()).select(
            F.col("id").alias("event_id"), "vpn_id", "state", "created_at").checkpoint()
        bucket = F.pmod("vpn_id", F.lit(BUCKETS)).cast("int").alias("bucket")
        buckets = distinct_values(events.select(bucket), "bucket")
        stored = self.table.read(buckets)
        before = F.when(F.col("batch") < batch_id, F.col("kept")).otherwise(F.col("before"))
        kept = stored.select("vpn_id", before.alias("kept")).filter(F.col("kept").isNotNull())
        log, after = state_changes(events, kept)
        log.write.mode("overwrite").parquet(f"{self.log}/batch={batch_id}")
        changed = after.join(kept.withColumnRenamed("kept", "before"), "vpn_id", "left").select(
            "vpn_id", F.lit(batch_id).cast("long").alias("batch"), "kept", "before", bucket)
        self.table.replace(changed.unionByName(stored.join(after, "vpn_id", "left_anti")), buckets)

    def read(self) -> DataFrame:
        """The log so far."""
        if not path_exists(self.spark, self.log):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log).select(*LOG_COLUMNS)


def run_state_log(spark: SparkSession, root: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Streams device_event under `root` into a log table in `folder` until all
    available input is consumed; restarts resume from the checkpoint. Returns the log table."""
    logger = StateLogger(spark, folder)
    query = (read_stream(spark, root, "device_event", max_files).writeStream.foreachBatch(logger)
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return logger.read()


def stream_state_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Runs the streaming state log over device_event under `root` and returns it."""
    return run_state_log(spark, root, job_folder(spark, "state_log_stream", root))
