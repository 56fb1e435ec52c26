"""Session settings the jobs are written for, and the shared work folder.

All time arithmetic is done on epoch seconds, so results do not depend on the
session time zone; `build_session` still pins it to UTC so that timestamps
print the same everywhere.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from
# runtime sizes (a dimension is broadcast only when its measured size is
# under the threshold, otherwise it is sort-merge joined with skew splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "adpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with `RECOMMENDED_CONF` plus any overrides in `conf`."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Jobs that keep state (checkpoints, table versions, streaming state) write
    below it, so that a lost executor or a restarted driver finds it again.
    In local mode (one machine, so any folder is shared) an unset setting
    gets a fresh folder of our own; on a cluster it must be set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that keep state need a shared folder")
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adpulse-work-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Shared folder for the tables a job keeps about one source folder."""
    import hashlib
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/adpulse/{job}/{key}"
