"""Scans of the stored tables (one Parquet dataset per table under a root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Path of table `name` under `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` under `root` with its declared schema.

    Filters and column selections applied later reach the Parquet scan
    (pushed filters and a pruned read schema).
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: `Tables(spark, root).click_cost` reads that table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return load_table(self.spark, self.root, name)


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """Path for a file-stream source over table `name`: its folder, or a glob
    naming the file when the table is stored as a single Parquet file."""
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table `name` as a stream with its declared schema, files in order.

    A micro-batch takes all files that have arrived since the last one, or at
    most `max_files` of them. Every batch has costs of its own, however little it
    brings, so a backlog taken file by file lasts as long as it has files.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, root, name))
