"""Versioned Parquet tables in a shared folder.

A table is a folder of versions `v00000001`, `v00000002`, ...; a version
counts once Spark has committed it (its `_SUCCESS` marker exists). Writers
always write a new version and never overwrite a folder a plan may be
reading, so a failed run leaves the previous version current and a re-run
simply writes the next one. Only folder listings go through the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})$")


class TableStore:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> list[int]:
        folder = self._Path(f"{self.base}/{name}")
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            m = _VERSION.match(status.getPath().getName())
            if m and self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def _all_versions(self, name: str) -> list[int]:
        folder = self._Path(f"{self.base}/{name}")
        if not self._fs.exists(folder):
            return []
        return sorted(int(m.group(1)) for s in self._fs.listStatus(folder)
                      if (m := _VERSION.match(s.getPath().getName())))

    def current_version(self, name: str) -> int | None:
        v = self._versions(name)
        return v[-1] if v else None

    def path(self, name: str, version: int) -> str:
        return f"{self.base}/{name}/v{version:08d}"

    def read(self, name: str, schema=None) -> DataFrame | None:
        """The current version, or None if the table has none yet."""
        v = self.current_version(name)
        if v is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name, v))

    def read_or_empty(self, name: str, schema) -> DataFrame:
        df = self.read(name, schema)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write `df` as the next version (after any committed or abandoned
        one) and return its number."""
        existing = self._all_versions(name)
        version = (existing[-1] if existing else 0) + 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name, version))
        return version
