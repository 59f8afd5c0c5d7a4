"""Runs that commit several tables together.

A job writes each of its tables under ``<root>/runs/<run_id>/<table>`` and
then publishes the run by creating one empty marker file
``<root>/_published/<publish-time>_<run_id>``. Creating a single file is
atomic on every Hadoop file system, so a reader that resolves tables through
the markers sees all tables of a run or none of them, never a mix of two
runs. Nothing is deleted: older runs stay readable until an operator removes
them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

PUBLISHED = "_published"


class RunStore:
    """A folder of published runs, each holding one or more tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def new_run(self, label: str = "") -> str:
        suffix = f"-{label}" if label else ""
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}{suffix}"

    def path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def write(self, run_id: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        out = self.path(run_id, table)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(out)
        return out

    def publish(self, run_id: str) -> None:
        marker = self._Path(f"{self.root}/{PUBLISHED}/{time.time_ns():020d}_{run_id}")
        self._fs.create(marker, False).close()

    def published(self) -> list[str]:
        """Published run ids, oldest first."""
        folder = self._Path(f"{self.root}/{PUBLISHED}")
        if not self._fs.exists(folder):
            return []
        names = sorted(str(s.getPath().getName()) for s in self._fs.listStatus(folder))
        return [n.split("_", 1)[1] for n in names]

    def latest(self, table: str | None = None) -> str | None:
        """The most recently published run (holding ``table`` when given)."""
        for run_id in reversed(self.published()):
            if table is None or self.has(run_id, table):
                return run_id
        return None

    def has(self, run_id: str, table: str) -> bool:
        return bool(self._fs.exists(self._Path(self.path(run_id, table))))

    def read(self, run_id: str, table: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(run_id, table))

    def read_all(self, table: str, schema=None, without: Collection[str] = ()) -> DataFrame | None:
        """The union of ``table`` over every published run that holds it, but for those ``without``."""
        paths = [self.path(r, table) for r in self.published() if r not in without and self.has(r, table)]
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)
