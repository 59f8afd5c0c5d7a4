"""Stored Parquet tables, read with fixed schemas.

Reading with an explicit schema skips footer-based inference and lets the
optimizer prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptime.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(tables_dir, name))


def read_polls(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """The landed feed.

    Parsing payloads is the costly step and runs in the scan's own tasks. For
    a small feed stored as few row groups, ``partitions`` spreads it first.
    """
    polls = read_table(spark, tables_dir, "feed_polls")
    return polls.repartition(partitions) if partitions else polls
