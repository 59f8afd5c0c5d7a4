"""Unbroken runs of a vehicle's segments, labelled by a parallel scan.

A segment continues the run of the one before it if it departs exactly when
and where that one arrived. As in the tracker, a vehicle's rows are windowed in
chunks of time, so a busy vehicle is spread over many tasks. One summary row
per chunk tells which run its first rows may belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoptime.functions.times import MICROS_PER_SECOND, elapsed_seconds
from hoptime.schemas import CELL

COPY_KEYS = ["vehicle_ref", "from_stop_id", "to_stop_id", "depart_time_utc", "arrive_time_utc"]
ORDER = ["depart_time_utc", "arrive_time_utc", "id"]


def run_segments(bounded: DataFrame, chunk_seconds: int = 86_400) -> DataFrame:
    """Rows of known vehicles, copies left out, with ``first_id``: the id that their run begins with."""
    chunk = F.floor(F.unix_micros("depart_time_utc") / (chunk_seconds * MICROS_PER_SECOND))
    rows = (bounded.where(F.col("vehicle_ref") != "").withColumn("_chunk", chunk)
            .repartition("vehicle_ref", "_chunk"))  # serves all windows below
    first_copy = F.row_number().over(Window.partitionBy("_chunk", *COPY_KEYS).orderBy("id"))
    rows = rows.withColumn("_copy", first_copy).where("_copy = 1").drop("_copy")

    w = Window.partitionBy("vehicle_ref", "_chunk").orderBy(*ORDER)
    left = F.struct(F.col("arrive_time_utc").alias("at"), F.col("to_stop_id").alias("stop"))
    start = F.struct(F.col("depart_time_utc").alias("at"), F.col("from_stop_id").alias("stop"))
    before = F.lag(left).over(w)
    rows = rows.withColumn("_starts", F.when(before.isNotNull() & (before != start), F.col("id")))
    rows = rows.withColumn("_run", F.last("_starts", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    order = F.struct(*ORDER)
    chunks = rows.groupBy("vehicle_ref", "_chunk").agg(
        F.min_by(start, order).alias("_start"), F.min_by("id", order).alias("_first"),
        F.max_by(left, order).alias("_left"), F.max_by("_run", order).alias("_last_run"))
    by_time = Window.partitionBy("vehicle_ref").orderBy("_chunk")
    goes_on = F.coalesce(F.lag("_left").over(by_time) == F.col("_start"), F.lit(False))
    chunks = chunks.withColumn("_goes_on", goes_on)
    # the run that a chunk ends with, unless it is the one that it began with and that goes on from before
    own = F.coalesce("_last_run", F.when(~F.col("_goes_on"), F.col("_first")))
    entered = F.last(own, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select("vehicle_ref", "_chunk", F.when(F.col("_goes_on"), entered).otherwise(F.col("_first")).alias("_entered"))
    return (rows.join(chunks, ["vehicle_ref", "_chunk"])
            .withColumn("first_id", F.coalesce("_run", "_entered")).drop("_chunk", "_starts", "_run", "_entered"))


def vehicle_runs(bounded: DataFrame, stats: DataFrame, chunk_seconds: int = 86_400) -> DataFrame:
    """One row per run: its ends, real time, and the sum of the typical times of its segments."""
    typical = stats.select(*CELL, "median_seconds")
    order = F.struct(*ORDER)
    runs = (run_segments(bounded.join(typical, CELL, "left"), chunk_seconds).groupBy("first_id", "vehicle_ref")
            .agg(F.min_by("from_stop_id", order).alias("from_stop_id"), F.max_by("to_stop_id", order).alias("to_stop_id"),
                 F.min("depart_time_utc").alias("depart_time_utc"),
                 F.max_by("arrive_time_utc", order).alias("arrive_time_utc"),
                 F.count(F.lit(1)).alias("segments"), F.sum("median_seconds").alias("typical_seconds")))
    return runs.select("first_id", "vehicle_ref", "from_stop_id", "to_stop_id", "depart_time_utc", "arrive_time_utc",
                       "segments", elapsed_seconds("depart_time_utc", "arrive_time_utc").alias("actual_seconds"),
                       "typical_seconds")
