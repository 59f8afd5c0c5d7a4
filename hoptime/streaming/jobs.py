"""Streaming jobs: segments, vehicle state, collector counters and live
approximate medians, each a Structured Streaming query over landed files.

Landed files enter a stream in modification-time order; each file holds
whole polls, and files are landed in poll order. Every query checkpoints its
progress and state under a folder of the caller's choosing, so a stopped
query resumes where it left off when started again with the same folder.

Outputs are committed per micro-batch with ``foreachBatch`` into a
``RunStore``: one run per batch id holding all of the batch's tables,
published with one marker. A batch that is re-executed after a failure finds
its run already published and writes nothing, so no row is written twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoptime.operators import cleaning, feed, tracking
from hoptime.plans.jobs import run_collector
from hoptime.schemas import CELL, FEED_POLLS, STATE_COLUMNS, VEHICLE_SIGHTINGS
from hoptime.session import configure
from hoptime.sources.store import RunStore
from hoptime.streaming import tracker

POLL_INTERVAL = "30 seconds"
_BATCH_LABEL = re.compile(r"-batch-(\d+)$")

# --------------------------------------------------------------- sources


def read_sighting_stream(spark: SparkSession, landing_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Landed sighting files (Parquet, vehicle_sightings schema) as a stream."""
    reader = spark.readStream.schema(VEHICLE_SIGHTINGS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def read_poll_stream(spark: SparkSession, landing_dir: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Landed poll files (Parquet, feed_polls schema) as a stream."""
    reader = spark.readStream.schema(FEED_POLLS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def read_json_poll_stream(spark: SparkSession, landing_dir: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Raw landed responses, one JSON file per poll named ``poll-<poll_seq>.json``
    (in per-date subfolders), as a stream of feed_polls rows. ``fetched_at``
    is the file's modification time.

    Files enter the stream in modification-time order, so they must be landed
    in poll order (one per poll interval, as a collector writes them).
    """
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True).option("pathGlobFilter", "poll-*.json"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.load(landing_dir)
    name = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(name, r"poll-(\d+)\.json$", 1).cast("long").alias("poll_seq"),
        F.regexp_extract(name, r"(landing/.*)$", 1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("payload"))


# ----------------------------------------------------------------- sinks


def _batch_run_label(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def _published_batches(store: RunStore) -> set[int]:
    out = set()
    for run_id in store.published():
        m = _BATCH_LABEL.search(run_id)
        if m:
            out.add(int(m.group(1)))
    return out


@dataclass
class TrackerSink:
    """Writes one micro-batch of tracker events: its segments, and the vehicle
    state table with the changed vehicles replaced, published together. With a
    ``memory`` of cell statistics, the segments are compared with it as well."""

    store: RunStore
    saved_state: DataFrame | None = None
    memory: DataFrame | None = None

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        if batch_id in _published_batches(self.store):
            return
        events = events.persist()
        try:
            run_id = self.store.new_run(_batch_run_label(batch_id))
            self.store.write(run_id, "segments", tracker.segment_rows(events))
            if self.memory is not None:
                written = self.store.read(run_id, "segments")
                self.store.write(run_id, "checked_segments", cleaning.compare_with_memory(written, self.memory))
            changed = tracker.state_rows(events).select(*STATE_COLUMNS)
            latest = self.store.latest("vehicle_state")
            stored = self.store.read(latest, "vehicle_state") if latest else self.saved_state
            if stored is not None:
                kept = stored.join(changed.select("vehicle_ref"), "vehicle_ref", "left_anti")
                changed = changed.unionByName(kept.select(*STATE_COLUMNS))
            self.store.write(run_id, "vehicle_state", changed)
            self.store.publish(run_id)
        finally:
            events.unpersist()


@dataclass
class CollectorSink:
    """Runs the collector on each micro-batch of polls.

    The vehicle state, one row per vehicle, is read from the last run and
    published with the segments and counters that it belongs to. Bad polls and
    activities are counted and the stream goes on.
    """

    store: RunStore
    saved_state: DataFrame | None
    options: dict

    def __call__(self, polls: DataFrame, batch_id: int) -> None:
        if batch_id not in _published_batches(self.store):
            run_collector(self.store, polls, self.saved_state, label=_batch_run_label(batch_id), **self.options)


@dataclass
class TableSink:
    """Writes what ``compute`` makes of each micro-batch as one published run of ``table``."""

    store: RunStore
    table: str
    compute: Callable[[DataFrame], DataFrame] = lambda batch: batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in _published_batches(self.store):
            return
        run_id = self.store.new_run(_batch_run_label(batch_id))
        self.store.write(run_id, self.table, self.compute(batch).withColumn("batch_id", F.lit(batch_id).cast("long")))
        self.store.publish(run_id)


def _start(df: DataFrame, sink, checkpoint: str, trigger_interval: str | None,
           output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- queries


def start_tracker_stream(observations: DataFrame, store: RunStore, checkpoint: str,
                         saved_state: DataFrame | None = None,
                         min_seconds: int = tracking.COLLECTOR_MIN_SECONDS,
                         max_seconds: int = tracking.COLLECTOR_MAX_SECONDS,
                         trigger_interval: str | None = POLL_INTERVAL,
                         memory: DataFrame | None = None) -> StreamingQuery:
    """Track a stream of usable observations; commit segments and state per batch.

    ``trigger_interval=None`` processes what has landed and stops. Given stored
    cell statistics as ``memory``, every new segment is compared with them
    (``checked_segments``); they do not change while the stream runs.
    """
    events = tracker.tracker_events(observations, saved_state, min_seconds, max_seconds)
    return _start(events, TrackerSink(store, saved_state, memory), checkpoint, trigger_interval)


def stream_segments(store: RunStore) -> DataFrame:
    """All segments the tracker stream has committed."""
    out = store.read_all("segments")
    if out is None:
        raise ValueError("the stream has committed no batch yet")
    return out


def checked_segments(store: RunStore) -> DataFrame:
    """All new segments within the cleaner's bounds, next to what the memory holds of their cell."""
    out = store.read_all("checked_segments")
    if out is None:
        raise ValueError("the stream has committed no batch yet")
    return out


def current_state(store: RunStore) -> DataFrame:
    """The vehicle state table as the last batch left it, one row per vehicle."""
    latest = store.latest("vehicle_state")
    if latest is None:
        raise ValueError("the stream has committed no batch yet")
    return store.read(latest, "vehicle_state").select(*STATE_COLUMNS)


def sighting_observations(sightings: DataFrame, line_ref: str | None = None,
                          direction_ref: str | None = None) -> DataFrame:
    """Usable sightings of a stream, optionally restricted to one line/direction."""
    return tracking.filter_line(tracking.usable_rows(sightings), line_ref, direction_ref)


def start_tick_metrics_stream(polls: DataFrame, store: RunStore, checkpoint: str,
                              trigger_interval: str | None = POLL_INTERVAL) -> StreamingQuery:
    """Per-poll counters (processed, skipped, vehicles_seen) per micro-batch.
    Polls that are not JSON give no row. The stream is stateless: copies of a
    poll in different batches give identical rows, collapsed in ``tick_metrics_table``."""

    def count(batch: DataFrame) -> DataFrame:
        return feed.tick_metrics(feed.counted_polls(batch))

    return _start(polls, TableSink(store, "tick_metrics", count), checkpoint, trigger_interval)


def tick_metrics_table(store: RunStore) -> DataFrame:
    rows = store.read_all("tick_metrics")
    if rows is None:
        raise ValueError("the stream has committed no batch yet")
    return rows.drop("batch_id").distinct()


def start_collector_stream(spark: SparkSession, polls: DataFrame, root: str,
                           saved_state: DataFrame | None = None, line_ref: str | None = None,
                           direction_ref: str | None = None,
                           min_seconds: int = tracking.COLLECTOR_MIN_SECONDS,
                           max_seconds: int = tracking.COLLECTOR_MAX_SECONDS,
                           trigger_interval: str | None = POLL_INTERVAL) -> StreamingQuery:
    """The collector over a stream of polls, with its progress and outputs under ``root``.

    A poll landed twice is collected once. One that lands after later ones is
    tracked when it comes, as a collector would that receives it late.
    """
    configure(spark)
    options = {"line_ref": line_ref, "direction_ref": direction_ref, "min_seconds": min_seconds, "max_seconds": max_seconds}
    return _start(polls, CollectorSink(RunStore(spark, f"{root}/out"), saved_state, options), f"{root}/checkpoint",
                  trigger_interval)


def collector_outputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(segments, vehicle state, per-poll counters) a collector stream committed."""
    store = RunStore(spark, f"{root}/out")
    return stream_segments(store), current_state(store), feed.tick_metrics(store.read_all("polls"))


APPROX_ACCURACY = 10_000


def live_cell_stats(events: DataFrame, min_seconds: int = cleaning.DEFAULT_MIN_SECONDS,
                    max_seconds: int = cleaning.DEFAULT_MAX_SECONDS,
                    accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Streaming per-cell sample count and approximate median of the tracker's
    segments, bucketed and bounded as the cleaner does. The quantile summaries
    live in the aggregation's state store, merged batch after batch."""
    bounded = cleaning.hard_bounds(cleaning.time_buckets(tracker.segment_rows(events)),
                                   min_seconds, max_seconds)
    return bounded.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.percentile_approx(F.col("travel_time_seconds").cast("double"), 0.5, accuracy)
        .alias("approx_median"))


def start_approx_stats_stream(observations: DataFrame, store: RunStore, checkpoint: str,
                              trigger_interval: str | None = POLL_INTERVAL) -> StreamingQuery:
    """Update-mode stream of changed cells; each batch's changed cells are committed as a run."""
    events = tracker.tracker_events(observations)
    return _start(live_cell_stats(events), TableSink(store, "cell_updates"), checkpoint,
                  trigger_interval, output_mode="update")


def approx_stats_table(store: RunStore) -> DataFrame:
    """The live table: each cell's row from the latest batch that updated it."""
    rows = store.read_all("cell_updates")
    if rows is None:
        raise ValueError("the stream has committed no batch yet")
    latest = rows.groupBy(*CELL).agg(
        F.max_by(F.struct("sample_count", "approx_median"), F.col("batch_id")).alias("_s"))
    return latest.select(*CELL, "_s.sample_count", "_s.approx_median")
