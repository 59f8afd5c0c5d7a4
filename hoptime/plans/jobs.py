"""Jobs that write: the batch collector, the cleaning refresh, appends to the
segment log, incremental statistics and daily incremental tracking.

Each job writes its outputs into one run of a ``RunStore`` and publishes
them together. Query-style wrappers taking ``(spark, tables_dir)`` run a job
into a fresh folder under the session's checkpoint directory and read the
result back, which also cuts the lineage of what follows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptime.functions.times import MICROS_PER_DAY, utc_date
from hoptime.operators import cleaning, feed, reports, tracking
from hoptime.operators.order_stats import COUNT
from hoptime.plans.history import CleanedHistory
from hoptime.schemas import CELL, LOG_COLUMNS, SEGMENT_HISTORY, STATE_COLUMNS, STATS_COLUMNS
from hoptime.session import configure, new_run_dir
from hoptime.sources.store import RunStore
from hoptime.sources.tables import read_polls, read_table

# ---------------------------------------------------------------- collector


@dataclass
class CollectResult:
    run_id: str
    segments: DataFrame
    vehicle_state: DataFrame
    tick_metrics: DataFrame
    unreadable_polls: DataFrame


def run_collector(store: RunStore, polls: DataFrame, prior_state: DataFrame | None = None,
                  line_ref: str | None = None, direction_ref: str | None = None,
                  min_seconds: int = tracking.COLLECTOR_MIN_SECONDS,
                  max_seconds: int = tracking.COLLECTOR_MAX_SECONDS,
                  first_id: Column | int = 0, label: str = "collect") -> CollectResult:
    """The collector as a batch job over landed polls.

    Polls that a run in the store has collected are passed over, and tracking
    resumes from the vehicle state that the last run stored, or from
    ``prior_state`` in the first. Observations are tracked per vehicle in poll
    order. The run publishes together:

    - ``segments``: the new ones, with the write time in ``recorded_at_utc``; ids
      are the closing sighting's seq, counted from ``first_id``
    - ``vehicle_state``: one row per vehicle, upserted
    - ``polls``: one row of counters per new poll, unreadable ones included
    - ``landed``: how many copies of each poll landed, of earlier ones too
    - ``collected``: the ranges of poll numbers collected so far
    """
    latest = store.latest("collected")
    ranges = store.read(latest, "collected") if latest else None
    if latest:
        prior_state = store.read(latest, "vehicle_state")
    fresh = feed.new_polls(polls, ranges)
    run_id = store.new_run(label)
    # Payloads are parsed once: everything the run reports is read from these rows.
    store.write(run_id, "activities", feed.collected_activities(fresh).distinct())
    activities = store.read(run_id, "activities")
    obs = tracking.filter_line(feed.trackable(activities).drop("fetched_at"), line_ref, direction_ref)
    tracked = tracking.track(obs, prior_state, min_seconds, max_seconds)
    store.write(run_id, "events", tracked.sightings.withColumn("late", tracked.late())
                .where((F.col("outcome") == "emitted") | F.col("late")))
    events = store.read(run_id, "events")
    segments = tracking.segment_rows(events)
    store.write(run_id, "segments", segments.withColumns(
        {"id": F.col("id") + first_id, "recorded_at_utc": F.current_timestamp()}).select(*LOG_COLUMNS))
    store.write(run_id, "vehicle_state", tracked.full_state())
    per_poll = events.groupBy(F.floor(F.col("seq") / tracking.SEQ_PER_POLL).alias("poll_seq")).agg(
        F.count_if("late").alias("late"), F.count_if(F.col("outcome") == "emitted").alias("segments"))
    store.write(run_id, "polls", feed.poll_counts(activities).join(per_poll, "poll_seq", "left")
                .fillna(0, ["late", "segments"]))
    store.write(run_id, "landed", polls.groupBy("poll_seq").agg(F.count(F.lit(1)).alias("copies")))
    store.write(run_id, "collected", feed.merge_ranges(ranges, store.read(run_id, "polls")))
    store.publish(run_id)
    counts = store.read(run_id, "polls")
    return CollectResult(run_id, store.read(run_id, "segments"), store.read(run_id, "vehicle_state").select(*STATE_COLUMNS),
                         feed.tick_metrics(counts), feed.unreadable_polls(counts))


def collection_audit(store: RunStore) -> DataFrame:
    """What became of every landed poll, over all runs of the collector."""
    copies = store.read_all("landed").groupBy("poll_seq").agg(F.sum("copies").alias("copies"))
    return copies.join(store.read_all("polls"), "poll_seq").select(
        "poll_seq", "copies", "is_json", "vehicles_seen", (F.col("vehicles_seen") - F.col("processed")).alias("skipped"),
        "late", "segments")


def collect_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    store = RunStore(spark, new_run_dir(spark, "collect"))
    result = run_collector(store, read_polls(spark, tables_dir),
                           read_table(spark, tables_dir, "tracker_state"))
    return result.segments


def feed_to_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect segments from the feed, then clean them into cell statistics."""
    configure(spark)
    root = new_run_dir(spark, "feed-to-stats")
    collected = run_collector(RunStore(spark, f"{root}/collector"),
                              read_polls(spark, tables_dir),
                              read_table(spark, tables_dir, "tracker_state"))
    refreshed = run_clean_refresh(RunStore(spark, f"{root}/clean"), collected.segments)
    return refreshed.stats


# ------------------------------------------------------------------ cleaning


@dataclass
class CleanResult:
    run_id: str
    stats: DataFrame
    clean: DataFrame

    def reports(self, raw_log: DataFrame, k_routes: int = 15, min_samples: int = 5,
                k_cells: int = 20) -> dict[str, DataFrame]:
        """The four coverage reports over the published tables."""
        counted = cleaning.clean_histogram(self.clean)
        return {
            "coverage_counts": reports.coverage_counts(raw_log, counted),
            "top_routes": reports.top_routes(counted, k_routes),
            "low_coverage": reports.low_coverage(self.stats, min_samples, k_cells),
            "unique_pairs": reports.unique_pairs(counted),
        }


def run_clean_refresh(store: RunStore, segment_log: DataFrame,
                      min_seconds: int = cleaning.DEFAULT_MIN_SECONDS,
                      max_seconds: int = cleaning.DEFAULT_MAX_SECONDS,
                      z_cutoff: float = cleaning.DEFAULT_Z_CUTOFF) -> CleanResult:
    """Rebuild segment_stats and segments_clean from the whole log.

    Travel times are counted once per cell (``cell_counts``, to which
    ``run_growth`` adds later). Statistics are read off the counts and the
    clean rows are flagged against the written statistics; the four coverage reports follow. All are then
    published as one run, replacing the previous one for every reader at once. Rerunning on the same log
    produces the same tables.
    """
    history = CleanedHistory.of(segment_log, min_seconds, max_seconds, z_cutoff)
    run_id = store.new_run("clean")
    store.write(run_id, "cell_counts", cleaning.cell_counts(history.bounded))
    store.write(run_id, "segment_stats", cleaning.counted_stats(store.read(run_id, "cell_counts")))
    stats = store.read(run_id, "segment_stats")
    store.write(run_id, "segments_clean", cleaning.segments_clean(history.bounded, stats, z_cutoff))
    result = CleanResult(run_id, stats, store.read(run_id, "segments_clean"))
    for name, report in result.reports(segment_log).items():
        store.write(run_id, name, report)
    store.publish(run_id)
    return result


def current_clean_tables(store: RunStore) -> CleanResult | None:
    """The most recently published statistics and clean rows, always a pair."""
    run_id = store.latest("segment_stats")
    if run_id is None:
        return None
    return CleanResult(run_id, store.read(run_id, "segment_stats"),
                       store.read(run_id, "segments_clean"))


def clean_refresh(spark: SparkSession, tables_dir: str, min_seconds: int = 10,
                  max_seconds: int = 1800, z_cutoff: float = 6.0) -> DataFrame:
    configure(spark)
    log = read_table(spark, tables_dir, "segment_history")
    store = RunStore(spark, new_run_dir(spark, "clean"))
    result = run_clean_refresh(store, log, min_seconds, max_seconds, z_cutoff)
    return result.stats


# --------------------------------------------------------------- segment log


class SegmentLog:
    """A segment log: a base table, published runs that append to it, and now
    and then a merged log that stands for all it was made from."""

    def __init__(self, store: RunStore, base: DataFrame | None = None):
        self.store = store
        self.base = base

    def _merged(self) -> tuple[DataFrame | None, set[str]]:
        """The last merged log, and the runs it holds."""
        run_id = self.store.latest("segment_log")
        if run_id is None:
            return self.base, set()
        runs = self.store.read(run_id, "merged_runs").collect()  # one short name per run
        return self.store.read(run_id, "segment_log"), {r["run_id"] for r in runs}

    def read(self) -> DataFrame:
        start, held = self._merged()
        appended = self.store.read_all("segments", SEGMENT_HISTORY, without=held)
        parts = [p for p in (start, appended) if p is not None]
        if not parts:
            raise ValueError("the segment log is empty")
        out = parts[0].select(*LOG_COLUMNS)
        for p in parts[1:]:
            out = out.unionByName(p.select(*LOG_COLUMNS))
        return out

    def next_id(self) -> Column:
        """The first free id, as a scalar subquery: no rows travel to the driver."""
        return self.read().select((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("m")).scalar()

    def append(self, segments: DataFrame) -> str:
        """Append tracker segments with fresh ids and the write time.

        New ids are the closing sighting's seq offset by the first free id of the
        log (seq may be 0), so they never collide with stored ids or with each other.
        """
        rows = (segments.withColumn("id", F.col("id") + self.next_id())
                .withColumn("recorded_at_utc", F.current_timestamp())
                .select(*LOG_COLUMNS))
        run_id = self.store.new_run("append")
        self.store.write(run_id, "segments", rows)
        self.store.publish(run_id)
        return run_id

    def compact(self) -> DataFrame:
        """Merge segments written more than once and rewrite the log by arrival date.

        The merged log takes the place of all it was made from with one marker,
        so readers see the old log or the new. Runs appended meanwhile are not
        among ``merged_runs`` and stay part of the log. Rows are dealt by ranges
        of date and id: a date may fill many files, and no file holds many dates.
        """
        held = self.store.published()
        run_id = self.store.new_run("compact")
        merged = cleaning.merge_copies(self.read()).withColumn("arrive_date", utc_date("arrive_time_utc"))
        self.store.write(run_id, "segment_log", merged.repartitionByRange("arrive_date", "id"), ["arrive_date"])
        self.store.write(run_id, "merged_runs",
                         self.store.spark.createDataFrame([(r,) for r in held], "run_id string").coalesce(1))
        self.store.publish(run_id)
        return self.store.read(run_id, "segment_log").select(*LOG_COLUMNS, "copies")


def compact_segment_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log with copies merged and their metadata recovered, rewritten by arrival date."""
    configure(spark)
    store = RunStore(spark, new_run_dir(spark, "compact"))
    return SegmentLog(store, read_table(spark, tables_dir, "segment_history")).compact()


def _appended_log(spark: SparkSession, tables_dir: str, root: str) -> SegmentLog:
    log = SegmentLog(RunStore(spark, f"{root}/log"), read_table(spark, tables_dir, "segment_history"))
    valid = tracking.usable_rows(read_table(spark, tables_dir, "vehicle_sightings"))
    new = tracking.track(valid, read_table(spark, tables_dir, "tracker_state")).segments()
    log.append(new)
    return log


def segments_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return _appended_log(spark, tables_dir, new_run_dir(spark, "append")).read()


def refresh_after_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the sightings' segments, then refresh both derived tables."""
    configure(spark)
    root = new_run_dir(spark, "refresh")
    log = _appended_log(spark, tables_dir, root)
    return run_clean_refresh(RunStore(spark, f"{root}/clean"), log.read()).stats


def stats_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells of ``new`` that ``old`` lacks ('new') or whose statistics differ ('changed')."""
    values = ["sample_count", "median_seconds", "mad_seconds", "p10_seconds", "p90_seconds"]
    o = old.select(*CELL, F.lit(True).alias("_old"), *[F.col(v).alias(f"_old_{v}") for v in values])
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(f"_old_{v}"))
    joined = new.join(o, CELL, "left")
    change = F.when(F.col("_old").isNull(), F.lit("new")).when(~same, F.lit("changed"))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*STATS_COLUMNS, "change"))


def upsert_stats(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored statistics with the changed and new cells replaced or added."""
    keep = stored.join(changes.select(*CELL), CELL, "left_anti")
    return keep.select(*STATS_COLUMNS).unionByName(changes.select(*STATS_COLUMNS))


def run_growth(store: RunStore, segments: DataFrame, z_cutoff: float = cleaning.DEFAULT_Z_CUTOFF) -> DataFrame:
    """Add new segments to the published statistics and clean rows, and return the changed cells.

    Only cells that the new segments fall into are worked on: their counts are
    added to the stored ones, their statistics read off the sums, and their
    rows flagged anew. All other cells are taken over as they are. The result
    equals a refresh over the whole grown log.
    """
    latest = store.latest("cell_counts")
    if latest is None:
        raise ValueError("no statistics are published yet")
    counts, stats, clean = (store.read(latest, t) for t in ("cell_counts", "segment_stats", "segments_clean"))
    added = cleaning.hard_bounds(cleaning.time_buckets(segments))
    run_id = store.new_run("grown")

    def within(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(store.read(run_id, "touched_counts").select(*CELL).distinct(), CELL, how)

    fresh = cleaning.cell_counts(added)
    stored = counts.join(fresh.select(*CELL).distinct(), CELL, "left_semi")
    store.write(run_id, "touched_counts", stored.unionByName(fresh).groupBy(*CELL, "travel_time_seconds")
                .agg(F.sum(COUNT).alias(COUNT)))
    touched = store.read(run_id, "touched_counts")
    store.write(run_id, "touched_stats", cleaning.counted_stats(touched))
    touched_stats = store.read(run_id, "touched_stats")
    store.write(run_id, "changes", stats_changes(stats, touched_stats))
    changes = store.read(run_id, "changes")
    store.write(run_id, "cell_counts", within(counts, "left_anti").unionByName(touched))
    store.write(run_id, "segment_stats", upsert_stats(stats, changes))
    rows = clean.unionByName(added, allowMissingColumns=True)
    store.write(run_id, "segments_clean", cleaning.flag_again(rows, touched_stats, z_cutoff))
    store.publish(run_id)
    return changes


def stats_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells whose statistics change or appear when the sightings' segments
    join the log. Statistics and clean rows are published anew with them."""
    configure(spark)
    root = new_run_dir(spark, "upsert")
    store = RunStore(spark, f"{root}/stats")
    run_clean_refresh(store, read_table(spark, tables_dir, "segment_history"))
    return run_growth(store, _appended_log(spark, tables_dir, root).store.read_all("segments", SEGMENT_HISTORY))


# ------------------------------------------------------ incremental tracking


def _utc_day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def batch_days(sightings: DataFrame) -> list[dt.date]:
    """The UTC dates of polled_at that hold sightings, in order (one value per day)."""
    days = (sightings.select(F.floor(F.unix_micros("polled_at") / MICROS_PER_DAY).alias("d"))
            .where(F.col("d").isNotNull()).distinct().orderBy("d").collect())
    return [dt.date(1970, 1, 1) + dt.timedelta(days=int(r["d"])) for r in days]


def run_daily_batches(store: RunStore, sightings: DataFrame, initial_state: DataFrame,
                      days: list[dt.date] | None = None,
                      min_seconds: int = tracking.COLLECTOR_MIN_SECONDS,
                      max_seconds: int = tracking.COLLECTOR_MAX_SECONDS) -> list[str]:
    """Track sightings one UTC day (of polled_at) at a time.

    Each batch reads only its own day (a range filter pushed into the scan),
    resumes from the vehicle state the previous batch published (or
    ``initial_state``), and publishes its segments together with the new
    state. A day whose run is already published is skipped, so rerunning a
    finished batch adds nothing.
    """
    if days is None:
        days = batch_days(sightings)
    done = {r.rsplit("-day-", 1)[1] for r in store.published() if "-day-" in r}
    runs = []
    for day in days:
        label = day.isoformat()
        if label in done:
            continue
        latest = store.latest("vehicle_state")
        prior = store.read(latest, "vehicle_state") if latest else initial_state
        start, end = _utc_day_bounds(day)
        batch = sightings.where((F.col("polled_at") >= F.lit(start)) & (F.col("polled_at") < F.lit(end)))
        tracked = tracking.track(tracking.usable_rows(batch), prior, min_seconds, max_seconds)
        run_id = store.new_run(f"day-{label}")
        store.write(run_id, "segments", tracked.segments())
        store.write(run_id, "vehicle_state", tracked.vehicle_state().select(*STATE_COLUMNS))
        store.publish(run_id)
        runs.append(run_id)
    return runs


def segments_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    store = RunStore(spark, new_run_dir(spark, "incremental"))
    sightings = read_table(spark, tables_dir, "vehicle_sightings")
    run_daily_batches(store, sightings, read_table(spark, tables_dir, "tracker_state"))
    return store.read_all("segments")
