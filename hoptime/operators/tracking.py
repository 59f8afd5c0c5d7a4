"""The collector's per-vehicle stop tracker, as a parallel scan.

The collector walks each vehicle's sightings in arrival order (``seq``)
holding a stop S, the time F that stop was first seen and trip metadata M.
For a sighting of stop X at time T:

- S absent or ''      -> seeded: S = X, F = T
- X == S              -> same stop: nothing changes but M
- X != S, F unknown   -> S = X, F = T, nothing emitted
- X != S              -> d = T - F in whole seconds (truncated); a segment
                         S -> X is emitted when min <= d <= max; S = X, F = T
- always              -> M = the sighting's route, direction and trip

Because S only changes to the incoming stop, S before a sighting is the stop
of the previous sighting, and F is the time of the first sighting of the run
of equal stops that the previous sighting belongs to. Both are window
functions, so the state machine needs no Python.

Skew: a single ``partitionBy(vehicle)`` window would put one vehicle's whole
history in one task. Instead rows are windowed per (vehicle, chunk), where a
chunk is a fixed range of polls. A per-chunk summary (first and last stop,
start of the last run, last metadata) is scanned per vehicle - one row per
chunk, so tiny - to give every chunk the state it enters with, and a join on
(vehicle, chunk) hands that state to the chunk's first rows. Work per task is
bounded by the chunk size however busy a vehicle is.

A saved tracker state enters the scan as a chunk that precedes every real
chunk of its vehicle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptime.functions.times import elapsed_seconds, seconds_between
from hoptime.schemas import META, SEGMENT_COLUMNS, STATE_COLUMNS

COLLECTOR_MIN_SECONDS = 10
COLLECTOR_MAX_SECONDS = 3600
# Polls per chunk of the parallel scan: one day of 30-second polls.
CHUNK_POLLS = 2880
# seq = poll_seq * SEQ_PER_POLL + position in the poll.
SEQ_PER_POLL = 1_000_000
# Chunk number of a saved state: before any real chunk.
SEED_CHUNK = -(2 ** 62)

OUTCOMES = ["seeded", "same_stop", "unknown_time", "out_of_bounds", "emitted"]


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def usable_rows(sightings: DataFrame) -> DataFrame:
    """Sightings the tracker can use, metadata NULL read as '', copies kept.

    Needs vehicle_ref and next_stop_id (neither NULL nor '') and observed_at.
    """
    return (sightings
            .where(F.col("seq").isNotNull()
                   & ~_blank(F.col("vehicle_ref")) & ~_blank(F.col("next_stop_id"))
                   & F.col("observed_at").isNotNull())
            .select("seq", "vehicle_ref",
                    *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in META],
                    "next_stop_id", "observed_at"))


def valid_sightings(sightings: DataFrame) -> DataFrame:
    """Usable sightings, one per ``seq``.

    Rows sharing a seq are identical copies of one report; a hash distinct
    collapses any number of copies map-side, before they are shuffled.
    """
    return usable_rows(sightings).distinct()


def filter_line(valid: DataFrame, line_ref: str | None = None,
                direction_ref: str | None = None) -> DataFrame:
    """Keep one route and/or direction (exact text) before tracking, as the
    collector's request filter does. ``None`` means no restriction."""
    out = valid
    if line_ref is not None:
        out = out.where(F.col("route_id") == F.lit(line_ref))
    if direction_ref is not None:
        out = out.where(F.col("direction_id") == F.lit(direction_ref))
    return out


def _meta(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in META])


@dataclass
class Tracked:
    """Tracker decisions per valid sighting, plus the per-chunk scan state."""

    sightings: DataFrame
    chunks: DataFrame
    prior: DataFrame | None
    min_seconds: int
    max_seconds: int

    def segments(self) -> DataFrame:
        """Emitted segments in the log's row form (id = closing sighting's seq)."""
        return segment_rows(self.sightings)

    def vehicle_state(self) -> DataFrame:
        return self.full_state().select(*STATE_COLUMNS)

    def full_state(self) -> DataFrame:
        """The vehicle state with ``last_observed_at``, the time of the last report handled."""
        return final_state(self.chunks, self.prior)

    def late(self) -> Column:
        """Whether a sighting was recorded before the vehicle's previous one."""
        return F.coalesce(F.col("observed_at") < F.col("prev_observed_at"), F.lit(False))


def track(valid: DataFrame, prior: DataFrame | None = None,
          min_seconds: int = COLLECTOR_MIN_SECONDS, max_seconds: int = COLLECTOR_MAX_SECONDS,
          chunk_polls: int = CHUNK_POLLS) -> Tracked:
    """Run the tracker over ``usable_rows`` (copies allowed) or
    ``valid_sightings`` rows, optionally resuming from a saved state
    (``tracker_state`` rows)."""
    chunk_width = SEQ_PER_POLL * chunk_polls
    rows = valid.withColumn("_ck", F.floor(F.col("seq") / F.lit(chunk_width)).cast("long"))
    # Always true for real rows; stated here so that the filter the optimizer
    # infers through the join below is already present on both branches that
    # read these rows, which then share one scan and one shuffle.
    rows = rows.where(F.col("_ck").isNotNull())

    w = Window.partitionBy("vehicle_ref", "_ck").orderBy("seq")
    # Copies of a report share its seq and sort next to it: dropping them here
    # needs no shuffle of its own, and the windows below reuse this ordering.
    rows = (rows.withColumn("_copy", F.coalesce(F.lag("seq").over(w) == F.col("seq"), F.lit(False)))
            .where(~F.col("_copy")).drop("_copy"))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    stop, t = F.col("next_stop_id"), F.col("observed_at")

    rows = rows.select(
        "*",
        F.lag(stop).over(w).alias("_p_stop"),
        F.lag(t).over(w).alias("_p_time"),
        F.lag(_meta()).over(w).alias("_p_meta"),
    )
    run_start = F.col("_p_stop").isNull() | (stop != F.col("_p_stop"))
    local_change = F.col("_p_stop").isNotNull() & (stop != F.col("_p_stop"))
    rows = rows.withColumn("_local_change", local_change)
    rows = rows.select(
        "*",
        F.last(F.when(run_start, t), ignorenulls=True).over(before).alias("_prev_run_time"),
        F.max(F.col("_local_change").cast("int")).over(before).alias("_had_change"),
    )

    summary = rows.groupBy("vehicle_ref", "_ck").agg(
        F.min_by(stop, F.col("seq")).alias("first_stop"),
        F.min_by(t, F.col("seq")).alias("first_time"),
        F.max_by(stop, F.col("seq")).alias("last_stop"),
        F.max_by(t, F.col("seq")).alias("last_time"),
        F.max_by(_meta(), F.col("seq")).alias("last_meta"),
        F.max_by(t, F.when(F.col("_local_change"), F.col("seq"))).alias("last_change_time"),
    )
    if prior is not None:
        summary = summary.unionByName(_seed_chunks(prior))

    ws = Window.partitionBy("vehicle_ref").orderBy("_ck")
    chunks = summary.select(
        "*",
        F.lag("last_stop").over(ws).alias("enter_stop"),
        F.lag("last_time").over(ws).alias("enter_time"),
        F.lag("last_meta").over(ws).alias("enter_meta"),
    )
    starts_run = (F.col("last_change_time").isNotNull() | F.col("enter_stop").isNull()
                  | (F.col("first_stop") != F.col("enter_stop")))
    # Time of the first sighting of the chunk's last run, when that run starts
    # inside the chunk (NULL in a struct means "unknown", not "continues").
    own_run = F.when(starts_run, F.struct(
        F.coalesce(F.col("last_change_time"), F.col("first_time")).alias("t")))
    chunks = chunks.select(
        "*",
        F.last(own_run, ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1))
        .alias("enter_first_seen"),
        F.last(own_run, ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, 0))
        .alias("exit_first_seen"),
        (F.col("enter_stop").isNotNull() & (F.col("first_stop") == F.col("enter_stop")))
        .alias("continues"),
    )

    # Seed chunks match no sighting in the inner join below.
    entering = chunks.select(
        "vehicle_ref", "_ck", "enter_stop", "enter_time", "enter_meta", "enter_first_seen",
        "continues")
    joined = rows.join(entering, ["vehicle_ref", "_ck"], "inner")

    first = F.col("_p_stop").isNull()
    prev_stop = F.when(first, F.col("enter_stop")).otherwise(F.col("_p_stop"))
    prev_time = F.when(first, F.col("enter_time")).otherwise(F.col("_p_time"))
    prev_meta = F.when(first, F.col("enter_meta")).otherwise(F.col("_p_meta"))
    first_seen = (F.when(first, F.col("enter_first_seen.t"))
                  .when((F.col("_had_change") == 1) | ~F.col("continues"), F.col("_prev_run_time"))
                  .otherwise(F.col("enter_first_seen.t")))
    decided = joined.select(
        "seq", "vehicle_ref", *META, "next_stop_id", "observed_at",
        prev_stop.alias("prev_stop_id"), prev_time.alias("prev_observed_at"),
        *[prev_meta[c].alias(f"prev_{c}") for c in META],
        first_seen.alias("prev_first_seen_at"),
    )
    d = elapsed_seconds("prev_first_seen_at", "observed_at")
    changed = F.col("prev_stop_id").isNotNull() & (F.col("next_stop_id") != F.col("prev_stop_id"))
    outcome = (F.when(F.col("prev_stop_id").isNull(), F.lit("seeded"))
               .when(~changed, F.lit("same_stop"))
               .when(F.col("prev_first_seen_at").isNull(), F.lit("unknown_time"))
               .when(d.between(min_seconds, max_seconds), F.lit("emitted"))
               .otherwise(F.lit("out_of_bounds")))
    decided = decided.select(
        "*",
        (F.col("prev_stop_id").isNull() | changed).alias("is_change"),
        F.when(changed, d).alias("elapsed_seconds"),
        outcome.alias("outcome"),
    )
    return Tracked(decided, chunks, prior, min_seconds, max_seconds)


def _last_observed(prior: DataFrame) -> Column:
    """When a saved state's vehicle last reported, if the state tells."""
    return F.col("last_observed_at") if "last_observed_at" in prior.columns else F.lit(None).cast("timestamp")


def _seed_chunks(prior: DataFrame) -> DataFrame:
    """Saved states with a usable stop, shaped as a chunk before all others."""
    stop = F.col("current_stop_id")
    first_seen = F.col("current_stop_first_seen_utc")
    return prior.where(~_blank(stop)).select(
        "vehicle_ref",
        F.lit(SEED_CHUNK).cast("long").alias("_ck"),
        stop.alias("first_stop"),
        first_seen.alias("first_time"),
        stop.alias("last_stop"),
        _last_observed(prior).alias("last_time"),
        F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in META]).alias("last_meta"),
        F.lit(None).cast("timestamp").alias("last_change_time"),
    )


def segment_rows(decided: DataFrame) -> DataFrame:
    """Segments from tracker decisions. Metadata comes from the last sighting
    of the old stop, each field falling back to the closing sighting when ''."""
    meta = [F.when(F.col(f"prev_{c}") != "", F.col(f"prev_{c}")).otherwise(F.col(c)).alias(c)
            for c in META]
    return decided.where(F.col("outcome") == "emitted").select(
        F.col("seq").alias("id"), *meta, "vehicle_ref",
        F.col("prev_stop_id").alias("from_stop_id"),
        F.col("next_stop_id").alias("to_stop_id"),
        F.col("prev_first_seen_at").alias("depart_time_utc"),
        F.col("observed_at").alias("arrive_time_utc"),
        F.col("elapsed_seconds").cast("int").alias("travel_time_seconds"),
    ).select(*SEGMENT_COLUMNS)


def final_state(chunks: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Per-vehicle state after the last sighting, merged over the saved state.

    Vehicles with sightings get their last metadata, last stop and that
    stop's first-seen time; saved rows of vehicles without sightings stay as
    they were. Last write wins and nothing is deleted.
    """
    last = (chunks.where(F.col("_ck") != F.lit(SEED_CHUNK))
            .groupBy("vehicle_ref")
            .agg(F.max_by(F.struct("last_meta", "last_stop", "exit_first_seen", "last_time"), F.col("_ck"))
                 .alias("_s")))
    updated = last.select(
        "vehicle_ref",
        *[F.col("_s.last_meta")[c].alias(c) for c in META],
        F.col("_s.last_stop").alias("current_stop_id"),
        F.col("_s.exit_first_seen.t").alias("current_stop_first_seen_utc"),
        F.col("_s.last_time").alias("last_observed_at"),
    )
    if prior is None:
        return updated
    untouched = prior.join(updated.select("vehicle_ref"), "vehicle_ref", "left_anti")
    return updated.unionByName(untouched.select(*STATE_COLUMNS, _last_observed(prior).alias("last_observed_at")))


def stop_changes(decided: DataFrame) -> DataFrame:
    """Each vehicle's run of equal next stops collapsed to its first sighting."""
    return decided.where(F.col("is_change")).select(
        "seq", "vehicle_ref", F.col("next_stop_id").alias("stop_id"),
        F.col("observed_at").alias("first_seen_at"))


def out_of_order(decided: DataFrame) -> DataFrame:
    """Valid sightings recorded earlier than the vehicle's previous one."""
    return decided.where(F.col("observed_at") < F.col("prev_observed_at")).select(
        "seq", "vehicle_ref", "next_stop_id", "observed_at",
        F.col("prev_observed_at").alias("previous_observed_at"),
        seconds_between("observed_at", "prev_observed_at").alias("lag_seconds"))


def cross_trip_segments(decided: DataFrame) -> DataFrame:
    """Emitted segments whose two ends carry different trip, route or direction."""
    differs = F.lit(False)
    for c in META:
        differs = differs | (F.col(f"prev_{c}") != F.col(c))
    return decided.where((F.col("outcome") == "emitted") & differs).select(
        F.col("seq").alias("id"), "vehicle_ref",
        F.col("prev_route_id").alias("from_route_id"),
        F.col("prev_direction_id").alias("from_direction_id"),
        F.col("prev_trip_id").alias("from_trip_id"),
        F.col("route_id").alias("to_route_id"),
        F.col("direction_id").alias("to_direction_id"),
        F.col("trip_id").alias("to_trip_id"))


def tracker_outcomes(decided: DataFrame) -> DataFrame:
    """Per vehicle: valid sightings and how the tracker handled each one."""
    counts = [F.count_if(F.col("outcome") == o).alias(name) for o, name in
              zip(OUTCOMES, ["seeded", "same_stop", "unknown_time", "out_of_bounds", "emitted"])]
    return decided.groupBy("vehicle_ref").agg(F.count(F.lit(1)).alias("sightings"), *counts)
