"""Feed operators: from landed poll payloads to tracker observations.

Input rows are polls: ``poll_seq``, ``fetched_at`` and the raw ``payload``
text. A poll landed twice appears as identical rows with the same poll_seq.
Payloads are parsed once into VARIANT and each field of an activity is read
once; copies are collapsed afterwards, so that only small rows (never
payloads) are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptime.functions import json_fields as J
from hoptime.functions.times import seconds_between, utc_hour_start
from hoptime.operators.tracking import SEQ_PER_POLL

OBSERVATION_COLUMNS = ["seq", "poll_seq", "vehicle_ref", "route_id", "direction_id", "trip_id",
                       "next_stop_id", "observed_at"]


def parsed_polls(polls: DataFrame) -> DataFrame:
    """Polls with the payload parsed (``doc``, NULL when not JSON) and the
    activity array (``acts``); the raw text is dropped."""
    return (polls.select("poll_seq", "fetched_at", "payload", J.parse_marked(F.col("payload")).alias("_marked"))
            .select("poll_seq", "fetched_at", J.whole_value(F.col("_marked"), F.col("payload")).alias("doc"))
            .withColumn("acts", J.activities(F.col("doc"))))


def activity_rows(polls: DataFrame) -> DataFrame:
    """One row per element of each poll's activity array (copies included), as
    VARIANT with its position. A poll without activities, or not in JSON, has
    one row with neither."""
    return parsed_polls(polls).select("poll_seq", "fetched_at", F.col("doc").isNotNull().alias("is_json"),
                                      F.posexplode_outer("acts").alias("pos", "activity"))


def collected_activities(polls: DataFrame) -> DataFrame:
    """``activity_rows`` with the tracker's fields in place of the activity, and
    the first reason why it cannot be tracked, if any.

    Everything the collector reports can be read from these rows, so a job
    that needs more than one output writes them once and parses no payload again.
    """
    keys = ["poll_seq", "fetched_at", "is_json", "pos"]
    return (activity_rows(polls).select(*keys, *J.observation_parts(F.col("activity")))
            .select(*keys, *J.observation_texts())
            .select(*keys, *J.observation_fields()))


def trackable(collected: DataFrame) -> DataFrame:
    """Collected activities that can be tracked, with their order of arrival
    (``seq`` = poll_seq * 1000000 + pos)."""
    seq = F.col("poll_seq") * SEQ_PER_POLL + F.col("pos")
    return (collected.where(F.col("pos").isNotNull() & F.col("reason").isNull())
            .select(seq.alias("seq"), *OBSERVATION_COLUMNS[1:], "fetched_at"))


def poll_counts(collected: DataFrame) -> DataFrame:
    """Per poll: is_json, ``vehicles_seen`` (activities, not distinct vehicles) and
    how many of these are ``processed``. Copies of a poll must have been collapsed."""
    seen = F.col("pos").isNotNull()
    return collected.groupBy("poll_seq").agg(
        F.min("fetched_at").alias("fetched_at"), F.bool_or("is_json").alias("is_json"),
        F.count_if(seen & F.col("reason").isNull()).alias("processed"),
        F.count_if(seen).alias("vehicles_seen"))


def feed_scan(polls: DataFrame) -> DataFrame:
    """One row per poll in poll_seq order: is_json, delivery_shape, activity_count."""
    doc = F.col("doc")
    rows = parsed_polls(polls).select(
        "poll_seq", "fetched_at", doc.isNotNull().alias("is_json"), J.delivery_shape(doc).alias("delivery_shape"),
        F.when(doc.isNotNull(), F.size("acts")).otherwise(F.lit(0)).cast("long").alias("activity_count"))
    # Copies of a poll give identical rows: a hash distinct collapses them map-side.
    return rows.distinct().orderBy("poll_seq")


def feed_activities(polls: DataFrame) -> DataFrame:
    """One row per activity of each distinct poll: pos and whether it is an object."""
    return (activity_rows(polls).where(F.col("pos").isNotNull())
            .select("poll_seq", "pos", J.is_object(F.col("activity")).alias("is_object"))
            .distinct())


def _as_computed(rows: DataFrame) -> DataFrame:
    """The same rows, but filters on them stay above their columns.

    The optimizer moves filters below the projection that computes their
    columns, and would read the fields of every activity twice.
    """
    return rows.select(F.explode(F.array(F.struct(*rows.columns))).alias("_row")).select("_row.*")


def observation_rows(polls: DataFrame) -> DataFrame:
    """Trackable activities of every row of ``polls``, copies included."""
    return trackable(_as_computed(collected_activities(polls)))


def feed_observations(polls: DataFrame, with_fetched_at: bool = False) -> DataFrame:
    """Trackable observations, one per seq."""
    cols = OBSERVATION_COLUMNS + (["fetched_at"] if with_fetched_at else [])
    return observation_rows(polls).select(*cols).distinct()


def rejected_activities(polls: DataFrame) -> DataFrame:
    """Activities the collector skips, with the first reason each fails."""
    rejected = F.col("pos").isNotNull() & F.col("reason").isNotNull()
    return _as_computed(collected_activities(polls)).where(rejected).select("poll_seq", "pos", "reason").distinct()


def counted_polls(polls: DataFrame) -> DataFrame:
    """``poll_counts`` of raw polls. Copies collapse once only the reject reason of
    each activity is left, so no more than that is shuffled."""
    rows = collected_activities(polls).select("poll_seq", "fetched_at", "is_json", "pos", "reason")
    return poll_counts(rows.distinct())


def tick_metrics(counts: DataFrame) -> DataFrame:
    """Per JSON poll of ``poll_counts``: processed, skipped and vehicles_seen."""
    skipped = F.col("vehicles_seen") - F.col("processed")
    return counts.where("is_json").select("poll_seq", "processed", skipped.alias("skipped"), "vehicles_seen")


def unreadable_polls(counts: DataFrame) -> DataFrame:
    """One row: how many polls of ``poll_counts`` hold no JSON value."""
    return counts.where("not is_json").agg(F.count(F.lit(1)).alias("n"))


def flow_hourly(counts: DataFrame) -> DataFrame:
    """Per UTC hour of fetch: polls, JSON polls, activities and observations."""
    return (counts.groupBy(utc_hour_start("fetched_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.count_if("is_json").alias("json_polls"),
                 F.sum("vehicles_seen").alias("activities"),
                 F.sum("processed").alias("observations")))


# Polls whose numbers are compared with each other when ranges are merged or looked up.
RANGE_POLLS = 100_000


def _chunk(seq: str) -> Column:
    return F.floor(F.col(seq) / RANGE_POLLS)


def merge_ranges(ranges: DataFrame | None, polls: DataFrame) -> DataFrame:
    """Ranges of poll numbers (``first_poll`` to ``last_poll``) with those of ``polls`` added.

    Ranges end at every 100,000th number, so they merge chunk by chunk and stay
    few however many polls there are.
    """
    more = polls.select(F.col("poll_seq").alias("first_poll"), F.col("poll_seq").alias("last_poll")).distinct()
    rows = (more if ranges is None else ranges.unionByName(more)).withColumn("_chunk", _chunk("first_poll"))
    w = Window.partitionBy("_chunk").orderBy("first_poll", "last_poll")
    reached = F.max("last_poll").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_poll") > reached + 1, F.lit(True)).cast("int")
    return (rows.withColumn("_starts", starts).withColumn("_range", F.sum("_starts").over(w))
            .groupBy("_chunk", "_range").agg(F.min("first_poll").alias("first_poll"), F.max("last_poll").alias("last_poll"))
            .select("first_poll", "last_poll"))


def new_polls(polls: DataFrame, ranges: DataFrame | None) -> DataFrame:
    """Polls whose number is in none of the ranges.

    Polls mostly land in order, so all beyond the last range are read with a
    filter that reaches the scan. Of the earlier ones only the numbers are
    compared; payloads are read for those that landed late.
    """
    last = ranges.agg(F.max("last_poll")).first()[0] if ranges is not None else None
    if last is None:
        return polls
    earlier = polls.where(F.col("poll_seq") <= last)
    known = ranges.withColumn("_chunk", _chunk("first_poll"))
    inside = F.col("poll_seq").between(F.col("first_poll"), F.col("last_poll"))
    numbers = earlier.select("poll_seq").distinct().withColumn("_chunk", _chunk("poll_seq")).alias("n")
    late = numbers.join(known.alias("k"), (F.col("n._chunk") == F.col("k._chunk")) & inside, "left_anti").select("poll_seq")
    return polls.where(F.col("poll_seq") > last).unionByName(earlier.join(late, "poll_seq", "left_semi").select(polls.columns))


def key_profile(polls: DataFrame) -> DataFrame:
    """How many objects carry each key at the activity, journey and
    monitored-call levels (each distinct activity counted once)."""
    a = F.col("activity")
    journey = F.try_variant_get(a, f"$.{J.JOURNEY}", "variant")
    call = F.try_variant_get(a, f"$.{J.JOURNEY}.MonitoredCall", "variant")

    def keys(v):
        return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))

    levels = F.array(
        F.struct(F.lit("activity").alias("level"), keys(a).alias("keys")),
        F.struct(F.lit("journey").alias("level"), keys(journey).alias("keys")),
        F.struct(F.lit("monitored_call").alias("level"), keys(call).alias("keys")),
    )
    # One small row per poll and key is shuffled; copies of a poll agree on it and collapse.
    per_poll = (activity_rows(polls).select("poll_seq", "pos", F.explode(levels).alias("l"))
                .select("poll_seq", "pos", F.col("l.level").alias("level"), F.explode("l.keys").alias("field"))
                .groupBy("poll_seq", "level", "field").agg(F.collect_set("pos").alias("places")))
    return per_poll.groupBy("level", "field").agg(F.sum(F.size("places")).cast("long").alias("n"))


def freshness(polls: DataFrame) -> DataFrame:
    """Per poll with observations: count, median and largest report age in seconds."""
    obs = feed_observations(polls, with_fetched_at=True)
    age = seconds_between("observed_at", "fetched_at")
    return (obs.groupBy("poll_seq")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.median(age).alias("median_age_seconds"),
                 F.max(age).alias("max_age_seconds")))


def gaps(polls: DataFrame, max_gap_seconds: float = 90.0, chunk_polls: int = 100_000) -> DataFrame:
    """Consecutive landed polls (by poll_seq) fetched more than max_gap apart.

    The "previous poll" is found without a global sort: polls are windowed
    per poll_seq range, and each range's first poll takes the last poll of the
    nearest earlier non-empty range from a per-range summary.
    """
    distinct = polls.select("poll_seq", "fetched_at").distinct()
    ranged = distinct.withColumn("_r", F.floor(F.col("poll_seq") / chunk_polls).cast("long"))
    w = Window.partitionBy("_r").orderBy("poll_seq")
    ranged = ranged.select("*", F.lag("poll_seq").over(w).alias("_pp"),
                           F.lag("fetched_at").over(w).alias("_pf"))
    last_per_range = ranged.groupBy("_r").agg(
        F.max_by(F.struct("poll_seq", "fetched_at"), F.col("poll_seq")).alias("_last"))
    prev_range = last_per_range.select(
        "_r", F.lag("_last").over(Window.orderBy("_r")).alias("_prev"))
    joined = ranged.join(prev_range, "_r", "inner")
    prev_seq = F.coalesce(F.col("_pp"), F.col("_prev.poll_seq"))
    prev_at = F.when(F.col("_pp").isNotNull(), F.col("_pf")).otherwise(F.col("_prev.fetched_at"))
    return (joined.select(prev_seq.alias("prev_poll_seq"), F.col("poll_seq").alias("next_poll_seq"),
                          prev_at.alias("prev_fetched_at"),
                          F.col("fetched_at").alias("next_fetched_at"))
            .withColumn("gap_seconds", seconds_between("prev_fetched_at", "next_fetched_at"))
            .where(F.col("prev_poll_seq").isNotNull() & (F.col("gap_seconds") > max_gap_seconds)))
