"""Coverage and quality reports over the segment log and its derived tables.

Every report is an aggregation that combines map-side before its shuffle;
top-k reports sort only the aggregated rows. ``counted`` stands for the flagged
travel-time counts of all cells (``cleaning.flagged_histogram``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptime.functions.times import bucket_label, utc_date, elapsed_seconds
from hoptime.operators.cleaning import kept
from hoptime.operators.order_stats import COUNT
from hoptime.schemas import PAIR

COLLECTOR_MIN_SECONDS = 10
COLLECTOR_MAX_SECONDS = 3600


def _rows_where(flag: int) -> Column:
    return F.coalesce(F.sum(F.when(F.col("is_outlier") == flag, F.col(COUNT))), F.lit(0))


def coverage_counts(raw_log: DataFrame, counted: DataFrame) -> DataFrame:
    """One row: raw_segments (every log row), kept and outliers (clean rows)."""
    none = F.lit(0).cast("long")
    rows = raw_log.agg(F.count(F.lit(1)).alias("raw_segments")).select("raw_segments", none.alias("kept"), none.alias("outliers"))
    flags = counted.agg(_rows_where(0).alias("kept"), _rows_where(1).alias("outliers"))
    both = rows.unionByName(flags.select(none.alias("raw_segments"), "kept", "outliers"))
    return both.agg(*[F.sum(c).alias(c) for c in both.columns])


def route_sample_counts(counted: DataFrame) -> DataFrame:
    """Kept samples per route_id, both directions together; route text as stored."""
    return kept(counted).groupBy("route_id").agg(F.sum(COUNT).alias("n"))


def _ranked_top(df: DataFrame, k: int, *order) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_routes(counted: DataFrame, k: int = 15) -> DataFrame:
    """The k routes with most kept samples; ties by route_id; rank 1..k."""
    counts = route_sample_counts(counted)
    return _ranked_top(counts, k, F.desc("n"), F.asc("route_id")).select("rank", "route_id", "n")


def low_coverage(stats: DataFrame, min_samples: int = 5, k: int = 20) -> DataFrame:
    """The k cells with the fewest samples below min_samples; rank 1..k."""
    order = [F.asc("sample_count"), *[F.asc(c) for c in PAIR], F.asc("day_of_week"),
             F.asc("hour_of_day")]
    low = stats.where(F.col("sample_count") < min_samples)
    return _ranked_top(low, k, *order).select(
        "rank", *PAIR, "day_of_week", "hour_of_day", "sample_count")


def unique_pairs(counted: DataFrame) -> DataFrame:
    """One row: exact number of distinct stop pairs among kept rows."""
    return kept(counted).select(*PAIR).distinct().agg(F.count(F.lit(1)).alias("n"))


def approx_unique_pairs(counted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct stop pairs among kept rows."""
    return kept(counted).agg(
        F.approx_count_distinct(F.struct(*PAIR), rsd).cast("double").alias("n_approx"))


def multi_sample_pairs(counted: DataFrame) -> DataFrame:
    """Pairs among kept rows, those seen at least twice, and their share."""
    per_pair = kept(counted).groupBy(*PAIR).agg(F.sum(COUNT).alias("_n"))
    return per_pair.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("_n") >= 2).alias("pairs_2plus"),
    ).withColumn("share", F.when(F.col("pairs") > 0,
                                 F.col("pairs_2plus") / F.col("pairs")))


def bucket_coverage(counted: DataFrame) -> DataFrame:
    """Per UTC weekday-hour: kept rows, distinct stop pairs and routes."""
    per_pair = (kept(counted)
                .groupBy("day_of_week", "hour_of_day", *PAIR)
                .agg(F.sum(COUNT).alias("_n")))
    return (per_pair.groupBy("day_of_week", "hour_of_day")
            .agg(F.sum("_n").alias("kept"), F.count(F.lit(1)).alias("pairs"),
                 F.count_distinct("route_id").alias("routes"))
            .withColumn("time_bucket", bucket_label("day_of_week", "hour_of_day"))
            .select("day_of_week", "hour_of_day", "time_bucket", "kept", "pairs", "routes"))


def route_coverage(bucketed: DataFrame, counted: DataFrame, stats: DataFrame,
                   min_seconds: int, max_seconds: int) -> DataFrame:
    """Per route: raw, in-bounds, kept, flagged, kept pairs, cells and cells with 5+ samples.

    Each input is aggregated to one row per route before the (small) joins.
    """
    raw = bucketed.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("travel_time_seconds").between(min_seconds, max_seconds))
        .alias("in_bounds"))
    flags = counted.groupBy("route_id").agg(_rows_where(0).alias("kept"), _rows_where(1).alias("outliers"))
    pairs = (kept(counted).select("route_id", "direction_id", "from_stop_id", "to_stop_id")
             .distinct().groupBy("route_id").agg(F.count(F.lit(1)).alias("pairs")))
    cells = stats.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("sample_count") >= 5).alias("cells_5plus"))
    out = raw.join(flags, "route_id", "left").join(pairs, "route_id", "left").join(
        cells, "route_id", "left")
    counts = ["kept", "outliers", "pairs", "cells", "cells_5plus"]
    return out.select("route_id", "raw", "in_bounds",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def daily_volume(raw_log: DataFrame) -> DataFrame:
    """Per UTC arrival date: rows, distinct vehicles, distinct routes, late writes."""
    return (raw_log
            .select(utc_date("arrive_time_utc").alias("arrive_date"), "vehicle_ref",
                    F.coalesce("route_id", F.lit("")).alias("route_id"),
                    (utc_date("recorded_at_utc") > utc_date("arrive_time_utc")).alias("_late"))
            .groupBy("arrive_date")
            .agg(F.count(F.lit(1)).alias("segments"),
                 F.count_distinct("vehicle_ref").alias("vehicles"),
                 F.count_distinct("route_id").alias("routes"),
                 F.count_if("_late").alias("late_writes")))


def pair_catalog(bounded: DataFrame) -> DataFrame:
    """Per stop pair: samples, first and last arrival, hour cells and median.

    The cell set holds at most 168 hour-of-week slots and the median buffer one
    count per distinct travel time, so both merge map-side in bounded memory.
    """
    return (bounded.groupBy(*PAIR)
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.min("arrive_time_utc").alias("first_arrive_utc"),
                 F.max("arrive_time_utc").alias("last_arrive_utc"),
                 F.size(F.collect_set(F.col("day_of_week") * 24 + F.col("hour_of_day")))
                 .cast("long").alias("cells"),
                 F.median("travel_time_seconds").alias("median_seconds")))


def duplicate_segments(raw_log: DataFrame) -> DataFrame:
    """Groups of log rows with the same vehicle, stops and times (NULLs equal)."""
    keys = ["vehicle_ref", "from_stop_id", "to_stop_id", "depart_time_utc", "arrive_time_utc"]
    return (raw_log.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
                 F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("copies") >= 2))


def history_validation(raw_log: DataFrame, min_seconds: int = COLLECTOR_MIN_SECONDS,
                       max_seconds: int = COLLECTOR_MAX_SECONDS) -> DataFrame:
    """One row per log row and collector rule it breaks, with the reason."""
    t = F.col("travel_time_seconds")
    checks = [
        ("duration_mismatch",
         ~t.cast("long").eqNullSafe(elapsed_seconds("depart_time_utc", "arrive_time_utc"))),
        ("outside_collector_bounds", (t < min_seconds) | (t > max_seconds)),
        ("same_stop", F.col("from_stop_id") == F.col("to_stop_id")),
        ("arrives_before_departing", F.col("arrive_time_utc") < F.col("depart_time_utc")),
    ]
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (raw_log.select("id", F.explode(reasons).alias("reason"))
            .where(F.col("reason").isNotNull()))
