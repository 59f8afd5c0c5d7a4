"""Cleaning: normalise and bucket segments, bound them, aggregate, flag.

Order of work: bounds, then statistics over the bounded rows (later outliers
included), then each row is flagged against its own cell. Shuffles: one for
the value histogram (map-side combined), one to group histogram rows by cell,
and the flag join on the cell key, which AQE turns into a broadcast when the
statistics turn out small and splits when one cell is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptime.functions.stats import modified_z, outlier_flag
from hoptime.functions.times import bucket_label, utc_day_of_week, utc_hour
from hoptime.operators.order_stats import COUNT, histogram_stats, value_histogram
from hoptime.schemas import BUCKET_COLUMNS, CELL, LOG_COLUMNS, META, SEGMENT_COLUMNS, STATS_COLUMNS

DEFAULT_MIN_SECONDS = 10
DEFAULT_MAX_SECONDS = 1800
DEFAULT_Z_CUTOFF = 6.0


def time_buckets(segments: DataFrame, *more: str) -> DataFrame:
    """Normalise segment rows and label them with their UTC arrival bucket.

    Rows without a travel time are dropped; NULL route, direction, vehicle and
    trip become '' (unknown is a real key); the write time is dropped, unless
    it is among the columns that ``more`` keeps.
    """
    norm = [F.coalesce(F.col(c), F.lit("")).alias(c)
            for c in ("route_id", "direction_id", "vehicle_ref", "trip_id")]
    return (segments
            .where(F.col("travel_time_seconds").isNotNull())
            .select("id", *norm, "from_stop_id", "to_stop_id", "depart_time_utc",
                    "arrive_time_utc", "travel_time_seconds",
                    utc_day_of_week("arrive_time_utc").alias("day_of_week"),
                    utc_hour("arrive_time_utc").alias("hour_of_day"), *more)
            .withColumn("time_bucket", bucket_label("day_of_week", "hour_of_day"))
            .select(*BUCKET_COLUMNS, *more))


def hard_bounds(bucketed: DataFrame, min_seconds: int = DEFAULT_MIN_SECONDS,
                max_seconds: int = DEFAULT_MAX_SECONDS) -> DataFrame:
    """Keep rows with min_seconds <= travel_time_seconds <= max_seconds."""
    return bucketed.where(F.col("travel_time_seconds").between(min_seconds, max_seconds))


def segment_stats(bounded: DataFrame) -> DataFrame:
    """One row per cell: sample count, median, MAD, p10 and p90 (exact)."""
    return counted_stats(cell_counts(bounded))


def cell_counts(bounded: DataFrame) -> DataFrame:
    """How many rows each cell has of every travel time. Counts of further rows can be added to them."""
    return value_histogram(bounded, CELL, "travel_time_seconds")


def counted_stats(counts: DataFrame) -> DataFrame:
    """``segment_stats`` from ``cell_counts``."""
    return (histogram_stats(counts, CELL, "travel_time_seconds")
            .withColumn("time_bucket", bucket_label("day_of_week", "hour_of_day"))
            .select(*STATS_COLUMNS))


def flag_outliers(bounded: DataFrame, stats: DataFrame | None = None,
                  z_cutoff: float = DEFAULT_Z_CUTOFF) -> DataFrame:
    """Bounded rows with their cell's median, MAD, modified z and is_outlier."""
    if stats is None:
        stats = segment_stats(bounded)
    x = F.col("travel_time_seconds")
    med = F.col("median_seconds")
    mad = F.col("mad_seconds")
    return (bounded
            .join(stats.select(*CELL, "median_seconds", "mad_seconds"), CELL, "inner")
            .withColumn("modified_z", modified_z(x, med, mad))
            .withColumn("is_outlier", outlier_flag(x, med, mad, z_cutoff)))


def segments_clean(bounded: DataFrame, stats: DataFrame | None = None,
                   z_cutoff: float = DEFAULT_Z_CUTOFF) -> DataFrame:
    """Every bounded row with its bucket columns and is_outlier."""
    return flag_outliers(bounded, stats, z_cutoff).select(*BUCKET_COLUMNS, "is_outlier")


def flag_again(clean: DataFrame, stats: DataFrame, z_cutoff: float = DEFAULT_Z_CUTOFF) -> DataFrame:
    """Clean rows with those of the cells in ``stats`` flagged anew; the others keep their flag."""
    flag = outlier_flag(F.col("travel_time_seconds"), F.col("median_seconds"), F.col("mad_seconds"), z_cutoff)
    return (clean.join(stats.select(*CELL, "median_seconds", "mad_seconds"), CELL, "left")
            .withColumn("is_outlier", F.when(F.col("median_seconds").isNull(), F.col("is_outlier")).otherwise(flag))
            .select(*BUCKET_COLUMNS, "is_outlier"))


def flagged_outliers(bounded: DataFrame, stats: DataFrame | None = None,
                     z_cutoff: float = DEFAULT_Z_CUTOFF) -> DataFrame:
    """The flagged rows with the cell median, MAD and signed modified z."""
    return (flag_outliers(bounded, stats, z_cutoff)
            .where(F.col("is_outlier") == 1)
            .select("id", *CELL, "travel_time_seconds", "median_seconds", "mad_seconds",
                    "modified_z"))


def flagged_histogram(bounded: DataFrame, z_cutoff: float = DEFAULT_Z_CUTOFF) -> DataFrame:
    """How many rows each cell has of every travel time (``_count``), and whether these are outliers.

    The flag depends on the cell and the travel time alone, so reports that
    only count rows can sum these few instead of joining the whole log.
    """
    hist = value_histogram(bounded, CELL, "travel_time_seconds")
    return flag_outliers(hist, histogram_stats(hist, CELL, "travel_time_seconds", percentiles=False), z_cutoff)


def clean_histogram(clean: DataFrame) -> DataFrame:
    """Clean rows that already carry their flag in the form of these counts, one each.

    Reports add them up by route or pair within each task, so the log itself is not shuffled.
    """
    return clean.select(*CELL, "is_outlier", "travel_time_seconds", F.lit(1).cast("long").alias(COUNT))


def kept(clean: DataFrame) -> DataFrame:
    """Clean rows that were not flagged."""
    return clean.where(F.col("is_outlier") == 0)


def approx_segment_stats(bounded: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Cell count with approximate median, p10 and p90 from quantile sketches.

    Each cell keeps a Greenwald-Khanna summary whose rank error is at most
    ``relative_error * n``; summaries merge map-side, so memory per cell is
    bounded whatever the values are. The percentages sit a hair below k/10 so
    that floating-point rounding of ``p * n`` never lifts an exact rank.
    """
    accuracy = int(round(1.0 / relative_error))
    nudge = 1e-9
    q = F.percentile_approx(F.col("travel_time_seconds"),
                            [0.5 - nudge, 0.1 - nudge, 0.9 - nudge], accuracy)
    return (bounded.groupBy(*CELL)
            .agg(F.count(F.lit(1)).alias("sample_count"), q.alias("_q"))
            .select(*CELL, "sample_count",
                    F.col("_q")[0].cast("double").alias("approx_median"),
                    F.col("_q")[1].cast("double").alias("approx_p10"),
                    F.col("_q")[2].cast("double").alias("approx_p90")))


def compare_with_memory(segments: DataFrame, stats: DataFrame, z_cutoff: float = DEFAULT_Z_CUTOFF) -> DataFrame:
    """New segments within bounds, with the stored statistics of their cell and whether these make them outliers.

    Without such a cell the statistics are NULL, sample_count is 0 and nothing is flagged.
    """
    memory = stats.select(*CELL, "median_seconds", "mad_seconds", "p10_seconds", "p90_seconds", "sample_count")
    flag = outlier_flag(F.col("travel_time_seconds"), F.col("median_seconds"), F.col("mad_seconds"), z_cutoff)
    return (hard_bounds(time_buckets(segments)).join(memory, CELL, "left")
            .select("id", "vehicle_ref", "route_id", "direction_id", "from_stop_id", "to_stop_id", "arrive_time_utc",
                    "travel_time_seconds", "median_seconds", "p10_seconds", "p90_seconds",
                    F.coalesce("sample_count", F.lit(0)).cast("long").alias("sample_count"), flag.alias("is_outlier")))


def merge_copies(log: DataFrame) -> DataFrame:
    """One row per group of copies in the segment log, and how many ``copies`` it had.

    Copies agree in vehicle, stops and times, NULL equal to NULL. The row with
    the smallest id stays; its route, direction and trip are each taken from
    the first copy, in id order, that knows them.
    """
    def known(c: str) -> Column:
        return F.coalesce(F.min_by(c, F.when(F.col(c) != "", F.col("id"))), F.min_by(c, "id")).alias(c)

    keys = ["vehicle_ref", "from_stop_id", "to_stop_id", "depart_time_utc", "arrive_time_utc"]
    return (log.groupBy(*keys)
            .agg(F.min("id").alias("id"), *[known(c) for c in META],
                 *[F.min_by(c, "id").alias(c) for c in ("travel_time_seconds", "recorded_at_utc")],
                 F.count(F.lit(1)).alias("copies"))
            .select(*LOG_COLUMNS, "copies"))


__all__ = [
    "time_buckets", "hard_bounds", "segment_stats", "flag_outliers", "segments_clean",
    "flagged_outliers", "kept", "merge_copies", "approx_segment_stats", "SEGMENT_COLUMNS",
]
