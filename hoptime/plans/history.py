"""Jobs over the stored segment log (``segment_history``).

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptime.operators import analysis, chaining, cleaning, model, predict, ranges, reports, runs
from hoptime.operators.order_stats import COUNT, histogram_stats
from hoptime.schemas import CELL
from hoptime.session import configure, scratch_root
from hoptime.sources.tables import read_table


@dataclass
class CleanedHistory:
    """The cleaning chain over one segment log, built lazily."""

    raw: DataFrame
    bucketed: DataFrame
    bounded: DataFrame
    stats: DataFrame
    clean: DataFrame
    counted: DataFrame

    @classmethod
    def of(cls, raw: DataFrame, min_seconds: int = cleaning.DEFAULT_MIN_SECONDS,
           max_seconds: int = cleaning.DEFAULT_MAX_SECONDS,
           z_cutoff: float = cleaning.DEFAULT_Z_CUTOFF) -> "CleanedHistory":
        bucketed = cleaning.time_buckets(raw)
        bounded = cleaning.hard_bounds(bucketed, min_seconds, max_seconds)
        stats = cleaning.segment_stats(bounded)
        clean = cleaning.segments_clean(bounded, stats, z_cutoff)
        return cls(raw, bucketed, bounded, stats, clean, cleaning.flagged_histogram(bounded, z_cutoff))


def load_history(spark: SparkSession, tables_dir: str, **bounds) -> CleanedHistory:
    configure(spark)
    return CleanedHistory.of(read_table(spark, tables_dir, "segment_history"), **bounds)


def time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_history(spark, tables_dir).bucketed


def hard_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_history(spark, tables_dir).bounded


def segment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_history(spark, tables_dir).stats


def segments_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_history(spark, tables_dir).clean


def flagged_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = load_history(spark, tables_dir)
    return cleaning.flagged_outliers(h.bounded, h.stats)


def approx_segment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.approx_segment_stats(load_history(spark, tables_dir).bounded)


def coverage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = load_history(spark, tables_dir)
    return reports.coverage_counts(h.raw, h.counted)


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_routes(load_history(spark, tables_dir).counted)


def route_sample_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_sample_counts(load_history(spark, tables_dir).counted)


def low_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.low_coverage(load_history(spark, tables_dir).stats)


def unique_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unique_pairs(load_history(spark, tables_dir).counted)


def approx_unique_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_unique_pairs(load_history(spark, tables_dir).counted)


def multi_sample_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.multi_sample_pairs(load_history(spark, tables_dir).counted)


def bucket_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bucket_coverage(load_history(spark, tables_dir).counted)


def route_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = load_history(spark, tables_dir)
    return reports.route_coverage(h.bucketed, h.counted, h.stats, cleaning.DEFAULT_MIN_SECONDS,
                                  cleaning.DEFAULT_MAX_SECONDS)


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_volume(load_history(spark, tables_dir).raw)


def pair_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pair_catalog(load_history(spark, tables_dir).bounded)


def duplicate_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_segments(load_history(spark, tables_dir).raw)


def history_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.history_validation(load_history(spark, tables_dir).raw)


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.hourly_profile(load_history(spark, tables_dir).counted)


def weekday_weekend_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.weekday_weekend_stats(load_history(spark, tables_dir).bounded)


def weekly_median_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.weekly_median_drift(load_history(spark, tables_dir).bounded)


def cumulative_weekly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.cumulative_weekly_stats(load_history(spark, tables_dir).bounded)


def prediction_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.prediction_backtest(load_history(spark, tables_dir).bounded)


def typical_travel_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "travel_requests")
    asked = predict.asked_about(load_history(spark, tables_dir).bounded, requests)
    return predict.typical_travel_time(requests, cleaning.segment_stats(asked))


def answers_when_asked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel requests answered from the statistics as they stood when each was asked."""
    log = load_history(spark, tables_dir).raw
    return predict.answers_when_asked(read_table(spark, tables_dir, "travel_requests"),
                                      cleaning.hard_bounds(cleaning.time_buckets(log, "recorded_at_utc")))


def vehicle_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken run of a vehicle: real time end to end, and the sum of typical times."""
    h = load_history(spark, tables_dir)
    return runs.vehicle_runs(h.bounded, h.stats)


def bucket_choice_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which time buckets predict the held-out last week best."""
    return analysis.bucket_choice_backtest(load_history(spark, tables_dir).bounded)


def confidence_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A range for every segment of the last week that holds about four of five, learned from the weeks before."""
    return ranges.confidence_ranges(load_history(spark, tables_dir).bounded)


def travel_time_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict.travel_time_statements(load_history(spark, tables_dir).stats)


def multi_hop_travel_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel requests answered by chaining the observed stop pairs of each direction."""
    scratch_root(spark)
    counted = load_history(spark, tables_dir).counted.checkpoint()
    stats = histogram_stats(counted.select(*CELL, "travel_time_seconds", COUNT), CELL, "travel_time_seconds", mad=False)
    return chaining.chained_travel_time(read_table(spark, tables_dir, "travel_requests"), counted, stats)


def travel_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the travel-time model on the whole clean log and answer the travel requests."""
    scratch_root(spark)
    counted = load_history(spark, tables_dir).counted.checkpoint()
    fitted = model.fit(cleaning.kept(counted))
    stats = counted.groupBy(*CELL).agg(F.first("median_seconds").alias("median_seconds"), F.sum(COUNT).alias("sample_count"))
    return model.predict_requests(fitted, read_table(spark, tables_dir, "travel_requests"), stats)


def travel_time_model_backtest(spark: SparkSession, tables_dir: str,
                               cutoff: dt.datetime = dt.datetime(2024, 4, 22)) -> DataFrame:
    """Model against cell medians on the segments of the last week, per route."""
    scratch_root(spark)
    return model.backtest(load_history(spark, tables_dir).bounded, cutoff)


def stop_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop order of every route direction, derived from the clean log."""
    return chaining.stop_sequences(load_history(spark, tables_dir).counted)
