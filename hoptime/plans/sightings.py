"""Jobs over the sighting archive (``vehicle_sightings``) and saved state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptime.operators import tracking
from hoptime.plans.history import CleanedHistory
from hoptime.session import configure
from hoptime.sources.tables import read_table


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tracking.usable_rows(read_table(spark, tables_dir, "vehicle_sightings"))


def _prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracker_state")


def tracked(spark: SparkSession, tables_dir: str, with_prior: bool) -> tracking.Tracked:
    prior = _prior(spark, tables_dir) if with_prior else None
    return tracking.track(_valid(spark, tables_dir), prior)


def stop_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking.stop_changes(tracked(spark, tables_dir, False).sightings)


def segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracked(spark, tables_dir, False).segments()


def segments_with_prior_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracked(spark, tables_dir, True).segments()


def vehicle_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracked(spark, tables_dir, True).vehicle_state()


def tracker_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking.tracker_outcomes(tracked(spark, tables_dir, True).sightings)


def out_of_order_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking.out_of_order(tracked(spark, tables_dir, False).sightings)


def cross_trip_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking.cross_trip_segments(tracked(spark, tables_dir, False).sightings)


def line_filter_segments(spark: SparkSession, tables_dir: str, line_ref: str | None = "LMT_K1",
                         direction_ref: str | None = "0") -> DataFrame:
    valid = tracking.filter_line(_valid(spark, tables_dir), line_ref, direction_ref)
    return tracking.track(valid).segments()


def sightings_to_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings -> segments (no saved state) -> buckets -> bounds -> cell statistics."""
    segs = tracked(spark, tables_dir, False).segments()
    return CleanedHistory.of(segs).stats
