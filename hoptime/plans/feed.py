"""Jobs over the landed feed (``feed_polls``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptime.operators import feed
from hoptime.session import configure
from hoptime.sources.tables import read_polls


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_polls(spark, tables_dir)


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_scan(_polls(spark, tables_dir))


def feed_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_activities(_polls(spark, tables_dir))


def feed_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_observations(_polls(spark, tables_dir))


def rejected_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.rejected_activities(_polls(spark, tables_dir))


def feed_tick_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.tick_metrics(feed.counted_polls(_polls(spark, tables_dir)))


def feed_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.key_profile(_polls(spark, tables_dir))


def feed_flow_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.flow_hourly(feed.counted_polls(_polls(spark, tables_dir)))


def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.gaps(_polls(spark, tables_dir))


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.freshness(_polls(spark, tables_dir))
