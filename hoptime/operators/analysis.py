"""Analyses of the clean history: profiles, drift, growth and back-tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptime.functions.times import MICROS_PER_DAY, utc_week_start
from hoptime.operators.cleaning import kept, segment_stats
from hoptime.operators.order_stats import exact_stats, histogram_stats, COUNT
from hoptime.schemas import CELL, PAIR


def hourly_profile(counted: DataFrame) -> DataFrame:
    """Per stop pair and UTC hour, all weekdays pooled: kept samples and median."""
    return (kept(counted).groupBy(*PAIR, "hour_of_day")
            .agg(F.sum(COUNT).alias("sample_count"),
                 F.percentile("travel_time_seconds", F.lit(0.5), F.col(COUNT)).alias("median_seconds")))


def weekday_weekend_stats(bounded: DataFrame) -> DataFrame:
    """Full statistics per stop pair and hour, weekdays (Mon-Fri) and weekends pooled."""
    typed = bounded.withColumn(
        "day_type", F.when(F.col("day_of_week") <= 4, F.lit("weekday")).otherwise(F.lit("weekend")))
    keys = [*PAIR, "day_type", "hour_of_day"]
    return exact_stats(typed, keys, "travel_time_seconds").select(
        *keys, "sample_count", "median_seconds", "mad_seconds", "p10_seconds", "p90_seconds")


def weekly_median_drift(bounded: DataFrame) -> DataFrame:
    """Each cell's median per calendar week next to its previous week with rows."""
    weekly = (bounded.withColumn("week_start", utc_week_start("arrive_time_utc"))
              .groupBy(*CELL, "week_start")
              .agg(F.count(F.lit(1)).alias("sample_count"),
                   F.median("travel_time_seconds").alias("median_seconds")))
    w = Window.partitionBy(*CELL).orderBy("week_start")
    return weekly.withColumn("prev_median_seconds", F.lag("median_seconds").over(w))


def mondays(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every Monday from first to last inclusive (first must be a Monday)."""
    if first.weekday() != 0:
        raise ValueError(f"{first} is not a Monday")
    out, day = [], first
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=7)
    return out


def cumulative_weekly_stats(bounded: DataFrame, first_as_of: dt.date = dt.date(2024, 3, 11),
                            last_as_of: dt.date = dt.date(2024, 4, 29)) -> DataFrame:
    """Each cell's statistics as they stood at every Monday 00:00 UTC.

    A row counts towards every as-of instant after its arrival. Rows are first
    reduced to a (cell, arrival week, value) histogram; each histogram row is
    then fanned out to the as-of Mondays it precedes (a fixed, short list), and
    the statistics are read off the cumulative histograms.
    """
    as_of_days = [(d - dt.date(1970, 1, 1)).days for d in mondays(first_as_of, last_as_of)]
    hist = (bounded
            .withColumn("_week", F.unix_date(utc_week_start("arrive_time_utc")))
            .groupBy(*CELL, "_week", "travel_time_seconds")
            .agg(F.count(F.lit(1)).alias(COUNT)))
    # A row of week w (arrival < w + 7 days) is visible from as-of day w + 7 on;
    # rows arriving exactly at an as-of midnight are in the following week.
    as_of = F.array(*[F.lit(d) for d in as_of_days])
    fanned = (hist
              .withColumn("_as_of_day", F.explode(F.filter(as_of, lambda d: d >= F.col("_week") + 7)))
              .groupBy(*CELL, "_as_of_day", "travel_time_seconds")
              .agg(F.sum(COUNT).alias(COUNT)))
    stats = histogram_stats(fanned, [*CELL, "_as_of_day"], "travel_time_seconds", mad=False)
    return stats.select(
        *CELL, F.timestamp_micros(F.col("_as_of_day").cast("long") * MICROS_PER_DAY).alias("as_of"),
        "sample_count", "median_seconds", "p10_seconds", "p90_seconds")


def prediction_backtest(bounded: DataFrame, cutoff: dt.datetime = dt.datetime(2024, 4, 22)) -> DataFrame:
    """Statistics from rows before the cutoff predict the rows after it, per route.

    ``cutoff`` is a naive datetime read as UTC.
    """
    cutoff_micros = int((cutoff - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    before = F.unix_micros("arrive_time_utc") < F.lit(cutoff_micros)
    train = segment_stats(bounded.where(before)).select(
        *CELL, "median_seconds", "p10_seconds", "p90_seconds")
    test = bounded.where(~before)
    x = F.col("travel_time_seconds")
    matched = F.col("median_seconds").isNotNull()
    return (test.join(train, CELL, "left")
            .groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("test_rows"),
                 F.count_if(matched).alias("matched"),
                 F.avg(F.when(matched, F.abs(x - F.col("median_seconds")))).alias("mean_abs_error"),
                 F.count_if(matched & (F.col("p10_seconds") <= x) & (x <= F.col("p90_seconds")))
                 .alias("within_range")))


# Time buckets from fine to coarse, each as the weekday part and the hour part of its key (-1: not used).
BUCKET_SCHEMES = ["weekday_hour", "daytype_hour", "hour", "all"]


def bucket_choice_backtest(bounded: DataFrame, cutoff: dt.datetime = dt.datetime(2024, 4, 22)) -> DataFrame:
    """How well medians of ever coarser time buckets predict the rows after the cutoff.

    All schemes share one count of travel times per cell, before and after the
    cutoff. ``common_abs_error`` is taken over the rows that the finest buckets
    can predict, so that schemes compare on equal rows.
    """
    cutoff_micros = int((cutoff - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    counted = (bounded.withColumn("_train", F.unix_micros("arrive_time_utc") < F.lit(cutoff_micros))
               .groupBy(*CELL, "_train", "travel_time_seconds").agg(F.count(F.lit(1)).alias(COUNT)))
    day, hour, unused = F.col("day_of_week"), F.col("hour_of_day"), F.lit(-1)
    parts = [(day, hour), ((day >= 5).cast("int"), hour), (unused, hour), (unused, unused)]
    buckets = F.explode(F.array(*[F.struct(F.lit(name).alias("scheme"), d.alias("_day"), h.alias("_hour"))
                                  for name, (d, h) in zip(BUCKET_SCHEMES, parts)]))
    counted = counted.select("*", buckets.alias("_b")).select("*", "_b.*").drop("_b")
    keys = [*PAIR, "scheme", "_day", "_hour"]
    medians = counted.where("_train").groupBy(*keys).agg(
        F.percentile("travel_time_seconds", F.lit(0.5), F.col(COUNT)).alias("_median"))
    tested = counted.where("not _train").join(medians, keys, "left")
    same_rows = Window.partitionBy(*CELL, "travel_time_seconds")
    finest = F.max(F.when(F.col("scheme") == BUCKET_SCHEMES[0], F.col("_median"))).over(same_rows)
    tested = tested.withColumn("_common", finest.isNotNull())
    error, n = F.abs(F.col("travel_time_seconds") - F.col("_median")) * F.col(COUNT), F.col(COUNT)
    matched = F.col("_median").isNotNull()

    def mean(where: Column) -> Column:
        return F.sum(F.when(where, error)) / F.sum(F.when(where, n))

    scores = tested.groupBy("scheme").agg(
        F.sum(n).alias("test_rows"), F.sum(F.when(matched, n)).alias("matched"), mean(matched).alias("mean_abs_error"),
        mean(matched & F.col("_common")).alias("common_abs_error"))
    schemes = bounded.sparkSession.createDataFrame([(s,) for s in BUCKET_SCHEMES], "scheme string")
    return schemes.join(scores, "scheme", "left").select(
        "scheme", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("test_rows", "matched")],
        "mean_abs_error", "common_abs_error")
