"""Answering travel-time questions from the cell statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptime.functions.times import DAY_NAMES, MICROS_PER_DAY, utc_day_of_week, utc_hour
from hoptime.operators.order_stats import COUNT, histogram_stats, value_histogram
from hoptime.schemas import CELL


# What a request names of a statistics cell; it gives no direction.
ASKED = ["route_id", "from_stop_id", "to_stop_id", "day_of_week", "hour_of_day"]
ANSWER = ["median_seconds", "p10_seconds", "p90_seconds"]


def asked_cells(requests: DataFrame, *more: Column) -> DataFrame:
    """Each request once, with the route, stops and UTC weekday-hour it asks about."""
    return (requests.dropDuplicates(["request_id"])
            .select("request_id", "route_id", "from_stop_id", "to_stop_id",
                    utc_day_of_week("travel_at").alias("day_of_week"),
                    utc_hour("travel_at").alias("hour_of_day"), *more))


def asked_about(bounded: DataFrame, requests: DataFrame) -> DataFrame:
    """The segments that any request asks about. Answers need no other cells' statistics."""
    return bounded.join(asked_cells(requests).select(*ASKED).distinct(), ASKED, "left_semi")


def typical_travel_time(requests: DataFrame, stats: DataFrame, *more: str) -> DataFrame:
    """Match each request to the cells of its route, stops and UTC weekday-hour.

    Requests carry no direction, so a request yields one row per matching
    direction, or one row with NULL statistics and sample_count 0. Further
    columns of ``stats`` may be named.
    """
    cells = stats.select(*ASKED, "direction_id", *ANSWER, "sample_count", *more)
    return (asked_cells(requests).join(cells, ASKED, "left")
            .select("request_id", "direction_id", *ANSWER,
                    F.coalesce(F.col("sample_count"), F.lit(0)).cast("long").alias("sample_count"), *more))


def answers_when_asked(requests: DataFrame, bounded: DataFrame) -> DataFrame:
    """The answer that each request got from the statistics published last before it was asked.

    Statistics are published every day at 00:00 UTC over the segments written
    (``recorded_at_utc``) before. Only cells that requests ask about are looked
    at: their travel times are counted by day of writing, and each version adds
    up the days before it.
    """
    version = F.floor(F.unix_micros("asked_at") / MICROS_PER_DAY)
    asked = asked_cells(requests, version.alias("_version"))
    written = F.floor(F.unix_micros("recorded_at_utc") / MICROS_PER_DAY)
    by_day = value_histogram(asked_about(bounded, requests).withColumn("_written", written),
                             [*CELL, "_written"], "travel_time_seconds")
    known = (by_day.join(asked.select(*ASKED, "_version").distinct(), ASKED).where("_written < _version")
             .groupBy(*CELL, "_version", "travel_time_seconds").agg(F.sum(COUNT).alias(COUNT)))
    stats = histogram_stats(known, [*CELL, "_version"], "travel_time_seconds", mad=False)
    return (asked.join(stats, [*ASKED, "_version"], "left")
            .select("request_id", "direction_id",
                    F.timestamp_micros(F.col("_version") * MICROS_PER_DAY).alias("published_at"), *ANSWER,
                    F.coalesce(F.col("sample_count"), F.lit(0)).cast("long").alias("sample_count")))


def _clock_hour(hour: Column) -> Column:
    twelve = F.when(hour % 12 == 0, F.lit(12)).otherwise(hour % 12)
    return F.concat(twelve.cast("string"), F.when(hour < 12, F.lit(" AM")).otherwise(F.lit(" PM")))


def _minutes_one_decimal(median_seconds: Column) -> Column:
    """median/60 rounded to one decimal, halves away from zero, on the exact value.

    Medians are whole or half seconds, so 2*median is an integer and the
    rounding is done in integer tenths of a minute.
    """
    twice = F.round(median_seconds * 2).cast("long")
    sign = F.when(twice < 0, F.lit(-1)).otherwise(F.lit(1))
    tenths = F.floor((F.abs(twice) * 10 + 60) / 120).cast("long")
    return F.concat(F.when(sign < 0, F.lit("-")).otherwise(F.lit("")),
                    F.floor(tenths / 10).cast("long").cast("string"), F.lit("."),
                    (tenths % 10).cast("string"))


def statement() -> Column:
    """A cell as a sentence: 'R, Stop A → Stop B, Tuesday at 5 PM usually takes ~2.8 minutes'."""
    days = F.array(*[F.lit(d) for d in DAY_NAMES])
    return F.concat(
        F.col("route_id"), F.lit(", Stop "), F.col("from_stop_id"), F.lit(" → Stop "),
        F.col("to_stop_id"), F.lit(", "), F.element_at(days, F.col("day_of_week") + 1),
        F.lit(" at "), _clock_hour(F.col("hour_of_day")), F.lit(" usually takes ~"),
        _minutes_one_decimal(F.col("median_seconds")), F.lit(" minutes"))


def travel_time_statements(stats: DataFrame) -> DataFrame:
    """Every cell with its sentence."""
    return stats.select(*CELL, statement().alias("statement"), "sample_count")
