"""Ranges that hold four of five later trips, also where an hour has few samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.operators.order_stats import COUNT, histogram_stats
from hoptime.schemas import PAIR

ENOUGH_ROWS = 10  # a stop pair with fewer train rows borrows the spread of its route
ENOUGH_FOR_HOUR = 200  # below this, an hour is taken to be like the others
VALUE = "travel_time_seconds"


def confidence_ranges(bounded: DataFrame, cutoff: dt.datetime = dt.datetime(2024, 4, 22)) -> DataFrame:
    """A range for every row from the cutoff (naive, UTC) on, learned from the rows before it.

    The spread of a stop pair is its median and its 10th to 90th percentile
    over all hours; pairs with few rows take that of their route, unknown
    routes that of the whole log. Hours differ, so each hour of the day moves
    the ends to where four of five train rows lay, measured in spreads of their
    own pairs and pooled over all pairs. Without train rows a range spans all
    travel times.
    """
    cutoff_micros = int((cutoff - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    before = F.unix_micros("arrive_time_utc") < F.lit(cutoff_micros)
    counted = bounded.where(before).groupBy(*PAIR, "hour_of_day", VALUE).agg(F.count(F.lit(1)).alias(COUNT))

    def spread(keys: list[str], level: str) -> DataFrame:
        hist = counted.groupBy(*keys, VALUE).agg(F.sum(COUNT).alias(COUNT))
        stats = histogram_stats(hist, keys, VALUE, mad=False)
        return stats.where(F.col("sample_count") >= (ENOUGH_ROWS if keys else 1)).select(
            *[F.col(k).alias(f"{level}_{k}") for k in keys],
            F.struct(F.lit(level).alias("level"), "sample_count", "median_seconds", "p10_seconds", "p90_seconds")
            .alias(level))

    levels = [(PAIR, "pair"), (["route_id"], "route"), ([], "log")]

    def with_spread(rows: DataFrame) -> DataFrame:
        for keys, level in levels:
            found = spread(keys, level)
            same = [F.col(k).eqNullSafe(F.col(f"{level}_{k}")) for k in keys]
            # the spread of the whole log is a single row
            rows = rows.join(found, same, "left") if keys else rows.join(F.broadcast(found), F.lit(True), "left")
        names = [level for _, level in levels]
        return (rows.withColumn("s", F.coalesce(*names))
                .drop(*names, *[f"{level}_{k}" for keys, level in levels for k in keys]))

    width = F.greatest(F.col("s.p90_seconds") - F.col("s.p10_seconds"), F.lit(1.0))
    # in hundredths of a spread, so that an hour has a bounded number of different values
    moved = F.round((F.col(VALUE) - F.col("s.median_seconds")) / width, 2)
    hours = (with_spread(counted).groupBy(F.col("s.level").alias("level"), "hour_of_day")
             .agg(F.percentile(moved, [0.1, 0.9], F.col(COUNT)).alias("ends"), F.sum(COUNT).alias("n"))
             .where(F.col("n") >= ENOUGH_FOR_HOUR).drop("n"))

    tested = (with_spread(bounded.where(~before).select("id", *PAIR, "hour_of_day", VALUE))
              .withColumn("level", F.col("s.level")))
    # a median and spread of n rows lie closer to these rows than to later ones, by this factor
    later = F.sqrt((F.col("s.sample_count") + 1) / F.greatest(F.col("s.sample_count") - 1, F.lit(1)))
    low, high = (F.col("s.median_seconds") + F.col("ends")[i] * width * later for i in (0, 1))
    return (tested.join(F.broadcast(hours), ["level", "hour_of_day"], "left")  # at most 3 x 24 rows
            .select("id", VALUE, F.coalesce(low, "s.p10_seconds", F.lit(0.0)).alias("low_seconds"),
                    F.coalesce(high, "s.p90_seconds", F.lit(float("inf"))).alias("high_seconds")))
