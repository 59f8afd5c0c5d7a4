"""Exact order statistics per group, computed from value histograms.

Travel times are whole seconds inside fixed bounds, so a group holds at most
``max_seconds - min_seconds + 1`` distinct values however many rows it has.
Counting ``(group, value)`` pairs first is a map-side-combined aggregation:
each task collapses its rows before the shuffle, and a hot group (one busy
stop pair at rush hour) costs no more than a quiet one after it. Ranks are
then read off cumulative counts with windows over at most that many rows per
group, so no task ever buffers a whole group of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNT = "_count"


def value_histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys + [value, _count]``: how many rows hold each value in each group."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(COUNT))


def _rank_value(cum: Column, rank: Column, value: str) -> Column:
    """The value at 1-based ``rank``: the smallest value whose cumulative count reaches it."""
    return F.min(F.when(cum >= rank, F.col(value)))


def histogram_stats(hist: DataFrame, keys: Sequence[str], value: str, *, mad: bool = True,
                    percentiles: bool = True, prefix: str = "") -> DataFrame:
    """Count, median, MAD and nearest-rank 10th / 90th percentiles per group.

    ``hist`` has one row per (group, value) with the row count in ``_count``.

    - median: the middle value, or the mean of the two middle values.
    - MAD: the median (same rule) of ``|value - median|``, unscaled.
    - p10, p90: the value at 1-based rank ceil(n/10) and ceil(9n/10), with
      integer arithmetic so that no floating-point rounding moves a rank.
    """
    keys = list(keys)
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    n = F.col("_n")
    cum = F.col("_cum")
    ranked = (hist
              .withColumn("_cum", F.sum(COUNT).over(ordered))
              .withColumn("_n", F.sum(COUNT).over(whole)))
    lower_mid = F.floor((n + 1) / 2)
    upper_mid = F.floor(n / 2) + 1
    ranked = ranked.withColumn(
        "_median",
        (_rank_value(cum, lower_mid, value).over(whole)
         + _rank_value(cum, upper_mid, value).over(whole)) / F.lit(2.0))
    aggs = [
        F.first("_n").alias(f"{prefix}sample_count"),
        F.first("_median").alias(f"{prefix}median_seconds"),
    ]
    if mad:
        aggs.append(F.percentile(F.abs(F.col(value) - F.col("_median")), F.lit(0.5),
                                 F.col(COUNT)).alias(f"{prefix}mad_seconds"))
    if percentiles:
        aggs.append(_rank_value(cum, F.floor((n + 9) / 10), value).cast("double")
                    .alias(f"{prefix}p10_seconds"))
        aggs.append(_rank_value(cum, F.floor((n * 9 + 9) / 10), value).cast("double")
                    .alias(f"{prefix}p90_seconds"))
    return ranked.groupBy(*keys).agg(*aggs)


def exact_stats(df: DataFrame, keys: Sequence[str], value: str, **kwargs) -> DataFrame:
    """``histogram_stats`` straight from rows."""
    return histogram_stats(value_histogram(df, keys, value), keys, value, **kwargs)
