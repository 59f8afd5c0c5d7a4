"""Travel times between stops several hops apart, and the stop order of each direction.

The log holds stop-to-stop segments, mostly between neighbouring stops and
sometimes across a stop that a vehicle passed between two polls. Both jobs
work on the stop pairs of one route direction at a time: the network sets
their number, however long the log is.

A request from A to B is answered with the samples of that very pair if there
are any. Otherwise observed pairs are chained from A until B is reached, on
loops and branches too. Of several ways the best-sampled one is taken, the one
with the least sum of 1 / samples over its hops.
"""

from __future__ import annotations

from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.functions.times import utc_day_of_week, utc_hour
from hoptime.operators.order_stats import COUNT, histogram_stats
from hoptime.schemas import PAIR

RD = ["route_id", "direction_id"]
STOPS = ["from_stop_id", "to_stop_id"]


def pair_stats(counted: DataFrame) -> DataFrame:
    """Samples, median, p10 and p90 of each stop pair over all hours (``pair_...``), without outliers.

    ``counted`` has the flagged travel-time counts of the cells.
    """
    hist = (counted.where("is_outlier = 0 and from_stop_id <> to_stop_id")
            .groupBy(*PAIR, "travel_time_seconds").agg(F.sum(COUNT).alias(COUNT)))
    return histogram_stats(hist, PAIR, "travel_time_seconds", mad=False, prefix="pair_")


def best_sampled_ways(samples: dict[str, dict[str, int]], start: str) -> dict[str, list[str]]:
    """The stops on the way from ``start`` to every stop that observed pairs lead to."""
    ways: dict[str, list[str]] = {}
    ahead = [(0.0, [start])]
    while ahead:
        cost, way = heappop(ahead)
        if way[-1] in ways:
            continue
        ways[way[-1]] = way
        for stop, n in samples.get(way[-1], {}).items():
            if stop not in ways:
                heappush(ahead, (cost + 1 / n, [*way, stop]))
    return ways | {stop: [start, stop] for stop in samples.get(start, {})}


def _ways(pairs: DataFrame, asked: DataFrame) -> DataFrame:
    """``way``, an array of stops, for each distinct route and stop pair asked about, per direction."""
    starts = pairs.select(*RD, "from_stop_id").distinct()
    ends = pairs.select(*RD, "to_stop_id").distinct()
    open_pairs = (asked.select("route_id", *STOPS).where("from_stop_id <> to_stop_id").distinct()
                  .join(starts, ["route_id", "from_stop_id"]).join(ends, [*RD, "to_stop_id"]))

    def find(questions: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        samples: dict[str, dict[str, int]] = {}
        for a, b, n in zip(known["from_stop_id"], known["to_stop_id"], known["pair_sample_count"]):
            samples.setdefault(a, {})[b] = n
        found = []
        for start, rows in questions.groupby("from_stop_id"):
            ways = best_sampled_ways(samples, start)
            found.append(rows.assign(way=rows["to_stop_id"].map(ways)).dropna(subset="way"))
        columns = [*PAIR, "way"]
        return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)

    known = pairs.select(*[F.col(c).alias(c) for c in [*PAIR, "pair_sample_count"]])
    return (open_pairs.groupBy(*RD).cogroup(known.groupBy(*RD))
            .applyInPandas(find, ", ".join(f"{c} string" for c in PAIR) + ", way array<string>"))


def chained_travel_time(requests: DataFrame, counted: DataFrame, stats: DataFrame) -> DataFrame:
    """Estimates for travel requests, one row per direction that leads from A to B, or one row of NULLs.

    Columns: request_id, direction_id, hops, chained_seconds (the sum of the
    hops' medians), low_seconds and high_seconds, cell_hops (hops priced from
    the cell of the requested UTC weekday and hour) and fallback_hops (priced
    from all hours, as their cell has no samples). The range runs from the
    10th to the 90th percentile for one hop; over several, the distances from
    the median add up as those of independent hops do.
    """
    pairs = pair_stats(counted).checkpoint()
    asked = (requests.dropDuplicates(["request_id"])
             .select("request_id", "route_id", *STOPS, utc_day_of_week("travel_at").alias("day_of_week"),
                     utc_hour("travel_at").alias("hour_of_day")))
    question = ["route_id", *STOPS, "day_of_week", "hour_of_day"]
    hop = F.explode(F.arrays_zip(F.expr("slice(way, 1, size(way) - 1)").alias("a"),
                                 F.expr("slice(way, 2, size(way) - 1)").alias("b")))
    hops = (asked.select(*question).distinct().where("day_of_week is not null")
            .join(_ways(pairs, asked), ["route_id", *STOPS])
            .select(*question, "direction_id", hop.alias("hop"))
            .select(*[F.col(c).alias(f"asked_{c}") if c in STOPS else c for c in question], "direction_id",
                    F.col("hop.a").alias("from_stop_id"), F.col("hop.b").alias("to_stop_id")))
    of_cell = stats.select(*PAIR, "day_of_week", "hour_of_day", "median_seconds", "p10_seconds", "p90_seconds")
    median, p10, p90 = (F.coalesce(f"{c}_seconds", f"pair_{c}_seconds") for c in ("median", "p10", "p90"))
    total = F.sum(median)
    answers = (hops.join(pairs, PAIR).join(of_cell, [*PAIR, "day_of_week", "hour_of_day"], "left")
               .groupBy("route_id", *[F.col(f"asked_{c}").alias(c) for c in STOPS], "day_of_week", "hour_of_day",
                        "direction_id")
               .agg(F.count("*").alias("hops"), total.alias("chained_seconds"),
                    (total - F.sqrt(F.sum(F.pow(median - p10, F.lit(2))))).alias("low_seconds"),
                    (total + F.sqrt(F.sum(F.pow(p90 - median, F.lit(2))))).alias("high_seconds"),
                    F.count("median_seconds").alias("cell_hops"),
                    F.count_if(F.col("median_seconds").isNull()).alias("fallback_hops")))
    return (asked.join(answers, question, "left")
            .select("request_id", "direction_id", "hops", "chained_seconds", "low_seconds", "high_seconds",
                    "cell_hops", "fallback_hops"))


def stop_sequences(counted: DataFrame) -> DataFrame:
    """Each direction's stop order: route_id, direction_id, chain_end, position
    (hops to the chain end), stop_id, next_stop_id and the samples of that hop.

    The most travelled pairs are linked first, each stop to one next stop and
    from one previous stop. A loop is cut at its least travelled pair, and the
    less used branch of a fork is a chain of its own, so every stop is listed once.
    """
    def order(pairs: pd.DataFrame) -> pd.DataFrame:
        after: dict[str, tuple[str, int]] = {}
        first_of: dict[str, str] = {}  # the chain's first stop, known at its last one
        last_of: dict[str, str] = {}
        pairs = pairs.sort_values(["pair_sample_count", *STOPS], ascending=[False, True, True])
        for a, b, n in zip(pairs["from_stop_id"], pairs["to_stop_id"], pairs["pair_sample_count"]):
            for stop in (a, b):
                if stop not in after and stop not in first_of:
                    first_of[stop] = last_of[stop] = stop
            if a in first_of and b in last_of and first_of[a] != b:
                after[a] = b, n
                first, last = first_of.pop(a), last_of.pop(b)
                first_of[last], last_of[first] = first, last
        rows = []
        for stop, last in last_of.items():
            chain = [stop]
            while chain[-1] != last:
                chain.append(after[chain[-1]][0])
            rows += [(last, len(chain) - 1 - i, s, *after.get(s, (None, None))) for i, s in enumerate(chain)]
        out = pd.DataFrame(rows, columns=["chain_end", "position", "stop_id", "next_stop_id", "hop_samples"])
        out["hop_samples"] = out["hop_samples"].astype("Int64")
        return out.assign(**{c: pairs[c].iloc[0] for c in RD})

    return pair_stats(counted).select(*PAIR, "pair_sample_count").groupBy(*RD).applyInPandas(
        order, "route_id string, direction_id string, chain_end string, position long, stop_id string, "
               "next_stop_id string, hop_samples long")
