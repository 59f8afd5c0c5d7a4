"""A learned travel-time model that generalises past single cells.

The model predicts the log travel time as a sum of effects: the stop pair,
the route at that UTC weekday-hour (congestion along the line), the hour and
the weekday. A cell with few or no samples borrows from its pair and from the
rest of its route at that time, so it gets a prediction where the median has
none.

The effects are the exact solution of ridge regression on one-hot categories.
Only the hour and weekday effects tie routes together, and there are 32 of
them with the intercept. So each route first expresses its own effects in
terms of these, all routes in parallel; the sums over the routes give one
small system for the shared effects, and the routes' effects follow from its
solution. The work grows with the number of cells, and no step holds the
effects of the whole network.
"""

from __future__ import annotations

import datetime as dt
import sys
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptime.functions.times import utc_day_of_week, utc_hour
from hoptime.operators import cleaning
from hoptime.operators.order_stats import COUNT, histogram_stats
from hoptime.schemas import CELL, PAIR

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
ROUTE_TIME = ["route_id", "day_of_week", "hour_of_day"]
HOURS, DAYS = 24, 7
# Shared effects: one for each hour, one for each weekday, and the intercept.
SHARED = [f"shared_{i}" for i in range(HOURS + DAYS + 1)]
PAIRS_AT_ONCE = 4096


def cell_means(counted: DataFrame) -> DataFrame:
    """Per cell: sample count and mean log travel time (seconds >= 1), from counted travel times."""
    log_time = F.log(F.greatest(F.col("travel_time_seconds"), F.lit(1)))
    return (counted.groupBy(*CELL)
            .agg(F.sum(COUNT).alias("n"), (F.sum(F.col(COUNT) * log_time) / F.sum(COUNT)).alias("mean_log")))


def _shared_features(day: np.ndarray, hour: np.ndarray) -> np.ndarray:
    """Which shared effects apply at each weekday and hour, one row per time."""
    out = np.zeros((len(day), len(SHARED)))
    rows = np.arange(len(day))
    out[rows, hour] = out[rows, HOURS + day] = out[:, -1] = 1
    return out


def _route_solver(penalty: float):
    """For the cells of one route: its effect at every weekday-hour is ``own``
    minus the sum of each shared effect times its column."""

    def solve(cells: pd.DataFrame) -> pd.DataFrame:
        times, time = np.unique(cells["day_of_week"] * HOURS + cells["hour_of_day"], return_inverse=True)
        pair = pd.factorize(cells["pair"])[0]
        order = np.argsort(pair, kind="stable")
        pair, time = pair[order], time[order]
        n, mean = (cells[c].to_numpy(float)[order] for c in ("n", "mean_log"))
        system = np.diag(np.bincount(time, n))
        target = np.bincount(time, n * mean)
        for first in range(0, pair[-1] + 1, PAIRS_AT_ONCE):
            at = slice(*np.searchsorted(pair, [first, first + PAIRS_AT_ONCE]))
            row = pair[at] - first
            counts = np.zeros((row[-1] + 1, len(times)))
            counts[row, time[at]] = n[at]
            share = counts / (counts.sum(axis=1, keepdims=True) + penalty)
            system -= share.T @ counts
            target -= share.T @ np.bincount(row, n[at] * mean[at])
        day, hour = times // HOURS, times % HOURS
        right = np.column_stack([target, system @ _shared_features(day, hour)])
        solved = np.linalg.solve(system + penalty * np.eye(len(times)), right)
        out = pd.DataFrame(solved, columns=["own", *SHARED])
        out.insert(0, "route_id", cells["route_id"].iloc[0])
        out.insert(1, "day_of_week", day)
        out.insert(2, "hour_of_day", hour)
        return out

    return solve


def _solve_shared(sums: pd.DataFrame, penalty: float) -> np.ndarray:
    """The shared effects, from the routes' solutions summed by weekday and hour."""
    features = _shared_features(sums["day_of_week"].to_numpy(), sums["hour_of_day"].to_numpy())
    free_intercept = np.diag([1.0] * (HOURS + DAYS) + [0.0])
    return np.linalg.solve(features.T @ sums[SHARED].to_numpy() + free_intercept, features.T @ sums["own"].to_numpy())


@dataclass
class TravelTimeModel:
    # Shared effects: of the hours, the weekdays, and the intercept.
    shared: list[float]
    time_effects: DataFrame
    pair_effects: DataFrame
    # The training cells (keys, sample count, mean log time), as written once.
    cells: DataFrame

    def predict(self, cells: DataFrame) -> DataFrame:
        """``cells`` (route_id, direction_id, from_stop_id, to_stop_id,
        day_of_week, hour_of_day, ...) with ``predicted_seconds`` added.
        What was not seen in training has no effect."""
        effects = [F.coalesce(c, F.lit(0.0)) for c in ("pair_effect", "time_effect")]
        out = cells.join(self.pair_effects, PAIR, "left").join(self.time_effects, ROUTE_TIME, "left")
        return out.select(*cells.columns, F.exp(reduce(add, effects, _shared_effect(self.shared))).alias("predicted_seconds"))


def _shared_effect(shared: list[float]) -> Column:
    """Intercept, hour and weekday effect of a row; an unknown time has the intercept alone."""
    hours, days = (F.array(*map(F.lit, part)) for part in (shared[:HOURS], shared[HOURS:-1]))
    return (F.lit(shared[-1]) + F.coalesce(F.get(hours, F.col("hour_of_day")), F.lit(0.0))
            + F.coalesce(F.get(days, F.col("day_of_week")), F.lit(0.0)))


def fit(counted: DataFrame, reg_param: float = 1e-4) -> TravelTimeModel:
    """Fit on the counted travel times of kept clean segments (bucketed, bounded, not flagged).

    Minimises the mean squared error of the log time over all segments, halved,
    plus ``reg_param`` / (2 * standard deviation of the cells' log times) times
    the sum of the squared effects; the intercept is free.
    """
    train = cell_means(counted).checkpoint()
    n, y = F.col("n"), F.col("mean_log")
    total, squares, mean = train.agg(F.sum(n), F.sum(n.cast("double") * n), F.sum(n * y) / F.sum(n)).first()
    if not total:
        raise ValueError("there are no segments to learn from")
    spread = train.agg(F.sum(n * (y - mean) ** 2)).first()[0] / max(total - squares / total, 1)
    penalty = reg_param * total / (spread ** 0.5 or 1.0)
    # The solver travels to the Python workers by value, so executors need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    pair = F.concat_ws("\u0001", *[c for c in PAIR if c != "route_id"]).alias("pair")
    schema = "route_id string, day_of_week int, hour_of_day int, " + ", ".join(f"{c} double" for c in ["own", *SHARED])
    routes = (train.select(*ROUTE_TIME, pair, "n", "mean_log").groupBy("route_id")
              .applyInPandas(_route_solver(penalty), schema).checkpoint())
    sums = routes.groupBy("day_of_week", "hour_of_day").agg(*[F.sum(c).alias(c) for c in ["own", *SHARED]])
    shared = _solve_shared(sums.toPandas(), penalty).tolist()  # at most 168 rows
    own = reduce(lambda left, c: left - c, [F.col(c) * g for c, g in zip(SHARED, shared)], F.col("own"))
    time_effects = routes.select(*ROUTE_TIME, own.alias("time_effect"))
    rest = y - _shared_effect(shared) - F.col("time_effect")
    pair_effects = (train.join(time_effects, ROUTE_TIME).groupBy(*PAIR)
                    .agg((F.sum(n * rest) / (F.sum(n) + penalty)).alias("pair_effect")))
    return TravelTimeModel(shared, time_effects, pair_effects, train)


def request_cells(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each request (one row per request_id) with the UTC weekday and hour of
    its travel time, matched to the known pairs of its route and stops (exact
    text) in every direction; unmatched requests keep one row of NULLs."""
    asked = (requests.dropDuplicates(["request_id"])
             .select("request_id", "route_id", "from_stop_id", "to_stop_id",
                     utc_day_of_week("travel_at").alias("day_of_week"),
                     utc_hour("travel_at").alias("hour_of_day")))
    return asked.join(pairs.select(*PAIR).distinct(), ["route_id", "from_stop_id", "to_stop_id"], "left")


def predict_requests(model: TravelTimeModel, requests: DataFrame, stats: DataFrame) -> DataFrame:
    """request_id, direction_id, predicted_seconds, cell_median_seconds, cell_sample_count.

    Requests are matched to the stop pairs the model was trained on.
    """
    cells = request_cells(requests, model.cells)
    known = cells.where(F.col("direction_id").isNotNull())
    predicted = model.predict(known).select("request_id", "direction_id", "predicted_seconds")
    out = (cells.join(predicted, ["request_id", "direction_id"], "left")
           .join(stats.select(*CELL, "median_seconds", "sample_count"), CELL, "left"))
    return out.select("request_id", "direction_id", "predicted_seconds",
                      F.col("median_seconds").alias("cell_median_seconds"),
                      F.coalesce(F.col("sample_count"), F.lit(0)).cast("long").alias("cell_sample_count"))


def backtest(bounded: DataFrame, cutoff: dt.datetime, reg_param: float = 1e-4) -> DataFrame:
    """Train on segments arriving before ``cutoff`` (UTC); score all later ones.

    Only the training part is cleaned of outliers, by its own statistics. One
    row per route: held-out segments, how many the cell median and the
    model can predict, and the mean absolute error of each on the segments
    both can predict, plus the model's error where the median has no cell.
    """
    micros = (cutoff.replace(tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)
    before = F.unix_micros("arrive_time_utc") < micros
    earlier, test = bounded.where(before), bounded.where(~before)
    train = (cleaning.kept(cleaning.flagged_histogram(earlier))
             .select(*CELL, "travel_time_seconds", COUNT).checkpoint())
    model = fit(train, reg_param)
    medians = (histogram_stats(train, CELL, "travel_time_seconds", mad=False, percentiles=False)
               .select(*CELL, F.col("median_seconds").alias("cell_median")))
    scored = model.predict(test.select(*CELL, "travel_time_seconds")).join(medians, CELL, "left")
    err_model = F.abs(F.col("predicted_seconds") - F.col("travel_time_seconds"))
    err_median = F.abs(F.col("cell_median") - F.col("travel_time_seconds"))
    both = F.col("cell_median").isNotNull()
    return scored.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("held_out"),
        F.count_if(both).alias("with_cell_median"),
        F.avg(F.when(both, err_median)).alias("cell_median_mae"),
        F.avg(F.when(both, err_model)).alias("model_mae"),
        F.avg(F.when(~both, err_model)).alias("model_mae_without_cell"),
    )
