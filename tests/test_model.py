"""Held-out accuracy of the travel-time model: trained on the weeks before
the last one, scored on the last week's segments."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hoptime.operators import model
from hoptime.operators.order_stats import COUNT
from hoptime.plans import history
from hoptime.schemas import CELL, PAIR
from tests.conftest import tables_dir


def test_model_beats_cell_medians_on_held_out_week(spark):
    per_route = history.travel_time_model_backtest(spark, tables_dir("sf0.01"))
    total = per_route.agg(
        F.sum("held_out").alias("held_out"),
        F.sum("with_cell_median").alias("both"),
        (F.sum(F.col("cell_median_mae") * F.col("with_cell_median")) / F.sum("with_cell_median")).alias("median_mae"),
        (F.sum(F.col("model_mae") * F.col("with_cell_median")) / F.sum("with_cell_median")).alias("model_mae"),
    ).first()
    assert total["held_out"] > total["both"] > 0
    assert total["model_mae"] < total["median_mae"]


def test_every_request_gets_a_row(spark):
    d = tables_dir("sf0.001")
    out = history.travel_time_model(spark, d)
    requests = spark.read.parquet(f"{d}/travel_requests.parquet")
    assert out.select("request_id").distinct().count() == requests.select("request_id").distinct().count()
    assert out.where(F.col("direction_id").isNotNull() & F.col("predicted_seconds").isNull()).count() == 0
    assert out.where(F.col("predicted_seconds") <= 0).count() == 0


def test_effects_are_the_exact_ridge_solution(spark):
    """Two routes with made-up counted travel times, against one dense system over all effects."""
    rng = np.random.default_rng(3)
    rows = [(f"R{r}", "0", f"S{s}", f"S{s + 1}", int(d), int(h), int(rng.integers(30, 400)), int(rng.integers(1, 5)))
            for r in range(2) for s in range(6) for d, h in rng.integers(0, [7, 24], (15, 2)).tolist()]
    counted = spark.createDataFrame(rows, [*CELL, "travel_time_seconds", COUNT])
    fitted = model.fit(counted)
    cells = fitted.cells.toPandas()
    keys = [PAIR, ["route_id", "day_of_week", "hour_of_day"], ["hour_of_day"], ["day_of_week"]]
    x = np.column_stack([*[pd.get_dummies(cells[k].astype(str).agg("|".join, axis=1)) for k in keys],
                         np.ones(len(cells))]).astype(float)
    y, n = cells["mean_log"].to_numpy(), cells["n"].to_numpy(float)
    variance = (n * (y - np.average(y, weights=n)) ** 2).sum() / (n.sum() - (n ** 2).sum() / n.sum())
    penalty = np.diag([1e-4 * n.sum() / variance ** 0.5] * (x.shape[1] - 1) + [0])
    want = np.exp(x @ np.linalg.solve(x.T * n @ x + penalty, x.T @ (n * y)))
    got = cells.merge(fitted.predict(fitted.cells.select(*CELL)).toPandas(), on=CELL)
    assert len(got) == len(cells)
    np.testing.assert_allclose(got["predicted_seconds"], want, rtol=1e-9)
    unseen = [("R0", "0", "S0", "S9", None, None)]
    schema = fitted.cells.select(*CELL).schema
    assert fitted.predict(spark.createDataFrame(unseen, schema)).first()["predicted_seconds"] > 0


def test_requests_show_the_statistics_of_their_cell(spark):
    d = tables_dir("sf0.01")
    stats = history.segment_stats(spark, d).withColumnRenamed("median_seconds", "cell_median_seconds")
    asked = model.request_cells(spark.read.parquet(f"{d}/travel_requests.parquet"), stats)
    want = asked.join(stats, CELL).select("request_id", "direction_id", "cell_median_seconds", "sample_count")
    got = (history.travel_time_model(spark, d).where("cell_sample_count > 0")
           .select("request_id", "direction_id", "cell_median_seconds", "cell_sample_count"))
    assert want.count() > 0
    assert set(map(tuple, got.collect())) <= set(map(tuple, want.collect()))
