"""Ranges for later trips: how many they hold, and what they may depend on."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from hoptime.operators.ranges import confidence_ranges
from hoptime.plans import history
from hoptime.schemas import CELL
from tests.conftest import tables_dir

COLUMNS = ("id long, route_id string, direction_id string, from_stop_id string, to_stop_id string, day_of_week int, "
           "hour_of_day int, travel_time_seconds int, arrive_time_utc timestamp")


def test_four_of_five_later_trips_lie_inside_at_every_hour(spark):
    pick, rows = np.random.default_rng(4), []
    for i in range(24_000):  # made-up trips: rush hours are slower and less regular
        pair, hour, day = i % 40, (i // 40) % 3 + 7, i % 28 + 1
        usual = (60 + 5 * pair) * (1.5 if hour == 8 else 1)
        seconds = int(usual * pick.lognormal(0, 0.3 if hour == 8 else 0.1))
        rows.append((i, "r", None if pair == 0 else "0", f"s{pair}", f"s{pair + 1}", day % 7, hour, seconds,
                     dt.datetime(2024, 4, day, hour, tzinfo=dt.timezone.utc)))
    rows.append((-1, "new", "0", "x", "y", 0, 7, 100, dt.datetime(2024, 4, 25, 7, tzinfo=dt.timezone.utc)))
    table = spark.createDataFrame(rows, COLUMNS)
    found = {r["id"]: r for r in confidence_ranges(table).collect()}
    assert set(found) == {r[0] for r in rows if r[-1].day >= 22}
    inside = lambda hour: np.mean([f["low_seconds"] <= f["travel_time_seconds"] <= f["high_seconds"]
                                   for i, f in found.items() if i >= 0 and rows[i][6] == hour])
    for hour in (7, 8, 9):
        assert 0.75 <= inside(hour) <= 0.85
    unknown = confidence_ranges(table.where("day(arrive_time_utc) > 22")).collect()  # nothing to learn from
    assert unknown and all(r["low_seconds"] <= r["travel_time_seconds"] <= r["high_seconds"] for r in unknown)
    assert confidence_ranges(table.where("1 = 0")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equal_questions_get_equal_ranges(spark, folder):
    rows = history.load_history(spark, tables_dir(folder)).bounded
    found = history.confidence_ranges(spark, tables_dir(folder)).toPandas()
    assert not found.isna().any().any() and (found["low_seconds"] <= found["high_seconds"]).all()
    asked = rows.select("id", *CELL).distinct().toPandas().merge(found, on="id")
    assert (asked.groupby(CELL, dropna=False)[["low_seconds", "high_seconds"]].nunique() == 1).all().all()
    if folder == "sf0.01":
        held = found["travel_time_seconds"].between(found["low_seconds"], found["high_seconds"]).mean()
        assert 0.75 <= held <= 0.85
