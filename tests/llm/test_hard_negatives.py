"""Hard negatives against a comparison of all rows, in many small tiles and in one."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoptime.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row int, score string"


def rows() -> list[tuple]:
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 12))
    out = []
    for i in range(600):
        vector = (centres[i % 6] + random.normal(size=12) * 0.7) * (0.1 + 0.1 * (i % 3))
        out.append((i, [float(np.float32(x)) for x in vector], i * 7 % 4, 1, "x"))
    out[20] = (20, None, 1, 1, "x")
    out[40] = (40, [*out[40][1][:5], None], 1, 1, "x")
    out[41] = (41, [*out[41][1][:5], math.nan], 1, 1, "x")
    out[60] = (60, out[60][1], None, 1, "x")
    out[80] = (80, out[80][1][:7], 2, 1, "x")
    out[100] = (100, [0.0] * 12, 2, 1, "x")
    out += [(1000 + i, out[200][1], i % 2, 1, "x") for i in range(60)]  # many equal rows
    return out + [(None, out[200][1], 1, 1, "x"), (2000, [], 1, 1, "x")]


def by_comparing_all(table: list[tuple], anchor_every: int) -> set[tuple]:
    good = {i: (np.floor(np.array([*v, *[0.0] * (12 - len(v))]) * 256).astype(int), label) for i, v, label, *_ in table
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (vector, label) in good.items():
        if a % anchor_every:
            continue
        scores = sorted(((-int(vector @ v), i, other) for i, (v, other) in good.items() if i != a))
        for p_score, p, _ in [s for s in scores if s[2] == label][:5]:
            band = [s for s in scores if s[2] != label and 30 * -p_score <= 100 * -s[0] <= 90 * -p_score]
            out |= {(a, p, rank + 1, n, -p_score, -n_score) for rank, (n_score, n, _) in enumerate(band[:10])}
    return out


@pytest.mark.parametrize("tile_values", [1 << 20, 1500])
def test_negatives_equal_a_comparison_of_all_rows(spark, tile_values):
    df = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    got = mine_hard_negatives(df, F.col("vec_id") % 20 == 0, tile_values=tile_values)
    want = by_comparing_all(rows(), 20)
    found = [tuple(r) for r in got.collect()]
    assert len(want) > 500 and len(found) == len(set(found)) and set(found) == want


def test_tables_without_rows_or_anchors(spark):
    df = spark.createDataFrame(rows()[:30], SCHEMA)
    assert mine_hard_negatives(df, F.lit(False)).collect() == []
    assert mine_hard_negatives(df.where("1 = 0"), F.lit(True)).collect() == []


def test_rows_with_equal_ids_count_each(spark):
    table = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.5, 0.0], 1)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")
    got = sorted(tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") == 1).collect())
    assert got == [(1, 1, 1, 2, 65536, 32768)] * 2
