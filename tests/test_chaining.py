"""Chained travel times on a small made-up network, against sums worked out
by hand from the same samples."""

from __future__ import annotations

import datetime as dt
import statistics

from hoptime.operators import chaining
from hoptime.plans.history import CleanedHistory
from hoptime.schemas import SEGMENT_HISTORY, TRAVEL_REQUESTS

MONDAY_8 = dt.datetime(2024, 3, 4, 8, 0, 0)
MONDAY_9 = dt.datetime(2024, 3, 4, 9, 0, 0)

# Route R, direction 0 runs A-B-C-D-E; direction 1 runs E2-D2-C2 (own stops).
# Hop times in seconds per hour of day; a rare A->C skip must not break the order.
HOPS = {
    ("0", "A", "B"): {8: [60, 62, 64], 9: [70, 70]},
    ("0", "B", "C"): {8: [100, 110, 120], 9: [90]},
    ("0", "C", "D"): {8: [45, 55], 9: []},
    ("0", "D", "E"): {8: [30], 9: [35, 37]},
    ("0", "A", "C"): {8: [170], 9: []},
    ("1", "E2", "D2"): {8: [40, 42], 9: [44]},
    ("1", "D2", "C2"): {8: [50], 9: [52, 58]},
}


def _log():
    rows, i = [], 0
    for (direction, a, b), by_hour in HOPS.items():
        for hour, times in by_hour.items():
            for k, secs in enumerate(times):
                i += 1
                arrive = dt.datetime(2024, 3, 4, hour, 5 + k, 0)
                rows.append((i, "R", direction, f"V{k}", "T", a, b,
                             arrive - dt.timedelta(seconds=secs), arrive, secs, arrive))
    return rows


def _median(xs):
    return float(statistics.median(xs))


def _expected(direction, stops, hour):
    total = 0.0
    for a, b in zip(stops, stops[1:]):
        by_hour = HOPS[(direction, a, b)]
        cell = by_hour.get(hour) or []
        total += _median(cell) if cell else _median([x for xs in by_hour.values() for x in xs])
    return total


def _history(spark, rows):
    return CleanedHistory.of(spark.createDataFrame(rows, SEGMENT_HISTORY))


def test_positions_follow_the_route(spark):
    rows = chaining.stop_sequences(_history(spark, _log()).counted).collect()
    pos = {(r["direction_id"], r["stop_id"]): (r["chain_end"], r["position"]) for r in rows}
    assert len(rows) == len(pos)
    assert pos == {("0", "A"): ("E", 4), ("0", "B"): ("E", 3), ("0", "C"): ("E", 2),
                   ("0", "D"): ("E", 1), ("0", "E"): ("E", 0),
                   ("1", "E2"): ("C2", 2), ("1", "D2"): ("C2", 1), ("1", "C2"): ("C2", 0)}


def test_chained_estimates(spark):
    h = _history(spark, _log())
    asked = MONDAY_8 - dt.timedelta(days=1)
    requests = spark.createDataFrame([
        (1, asked, "R", "A", "E", MONDAY_8),
        (2, asked, "R", "B", "D", MONDAY_9),
        (3, asked, "R", "E", "A", MONDAY_8),      # reversed: no chain runs that way
        (4, asked, "R", "E2", "C2", MONDAY_9),
        (5, asked, "R", "A", "Z", MONDAY_8),      # unknown stop
        (6, asked, None, "A", "B", MONDAY_8),     # no route
        (6, asked, None, "A", "B", MONDAY_8),     # logged twice
        (7, asked, "R", "A", "B", None),          # no travel time
    ], TRAVEL_REQUESTS)
    got = {r["request_id"]: r.asDict() for r in
           chaining.chained_travel_time(requests, h.counted, h.stats).collect()}
    assert len(got) == 7
    assert got[1]["direction_id"] == "0" and got[1]["hops"] == 4
    assert got[1]["chained_seconds"] == _expected("0", "ABCDE", 8)
    assert (got[1]["cell_hops"], got[1]["fallback_hops"]) == (4, 0)
    assert got[2]["chained_seconds"] == _expected("0", "BCD", 9)
    assert (got[2]["cell_hops"], got[2]["fallback_hops"]) == (1, 1)
    assert got[4]["chained_seconds"] == _expected("1", ["E2", "D2", "C2"], 9)
    for rid in (3, 5, 6, 7):
        assert got[rid]["direction_id"] is None and got[rid]["chained_seconds"] is None


def test_stop_sequences_table(spark):
    h = _history(spark, _log())
    rows = chaining.stop_sequences(h.counted).where("direction_id = '0'").orderBy("position").collect()
    assert [r["stop_id"] for r in rows] == ["E", "D", "C", "B", "A"]
    assert [r["next_stop_id"] for r in rows] == [None, "E", "D", "C", "B"]
    assert [r["hop_samples"] for r in rows] == [None, 3, 2, 4, 5]


def _network(*hops):
    """Made-up segments at Monday 8 o'clock: (direction, from, to, seconds of each)."""
    rows = []
    for direction, a, b, times in hops:
        for secs in times:
            arrive = dt.datetime(2024, 3, 4, 8, 30, 0)
            rows.append((len(rows), "R", direction, "V", "T", a, b, arrive - dt.timedelta(seconds=secs), arrive,
                         secs, arrive))
    return rows


def _answers(spark, rows, *pairs):
    h = _history(spark, rows)
    requests = spark.createDataFrame([(i, MONDAY_8, "R", a, b, MONDAY_8) for i, (a, b) in enumerate(pairs)],
                                     TRAVEL_REQUESTS)
    found = chaining.chained_travel_time(requests, h.counted, h.stats).collect()
    assert len(found) == len(pairs)
    return {pairs[r["request_id"]]: (r["hops"], r["chained_seconds"]) for r in found}


LOOP = [("0", "A", "B", [60, 60, 60]), ("0", "B", "C", [70, 70, 70]), ("0", "C", "D", [80, 80, 80]),
        ("0", "D", "A", [90, 90])]


def test_loop_route_is_answered_all_around(spark):
    assert _answers(spark, _network(*LOOP), ("A", "B"), ("A", "D"), ("C", "B"), ("A", "A")) == {
        ("A", "B"): (1, 60.0), ("A", "D"): (3, 210.0), ("C", "B"): (3, 230.0), ("A", "A"): (None, None)}


def test_loop_stops_are_listed_once_cut_at_the_least_travelled_pair(spark):
    rows = chaining.stop_sequences(_history(spark, _network(*LOOP)).counted).orderBy("position").collect()
    assert [(r["stop_id"], r["next_stop_id"], r["hop_samples"]) for r in rows] == [
        ("D", None, None), ("C", "D", 3), ("B", "C", 3), ("A", "B", 3)]


def test_branches_and_observed_pairs(spark):
    rows = _network(("0", "P", "Q", [50] * 4), ("0", "Q", "X1", [30]), ("0", "X1", "X2", [40]),
                    ("0", "Q", "Y1", [20] * 3), ("0", "Y1", "Y2", [25] * 3), ("0", "Q", "Y2", [48]))
    assert _answers(spark, rows, ("Q", "X1"), ("P", "X2"), ("P", "Y2"), ("Q", "Y2"), ("X1", "Y1")) == {
        ("Q", "X1"): (1, 30.0), ("P", "X2"): (3, 120.0),
        ("P", "Y2"): (3, 95.0),   # by way of Y1, with more samples than the skip
        ("Q", "Y2"): (1, 48.0),   # seen itself
        ("X1", "Y1"): (None, None)}
    chains = {r["stop_id"]: r["chain_end"] for r in chaining.stop_sequences(_history(spark, rows).counted).collect()}
    assert chains == {"P": "Y2", "Q": "Y2", "Y1": "Y2", "Y2": "Y2", "X1": "X2", "X2": "X2"}


def test_range_of_one_hop_is_its_percentiles(spark):
    h = _history(spark, _network(("0", "A", "B", range(60, 70)), ("0", "B", "C", [100])))
    requests = spark.createDataFrame([(1, MONDAY_8, "R", "A", "B", MONDAY_8), (2, MONDAY_8, "R", "A", "C", MONDAY_8)],
                                     TRAVEL_REQUESTS)
    for row in chaining.chained_travel_time(requests, h.counted, h.stats).collect():
        more = 100 * (row["request_id"] - 1)
        assert (row["low_seconds"], row["chained_seconds"], row["high_seconds"]) == (60 + more, 64.5 + more, 68 + more)
