"""The chunked tracker against a sighting-by-sighting loop, on rows built here.

The rows are made up for the test: a few vehicles with repeated reports,
blank fields, unreadable times, stale reports, same-stop runs, long layovers
and trip changes, spread over many polls so that runs cross chunk borders.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hoptime.operators import tracking
from hoptime.schemas import TRACKER_STATE, VEHICLE_SIGHTINGS

T0 = dt.datetime(2024, 3, 4, 6, 0, 0)


def _make_sightings(seed: int = 7, polls: int = 400):
    rnd = random.Random(seed)
    vehicles = ["V1", "V2", "V3", "V4", "", None]
    stops = {v: 0 for v in vehicles}
    rows = []
    for p in range(polls):
        polled = T0 + dt.timedelta(seconds=30 * p)
        for pos, v in enumerate(vehicles):
            if rnd.random() < 0.15:
                continue
            if rnd.random() < 0.3:
                stops[v] += 1
            stop = f"S{stops[v] % 9}"
            if rnd.random() < 0.03:
                stop = rnd.choice(["", None])
            observed = polled - dt.timedelta(seconds=rnd.randint(0, 20))
            if rnd.random() < 0.03:
                observed = None
            if rnd.random() < 0.02:
                observed = polled - dt.timedelta(seconds=400)
            if rnd.random() < 0.01:
                observed = polled + dt.timedelta(hours=2)
            route = rnd.choice(["R1", "R1", "R1", "", None, "r1"])
            trip = f"T{(p // 60) % 3}" if rnd.random() > 0.05 else None
            seq = p * 1_000_000 + pos
            row = (seq, p, polled, v, route, rnd.choice(["0", "1", None]), trip, stop, observed)
            rows.append(row)
            if rnd.random() < 0.02:
                rows.append(row)
    return rows


PRIOR = [
    ("V1", "R1", "0", "T9", "S5", T0 - dt.timedelta(minutes=3)),
    ("V2", None, "", None, "", T0 - dt.timedelta(minutes=3)),
    ("V3", "R1", "1", "T8", "S0", None),
    ("P1", "R2", "0", "T7", "S2", T0 - dt.timedelta(days=1)),
]


def brute_force(rows, prior=None, lo=10, hi=3600):
    """One dictionary of vehicle state, updated sighting by sighting in seq order."""
    state = {}
    if prior:
        for v, route, direction, trip, stop, first in prior:
            if stop:
                state[v] = {"stop": stop, "first": first, "meta": (route or "", direction or "", trip or "")}
    segments, seen = {}, set()
    for seq, _p, _polled, v, route, direction, trip, stop, t in sorted(rows, key=lambda r: r[0]):
        if seq in seen or not v or not stop or t is None:
            continue
        seen.add(seq)
        meta = (route or "", direction or "", trip or "")
        s = state.get(v)
        if s is None:
            state[v] = {"stop": stop, "first": t, "meta": meta}
            continue
        if stop == s["stop"]:
            s["meta"] = meta
            continue
        if s["first"] is not None:
            us = (t - s["first"]) // dt.timedelta(microseconds=1)
            secs = -((-us) // 1_000_000) if us < 0 else us // 1_000_000
            if lo <= secs <= hi:
                m = tuple(a if a != "" else b for a, b in zip(s["meta"], meta))
                segments[seq] = (m[0], m[1], v, m[2], s["stop"], stop, s["first"], t, secs)
        state[v] = {"stop": stop, "first": t, "meta": meta}
    return segments, state


def _segments_of(df):
    return {r["id"]: (r["route_id"], r["direction_id"], r["vehicle_ref"], r["trip_id"],
                      r["from_stop_id"], r["to_stop_id"], r["depart_time_utc"],
                      r["arrive_time_utc"], r["travel_time_seconds"]) for r in df.collect()}


@pytest.mark.parametrize("chunk_polls", [1, 7, 50, 10_000])
@pytest.mark.parametrize("with_prior", [False, True])
def test_tracker_matches_loop(spark, chunk_polls, with_prior):
    rows = _make_sightings()
    sightings = spark.createDataFrame(rows, VEHICLE_SIGHTINGS)
    prior = spark.createDataFrame(PRIOR, TRACKER_STATE) if with_prior else None
    tracked = tracking.track(tracking.valid_sightings(sightings), prior, chunk_polls=chunk_polls)
    want_segments, want_state = brute_force(rows, PRIOR if with_prior else None)
    assert _segments_of(tracked.segments()) == want_segments

    got_state = {r["vehicle_ref"]: r for r in tracked.vehicle_state().collect()}
    for v, s in want_state.items():
        g = got_state[v]
        assert (g["route_id"], g["direction_id"], g["trip_id"]) == s["meta"] or (
            with_prior and v == "P1")
        assert g["current_stop_id"] == s["stop"]
        assert g["current_stop_first_seen_utc"] == s["first"]
    if with_prior:
        # A saved vehicle that is never sighted keeps its row as it was.
        assert got_state["P1"]["current_stop_id"] == "S2"
        assert got_state["V2"]["current_stop_id"] is not None


def test_outcomes_add_up(spark):
    rows = _make_sightings(seed=11, polls=200)
    sightings = spark.createDataFrame(rows, VEHICLE_SIGHTINGS)
    tracked = tracking.track(tracking.valid_sightings(sightings), chunk_polls=13)
    out = tracking.tracker_outcomes(tracked.sightings).collect()
    for r in out:
        parts = r["seeded"] + r["same_stop"] + r["unknown_time"] + r["out_of_bounds"] + r["emitted"]
        assert parts == r["sightings"]
        assert r["seeded"] == 1
    assert sum(r["emitted"] for r in out) == tracked.segments().count()


def test_line_filter_keeps_one_line(spark):
    rows = _make_sightings(seed=3, polls=120)
    sightings = spark.createDataFrame(rows, VEHICLE_SIGHTINGS)
    valid = tracking.filter_line(tracking.valid_sightings(sightings), "R1", "0")
    segs = tracking.track(valid).segments().collect()
    kept = [r for r in rows if r[4] == "R1" and r[5] == "0"]
    want, _ = brute_force(kept)
    assert {r["id"] for r in segs} == set(want)
