"""The system run after run, and the segment log that it keeps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hoptime.operators import runs
from hoptime.plans import history, jobs, system
from hoptime.schemas import LOG_COLUMNS, SEGMENT_HISTORY
from hoptime.session import new_run_dir
from hoptime.sources.store import RunStore
from hoptime.sources.tables import read_table
from tests.conftest import rows_of, tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_polls_are_collected_once_and_answers_come_from_the_published_statistics(spark, folder):
    tables = {t: read_table(spark, tables_dir(folder), t)
              for t in ("feed_polls", "travel_requests", "segment_history", "tracker_state")}
    polls, requests, log, state = tables.values()
    cut = polls.agg(F.percentile_approx("poll_seq", 0.5)).first()[0]
    late = polls.agg(F.min("poll_seq")).first()[0]  # lands after all others
    store = RunStore(spark, new_run_dir(spark, "test-system"))
    system.run_system(store, polls.where((F.col("poll_seq") <= cut) & (F.col("poll_seq") != late)), requests, log, state)
    system.run_system(store, polls.where(F.col("poll_seq") != late), requests, log, state)
    collected = jobs.collect_segments(spark, tables_dir(folder))
    grown = jobs.SegmentLog(store, log).read()
    added = grown.join(log, "id", "left_anti")
    columns = [c for c in LOG_COLUMNS if c not in ("id", "recorded_at_utc")]
    in_order = RunStore(spark, new_run_dir(spark, "test-order"))
    want = jobs.run_collector(in_order, polls.where(F.col("poll_seq") != late), state).segments
    assert rows_of(added.select(columns)) == rows_of(want.select(columns)) != []
    assert grown.count() == grown.select("id").distinct().count() == log.count() + want.count()

    answers = rows_of(system.run_system(store, polls, requests, log, state))  # with the late poll
    again = rows_of(system.run_system(store, polls, requests, log, state))
    assert answers == again and sum("-collect" in r for r in store.published()) == 3
    assert store.read_all("polls").count() == polls.select("poll_seq").distinct().count()
    assert abs(jobs.SegmentLog(store, log).read().count() - log.count() - collected.count()) <= 24  # a late poll tracks anew
    stats = store.read(store.latest("segment_stats"), "segment_stats")
    cells = {(r["request_id"], r["direction_id"]) for r in history.predict.typical_travel_time(requests, stats).collect()}
    assert {a[:2] for a in answers} == cells and all((a[5] == 0) == (a[6] is None) for a in answers)


def test_merged_log_stands_for_its_runs_and_keeps_what_came_later(spark):
    base = read_table(spark, tables_dir("odd"), "segment_history")
    log = jobs.SegmentLog(RunStore(spark, new_run_dir(spark, "test-compact")), base)
    row = base.where("vehicle_ref is not null").limit(1).select(*LOG_COLUMNS)
    log.append(row)  # one more copy
    merged = log.compact()
    assert merged.agg(F.sum("copies")).first()[0] == base.count() + 1
    first = rows_of(log.read())
    assert len(first) == merged.count()
    assert rows_of(log.compact().select(*LOG_COLUMNS)) == first
    log.append(row.withColumn("to_stop_id", F.lit("elsewhere")))
    assert log.read().count() == len(first) + 1


@pytest.mark.parametrize("chunk_seconds", [60, 3600, 10 ** 7])
def test_runs_equal_a_plain_loop_for_any_chunk(spark, chunk_seconds):
    """Times and stops are made up: trips of random length, with copies and rows of unknown vehicles."""
    t0, rows, now = dt.datetime(2024, 3, 4), [], 0
    for i in range(400):
        stop = i % 7
        now += 0 if i % 5 else 100  # every fifth departs later than the last arrived
        rows.append((i, "R", "0", f"V{i // 150}" if i % 50 else "", "T", f"S{stop if i % 11 else 9}", f"S{(stop + 1) % 7}",
                     t0 + dt.timedelta(seconds=now), t0 + dt.timedelta(seconds=now + 40), 40, t0))
        now += 40
    rows += [(1000 + r[0], *r[1:]) for r in rows[::9]]
    want, last = {}, {}
    for r in sorted(rows[:400], key=lambda r: (r[3], r[7], r[8], r[0])):
        if r[3]:
            before = last.get(r[3])
            joined = before and (before[1][8], before[1][6]) == (r[7], r[5])
            first = before[0] if joined else r[0]
            last[r[3]] = first, r
            want[r[0]] = first
    bounded = history.CleanedHistory.of(spark.createDataFrame(rows, SEGMENT_HISTORY)).bounded
    got = {r["id"]: r["first_id"] for r in runs.run_segments(bounded, chunk_seconds).collect()}
    assert got == want and len(set(want.values())) > 100
