"""The streaming tracker against the batch tracker on made-up sightings.

The rows come from the tracker test (made up, with copies, blanks, stale
and unreadable reports). They are landed as files of consecutive polls; a
copy of one poll is landed again in a later file to show that copies
arriving late add nothing. The stream stops halfway and restarts from its
checkpoint.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from hoptime.operators import tracking
from hoptime.schemas import TRACKER_STATE, VEHICLE_SIGHTINGS
from hoptime.sources.store import RunStore
from hoptime.streaming import jobs as S
from tests.test_tracking import PRIOR, _make_sightings


def _land(spark, rows, landing, polls_per_file=40):
    last = max(r[1] for r in rows)
    for start in range(0, last + 1, polls_per_file):
        part = [r for r in rows if start <= r[1] < start + polls_per_file]
        spark.createDataFrame(part, VEHICLE_SIGHTINGS).coalesce(1).write.mode("append").parquet(landing)


def _same(got, want):
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_stream_with_restart_matches_batch(spark):
    rows = _make_sightings(seed=5, polls=240)
    first_half = [r for r in rows if r[1] < 120]
    second_half = [r for r in rows if r[1] >= 120]
    late_copy = [r for r in rows if r[1] == 30]
    root = tempfile.mkdtemp(prefix="stream-test-")
    saved = spark.createDataFrame(PRIOR, TRACKER_STATE)
    store = RunStore(spark, f"{root}/out")
    for part in (first_half, second_half + late_copy):
        _land(spark, part, f"{root}/landing")
        stream = S.read_sighting_stream(spark, f"{root}/landing", files_per_trigger=2)
        S.start_tracker_stream(S.sighting_observations(stream), store, f"{root}/checkpoint",
                               saved, trigger_interval=None).awaitTermination()

    batch = tracking.track(tracking.valid_sightings(spark.createDataFrame(rows, VEHICLE_SIGHTINGS)), saved)
    _same(S.stream_segments(store), batch.segments())
    _same(S.current_state(store), batch.vehicle_state())
    assert len(store.published()) >= 4
    stored = store.read(store.latest("vehicle_state"), "vehicle_state")
    assert stored.count() == stored.select("vehicle_ref").distinct().count()  # one row per vehicle after any batch


def test_line_filter_in_stream(spark):
    rows = _make_sightings(seed=9, polls=120)
    root = tempfile.mkdtemp(prefix="stream-line-")
    _land(spark, rows, f"{root}/landing")
    store = RunStore(spark, f"{root}/out")
    stream = S.read_sighting_stream(spark, f"{root}/landing")
    S.start_tracker_stream(S.sighting_observations(stream, "R1", "1"), store, f"{root}/checkpoint",
                           trigger_interval=None).awaitTermination()
    valid = tracking.filter_line(tracking.valid_sightings(spark.createDataFrame(rows, VEHICLE_SIGHTINGS)),
                                 "R1", "1")
    _same(S.stream_segments(store), tracking.track(valid).segments())
    assert S.stream_segments(store).where(F.col("route_id") != "R1").count() == 0
