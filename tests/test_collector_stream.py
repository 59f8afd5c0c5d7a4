"""The collector stream over raw landed JSON files against the batch collector.

The payloads are made up for the test: two vehicles moving along stops over
a few polls, with one poll that is not JSON and one poll landed twice.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from hoptime.plans import jobs
from hoptime.schemas import FEED_POLLS, TRACKER_STATE
from hoptime.sources.store import RunStore
from hoptime.streaming import jobs as S

T0 = dt.datetime(2024, 3, 4, 12, 0, 0)


def _payload(poll: int) -> str:
    acts = []
    for v, speed in (("LMT_7", 2), ("LMT_8", 3)):
        t = T0 + dt.timedelta(seconds=30 * poll)
        acts.append({
            "RecordedAtTime": t.strftime("%Y-%m-%dT%H:%M:%S") + "Z",
            "MonitoredVehicleJourney": {
                "VehicleRef": {"value": v}, "LineRef": {"value": "LMT_K1"}, "DirectionRef": "0",
                "FramedVehicleJourneyRef": {"DatedVehicleJourneyRef": "T1"},
                "MonitoredCall": {"StopPointRef": {"value": f"S{poll // speed}"}},
            },
        })
    return json.dumps({"Siri": {"ServiceDelivery": {"VehicleMonitoringDelivery": [{"VehicleActivity": acts}]}}})


def _polls():
    payloads = {p: _payload(p) for p in range(1, 41)}
    payloads[17] = '{"Siri": {"ServiceDelivery": '
    return payloads


def test_json_landing_stream_matches_batch(spark):
    root = tempfile.mkdtemp(prefix="collector-test-")
    landing = os.path.join(root, "landing", "vm")
    saved = spark.createDataFrame(
        [("LMT_7", "LMT_K1", "0", "T0", "S0", T0 - dt.timedelta(minutes=2))], TRACKER_STATE)
    polls = _polls()
    store_root = f"{root}/collector"
    for part in (range(1, 21), range(21, 41)):
        for p in part:
            folder = os.path.join(landing, "2024-03-04")
            os.makedirs(folder, exist_ok=True)
            path = os.path.join(folder, f"poll-{p}.json")
            with open(path, "w") as f:
                f.write(polls[p])
            # The file source takes files in modification-time order; a
            # collector lands one file per poll interval.
            landed = (T0 + dt.timedelta(seconds=30 * p)).replace(tzinfo=dt.timezone.utc).timestamp()
            os.utime(path, (landed, landed))
        stream = S.read_json_poll_stream(spark, landing, files_per_trigger=7)
        S.start_collector_stream(spark, stream, store_root, saved, trigger_interval=None).awaitTermination()
    segments, state, counters = S.collector_outputs(spark, store_root)

    rows = [(p, f"landing/vm/2024-03-04/poll-{p}.json", T0, text) for p, text in polls.items()]
    batch_polls = spark.createDataFrame(rows + rows[:1], FEED_POLLS)
    batch = jobs.run_collector(RunStore(spark, f"{root}/batch"), batch_polls, saved)
    cols = [c for c in batch.segments.columns if c != "recorded_at_utc"]
    got, want = segments.select(*cols), batch.segments.select(*cols)
    assert want.count() > 10
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert state.exceptAll(batch.vehicle_state).count() == 0
    assert counters.count() == 39
    assert counters.where(F.col("poll_seq") == 17).count() == 0

    # A poll that lands after later ones is new, and its reports are late; one landed again is only counted.
    for p, text in ((0, _payload(0)), (5, polls[5])):
        folder = os.path.join(landing, f"2024-03-0{4 if p == 0 else 5}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"poll-{p}.json"), "w") as f:
            f.write(text)
    stream = S.read_json_poll_stream(spark, landing)
    S.start_collector_stream(spark, stream, store_root, saved, trigger_interval=None).awaitTermination()
    audit = {r["poll_seq"]: r for r in jobs.collection_audit(RunStore(spark, f"{store_root}/out")).collect()}
    assert len(audit) == 41 and audit[0]["late"] == 2 and sum(r["late"] for r in audit.values()) == 2
    assert not audit[17]["is_json"] and sum(r["segments"] for r in audit.values()) == want.count()
