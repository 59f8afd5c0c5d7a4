"""The per-vehicle stop tracker as streaming state.

Sightings (or feed observations) arrive in arrival order, whole polls per
micro-batch. Rows are grouped by vehicle and handed to
``applyInPandasWithState``; each group's rows are sorted by ``seq`` and run
through the tracker's state machine, with the vehicle's state (current stop,
the time it was first seen, last metadata and the last ``seq`` handled)
kept in the checkpointed state store. There is no timeout and no watermark:
a parked vehicle keeps its first-seen time however long it waits.

A saved state table seeds vehicles the stream has not seen yet. It enters
through a stream-static left join, so each row carries its vehicle's saved
row and the state function uses it only when the store holds nothing yet.

A report whose ``seq`` is not above the last one handled for its vehicle is
a copy of one already handled and is skipped, so polls landed twice add
nothing even when the copy comes in a later micro-batch.

The function emits two kinds of rows: ``segment`` rows for each stop change
within the duration bounds, and one ``state`` row per vehicle touched in
the micro-batch, holding the state after its last report.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from hoptime.operators.tracking import COLLECTOR_MAX_SECONDS, COLLECTOR_MIN_SECONDS
from hoptime.schemas import META, SEGMENT_COLUMNS, STATE_COLUMNS

_STATE_FIELDS = ["stop", "first_us", "route_id", "direction_id", "trip_id", "last_seq"]
STATE_SCHEMA = ("stop string, first_us long, route_id string, direction_id string, "
                "trip_id string, last_seq long")
EVENT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("vehicle_ref", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("direction_id", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("from_stop_id", T.StringType()),
    T.StructField("to_stop_id", T.StringType()),
    T.StructField("depart_us", T.LongType()),
    T.StructField("arrive_us", T.LongType()),
    T.StructField("travel_time_seconds", T.IntegerType()),
])
_EVENT_NAMES = [f.name for f in EVENT_SCHEMA.fields]
_SAVED = ["saved_stop", "saved_first_us", "saved_route_id", "saved_direction_id", "saved_trip_id"]
_NO_SEQ = -(2 ** 63)


def _whole_seconds(micros: int) -> int:
    """Whole seconds of a microsecond span, truncated toward zero."""
    return micros // 1_000_000 if micros >= 0 else -((-micros) // 1_000_000)


def _text(v) -> str:
    return "" if v is None or (isinstance(v, float) and pd.isna(v)) else v


def make_state_function(min_seconds: int, max_seconds: int):
    def step(key, pdfs: Iterator[pd.DataFrame], state):
        vehicle = key[0]
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True).sort_values("seq", kind="stable")
        if state.exists:
            stop, first, route, direction, trip, last_seq = state.get
        else:
            head = rows.iloc[0]
            saved_stop = head["saved_stop"]
            if isinstance(saved_stop, str) and saved_stop != "":
                stop = saved_stop
                first = None if pd.isna(head["saved_first_us"]) else int(head["saved_first_us"])
                route, direction, trip = (_text(head["saved_route_id"]), _text(head["saved_direction_id"]),
                                          _text(head["saved_trip_id"]))
            else:
                stop, first, route, direction, trip = None, None, "", "", ""
            last_seq = _NO_SEQ
        out = []
        for seq, r_route, r_direction, r_trip, r_stop, t in zip(
                rows["seq"].tolist(), rows["route_id"].tolist(), rows["direction_id"].tolist(),
                rows["trip_id"].tolist(), rows["next_stop_id"].tolist(), rows["observed_us"].tolist()):
            if seq <= last_seq:
                continue
            last_seq = seq
            if stop is None:
                stop, first = r_stop, t
            elif r_stop != stop:
                if first is not None:
                    secs = _whole_seconds(t - first)
                    if min_seconds <= secs <= max_seconds:
                        out.append(("segment", seq, vehicle, route or r_route, direction or r_direction,
                                    trip or r_trip, stop, r_stop, first, t, secs))
                stop, first = r_stop, t
            route, direction, trip = r_route, r_direction, r_trip
        state.update((stop, first, route, direction, trip, last_seq))
        out.append(("state", last_seq, vehicle, route, direction, trip, None, stop, first, None, None))
        yield pd.DataFrame(out, columns=_EVENT_NAMES)

    return step


def tracker_events(observations: DataFrame, saved_state: DataFrame | None = None,
                   min_seconds: int = COLLECTOR_MIN_SECONDS,
                   max_seconds: int = COLLECTOR_MAX_SECONDS) -> DataFrame:
    """Streaming tracker over valid observations (seq, vehicle_ref, route_id,
    direction_id, trip_id, next_stop_id, observed_at; metadata '' when unknown).

    Returns the event stream described in the module docstring.
    """
    rows = observations.select("seq", "vehicle_ref", *META, "next_stop_id",
                               F.unix_micros("observed_at").alias("observed_us"))
    if saved_state is not None:
        saved = saved_state.select(
            "vehicle_ref",
            F.col("current_stop_id").alias("saved_stop"),
            F.unix_micros("current_stop_first_seen_utc").alias("saved_first_us"),
            *[F.col(c).alias(f"saved_{c}") for c in META])
        rows = rows.join(saved, "vehicle_ref", "left")
    else:
        rows = rows.select("*", *[F.lit(None).cast("long" if c == "saved_first_us" else "string").alias(c)
                                  for c in _SAVED])
    # The state function travels to the Python workers by value, so executors
    # need pandas but not this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return rows.groupBy("vehicle_ref").applyInPandasWithState(
        make_state_function(min_seconds, max_seconds), EVENT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)


def segment_rows(events: DataFrame) -> DataFrame:
    """Segment events in the log's row form (id = closing report's seq)."""
    return events.where(F.col("kind") == "segment").select(
        "id", "route_id", "direction_id", "vehicle_ref", "trip_id", "from_stop_id", "to_stop_id",
        F.timestamp_micros("depart_us").alias("depart_time_utc"),
        F.timestamp_micros("arrive_us").alias("arrive_time_utc"),
        "travel_time_seconds").select(*SEGMENT_COLUMNS)


def state_rows(events: DataFrame) -> DataFrame:
    """State events as state-table rows, plus ``last_seq`` for ordering upserts."""
    return events.where(F.col("kind") == "state").select(
        "vehicle_ref", *META, F.col("to_stop_id").alias("current_stop_id"),
        F.timestamp_micros("depart_us").alias("current_stop_first_seen_utc"),
        F.col("id").alias("last_seq")).select(*STATE_COLUMNS, "last_seq")
