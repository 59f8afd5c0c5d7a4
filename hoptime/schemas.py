"""Table schemas and the column groups that key the statistics."""

from pyspark.sql import types as T

# A stop pair on one route and direction.
PAIR = ["route_id", "direction_id", "from_stop_id", "to_stop_id"]
# A statistics cell: a stop pair at one UTC weekday and hour.
CELL = PAIR + ["day_of_week", "hour_of_day"]
# Trip metadata carried by sightings and segments.
META = ["route_id", "direction_id", "trip_id"]

FEED_POLLS = T.StructType([
    T.StructField("poll_seq", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

VEHICLE_SIGHTINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("poll_seq", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("vehicle_ref", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("direction_id", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("next_stop_id", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
])

SEGMENT_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("direction_id", T.StringType()),
    T.StructField("vehicle_ref", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("from_stop_id", T.StringType()),
    T.StructField("to_stop_id", T.StringType()),
    T.StructField("depart_time_utc", T.TimestampType()),
    T.StructField("arrive_time_utc", T.TimestampType()),
    T.StructField("travel_time_seconds", T.IntegerType()),
    T.StructField("recorded_at_utc", T.TimestampType()),
])

TRACKER_STATE = T.StructType([
    T.StructField("vehicle_ref", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("direction_id", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("current_stop_id", T.StringType()),
    T.StructField("current_stop_first_seen_utc", T.TimestampType()),
])

TRAVEL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("from_stop_id", T.StringType()),
    T.StructField("to_stop_id", T.StringType()),
    T.StructField("travel_at", T.TimestampType()),
])

TABLES = {
    "feed_polls": FEED_POLLS,
    "vehicle_sightings": VEHICLE_SIGHTINGS,
    "segment_history": SEGMENT_HISTORY,
    "tracker_state": TRACKER_STATE,
    "travel_requests": TRAVEL_REQUESTS,
}

# Columns of a segment row as the tracker emits it (before the write time).
SEGMENT_COLUMNS = [
    "id", "route_id", "direction_id", "vehicle_ref", "trip_id", "from_stop_id",
    "to_stop_id", "depart_time_utc", "arrive_time_utc", "travel_time_seconds",
]
LOG_COLUMNS = SEGMENT_COLUMNS + ["recorded_at_utc"]
BUCKET_COLUMNS = SEGMENT_COLUMNS + ["day_of_week", "hour_of_day", "time_bucket"]
STATS_COLUMNS = CELL + ["time_bucket", "sample_count", "median_seconds", "mad_seconds",
                        "p10_seconds", "p90_seconds"]
STATE_COLUMNS = ["vehicle_ref", "route_id", "direction_id", "trip_id", "current_stop_id",
                 "current_stop_first_seen_utc"]
