"""Reference SQL (DuckDB dialect) for the sighting-archive jobs.

The tracker is stated here in its plain form: one window per vehicle over
the whole history, the previous sighting's stop and metadata by ``LAG``,
and the first-seen time of a run as the previous change's time. The Spark
jobs compute the same thing with a chunked scan; the tests compare the two.
"""

from hoptime.plans.history_sql import STATS_COLUMNS, clean_chain

SEGMENT_COLUMNS = ("id, route_id, direction_id, vehicle_ref, trip_id, from_stop_id, to_stop_id, "
                   "depart_time_utc, arrive_time_utc, travel_time_seconds")

VALID = """
valid AS (
  SELECT DISTINCT seq, vehicle_ref, COALESCE(route_id, '') AS route_id,
         COALESCE(direction_id, '') AS direction_id, COALESCE(trip_id, '') AS trip_id,
         next_stop_id, observed_at
  FROM vehicle_sightings
  WHERE vehicle_ref IS NOT NULL AND vehicle_ref <> '' AND next_stop_id IS NOT NULL
    AND next_stop_id <> '' AND observed_at IS NOT NULL
)"""

# Saved states with a usable stop, as pseudo-sightings placed before all others.
SEEDS = """
seeds AS (
  SELECT CAST(-1 AS BIGINT) AS seq, vehicle_ref, COALESCE(route_id, '') AS route_id,
         COALESCE(direction_id, '') AS direction_id, COALESCE(trip_id, '') AS trip_id,
         current_stop_id AS next_stop_id, current_stop_first_seen_utc AS observed_at
  FROM tracker_state WHERE current_stop_id IS NOT NULL AND current_stop_id <> ''
)"""


def tracker_ctes(source: str, lo: int = 10, hi: int = 3600) -> str:
    """``lagged`` (every row with the previous row's stop and metadata),
    ``decided`` (rows with the tracker's outcome) and ``segs`` over ``source``."""
    return f"""
lagged AS (
  SELECT *, LAG(next_stop_id) OVER w AS p_stop, LAG(observed_at) OVER w AS p_time,
         LAG(route_id) OVER w AS p_route, LAG(direction_id) OVER w AS p_direction,
         LAG(trip_id) OVER w AS p_trip
  FROM {source} WINDOW w AS (PARTITION BY vehicle_ref ORDER BY seq)
),
changes AS (
  SELECT *, LAG(observed_at) OVER (PARTITION BY vehicle_ref ORDER BY seq) AS f,
         LAG(seq) OVER (PARTITION BY vehicle_ref ORDER BY seq) AS f_seq
  FROM lagged WHERE p_stop IS NULL OR p_stop <> next_stop_id
),
timed AS (
  SELECT *, epoch_us(observed_at) - epoch_us(f) AS us FROM changes
),
decided AS (
  SELECT l.seq, l.vehicle_ref, l.next_stop_id, l.observed_at, l.p_time,
         CASE WHEN l.p_stop IS NULL THEN 'seeded'
              WHEN l.p_stop = l.next_stop_id THEN 'same_stop'
              WHEN t.f IS NULL THEN 'unknown_time'
              WHEN (CASE WHEN t.us >= 0 THEN t.us // 1000000 ELSE -((-t.us) // 1000000) END)
                   BETWEEN {lo} AND {hi} THEN 'emitted'
              ELSE 'out_of_bounds' END AS outcome
  FROM lagged l LEFT JOIN timed t USING (seq, vehicle_ref)
),
segs AS (
  SELECT seq AS id,
         CASE WHEN p_route <> '' THEN p_route ELSE route_id END AS route_id,
         CASE WHEN p_direction <> '' THEN p_direction ELSE direction_id END AS direction_id,
         vehicle_ref,
         CASE WHEN p_trip <> '' THEN p_trip ELSE trip_id END AS trip_id,
         p_stop AS from_stop_id, next_stop_id AS to_stop_id, f AS depart_time_utc,
         observed_at AS arrive_time_utc,
         CAST(CASE WHEN us >= 0 THEN us // 1000000 ELSE -((-us) // 1000000) END AS INTEGER)
           AS travel_time_seconds,
         route_id AS to_route_id, direction_id AS to_direction_id, trip_id AS to_trip_id,
         p_route, p_direction, p_trip
  FROM timed
  WHERE p_stop IS NOT NULL AND f IS NOT NULL
    AND (CASE WHEN us >= 0 THEN us // 1000000 ELSE -((-us) // 1000000) END) BETWEEN {lo} AND {hi}
)"""


def _plain(body: str, *extra: str) -> str:
    return "WITH " + ",\n".join([VALID, tracker_ctes("valid"), *extra]) + "\n" + body


def _resumed(body: str, *extra: str) -> str:
    resumed = "resumed AS (SELECT * FROM valid UNION ALL SELECT * FROM seeds)"
    return ("WITH " + ",\n".join([VALID, SEEDS, resumed, tracker_ctes("resumed"), *extra])
            + "\n" + body)


SEGMENTS_SQL = _plain(f"SELECT {SEGMENT_COLUMNS} FROM segs")
SEGMENTS_WITH_PRIOR_STATE_SQL = _resumed(f"SELECT {SEGMENT_COLUMNS} FROM segs WHERE id >= 0")
SEGMENTS_INCREMENTAL_SQL = SEGMENTS_WITH_PRIOR_STATE_SQL
STOP_CHANGES_SQL = _plain("""
SELECT seq, vehicle_ref, next_stop_id AS stop_id, observed_at AS first_seen_at
FROM lagged WHERE p_stop IS NULL OR p_stop <> next_stop_id""")
OUT_OF_ORDER_SIGHTINGS_SQL = _plain("""
SELECT seq, vehicle_ref, next_stop_id, observed_at, p_time AS previous_observed_at,
       (epoch_us(p_time) - epoch_us(observed_at)) / 1000000.0 AS lag_seconds
FROM lagged WHERE observed_at < p_time""")
CROSS_TRIP_SEGMENTS_SQL = _plain("""
SELECT id, vehicle_ref, p_route AS from_route_id, p_direction AS from_direction_id,
       p_trip AS from_trip_id, to_route_id, to_direction_id, to_trip_id
FROM segs
WHERE p_route <> to_route_id OR p_direction <> to_direction_id OR p_trip <> to_trip_id""")
LINE_FILTER_SEGMENTS_SQL = ("WITH " + ",\n".join([
    VALID, "line AS (SELECT * FROM valid WHERE route_id = 'LMT_K1' AND direction_id = '0')",
    tracker_ctes("line")]) + f"\nSELECT {SEGMENT_COLUMNS} FROM segs")
TRACKER_OUTCOMES_SQL = _resumed("""
SELECT vehicle_ref, COUNT(*) AS sightings,
       COUNT(*) FILTER (WHERE outcome = 'seeded') AS seeded,
       COUNT(*) FILTER (WHERE outcome = 'same_stop') AS same_stop,
       COUNT(*) FILTER (WHERE outcome = 'unknown_time') AS unknown_time,
       COUNT(*) FILTER (WHERE outcome = 'out_of_bounds') AS out_of_bounds,
       COUNT(*) FILTER (WHERE outcome = 'emitted') AS emitted
FROM decided WHERE seq >= 0 GROUP BY vehicle_ref""")
VEHICLE_STATE_SQL = _resumed("""
SELECT l.vehicle_ref, l.route_id, l.direction_id, l.trip_id, l.next_stop_id AS current_stop_id,
       c.observed_at AS current_stop_first_seen_utc
FROM (SELECT * FROM lagged QUALIFY ROW_NUMBER() OVER (PARTITION BY vehicle_ref ORDER BY seq DESC) = 1) l
JOIN (SELECT * FROM changes QUALIFY ROW_NUMBER() OVER (PARTITION BY vehicle_ref ORDER BY seq DESC) = 1) c
  USING (vehicle_ref)
WHERE l.seq >= 0
UNION ALL
SELECT * FROM tracker_state
WHERE vehicle_ref NOT IN (SELECT vehicle_ref FROM valid)""")
SIGHTINGS_TO_STATS_SQL = ("WITH " + ",\n".join([VALID, tracker_ctes("valid"), clean_chain("segs")])
                          + f"\nSELECT {STATS_COLUMNS} FROM stats")

# The log after the append is the stored log plus the resumed tracker's
# segments; ids and write times play no part in the statistics.
_GROWN_LOG = f"""
grown AS (
  SELECT id, route_id, direction_id, vehicle_ref, trip_id, from_stop_id, to_stop_id,
         depart_time_utc, arrive_time_utc, travel_time_seconds FROM segment_history
  UNION ALL
  SELECT {SEGMENT_COLUMNS} FROM segs WHERE id >= 0
)"""
REFRESH_AFTER_APPEND_SQL = _resumed(f"SELECT {STATS_COLUMNS} FROM stats", _GROWN_LOG,
                                    clean_chain("grown"))
STATS_UPSERT_CHANGES_SQL = _resumed(
    f"""SELECT n.*, CASE WHEN o.route_id IS NULL THEN 'new' ELSE 'changed' END AS change
FROM (SELECT {STATS_COLUMNS} FROM stats) n
LEFT JOIN old_stats o USING (route_id, direction_id, from_stop_id, to_stop_id, day_of_week, hour_of_day)
WHERE o.route_id IS NULL
   OR n.sample_count IS DISTINCT FROM o.sample_count
   OR n.median_seconds IS DISTINCT FROM o.median_seconds
   OR n.mad_seconds IS DISTINCT FROM o.mad_seconds
   OR n.p10_seconds IS DISTINCT FROM o.p10_seconds
   OR n.p90_seconds IS DISTINCT FROM o.p90_seconds""",
    _GROWN_LOG, clean_chain("grown"),
    "old_stats AS (" + clean_chain("segment_history").replace("\nwork AS (", "SELECT * FROM (WITH work AS (", 1)
    + f"\nSELECT {STATS_COLUMNS} FROM stats))")
