"""DuckDB SQL reference implementations of the `racing` queries that have exact results."""

from kerbline.queries.shared_sql import (
    CURRENT_START_LINES,
    SCORABLE_READINGS,
    USABLE_READINGS,
    has_position,
    with_validity_interval,
    distance_km,
    floor_to_minute,
    with_predicted_wear,
)

_STOPS_WITH_DRIVER = "(FROM pit_stops WHERE driver_id IS NOT NULL)"
_DEDUPLICATED_STOPS = f"""(
    FROM {_STOPS_WITH_DRIVER}
    QUALIFY row_number() OVER (PARTITION BY driver_id, timestamp_ms ORDER BY seq DESC) = 1)"""


def _latest_per_driver_sql(relation: str) -> str:
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY driver_id) AS seen FROM {relation}
        QUALIFY row_number() OVER (
            PARTITION BY driver_id ORDER BY timestamp_ms DESC, seq DESC) = 1)"""


TRAILING_AVG_SPEED = f"""
SELECT seq, driver_id, count(*) OVER last_minute AS window_readings,
       avg(speed) OVER last_minute AS trailing_avg_speed
FROM {USABLE_READINGS}
WINDOW last_minute AS (
    PARTITION BY driver_id ORDER BY timestamp_ms RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW)
"""

RAIN_PACE_PROFILE = f"""
SELECT track, least(floor(rain_intensity * 10), 9)::INTEGER AS rain_band, count(*) AS readings,
       avg(speed) AS avg_speed, median(speed) AS median_speed, avg(tire_health) AS avg_wear
FROM {with_predicted_wear(SCORABLE_READINGS)} WHERE measured_rain BETWEEN 0 AND 1 GROUP BY 1, 2
"""

DRIVER_RUNS = f"""
WITH gaps AS (
    SELECT *, timestamp_ms - lag(timestamp_ms) OVER (
        PARTITION BY driver_id, track ORDER BY timestamp_ms, seq) AS gap
    FROM {USABLE_READINGS} WHERE track IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60000) OVER (
        PARTITION BY driver_id, track ORDER BY timestamp_ms, seq) AS run
    FROM gaps),
legs AS (
    SELECT seq, 2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(lat - lag(lat, 1, lat) OVER in_run) / 2), 2)
               + cos(radians(lat)) * cos(radians(lag(lat, 1, lat) OVER in_run))
                 * pow(sin(radians(lon - lag(lon, 1, lon) OVER in_run) / 2), 2)))) AS km
    FROM numbered WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    WINDOW in_run AS (PARTITION BY driver_id, track, run ORDER BY timestamp_ms, seq))
SELECT driver_id, track, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms,
       count(*) AS readings, avg(speed) AS avg_speed, max(speed) AS top_speed,
       coalesce(sum(km), 0) AS distance_km
FROM numbered LEFT JOIN legs USING (seq) GROUP BY driver_id, track, run
"""

TIRE_STINTS = f"""
WITH stints AS (
    SELECT driver_id, row_number() OVER in_turn AS stint_no, timestamp_ms AS start_ms,
           lead(timestamp_ms) OVER in_turn AS end_ms, tire
    FROM {_DEDUPLICATED_STOPS}
    WINDOW in_turn AS (PARTITION BY driver_id ORDER BY timestamp_ms))
SELECT s.*, count(r.speed) AS readings, avg(r.speed) AS avg_speed
FROM stints s LEFT JOIN {USABLE_READINGS} r
  ON r.driver_id = s.driver_id
 AND r.timestamp_ms BETWEEN s.start_ms AND coalesce(s.end_ms - 1, 9223372036854775807)
GROUP BY ALL
"""

_READINGS_WITH_OUTINGS = f"""(
    SELECT *, max(timestamp_ms) FILTER (gap IS NULL OR gap > 60000) OVER (
        PARTITION BY driver_id, track ORDER BY timestamp_ms, seq) AS start_ms
    FROM (
        SELECT *, timestamp_ms - lag(timestamp_ms) OVER (
            PARTITION BY driver_id, track ORDER BY timestamp_ms, seq) AS gap
        FROM {USABLE_READINGS} WHERE track IS NOT NULL))"""

PACE_BY_TIRE_AGE = rf"""
SELECT nullif(lower(regexp_replace(tire, '^\s+|\s+$', '', 'g')), '') AS tire,
       (r.timestamp_ms - s.timestamp_ms) // 60000 AS age_minutes,
       count(*) AS readings, count(DISTINCT r.driver_id) AS drivers, avg(speed) AS avg_speed
FROM {_READINGS_WITH_OUTINGS} r JOIN {with_validity_interval("pit_stops", "driver_id")} s
  ON r.driver_id = s.driver_id AND r.timestamp_ms BETWEEN s.timestamp_ms AND s.until
WHERE s.timestamp_ms >= r.start_ms - 60000 GROUP BY 1, 2
"""

LAP_TIMES = f"""
WITH points AS (
    SELECT *, lon - a_lon AS x, lat - a_lat AS y, b_lon - a_lon AS dx, b_lat - a_lat AS dy,
           dx * y - dy * x AS side
    FROM {_READINGS_WITH_OUTINGS} JOIN {CURRENT_START_LINES} USING (track) WHERE {has_position()}),
steps AS (
    SELECT *, lag(struct_pack(x, y, side, timestamp_ms)) OVER (
        PARTITION BY driver_id, track, start_ms ORDER BY timestamp_ms, seq) AS was
    FROM points),
crossings AS (
    SELECT *, was.timestamp_ms - start_ms
              + (timestamp_ms - was.timestamp_ms) * (was.side / (was.side - side)) AS elapsed
    FROM steps
    WHERE was.side < 0 AND side >= 0 AND was.x * y - was.y * x BETWEEN 0 AND side - was.side)
SELECT driver_id, track, start_ms AS outing_start_ms, row_number() OVER in_turn - 1 AS lap_no,
       start_ms + lag(elapsed) OVER in_turn AS lap_start_ms,
       elapsed - lag(elapsed) OVER in_turn AS lap_ms
FROM crossings
WINDOW in_turn AS (PARTITION BY driver_id, track, start_ms ORDER BY timestamp_ms, seq)
QUALIFY lap_no > 0
"""

SESSION_STANDINGS = f"""
WITH runs AS (
    SELECT track, start_ms, max(timestamp_ms) AS end_ms FROM {_READINGS_WITH_OUTINGS} GROUP BY ALL),
openers AS (
    FROM runs r WHERE NOT EXISTS (
        FROM runs e
        WHERE e.track = r.track AND e.start_ms < r.start_ms AND e.end_ms >= r.start_ms)),
sessions AS (
    SELECT *, max(end_ms) OVER (PARTITION BY track, session_start_ms) AS session_end_ms
    FROM (
        SELECT r.*, max(o.start_ms) AS session_start_ms
        FROM runs r JOIN openers o ON o.track = r.track AND o.start_ms <= r.start_ms GROUP BY ALL)),
drivers AS (
    SELECT s.track, session_start_ms, session_end_ms, driver_id, count(*) AS laps,
           min(lap_ms) AS best_lap_ms, avg(lap_ms) AS mean_lap_ms
    FROM ({LAP_TIMES}) l JOIN sessions s ON s.track = l.track AND s.start_ms = l.outing_start_ms
    GROUP BY ALL)
SELECT *, rank() OVER fastest_first AS place, min(best_lap_ms) OVER fastest_first AS session_best_ms
FROM drivers WINDOW fastest_first AS (PARTITION BY track, session_start_ms ORDER BY best_lap_ms)
"""


def _interpolation_sql(relation: str, *columns: str) -> str:
    """Linearly interpolate `columns` at whole seconds between consecutive rows of an outing."""
    interpolated_cols = ", ".join(
        f"""CASE WHEN tick_ms = timestamp_ms THEN {column} ELSE {column}
            + (next.{column} - {column}) * ((tick_ms - timestamp_ms) / gap_ms) END AS {column}"""
        for column in columns
    )
    return f"""(
        SELECT driver_id, track, tick_ms,
               IF(tick_ms = timestamp_ms, 0, next.timestamp_ms - timestamp_ms) AS gap_ms, {interpolated_cols}
        FROM (
            SELECT *, unnest(range(timestamp_ms + (1000 - timestamp_ms % 1000) % 1000,
                                   coalesce(next.timestamp_ms, timestamp_ms + 1), 1000)) AS tick_ms
            FROM (
                SELECT *, lead(struct_pack(timestamp_ms, speed, lat, lon)) OVER (
                    PARTITION BY driver_id, track, start_ms ORDER BY timestamp_ms) AS next
                FROM {relation})))"""


RESAMPLE_TELEMETRY = f"""
WITH kept AS (
    FROM {_READINGS_WITH_OUTINGS} QUALIFY seq = max(seq) OVER (PARTITION BY driver_id, track, timestamp_ms))
SELECT driver_id, track, tick_ms, speed, s.gap_ms, lat, lon
FROM {_interpolation_sql("kept", "speed")} s
LEFT JOIN {_interpolation_sql(f"kept WHERE {has_position()}", "lat", "lon")} p
USING (driver_id, track, tick_ms)
"""

TRACK_BATTLES = f"""
WITH fixes AS MATERIALIZED (FROM telemetry_readings WHERE {has_position()}),
contacts AS (
    SELECT a.track, a.driver_id AS driver_a, b.driver_id AS driver_b,
           least(a.timestamp_ms, b.timestamp_ms) AS at_ms, 1000 * {distance_km("a.", "b.")} AS metres
    FROM fixes a JOIN fixes b ON a.track = b.track AND a.driver_id < b.driver_id
     AND b.timestamp_ms BETWEEN a.timestamp_ms - 1000 AND a.timestamp_ms + 1000
    WHERE metres <= 50),
gaps AS (
    SELECT *, at_ms - lag(at_ms) OVER (PARTITION BY track, driver_a, driver_b ORDER BY at_ms) AS gap
    FROM contacts),
started AS (
    SELECT *, max(at_ms) FILTER (gap IS NULL OR gap > 30000) OVER (
        PARTITION BY track, driver_a, driver_b ORDER BY at_ms) AS start_ms
    FROM gaps)
SELECT track, driver_a, driver_b, start_ms, max(at_ms) AS end_ms, count(*) AS contacts,
       min(metres) AS closest_m
FROM started GROUP BY ALL
"""

WEAR_AT_PIT_STOPS = f"""
SELECT s.seq, s.driver_id, r.seq AS reading_seq, r.track,
       s.timestamp_ms - r.timestamp_ms AS age_ms, r.tire_health
FROM {_STOPS_WITH_DRIVER} s
LEFT JOIN {with_validity_interval(with_predicted_wear(SCORABLE_READINGS), "driver_id")} r
  ON r.driver_id = s.driver_id AND s.timestamp_ms BETWEEN r.timestamp_ms AND r.until
"""

PIT_STOP_RANKING = f"""
SELECT tire, driver_id, count(*) AS stops, min(pit_duration) AS best_duration,
       median(pit_duration) AS median_duration,
       rank() OVER (PARTITION BY tire ORDER BY min(pit_duration)) AS place
FROM {_DEDUPLICATED_STOPS}
WHERE tire IS NOT NULL AND isfinite(pit_duration) GROUP BY tire, driver_id
"""

STREAM_SPEED_WINDOWS = f"""
SELECT driver_id, {floor_to_minute("timestamp_ms")} AS minute_ms, count(*) AS readings,
       avg(speed) AS avg_speed, min(speed) AS min_speed, max(speed) AS max_speed
FROM {USABLE_READINGS} GROUP BY 1, 2
"""

STREAM_DRIVER_STATUS = f"""
SELECT driver_id, r.timestamp_ms AS reading_ms, track, speed, lat, lon, s.timestamp_ms AS pit_ms,
       tire, coalesce(r.seen, 0) AS readings, coalesce(s.seen, 0) AS stops
FROM {_latest_per_driver_sql(USABLE_READINGS)} r
FULL JOIN {_latest_per_driver_sql(_STOPS_WITH_DRIVER)} s USING (driver_id)
"""

STREAM_PIT_APPROACH = f"""
SELECT s.seq AS pit_seq, r.seq AS reading_seq, r.driver_id,
       s.timestamp_ms - r.timestamp_ms AS lead_ms, r.speed
FROM pit_stops s JOIN {USABLE_READINGS} r
  ON r.driver_id = s.driver_id AND r.timestamp_ms BETWEEN s.timestamp_ms - 30000 AND s.timestamp_ms
"""
