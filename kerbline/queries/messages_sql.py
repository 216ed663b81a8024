"""DuckDB SQL reference implementations of the `messages` queries."""

from kerbline.queries.shared_sql import (
    DECODED_PIT_STOPS,
    DECODED_TELEMETRY,
    DECODED_WEATHER,
    decode_payload_fields,
    json_members,
    json_objects,
    floor_to_minute,
    utc_day,
)

INGEST_TELEMETRY = f"""
SELECT seq, driver_id, track, timestamp_ms, speed, rpm, lat, lon
FROM {DECODED_TELEMETRY} WHERE valid
"""

INGEST_WEATHER = f"""
SELECT seq, track, timestamp_ms, temperature, rain_intensity FROM {DECODED_WEATHER} WHERE valid
"""

INGEST_PIT_STOPS = f"""
SELECT seq, driver_id, timestamp_ms, pit_duration, tire FROM {DECODED_PIT_STOPS} WHERE valid
"""

PUBLISH_DEAD_LETTERS = f"""
SELECT seq, true AS _error, msg_value AS raw FROM {DECODED_TELEMETRY} WHERE NOT valid
"""

REPLAY_DEAD_LETTERS = rf"""
WITH repaired AS (
    SELECT seq, coalesce(driver_id, d.msg_key) AS driver_id, track, timestamp_ms,
           coalesce(d.speed, CASE WHEN regexp_full_match(q.speed, '-?[0-9]+(\.[0-9]+)?')
                                  THEN TRY_CAST(q.speed AS DOUBLE) END) AS speed,
           rpm, lat, lon, NOT valid AS recovered
    FROM {DECODED_TELEMETRY} d JOIN {decode_payload_fields("telemetry_messages", speed="text")} q USING (seq))
SELECT * FROM repaired WHERE driver_id IS NOT NULL AND isfinite(speed)
"""

MERGE_FEED_TIMELINE = """
WITH merged AS (
    SELECT 'weather' AS feed, 1 AS turn, * FROM weather_readings
    UNION ALL BY NAME SELECT 'pitstop' AS feed, 2 AS turn, * FROM pit_stops
    UNION ALL BY NAME SELECT 'telemetry' AS feed, 3 AS turn, * FROM telemetry_readings)
SELECT row_number() OVER (ORDER BY broker_ms, turn, seq) AS arrival_no,
       feed, seq, broker_ms, timestamp_ms, driver_id, track, speed, rpm, lat, lon,
       temperature, rain_intensity, pit_duration, tire
FROM merged
"""

REJECT_REASONS = f"""
SELECT {utc_day("broker_ms")} AS utc_day,
       CASE WHEN coalesce(msg_value, '') = '' THEN 'empty'
            WHEN is_object IS NULL THEN 'not_object'
            WHEN driver_id IS NULL THEN 'bad_driver'
            ELSE 'bad_speed' END AS reason,
       count(*) AS messages, count(DISTINCT msg_key) AS senders, min(seq) AS first_seq
FROM {DECODED_TELEMETRY}
LEFT JOIN (SELECT seq, true AS is_object FROM {json_objects("telemetry_messages")}) USING (seq)
WHERE NOT valid GROUP BY 1, 2
"""

PAYLOAD_FIELD_CENSUS = f"""
WITH members AS (
    SELECT 'telemetry' AS feed, * FROM {json_members("telemetry_messages")}
    UNION ALL SELECT 'weather', * FROM {json_members("weather_messages")}
    UNION ALL SELECT 'pitstop', * FROM {json_members("pitstop_messages")})
SELECT feed, key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS messages, min(broker_ms) AS first_broker_ms, max(broker_ms) AS last_broker_ms
FROM members GROUP BY 1, 2, 3
"""

SENSOR_FAULT_REPORT = """
WITH sensed(sender, timestamp_ms, sensor, reading, low, high) AS (
    SELECT driver_id, timestamp_ms, 'speed', speed, 0, 500 FROM telemetry_readings
    UNION ALL SELECT driver_id, timestamp_ms, 'rpm', rpm, 0, 20000 FROM telemetry_readings
    UNION ALL SELECT driver_id, timestamp_ms, 'lat', lat, -90, 90 FROM telemetry_readings
    UNION ALL SELECT driver_id, timestamp_ms, 'lon', lon, -180, 180 FROM telemetry_readings
    UNION ALL SELECT track, timestamp_ms, 'temperature', temperature, -20, 60 FROM weather_readings
    UNION ALL SELECT track, timestamp_ms, 'rain_intensity', rain_intensity, 0, 1
    FROM weather_readings),
checked AS (SELECT *, isfinite(reading) AND reading NOT BETWEEN low AND high AS wrong FROM sensed)
SELECT sender, sensor, count(*) AS records, count(*) - count(reading) AS missing,
       count(*) FILTER (NOT isfinite(reading)) AS not_finite, count(*) FILTER (wrong) AS impossible,
       max(timestamp_ms) FILTER (wrong) AS last_impossible_ms
FROM checked GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT = """
WITH arrivals AS (
    SELECT driver_id, broker_ms - timestamp_ms AS delay,
           max(timestamp_ms) OVER (
               PARTITION BY driver_id ORDER BY broker_ms, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - timestamp_ms AS behind
    FROM telemetry_readings WHERE driver_id IS NOT NULL)
SELECT driver_id, count(*) AS readings, avg(delay) AS mean_delay_ms, max(delay) AS max_delay_ms,
       count(*) FILTER (behind > 0) AS out_of_order, greatest(max(behind), 0) AS max_behind_ms
FROM arrivals GROUP BY driver_id
"""

STREAM_DROP_RESENT = """
SELECT seq, msg_key, msg_value, broker_ms FROM telemetry_messages
WINDOW alike AS (PARTITION BY msg_key, msg_value ORDER BY broker_ms, seq)
QUALIFY coalesce(broker_ms - lag(broker_ms) OVER alike > 60000, true)
"""

STREAM_FEED_HEALTH = f"""
WITH checked AS (
    SELECT 'telemetry' AS feed, broker_ms, msg_value, valid FROM {DECODED_TELEMETRY}
    UNION ALL SELECT 'weather', broker_ms, msg_value, valid FROM {DECODED_WEATHER}
    UNION ALL SELECT 'pitstop', broker_ms, msg_value, valid FROM {DECODED_PIT_STOPS})
SELECT feed, {floor_to_minute("broker_ms")} AS minute_ms, count(*) AS messages,
       count(*) FILTER (NOT valid) AS rejected,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS payload_bytes
FROM checked GROUP BY 1, 2
"""
