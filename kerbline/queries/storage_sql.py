"""DuckDB SQL reference implementations of the `storage` queries."""

from kerbline import schemas
from kerbline.queries.shared_sql import (
    CURRENT_START_LINES,
    IS_STORED_ALERT,
    finite_or,
    has_position,
    distance_km,
    utc_day,
    with_anomaly_score,
    with_predicted_wear,
)

_FINITE_OR_NULL = ", ".join(
    f"{finite_or(field.name, 'NULL')} AS {field.name}"
    for field in schemas.RESULT
    if field.dataType == schemas.DOUBLE
)
_SCORABLE_RESULTS = """(
    SELECT id, speed, temperature, rain_intensity FROM telemetry_processed
    WHERE isfinite(speed) AND isfinite(temperature) AND isfinite(rain_intensity))"""

STORE_IN_DATABASE = f"SELECT * REPLACE ({_FINITE_OR_NULL}) FROM telemetry_processed"

DRIVER_TIME_LOOKUP = """
SELECT * FROM telemetry_processed
WHERE driver_id = 'QUV' AND event_time >= 1706745600000 AND event_time < 1709251200000
"""

RESCORE_RESULT_TABLE = f"""
SELECT stored.* REPLACE (coalesce(fresh.anomaly_score, 0) AS anomaly_score,
                         coalesce(fresh.tire_health, 0) AS tire_health),
       fresh.id IS NOT NULL AS scored
FROM telemetry_processed stored
LEFT JOIN {with_predicted_wear(with_anomaly_score(_SCORABLE_RESULTS))} fresh ON fresh.id = stored.id
"""

REPAIR_RESULT_TABLE = """
WITH remaining AS (
    FROM telemetry_processed later WHERE NOT EXISTS (
        FROM telemetry_processed earlier
        WHERE earlier.id < later.id AND earlier.driver_id = later.driver_id
          AND earlier.speed = later.speed AND earlier.lat = later.lat AND earlier.lon = later.lon
          AND isfinite(earlier.speed) AND isfinite(earlier.lat) AND isfinite(earlier.lon)))
SELECT * REPLACE (
    avg(speed) FILTER (driver_id IS NOT NULL AND isfinite(speed))
        OVER (PARTITION BY driver_id ORDER BY id) AS rolling_avg_speed)
FROM remaining
"""

PRINT_STORED_ROWS = "SELECT * FROM telemetry_processed"

EXPIRE_OLD_RESULTS = f"""
SELECT driver_id, date_trunc('month', {utc_day("event_time")})::DATE AS utc_month,
       count(*) FILTER (old IS NOT TRUE) AS kept_rows, count(*) FILTER (old) AS expired_rows,
       count(*) FILTER (old AND {IS_STORED_ALERT}) AS alerts,
       avg(speed) FILTER (old AND isfinite(speed)) AS avg_speed,
       max(speed) FILTER (old AND isfinite(speed)) AS top_speed
FROM (SELECT *, event_time < 1710460800000 AS old FROM telemetry_processed) GROUP BY 1, 2
"""

LOCATE_STORED_ROWS = f"""
WITH fixes AS MATERIALIZED (FROM telemetry_processed WHERE {has_position()}),
lines AS MATERIALIZED {CURRENT_START_LINES},
nearest AS (
    SELECT id, track, {distance_km("", "a_")} AS km FROM fixes, lines
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY km, line_id DESC) = 1 AND km <= 5),
sources AS (
    SELECT *, max(id) FILTER {has_position()} OVER (PARTITION BY driver_id ORDER BY id) AS source
    FROM telemetry_processed)
SELECT r.id, n.track, CASE WHEN f.id = r.id THEN n.km END AS distance_km
FROM sources r LEFT JOIN fixes f ON f.id = r.source
LEFT JOIN nearest n ON n.id = f.id
 AND (f.id = r.id OR f.driver_id = r.driver_id AND abs(f.event_time - r.event_time) <= 60000)
"""
