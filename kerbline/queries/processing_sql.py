"""DuckDB SQL reference implementations of the `processing` queries."""

from kerbline.queries.shared_sql import (
    DECODED_TELEMETRY,
    DECODED_WEATHER,
    with_anomaly_score,
    with_predicted_wear,
    with_weather,
)

_RESULT_COLUMNS = """id, driver_id, speed, temperature, rain_intensity, rolling_avg_speed, 0 AS lap,
    timestamp_ms AS event_time, anomaly_score, tire_health, lat, lon"""


def _processed_rows_sql(time_col: str) -> str:
    readings = with_weather(
        f"(FROM {DECODED_TELEMETRY} WHERE valid)",
        f"(FROM {DECODED_WEATHER} WHERE valid)",
        time_col,
    )
    return f"""(
        SELECT *, row_number() OVER (ORDER BY {time_col}, seq) AS id,
               avg(speed) OVER (PARTITION BY driver_id ORDER BY {time_col}, seq) AS rolling_avg_speed
        FROM {with_predicted_wear(with_anomaly_score(readings))})"""


PROCESS_TELEMETRY_BACKFILL = (
    f"SELECT {_RESULT_COLUMNS} FROM {_processed_rows_sql('timestamp_ms')}"
)

PROCESS_TELEMETRY_STREAM = (
    f"SELECT {_RESULT_COLUMNS} FROM {_processed_rows_sql('broker_ms')}"
)

APPEND_TO_RESULT_TABLE = f"""
SELECT * FROM telemetry_processed
UNION ALL BY NAME
SELECT * REPLACE (id + (SELECT coalesce(max(id), 0) FROM telemetry_processed) AS id)
FROM ({PROCESS_TELEMETRY_BACKFILL})
"""

PUBLISH_ALERTS = f"""
SELECT seq, driver_id, track, timestamp_ms, speed, rpm, lat, lon, temperature, rain_intensity,
       rolling_avg_speed, anomaly_score, tire_health
FROM {_processed_rows_sql("broker_ms")} WHERE anomaly_score < -0.05
"""

RESUME_AFTER_STOP = f"""
SELECT seq, CASE WHEN id IS NULL THEN 'rejected' ELSE 'stored' END AS outcome, id, temperature,
       rain_intensity, rolling_avg_speed, coalesce(anomaly_score < -0.05, false) AS alerted
FROM telemetry_messages LEFT JOIN {_processed_rows_sql("broker_ms")} USING (seq)
"""
