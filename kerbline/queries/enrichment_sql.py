"""DuckDB SQL reference implementations of the `enrichment` queries."""

from kerbline.queries.shared_sql import (
    DECODED_TELEMETRY,
    DECODED_WEATHER,
    USABLE_READINGS,
    with_weather,
)

_WEATHER_COLUMNS = "seq, weather_seq, temperature, rain_intensity"


def _running_mean_sql(time_col: str) -> str:
    return f"""
    SELECT seq, driver_id, count(*) OVER so_far AS readings_so_far,
           avg(speed) OVER so_far AS rolling_avg_speed
    FROM {USABLE_READINGS} WINDOW so_far AS (PARTITION BY driver_id ORDER BY {time_col}, seq)
    """


RUNNING_AVG_SPEED = _running_mean_sql("timestamp_ms")

STREAM_RUNNING_AVG = _running_mean_sql("broker_ms")

WEATHER_ASOF_BY_TRACK = (
    f"SELECT {_WEATHER_COLUMNS} FROM {with_weather('telemetry_readings')}"
)

STREAM_WEATHER_ENRICHMENT = f"""
SELECT {_WEATHER_COLUMNS} FROM {with_weather("telemetry_readings", time="broker_ms")}
"""

WEATHER_LAST_ARRIVED = f"""
SELECT {_WEATHER_COLUMNS} FROM {with_weather("telemetry_readings", time="broker_ms", key="true")}
"""

_VALID_MESSAGES = [
    f"(FROM {decoded} WHERE valid)" for decoded in (DECODED_TELEMETRY, DECODED_WEATHER)
]

STREAM_KEYLESS_WEATHER = f"""
SELECT seq, driver_id, speed, weather_seq, temperature, rain_intensity
FROM {with_weather(*_VALID_MESSAGES, time="broker_ms", key="true")}
"""

ENRICH_TELEMETRY = f"""
SELECT seq, driver_id, track, timestamp_ms, speed, temperature, rain_intensity,
       avg(speed) OVER (PARTITION BY driver_id ORDER BY timestamp_ms, seq) AS rolling_avg_speed
FROM {with_weather(USABLE_READINGS)}
"""

WEATHER_STALENESS = f"""
SELECT track, count(*) AS readings, count(*) - count(age) AS without_weather,
       count(*) FILTER (age > 60000) AS stale, median(age::DOUBLE) AS median_age_ms,
       max(age) AS max_age_ms
FROM (SELECT track, timestamp_ms - weather_ms AS age FROM {with_weather("telemetry_readings")})
WHERE track IS NOT NULL GROUP BY track
"""

CORRECT_LATE_WEATHER = f"""
SELECT actual.*, actual.weather_seq IS DISTINCT FROM live.weather_seq AS corrected,
       live.weather_seq AS live_weather_seq
FROM ({WEATHER_ASOF_BY_TRACK}) actual JOIN ({STREAM_WEATHER_ENRICHMENT}) live USING (seq)
"""
