"""DuckDB SQL reference implementations of the `monitoring` queries."""

from kerbline.queries.shared_sql import IS_STORED_ALERT, utc_day
from kerbline.queries.storage_sql import RESCORE_RESULT_TABLE

_DEFAULT_DRIVER_FILTER = "driver_id IN ('QUV', 'XEL', 'OZK')"
_RECENCY_RANK = "row_number() OVER (ORDER BY id DESC)::INTEGER AS recency"
_RESULTS_WITH_CELLS = """(
    SELECT *, floor(lat * 1000)::INTEGER AS lat_cell, floor(lon * 1000)::INTEGER AS lon_cell
    FROM telemetry_processed WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)"""


def _snapshot_sql(
    table: str = "telemetry_processed",
    drivers: str = _DEFAULT_DRIVER_FILTER,
    depth: int = 200,
) -> str:
    return f"""(
        FROM (FROM {table} ORDER BY id DESC LIMIT 500)
        WHERE {drivers} ORDER BY id DESC LIMIT {depth})"""


def _format_with_unit(column: str, unit: str = "") -> str:
    return f"CASE WHEN isfinite({column}) THEN printf('%.2f', {column}) || '{unit}' END"


NEWEST_ROWS = (
    f"SELECT *, {_RECENCY_RANK} FROM telemetry_processed QUALIFY recency <= 500"
)

REPLAY_SNAPSHOTS = f"""
SELECT *, recency <= 20 AS in_latest FROM (
    SELECT 'default' AS viewer, *, {_RECENCY_RANK} FROM {_snapshot_sql()}
    UNION ALL SELECT 'deep', *, {_RECENCY_RANK} FROM {_snapshot_sql(depth=500)}
    UNION ALL SELECT 'single', *, {_RECENCY_RANK}
    FROM {_snapshot_sql(drivers="driver_id = 'XEL'", depth=10)})
"""

RECENT_ANOMALIES = f"""
SELECT *, {_RECENCY_RANK} FROM {_snapshot_sql()} WHERE {IS_STORED_ALERT} QUALIFY recency <= 10
"""

HEADLINE_FIGURES = f"""
SELECT id AS newest_id, bool_or({IS_STORED_ALERT}) OVER () AS any_anomaly,
       {_format_with_unit("tire_health")} AS wear_text, {_format_with_unit("temperature", " °C")} AS temperature_text,
       {_format_with_unit("rain_intensity")} AS rain_text
FROM {_snapshot_sql()} ORDER BY id DESC LIMIT 1
"""

REFRESH_DASHBOARD = f"""
SELECT * EXCLUDE (scored), {_RECENCY_RANK}, recency <= 20 AS in_latest,
       {IS_STORED_ALERT} AND row_number() OVER (PARTITION BY {IS_STORED_ALERT} ORDER BY id DESC) <= 10
           AS in_recent_anomalies
FROM {_snapshot_sql(f"({RESCORE_RESULT_TABLE})")}
"""

DRIVER_CHART_PIVOTS = f"""
WITH points AS (
    UNPIVOT (FROM telemetry_processed WHERE {_DEFAULT_DRIVER_FILTER})
    ON speed, rolling_avg_speed, anomaly_score INTO NAME metric VALUE reading)
SELECT metric, id, row_number() OVER (PARTITION BY metric ORDER BY id) AS point_no,
       avg(reading) FILTER (driver_id = 'QUV') AS quv,
       avg(reading) FILTER (driver_id = 'XEL') AS xel,
       avg(reading) FILTER (driver_id = 'OZK') AS ozk
FROM points WHERE isfinite(reading) GROUP BY metric, id
"""

TRACK_HEATMAP = f"""
SELECT lat_cell, lon_cell, count(*) AS readings, count(DISTINCT driver_id) AS drivers,
       avg(speed) FILTER (isfinite(speed)) AS avg_speed, count(*) FILTER ({IS_STORED_ALERT}) AS alerts
FROM {_RESULTS_WITH_CELLS} GROUP BY 1, 2
"""

ALERT_RATES = f"""
SELECT ['driver_day', 'driver', NULL, 'total'][grouping(driver_id, utc_day) + 1] AS level,
       driver_id, utc_day, count(*) AS readings, count(*) FILTER ({IS_STORED_ALERT}) AS alerts,
       alerts / readings AS alert_rate, min(anomaly_score) AS worst_score
FROM (SELECT *, {utc_day("event_time")} AS utc_day FROM telemetry_processed)
WHERE driver_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(anomaly_score)
GROUP BY ROLLUP (driver_id, utc_day) HAVING readings > 0
"""

ALERT_EPISODES = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY id)
              - row_number() OVER (PARTITION BY driver_id, {IS_STORED_ALERT} ORDER BY id) AS island
    FROM telemetry_processed WHERE driver_id IS NOT NULL AND isfinite(anomaly_score))
SELECT driver_id, min(id) AS first_id, max(id) AS last_id, count(*) AS alerts,
       min(anomaly_score) AS worst_score, first(id ORDER BY anomaly_score, id) AS worst_id,
       max(event_time) - min(event_time) AS duration_ms
FROM islands WHERE {IS_STORED_ALERT} GROUP BY driver_id, island
"""

ALERT_THRESHOLD_SWEEP = """
WITH scored AS (FROM telemetry_processed WHERE isfinite(anomaly_score))
SELECT step::INTEGER AS hundredths, step / 100 AS threshold, count(id) AS alerts,
       count(DISTINCT driver_id) AS drivers,
       alerts / nullif((SELECT count(*) FROM scored), 0) AS alert_rate
FROM range(-20, 6) steps(step) LEFT JOIN scored ON anomaly_score < step / 100 GROUP BY step
"""

ALERT_HOT_ZONES = f"""
WITH RECURSIVE
hot AS (
    SELECT [lat_cell, lon_cell] AS cell, count(*) AS readings,
           count(*) FILTER ({IS_STORED_ALERT}) AS alerts
    FROM {_RESULTS_WITH_CELLS} WHERE isfinite(anomaly_score) GROUP BY 1 HAVING alerts * 20 >= readings),
touching AS (
    SELECT a.cell, b.cell AS neighbour FROM hot a
    JOIN hot b ON b.cell[1] BETWEEN a.cell[1] - 1 AND a.cell[1] + 1
              AND b.cell[2] BETWEEN a.cell[2] - 1 AND a.cell[2] + 1),
reachable AS (
    SELECT cell, cell AS other FROM hot
    UNION SELECT r.cell, t.neighbour FROM reachable r JOIN touching t ON t.cell = r.other)
SELECT lowest[1] AS lat_cell, lowest[2] AS lon_cell, count(*) AS cells,
       sum(readings)::BIGINT AS readings, sum(alerts)::BIGINT AS alerts
FROM hot JOIN (SELECT cell, min(other) AS lowest FROM reachable GROUP BY cell) USING (cell)
GROUP BY lowest
"""

STREAM_DASHBOARD_SNAPSHOT = f"SELECT *, {_RECENCY_RANK} FROM {_snapshot_sql()}"

STREAM_THROTTLED_ALERTS = f"""
WITH RECURSIVE
alerts AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY id) AS turn
    FROM telemetry_processed
    WHERE driver_id IS NOT NULL AND event_time IS NOT NULL AND {IS_STORED_ALERT}),
successors AS (
    SELECT a.id, min(b.id) AS next_id, min(b.turn - a.turn) - 1 AS held_back
    FROM alerts a JOIN alerts b
      ON b.driver_id = a.driver_id AND b.id > a.id AND b.event_time >= a.event_time + 60000
    GROUP BY a.id),
sent AS (
    SELECT id, 0::BIGINT AS held_back FROM alerts WHERE turn = 1
    UNION ALL SELECT next_id, successors.held_back FROM sent JOIN successors USING (id))
SELECT id, driver_id, event_time, anomaly_score, held_back FROM sent JOIN alerts USING (id)
"""
