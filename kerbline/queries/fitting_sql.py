"""DuckDB SQL reference implementations of the `fitting` queries that do not fit a model."""

from kerbline.queries.shared_sql import SCORABLE_READINGS, features, with_anomaly_score

_SCORABLE_TRAINING_ROWS = """(
    FROM wear_training WHERE isfinite(speed) AND rpm IS NOT NULL AND isfinite(temperature)
                         AND isfinite(rain_intensity))"""

LABEL_TIRE_WEAR = f"""
SELECT seq AS sample_id, speed, rpm, temperature, rain_intensity,
       0.3 * speed + 0.2 * temperature + 50 * rain_intensity AS tire_wear
FROM {SCORABLE_READINGS} WHERE rpm IS NOT NULL
"""

CALIBRATE_ANOMALY_OFFSET = f"""
WITH saved AS (SELECT max(score_offset) FROM anomaly_trees)
SELECT count(*) AS training_rows, quantile_cont(anomaly_score, 0.05) + (FROM saved) AS new_offset,
       (FROM saved) AS old_offset, count(*) FILTER (anomaly_score < 0) AS below_old_offset
FROM {with_anomaly_score(_SCORABLE_TRAINING_ROWS, features(rpm="rpm"))}
"""
