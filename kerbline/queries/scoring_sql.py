"""DuckDB SQL reference implementations of the `scoring` queries."""

from kerbline.queries.shared_sql import (
    SCORABLE_READINGS,
    features,
    finite_or,
    traverse_trees,
    with_anomaly_score,
    with_predicted_wear,
    with_weather,
)

_SCORED_READINGS = with_anomaly_score(SCORABLE_READINGS)


def _with_scores(relation: str, **variants: str) -> str:
    for score_col, features_expr in variants.items():
        relation = with_anomaly_score(relation, features_expr, score_col)
    return relation


def _unpivot_features(relation: str, key_cols: str) -> str:
    return f"""(
        FROM (UNPIVOT (SELECT {key_cols}, speed, rpm::DOUBLE AS rpm, temperature, rain_intensity
                       FROM {relation})
              ON speed, rpm, temperature, rain_intensity INTO NAME feature VALUE reading)
        WHERE isfinite(reading))"""


BUILD_FEATURES = f"""
WITH given AS (
    SELECT 'telemetry_processed' AS source, id AS row_id, {features()} AS x FROM telemetry_processed
    UNION ALL SELECT 'telemetry_readings', seq, {features(temperature="25", rain="0")}
    FROM telemetry_readings
    UNION ALL SELECT 'weather_readings', seq, {features(speed="300")} FROM weather_readings)
SELECT source, row_id, [{finite_or("v", "NULL")} FOR v IN x] AS features,
       list_count(features) = 4 AS usable
FROM given
"""

SCORE_ANOMALIES = f"""
SELECT seq, anomaly_score + (SELECT max(score_offset) FROM anomaly_trees) AS raw_score,
       anomaly_score, anomaly_score < -0.05 AS is_alert
FROM {_SCORED_READINGS}
"""

PREDICT_TIRE_WEAR = (
    f"SELECT seq, tire_health FROM {with_predicted_wear(SCORABLE_READINGS)}"
)

_ALERTS_WITH_DEFAULT_SCORES = _with_scores(
    f"(FROM {_SCORED_READINGS} WHERE anomaly_score < -0.05)",
    score_default_speed=features(speed="300"),
    score_default_temperature=features(temperature="25"),
    score_default_rain=features(rain="0"),
)
EXPLAIN_ALERTS = f"""
SELECT seq, anomaly_score, score_default_speed, score_default_temperature, score_default_rain,
       CASE WHEN best - score_default_speed <= 1e-12 THEN 'speed'
            WHEN best - score_default_temperature <= 1e-12 THEN 'temperature'
            ELSE 'rain_intensity' END AS cause
FROM (SELECT *, greatest(score_default_speed, score_default_temperature, score_default_rain) AS best
      FROM {_ALERTS_WITH_DEFAULT_SCORES})
"""

_VARIANT_SCORES = _with_scores(
    _SCORED_READINGS,
    no_weather=features(temperature="25", rain="0"),
    measured_rpm=features(rpm="coalesce(rpm, 13000)"),
)
ALERT_INPUT_SENSITIVITY = f"""
SELECT track, "variant", count(*) AS readings, count(*) FILTER (score < -0.05) AS alerts,
       count(*) FILTER (score < -0.05 AND anomaly_score >= -0.05) AS gained,
       count(*) FILTER (score >= -0.05 AND anomaly_score < -0.05) AS lost
FROM (UNPIVOT {_VARIANT_SCORES} ON no_weather, measured_rpm INTO NAME "variant" VALUE score)
WHERE track IS NOT NULL GROUP BY 1, 2
"""

_COMPLETE_RESULTS = """(
    FROM telemetry_processed
    WHERE driver_id IS NOT NULL AND isfinite(speed) AND isfinite(temperature)
      AND isfinite(rain_intensity) AND isfinite(anomaly_score) AND isfinite(tire_health))"""
SCORE_DRIFT = f"""
SELECT driver_id, count(*) AS compared,
       avg(abs(score - anomaly_score)) AS score_mean_abs_diff,
       avg(abs(wear - tire_health)) AS wear_mean_abs_diff,
       count(*) FILTER (score < -0.05 AND anomaly_score < -0.05) AS alerts_kept,
       count(*) FILTER (score < -0.05 AND anomaly_score >= -0.05) AS alerts_gained,
       count(*) FILTER (score >= -0.05 AND anomaly_score < -0.05) AS alerts_lost
FROM {with_predicted_wear(with_anomaly_score(_COMPLETE_RESULTS, name="score"), name="wear")}
GROUP BY driver_id
"""

FEATURE_RANGE_DRIFT = f"""
WITH ranges AS (
    SELECT feature, min(reading) AS low, max(reading) AS high, avg(reading) AS mean
    FROM {_unpivot_features("wear_training", "sample_id")} GROUP BY feature)
SELECT track, feature, count(*) AS observed, count(*) FILTER (reading < low) AS below_range,
       count(*) FILTER (reading > high) AS above_range, avg(reading) AS live_mean,
       max(mean) AS training_mean
FROM {_unpivot_features(with_weather("telemetry_readings"), "track")} LEFT JOIN ranges USING (feature)
WHERE track IS NOT NULL GROUP BY 1, 2
"""

EVALUATE_SAVED_WEAR_MODEL = f"""
WITH usable AS (
    SELECT {features(rpm="rpm")} AS x, tire_wear FROM wear_training
    WHERE isfinite(speed) AND rpm IS NOT NULL AND isfinite(temperature)
      AND isfinite(rain_intensity) AND isfinite(tire_wear)),
staged AS (
    SELECT x, tree_id, sum(leaf.leaf_value) OVER (PARTITION BY x ORDER BY tree_id) AS prediction
    FROM {traverse_trees("wear_trees", "usable")}),
errors AS (SELECT tree_id, prediction - tire_wear AS miss FROM usable JOIN staged USING (x))
SELECT row_number() OVER (ORDER BY tree_id)::INTEGER AS trees, count(miss) AS scored_rows,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, avg(miss) AS bias
FROM wear_trees LEFT JOIN errors USING (tree_id) GROUP BY tree_id
"""

_READINGS_WITH_DEFAULT_WEATHER = """(
    SELECT seq, coalesce(speed, 300) AS speed, 25 AS temperature, 0 AS rain_intensity
    FROM telemetry_readings WHERE speed IS NULL OR isfinite(speed))"""
STREAM_SCORING = f"""
SELECT seq, coalesce(s.anomaly_score, 0) AS anomaly_score,
       coalesce(s.tire_health, 0) AS tire_health,
       s.speed IS NOT NULL AS scored, coalesce(s.anomaly_score < -0.05, false) AS is_alert
FROM telemetry_readings
LEFT JOIN {with_predicted_wear(with_anomaly_score(_READINGS_WITH_DEFAULT_WEATHER))} s USING (seq)
"""
