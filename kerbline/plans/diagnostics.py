"""Batch scoring of archived data with the saved models, and model reliability diagnostics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from kerbline import defaults
from kerbline.functions.numeric import all_finite, finite_or
from kerbline.models.features import FEATURE_DEFAULTS, FEATURES, live_features
from kerbline.models.forest import CONTAMINATION, Forest
from kerbline.models.scoring import Models, is_alert, with_scores
from kerbline.models.wear import WearModel
from kerbline.operators.sketches import approx_quantile, group_for_sketches
from kerbline.operators.union import aggregate_to_rows
from kerbline.plans.enrich import with_weather

# Features an alert can be attributed to, in tie-break order, and their ablation score columns.
_ABLATION_SCORE_COLUMNS = {
    "speed": "score_default_speed",
    "temperature": "score_default_temperature",
    "rain_intensity": "score_default_rain",
}
_SCORE_TOLERANCE = 1e-12


def get_scorable_readings(readings_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Return readings with a finite speed, enriched with their track's weather at the time."""
    return with_weather(readings_df.filter(all_finite("speed")), weather_df)


def compute_anomaly_scores(
    readings_df: DataFrame, weather_df: DataFrame, forest: Forest
) -> DataFrame:
    """Add `raw_score`, `anomaly_score` and `is_alert` to the output of `get_scorable_readings`."""
    return (
        get_scorable_readings(readings_df, weather_df)
        .withColumn("raw_score", forest.raw_score(live_features()))
        .withColumn("anomaly_score", col("raw_score") - forest.offset)
        .withColumn("is_alert", is_alert())
    )


def with_predicted_wear(readings_df: DataFrame, wear_model: WearModel) -> DataFrame:
    """Add the predicted wear as `tire_health` to the output of `get_scorable_readings`."""
    return readings_df.withColumn("tire_health", wear_model.predict(live_features()))


def explain_alerts(
    readings_df: DataFrame, weather_df: DataFrame, forest: Forest
) -> DataFrame:
    """Attribute each alert to a `cause` by feature ablation.

    The cause is the feature that raises the score the most when reset to its default.
    """
    alerts_df = compute_anomaly_scores(readings_df, weather_df, forest).filter(
        "is_alert"
    )
    ablation_df = alerts_df.withColumns(
        {
            column: forest.score(live_features(**{feature: FEATURE_DEFAULTS[feature]}))
            for feature, column in _ABLATION_SCORE_COLUMNS.items()
        }
    )
    max_score = greatest(*_ABLATION_SCORE_COLUMNS.values())
    cause = coalesce(
        *[
            when(max_score - col(column) <= _SCORE_TOLERANCE, name)
            for name, column in _ABLATION_SCORE_COLUMNS.items()
        ]
    )
    return ablation_df.select(
        "seq", "anomaly_score", *_ABLATION_SCORE_COLUMNS.values(), cause.alias("cause")
    )


def compute_input_sensitivity(
    readings_df: DataFrame, weather_df: DataFrame, forest: Forest
) -> DataFrame:
    """Count alerts gained and lost per track when scoring without weather or with measured rpm."""
    variants = {
        "no_weather": live_features(
            temperature=defaults.TEMPERATURE, rain_intensity=defaults.RAIN_INTENSITY
        ),
        "measured_rpm": live_features(rpm=coalesce("rpm", lit(defaults.RPM))),
    }
    flagged_df = compute_anomaly_scores(
        _filter_with_track(readings_df), weather_df, forest
    ).withColumns(
        {name: is_alert(forest.score(features)) for name, features in variants.items()}
    )
    is_baseline_alert = col("is_alert")
    variant_stats = [
        struct(
            lit(name).alias("variant"),
            count("*").alias("readings"),
            count_if(name).alias("alerts"),
            count_if(col(name) & ~is_baseline_alert).alias("gained"),
            count_if(~col(name) & is_baseline_alert).alias("lost"),
        )
        for name in variants
    ]
    return aggregate_to_rows(flagged_df.groupBy("track"), variant_stats)


def compute_track_offsets(
    readings_df: DataFrame,
    weather_df: DataFrame,
    forest: Forest,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Compute the offset per track that would flag a `contamination` fraction of its readings.

    The offset is an approximate quantile with a rank error of at most 0.02%.
    """
    scores_df = compute_anomaly_scores(
        _filter_with_track(readings_df), weather_df, forest
    )
    return group_for_sketches(scores_df, "track").agg(
        count("*").alias("readings"),
        approx_quantile("raw_score", contamination).alias("track_offset"),
    )


def compute_score_drift(results_df: DataFrame, models: Models) -> DataFrame:
    """Compare each driver's stored scores with the scores recomputed by `models`."""
    stored_df = results_df.filter(
        isnotnull("driver_id")
        & all_finite(
            "speed", "temperature", "rain_intensity", "anomaly_score", "tire_health"
        )
    ).withColumnsRenamed(
        {"anomaly_score": "stored_score", "tire_health": "stored_wear"}
    )
    is_stored_alert = is_alert("stored_score")
    is_rescored_alert = is_alert()
    return (
        with_scores(stored_df, models)
        .groupBy("driver_id")
        .agg(
            count("*").alias("compared"),
            _mean_absolute_difference("anomaly_score", "stored_score").alias(
                "score_mean_abs_diff"
            ),
            _mean_absolute_difference("tire_health", "stored_wear").alias(
                "wear_mean_abs_diff"
            ),
            count_if(is_stored_alert & is_rescored_alert).alias("alerts_kept"),
            count_if(~is_stored_alert & is_rescored_alert).alias("alerts_gained"),
            count_if(is_stored_alert & ~is_rescored_alert).alias("alerts_lost"),
        )
    )


def compute_range_drift(
    readings_df: DataFrame, weather_df: DataFrame, training_df: DataFrame
) -> DataFrame:
    """Count the live values outside the training data's range, per track and feature."""
    training_stats = training_df.agg(
        *[struct(F.min(v), F.max(v), avg(v)) for v in map(_finite_double, FEATURES)]
    ).first()
    feature_stats = []
    for name, (training_min, training_max, training_mean) in zip(
        FEATURES, training_stats
    ):
        value = _finite_double(name)
        feature_stats.append(
            struct(
                lit(name).alias("feature"),
                count(value).alias("observed"),
                count_if(value < lit(training_min)).alias("below_range"),
                count_if(value > lit(training_max)).alias("above_range"),
                avg(value).alias("live_mean"),
                lit(training_mean).cast("double").alias("training_mean"),
            )
        )
    live_df = with_weather(_filter_with_track(readings_df), weather_df)
    return aggregate_to_rows(live_df.groupBy("track"), feature_stats).filter(
        col("observed") > 0
    )


def _filter_with_track(readings_df: DataFrame) -> DataFrame:
    return readings_df.filter(isnotnull("track"))


def _mean_absolute_difference(left_col: str, right_col: str) -> Column:
    return avg(F.abs(col(left_col) - col(right_col)))


def _finite_double(name: str) -> Column:
    return finite_or(col(name).cast("double"))
