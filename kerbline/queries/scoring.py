"""Scoring and diagnostic queries that apply a data directory's saved models to its tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbline.models.features import filter_labelled, with_feature_vector
from kerbline.models.store import ModelFolder
from kerbline.operators.union import union_all
from kerbline.plans import diagnostics
from kerbline.sources.parquet import read_parquet, read_table, read_tables, stream_table
from kerbline.sources.scratch import scratch_path
from kerbline.streaming import stages
from kerbline.streaming.batches import run_available_now, to_parquet

_FEATURE_SOURCES = {
    "telemetry_processed": "id",
    "telemetry_readings": "seq",
    "weather_readings": "seq",
}


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for three tables, each missing different feature columns."""
    return union_all(
        [
            with_feature_vector(read_table(spark, data_dir, table_name)).select(
                lit(table_name).alias("source"),
                col(key_col).alias("row_id"),
                "features",
                "usable",
            )
            for table_name, key_col in _FEATURE_SOURCES.items()
        ]
    )


def score_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly score of every archived reading."""
    forest = ModelFolder(spark, data_dir).forest()
    scores = diagnostics.compute_anomaly_scores(
        *_read_archives(spark, data_dir), forest
    )
    return scores.select("seq", "raw_score", "anomaly_score", "is_alert")


def predict_tire_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tire wear for every archived reading."""
    readings = diagnostics.get_scorable_readings(*_read_archives(spark, data_dir))
    wear_model = ModelFolder(spark, data_dir).wear()
    return diagnostics.with_predicted_wear(readings, wear_model).select(
        "seq", "tire_health"
    )


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each alert to the feature that contributes most: speed, temperature or rain."""
    forest = ModelFolder(spark, data_dir).forest()
    return diagnostics.explain_alerts(*_read_archives(spark, data_dir), forest)


def alert_input_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each track's alerts change when scored without weather or with measured rpm."""
    forest = ModelFolder(spark, data_dir).forest()
    return diagnostics.compute_input_sensitivity(
        *_read_archives(spark, data_dir), forest
    )


def approx_track_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score offset at which the forest would flag 5% of each track's readings."""
    forest = ModelFolder(spark, data_dir).forest()
    return diagnostics.compute_track_offsets(*_read_archives(spark, data_dir), forest)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's stored scores with scores recomputed by the saved models."""
    results = read_table(spark, data_dir, "telemetry_processed")
    return diagnostics.compute_score_drift(results, ModelFolder(spark, data_dir).load())


def feature_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each track's feature values that fall outside the range of the training data."""
    training_df = read_table(spark, data_dir, "wear_training")
    return diagnostics.compute_range_drift(
        *_read_archives(spark, data_dir), training_df
    )


def evaluate_saved_wear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wear model's error on the current labels after each boosting iteration."""
    labelled_df = filter_labelled(read_table(spark, data_dir, "wear_training"))
    return ModelFolder(spark, data_dir).wear().errors_by_tree(labelled_df)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every streamed reading for anomalies and tire wear, without a weather feed."""
    work_dir = scratch_path(spark, "live-scores")
    models = ModelFolder(spark, data_dir).load()
    readings = stream_table(spark, data_dir, "telemetry_readings").select(
        "seq", "speed"
    )
    scores = stages.scored(readings, models).drop("speed")
    run_available_now(to_parquet(scores, f"{work_dir}/table", f"{work_dir}/state"))
    return read_parquet(spark, scores.schema, f"{work_dir}/table")


def _read_archives(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "telemetry_readings", "weather_readings")
