"""Model training jobs."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit

from kerbline import schemas
from kerbline.functions.numeric import all_finite
from kerbline.models import forest
from kerbline.models.boosting import fit_wear_model
from kerbline.models.features import (
    LABEL,
    filter_labelled,
    measured_features,
    filter_scorable,
    with_wear_label,
)
from kerbline.models.scoring import Models
from kerbline.models.store import ModelFolder
from kerbline.models.wear import root_mean_square
from kerbline.plans.enrich import with_weather
from kerbline.session import run_concurrently


def build_training_table(
    readings_df: DataFrame, weather_df: DataFrame, noise: Column | None = None
) -> DataFrame:
    """Join archived readings to weather and label them with the wear formula plus any `noise`."""
    valid_df = readings_df.filter(all_finite("speed") & isnotnull("rpm"))
    labelled_df = with_wear_label(with_weather(valid_df, weather_df), noise)
    return labelled_df.withColumnRenamed("seq", "sample_id").select(
        *schemas.TRAINING.names
    )


def fit_models(training_df: DataFrame) -> Models:
    """Fit the anomaly and wear models concurrently on rows with finite features and label."""
    labelled_df = filter_labelled(training_df)
    if (row_count := labelled_df.count()) == 0:
        raise ValueError("there are no usable training rows")
    fit_tasks = [
        partial(fit_fn, labelled_df, total=row_count)
        for fit_fn in (forest.fit_forest, fit_wear_model)
    ]
    return Models(*run_concurrently(training_df.sparkSession, *fit_tasks))


def train(training_df: DataFrame, model_store: ModelFolder) -> Models:
    """Fit and save both models, then return them reloaded from the store."""
    model_store.save(*fit_models(training_df))
    return model_store.load()


def load_or_train(
    training_df: DataFrame, model_store: ModelFolder
) -> tuple[Models, bool]:
    """Load the models, training both if either is missing, and return `(models, was_trained)`."""
    if model_store.is_complete():
        return model_store.load(), False
    return train(training_df, model_store), True


def score_training_rows(training_df: DataFrame, models: Models) -> DataFrame:
    """The usable training rows with their `anomaly_score` and `predicted_wear`."""
    features = measured_features()
    return filter_labelled(training_df).withColumns(
        {
            "anomaly_score": models.forest.score(features),
            "predicted_wear": models.wear.predict(features),
        }
    )


def summarize_fit(training_df: DataFrame, models: Models) -> DataFrame:
    """Return a single row of evaluation metrics for both models on the training table."""
    return score_training_rows(training_df, models).agg(
        count("*").alias("scored_rows"),
        avg((col("anomaly_score") < 0).cast("double")).alias("below_zero_share"),
        root_mean_square(col("predicted_wear") - col(LABEL)).alias("wear_rmse"),
    )


def recalibrate(
    model: forest.Forest,
    training_df: DataFrame,
    target_store: ModelFolder,
    share: float = forest.CONTAMINATION,
) -> DataFrame:
    """Save a copy of the forest calibrated so that `share` of the rows score below zero.

    Return a single row comparing the old and new offsets. If there are no scorable rows, the new
    offset is null and nothing is saved.
    """
    scores_df = forest.compute_training_scores(model, filter_scorable(training_df))
    offset = forest.compute_score_offset(scores_df, share)
    if offset is not None:
        target_store.save(replace(model, offset=offset))
    return scores_df.agg(
        count("*").alias("training_rows"),
        lit(offset).cast("double").alias("new_offset"),
        lit(model.offset).alias("old_offset"),
        count_if(col("raw_score") < model.offset).alias("below_old_offset"),
    )
