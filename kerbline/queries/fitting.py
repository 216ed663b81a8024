"""Queries that train, tune and recalibrate the models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from kerbline.models import boosting, forest, linear, track_forests
from kerbline.models.features import (
    LABEL,
    filter_labelled,
    measured_features,
    filter_scorable,
)
from kerbline.models.store import ModelFolder
from kerbline.operators.union import union_all
from kerbline.plans import diagnostics, training
from kerbline.session import run_concurrently
from kerbline.sources.parquet import read_table, read_tables, write_table
from kerbline.sources.scratch import materialize, scratch_path

_ARCHIVES = ("telemetry_readings", "weather_readings")


def label_tire_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training table from the archives, labelled by the wear formula without noise."""
    training_df = training.build_training_table(
        *read_tables(spark, data_dir, *_ARCHIVES)
    )
    return write_table(training_df, scratch_path(spark, "training"))


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload both models, then score the training rows with them."""
    training_df = _read_training_table(spark, data_dir)
    models = training.train(training_df, _create_model_folder(spark))
    return training.score_training_rows(training_df, models).select(
        "sample_id", "anomaly_score", "predicted_wear"
    )


def load_or_train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of two `load_or_train` calls on stores with both, one or no models."""
    training_df = _read_training_table(spark, data_dir)
    saved_models = ModelFolder(spark, data_dir).load()

    def run_scenario(name: str, initial_models: tuple) -> DataFrame:
        model_store = _create_model_folder(spark)
        if initial_models:
            model_store.save(*initial_models)
        _, trained = training.load_or_train(training_df, model_store)
        models, trained_again = training.load_or_train(training_df, model_store)
        return training.summarize_fit(training_df, models).select(
            lit(name).alias("folder"),
            lit(trained).alias("trained"),
            lit(trained_again).alias("trained_again"),
            "*",
        )

    scenarios = {"both": saved_models, "one": (saved_models.forest,), "none": ()}
    return union_all(
        run_concurrently(spark, *[partial(run_scenario, *s) for s in scenarios.items()])
    )


def calibrate_anomaly_offset(
    spark: SparkSession, data_dir: str, share: float = forest.CONTAMINATION
) -> DataFrame:
    """Compute the offset at which `share` of the current training rows score below zero."""
    saved_forest = ModelFolder(spark, data_dir).forest()
    return training.recalibrate(
        saved_forest,
        _read_training_table(spark, data_dir),
        _create_model_folder(spark),
        share,
    )


def sample_forest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows sampled for each isolation tree."""
    scorable_df = filter_scorable(_read_training_table(spark, data_dir))
    return forest.draw_samples(scorable_df, lit(scorable_df.count())).select(
        "tree_id", "sample_id"
    )


def fit_anomaly_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, calibrate and save an isolation forest, and return its tree nodes."""
    scorable_df = filter_scorable(_read_training_table(spark, data_dir))
    row_count = scorable_df.count()
    trees_df = materialize(forest.grow_trees(scorable_df, lit(row_count)))
    if row_count:
        _create_model_folder(spark).save(forest.calibrate_forest(trees_df, scorable_df))
    return forest.explode_tree_nodes(trees_df)


def fit_track_anomaly_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one isolation forest per track and score each reading with its track's forest."""
    readings_df, weather_df = read_tables(spark, data_dir, *_ARCHIVES)
    valid_df = readings_df.filter(isnotnull("track") & isnotnull("rpm"))
    scorable_df = diagnostics.get_scorable_readings(
        valid_df, weather_df
    ).withColumnRenamed("seq", "sample_id")
    scores_df = track_forests.fit_and_score(
        scorable_df, scratch_path(spark, "track-forests")
    )
    return scores_df.withColumnRenamed("sample_id", "seq")


def fit_wear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a wear model with a 20% holdout and return predictions for all labelled rows."""
    labelled_df = filter_labelled(_read_training_table(spark, data_dir))
    model_store = _create_model_folder(spark)
    model_store.save(
        boosting.fit_wear_model(labelled_df.filter(~boosting.is_held_out()))
    )
    return labelled_df.select(
        "sample_id",
        boosting.is_held_out().alias("held_out"),
        LABEL,
        model_store.wear().predict(measured_features()).alias("predicted_wear"),
    )


def tune_wear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate four model sizes, refit and save the best, and return each trial's RMSE."""
    best_model, trials = boosting.tune_wear_model(
        filter_labelled(_read_training_table(spark, data_dir))
    )
    _create_model_folder(spark).save(best_model)
    return spark.createDataFrame(
        [
            (t.max_depth, t.trees, t.predicted_rows, t.cv_rmse, t is trials[0])
            for t in trials
        ],
        "max_depth int, trees int, predicted_rows long, cv_rmse double, best boolean",
    )


def update_wear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue boosting the saved wear model, save the best round, and return RMSE per round."""
    saved_model = ModelFolder(spark, data_dir).wear()
    updated_model, history = boosting.extend_wear_model(
        saved_model, filter_labelled(_read_training_table(spark, data_dir))
    )
    _create_model_folder(spark).save(updated_model)
    best_round = len(updated_model.trees) - len(saved_model.trees)
    return spark.createDataFrame(
        [
            (round_no, *metrics, round_no == best_round)
            for round_no, metrics in enumerate(history)
        ],
        "round_no int, train_rmse double, holdout_rmse double, kept boolean",
    )


def fit_wear_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the wear formula by least squares and return its coefficients."""
    return linear.fit_wear_formula(
        filter_labelled(_read_training_table(spark, data_dir))
    )


def _read_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wear_training")


def _create_model_folder(spark: SparkSession) -> ModelFolder:
    return ModelFolder(spark, scratch_path(spark, "models"))
