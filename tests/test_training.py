"""Test the training jobs by comparing their errors with a least-squares baseline."""

import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from kerbline import schemas
from kerbline.models import boosting, linear
from kerbline.models.features import (
    FEATURES,
    LABEL,
    WEAR_COEFFICIENTS,
    filter_labelled,
    measured_features,
    filter_scorable,
    with_wear_label,
)
from kerbline.models.store import ModelFolder
from kerbline.plans import training
from kerbline.queries import fitting, processing, processing_sql
from kerbline.sources.parquet import read_table, table_path
from tests.helpers import (
    assert_rows,
    build_design_matrix,
    read_labelled_rows,
    fit_least_squares,
    rms,
    run_sql,
)
from tests.odd_tables import write_rows


@pytest.fixture(scope="module")
def rows(medium_dir):
    return read_labelled_rows(medium_dir)


def linear_rmse(train, test=None) -> float:
    test = train if test is None else test
    return rms(build_design_matrix(test) @ fit_least_squares(train) - test[LABEL])


def holdout_linear_rmse(rows) -> float:
    return linear_rmse(rows[rows.index % 5 != 0], rows[rows.index % 5 == 0])


def test_trained_models_fit_training_data(spark, medium_dir, rows):
    scored = rows.join(
        fitting.train_models(spark, medium_dir).toPandas().set_index("sample_id")
    )
    assert 0.045 <= (scored.anomaly_score < 0).mean() <= 0.055
    assert rms(scored.predicted_wear - scored[LABEL]) <= 1.05 * linear_rmse(rows)

    features = scored[list(FEATURES)]
    squared_distance = (((features - features.mean()) / features.std()) ** 2).sum(
        axis=1
    )
    deciles = np.array_split(
        scored.anomaly_score[squared_distance.sort_values().index].to_numpy(), 10
    )
    assert deciles[-1].mean() < deciles[0].mean()


def test_wear_model_generalizes_to_holdout_set(spark, medium_dir, rows):
    result = fitting.fit_wear_model(spark, medium_dir).toPandas()
    holdout = result[result.held_out]
    assert sorted(result.sample_id) == sorted(rows.index)
    assert (result.held_out == (result.sample_id % 5 == 0)).all()
    assert rms(holdout.predicted_wear - holdout[LABEL]) <= 1.15 * holdout_linear_rmse(
        rows
    )


@pytest.fixture(scope="module")
def long_tailed_dir(tmp_path_factory, small_dir):
    """Return a directory of synthetic training data with outliers in speed and rain intensity."""
    rng, num_rows = np.random.default_rng(0), 8_000
    typical_speeds = rng.uniform(250, 340, num_rows)
    wide_range_speeds = rng.uniform(50, 500, num_rows)
    samples = pd.DataFrame(
        {
            "sample_id": range(num_rows),
            "speed": np.where(
                rng.random(num_rows) < 0.05, wide_range_speeds, typical_speeds
            ),
            "rpm": rng.integers(12_000, 15_000, num_rows),
            "temperature": rng.uniform(20, 40, num_rows),
            "rain_intensity": np.where(
                rng.random(num_rows) < 0.01, 2.55, rng.random(num_rows)
            ),
        }
    )
    wear = sum(weight * samples[name] for name, weight in WEAR_COEFFICIENTS.items())
    samples[LABEL] = wear + rng.normal(0, 10, num_rows)
    data_dir = str(tmp_path_factory.mktemp("tails"))
    write_rows(data_dir, "wear_training", samples.to_dict("records"))
    for name in (
        "wear_trees",
        "anomaly_trees",
        "telemetry_messages",
        "weather_messages",
    ):
        shutil.copy(table_path(small_dir, name), data_dir)
    return data_dir


def test_wear_model_fits_long_tailed_data(spark, long_tailed_dir):
    labelled = read_labelled_rows(long_tailed_dir)
    samples_df = read_table(spark, long_tailed_dir, "wear_training")
    errors_df = boosting.fit_wear_model(samples_df).errors_by_tree(samples_df)
    assert errors_df.where("trees = 50").first().rmse <= 1.05 * linear_rmse(labelled)
    best_step = fitting.update_wear_model(spark, long_tailed_dir).where("kept").first()
    assert best_step.holdout_rmse <= 1.15 * holdout_linear_rmse(labelled)


def test_wear_model_generalizes_on_long_tailed_data(spark, long_tailed_dir):
    labelled = read_labelled_rows(long_tailed_dir)
    holdout = (
        fitting.fit_wear_model(spark, long_tailed_dir).where("held_out").toPandas()
    )
    assert rms(holdout.predicted_wear - holdout[LABEL]) <= 1.15 * holdout_linear_rmse(
        labelled
    )
    best_trial = fitting.tune_wear_model(spark, long_tailed_dir).where("best").first()
    assert best_trial.cv_rmse <= 1.15 * linear_rmse(labelled)


def test_on_demand_training_fits_long_tailed_data(spark, long_tailed_dir):
    labelled = read_labelled_rows(long_tailed_dir)
    trained = (
        fitting.load_or_train_models(spark, long_tailed_dir).where("trained").collect()
    )
    assert [row.wear_rmse <= 1.05 * linear_rmse(labelled) for row in trained] == [
        True,
        True,
    ]
    scored = (
        processing.cold_start_run(spark, long_tailed_dir).toPandas().assign(rpm=13_000)
    )
    range_masks = [
        scored[name].between(labelled[name].min(), labelled[name].max())
        for name in FEATURES
    ]
    in_range = scored[np.all(range_masks, axis=0)]
    baseline = build_design_matrix(in_range) @ fit_least_squares(labelled)
    assert rms(in_range.tire_health - baseline) <= 0.6 * linear_rmse(labelled)


def test_each_subsequent_tree_reduces_residual_by_30_percent(spark):
    grid_points = [
        (250.0, 0.0, 0.0),
        (250.0, 1.0, 10.0),
        (340.0, 0.0, 100.0),
        (340.0, 1.0, 110.0),
    ]
    records = [
        (n, s, 13_000, 25.0, rain, wear)
        for n, (s, rain, wear) in enumerate(grid_points * 3)
    ]
    samples_df = spark.createDataFrame(records, schemas.TRAINING)
    model = boosting.fit_wear_model(samples_df, trees=3, max_depth=1)
    errors_df = model.errors_by_tree(samples_df).select("trees", "rmse")
    assert_rows(errors_df, [(1, 5.0), (2, 3.5), (3, 2.45)])


def test_wear_model_is_independent_of_partitioning(spark, odd_dir):
    samples_df = filter_labelled(read_table(spark, odd_dir, "wear_training"))
    original_df, repartitioned_df = (
        samples_df.select(
            "sample_id",
            boosting.fit_wear_model(train_df, 5).predict(measured_features()),
        )
        for train_df in (samples_df, samples_df.repartition(7))
    )
    assert_rows(original_df, repartitioned_df.collect())


def test_tuning_selects_lowest_cross_validation_error(spark, medium_dir, rows):
    trials = fitting.tune_wear_model(spark, medium_dir).toPandas()
    assert sorted(zip(trials.max_depth, trials.trees)) == [
        (2, 20),
        (2, 50),
        (3, 20),
        (3, 50),
    ]
    assert (trials.predicted_rows == len(rows)).all()
    assert trials.cv_rmse.between(0.99 * linear_rmse(rows), rows[LABEL].std()).all()
    assert trials.cv_rmse[trials.best].tolist() == [trials.cv_rmse.min()]
    assert trials.cv_rmse.min() <= 1.15 * linear_rmse(rows)


def test_early_stopping_keeps_best_model_after_three_rounds_without_improvement(
    spark, medium_dir, rows, models
):
    samples_df = filter_labelled(read_table(spark, medium_dir, "wear_training"))
    extended_model, steps = boosting.extend_wear_model(models.wear, samples_df)
    train_rmse, holdout_rmse = map(list, zip(*steps))
    best_round = holdout_rmse.index(min(holdout_rmse))

    assert len(steps) - 1 == min(best_round + 3, 50)
    assert train_rmse == sorted(train_rmse, reverse=True)
    assert holdout_rmse[best_round] <= 1.15 * holdout_linear_rmse(rows)
    assert extended_model.first(50).trees.to_pylist() == models.wear.trees.to_pylist()
    errors_df = extended_model.errors_by_tree(
        samples_df.where(boosting.is_held_out())
    ).where("trees >= 50")
    assert_rows(
        errors_df.select("trees", "rmse"), enumerate(holdout_rmse[: best_round + 1], 50)
    )


def test_update_on_edge_case_data_keeps_only_best_step(spark, odd_dir):
    steps = fitting.update_wear_model(spark, odd_dir).toPandas()
    assert steps.round_no.tolist() == list(range(len(steps)))
    assert steps.index[steps.kept].tolist() == [steps.holdout_rmse.idxmin()]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_wear_formula_matches_least_squares_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labelled = read_labelled_rows(data_dir)
    expected = (len(labelled), *fit_least_squares(labelled), linear_rmse(labelled))
    assert tuple(fitting.fit_wear_formula(spark, data_dir).first()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.limit(4),
        lambda df: df.withColumn("temperature", lit(0.1)),
        lambda df: df.withColumn("temperature", 0.1 * df.speed - df.rain_intensity),
    ],
    ids=["too few rows", "constant feature", "dependent feature"],
)
def test_rank_deficient_fit_returns_nulls(spark, small_dir, change):
    samples_df = change(filter_labelled(read_table(spark, small_dir, "wear_training")))
    assert_rows(
        linear.fit_wear_formula(samples_df), [(samples_df.count(), *[None] * 6)]
    )


def test_noise_is_added_to_label(spark):
    sample_df = spark.createDataFrame(
        [(1, 300.0, 13_000, 25.0, 0.5, None)], schemas.TRAINING
    )
    assert with_wear_label(sample_df, noise=lit(-2)).first()[LABEL] == 118.0


def test_training_fails_without_labelled_rows(spark):
    unlabelled_df = spark.createDataFrame(
        [(1, 300.0, 13_000, 25.0, 0.5, None)], schemas.TRAINING
    )
    with pytest.raises(ValueError, match="no usable training rows"):
        training.fit_models(unlabelled_df)


def test_model_store_round_trips_and_retains_previous_versions(spark, tmp_path, models):
    store = ModelFolder(spark, tmp_path)
    store.save(models.forest)
    with pytest.raises(FileNotFoundError, match="wear_trees"):
        store.load()
    store.save(*models)
    assert store.load() == models
    store.save(models.wear.first(2))
    assert store.load() == (models.forest, models.wear.first(2))
    assert len(list(tmp_path.iterdir())) == 3


def test_recalibration_saves_copy_with_target_anomaly_rate(
    spark, small_dir, tmp_path, models
):
    samples_df = read_table(spark, small_dir, "wear_training")
    store = ModelFolder(spark, tmp_path)
    report = training.recalibrate(models.forest, samples_df, store, share=0.25).first()
    saved_forest = store.forest()
    assert (saved_forest.trees, saved_forest.offset) == (
        models.forest.trees,
        report.new_offset,
    )
    anomaly_count = (
        filter_scorable(samples_df)
        .where(saved_forest.score(measured_features()) < 0)
        .count()
    )
    assert anomaly_count == pytest.approx(0.25 * report.training_rows, abs=1)


def test_training_runs_only_when_a_model_is_missing(spark, small_dir):
    labelled = read_labelled_rows(small_dir)
    reports = {
        row.folder: row
        for row in fitting.load_or_train_models(spark, small_dir).collect()
    }
    assert {
        name: (row.trained, row.trained_again) for name, row in reports.items()
    } == {
        "both": (False, False),
        "one": (True, False),
        "none": (True, False),
    }
    for row in (reports["one"], reports["none"]):
        assert row.scored_rows == len(labelled)
        assert 0.045 <= row.below_zero_share <= 0.055
        assert row.wear_rmse <= 1.05 * linear_rmse(labelled) < reports["both"].wear_rmse


def test_cold_start_scores_with_newly_trained_models(spark, medium_dir, rows):
    result_df = processing.cold_start_run(spark, medium_dir)
    common_cols = [
        "id",
        "driver_id",
        "speed",
        "temperature",
        "rain_intensity",
        "rolling_avg_speed",
    ]
    backfill = run_sql(processing_sql.PROCESS_TELEMETRY_BACKFILL, medium_dir).select(
        common_cols
    )
    assert_rows(
        result_df.select(*common_cols), [row.values() for row in backfill.to_pylist()]
    )

    scored = result_df.toPandas().assign(rpm=13_000)
    range_masks = {
        name: scored[name].between(rows[name].min(), rows[name].max())
        for name in FEATURES
    }
    in_range = scored[np.all(list(range_masks.values()), axis=0)]
    score = scored.anomaly_score
    assert (scored.alerted == (score < -0.05)).all()
    assert score[~range_masks["speed"]].mean() < score[range_masks["speed"]].mean()
    baseline = build_design_matrix(in_range) @ fit_least_squares(rows)
    assert rms(in_range.tire_health - baseline) <= 0.6 * linear_rmse(rows)
