"""Tests for histogram-based gradient boosting, using synthetic data."""

import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from kerbline import schemas
from kerbline.models import boosting
from kerbline.models.features import (
    FEATURES,
    LABEL,
    WEAR_COEFFICIENTS,
    measured_features,
)
from kerbline.models.wear import WearModel
from tests.helpers import assert_rows

pytestmark = pytest.mark.usefixtures("tiny_slices")

# Spark jobs for counting, partitioning and binning the rows, and for scoring the trained models.
JOB_OVERHEAD = 16


@pytest.fixture(scope="module")
def samples(spark):
    rng, num_rows = np.random.default_rng(3), 3_000
    samples_pdf = pd.DataFrame(
        {
            "sample_id": range(num_rows),
            "speed": rng.uniform(250, 340, num_rows),
            "rpm": rng.integers(12_000, 12_100, num_rows),
            "temperature": 25.0,
            "rain_intensity": np.where(
                rng.random(num_rows) < 0.4, 0, rng.random(num_rows)
            ),
        }
    )
    wear = sum(weight * samples_pdf[name] for name, weight in WEAR_COEFFICIENTS.items())
    samples_pdf[LABEL] = wear + rng.normal(0, 1, num_rows)
    return spark.createDataFrame(samples_pdf, schemas.TRAINING)


def run_and_count_jobs(spark, action: Callable) -> tuple:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_each_added_tree_takes_one_pass_per_level_plus_one_for_evaluation(
    spark, samples
):
    base_model = WearModel.from_nodes([[{"leaf_value": 100.0}]])
    (model, steps), num_jobs = run_and_count_jobs(
        spark, lambda: boosting.extend_wear_model(base_model, samples, max_trees=12)
    )
    assert num_jobs <= JOB_OVERHEAD + 12 * (boosting.MAX_DEPTH + 1)
    assert len(steps) == 13
    for split_filter, errors in zip(
        (~boosting.is_held_out(), boosting.is_held_out()), zip(*steps)
    ):
        rmse_df = model.errors_by_tree(samples.where(split_filter)).select(
            "trees", "rmse"
        )
        assert_rows(rmse_df, enumerate(errors, 1))


def test_added_trees_are_discarded_without_holdout_rows(samples):
    base_model = WearModel.from_nodes([[{"leaf_value": 100.0}]])
    model, steps = boosting.extend_wear_model(
        base_model, samples.where("sample_id = 1")
    )
    assert model == base_model
    assert [step.holdout_rmse for step in steps] == [None] * 4
    with pytest.raises(ValueError, match="no usable training rows"):
        boosting.extend_wear_model(base_model, samples.where(boosting.is_held_out()))


def test_tuning_trials_share_data_passes(spark, samples):
    (model, trials), num_jobs = run_and_count_jobs(
        spark, lambda: boosting.tune_wear_model(samples, sizes=(2, 6))
    )
    assert num_jobs <= JOB_OVERHEAD + 6 * 3
    standalone_model = boosting.fit_wear_model(
        samples, trials[0].trees, trials[0].max_depth
    )
    assert model == standalone_model


def test_predictions_match_mllib(samples):
    model = boosting.fit_wear_model(samples, trees=7)
    features_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        samples
    )
    # MLlib's squared-error gradient is twice the residual, so stepSize is half the learning rate.
    regressor = GBTRegressor(
        labelCol=LABEL, maxIter=7, maxDepth=3, maxBins=256, stepSize=0.15
    )
    expected = (
        regressor.fit(features_df)
        .transform(features_df)
        .select("sample_id", "prediction")
        .collect()
    )
    assert_rows(
        samples.select("sample_id", model.predict(measured_features())), expected
    )
