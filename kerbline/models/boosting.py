"""Training, tuning and incremental boosting of the wear model on the full training set.

Split candidates are `max_bins` quantiles of each feature. Sensor faults and rare speeds fall in the
outermost few percent of the distribution, so too few bins would merge them.
"""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, lit, pmod

from kerbline import defaults
from kerbline.models.features import LABEL, measured_features
from kerbline.models.histograms import Booster, FitSpec
from kerbline.models.wear import WearModel, root_mean_square
from kerbline.operators.slices import estimate_task_count
from kerbline.operators.union import union_all
from kerbline.session import cached

NUM_TREES = 50
MAX_DEPTH = 3
LEARNING_RATE = 0.3
MAX_BINS = 256

_NO_FOLD = -1


class TuningTrial(NamedTuple):
    """A hyperparameter combination and its cross-validated RMSE. Trials sort best first."""

    cv_rmse: float
    trees: int
    max_depth: int
    predicted_rows: int


class BoostingStep(NamedTuple):
    """Training and holdout RMSE after a boosting iteration; None for an empty split."""

    train_rmse: float | None
    holdout_rmse: float | None


def assign_fold(num_folds: int) -> Column:
    return pmod("sample_id", lit(num_folds))


def is_held_out() -> Column:
    """Return a predicate that selects the 20% holdout set."""
    return assign_fold(5) == 0


def fit_wear_model(
    rows: DataFrame,
    trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    total: int | None = None,
) -> WearModel:
    """Fit gradient-boosted trees on rows with a `sample_id`, finite features and a finite label.

    Pass the row count as `total`, if known, to avoid recounting.
    """
    with _cache_examples(rows, col(LABEL), total) as examples:
        return _fit_boosted_models(
            examples, [FitSpec(max_depth, lit(True))], trees, max_bins
        )[0]


def tune_wear_model(
    rows: DataFrame,
    depths: Sequence[int] = (2, 3),
    sizes: Sequence[int] = (20, 50),
    num_folds: int = 3,
    max_bins: int = MAX_BINS,
) -> tuple[WearModel, list[TuningTrial]]:
    """Grid-search depth and ensemble size with cross-validation, and refit the best on all rows.

    A smaller ensemble is a prefix of a larger one, so each depth is fitted only once per fold and
    once on all rows. All fits share each pass over the data.
    """
    depth_fold_pairs = list(product(depths, [*range(num_folds), _NO_FOLD]))
    fit_specs = [
        FitSpec(depth, assign_fold(num_folds) != holdout_fold)
        for depth, holdout_fold in depth_fold_pairs
    ]
    with _cache_examples(rows, col(LABEL)) as examples:
        models = dict(
            zip(
                depth_fold_pairs,
                _fit_boosted_models(examples, fit_specs, max(sizes), max_bins),
            )
        )
    trials = sorted(
        _evaluate_trials(rows, models, list(product(sizes, depths)), num_folds)
    )
    return models[trials[0].max_depth, _NO_FOLD].first(trials[0].trees), trials


def extend_wear_model(
    model: WearModel,
    rows: DataFrame,
    max_trees: int = NUM_TREES,
    patience: int = 3,
    max_bins: int = MAX_BINS,
) -> tuple[WearModel, list[BoostingStep]]:
    """Continue boosting from `model`, with early stopping on the holdout RMSE.

    Returns the model at its best iteration and the RMSE history, starting with the input model's.
    The input model is applied only once, and the new trees are boosted on its residuals.
    """
    fit_spec = FitSpec(MAX_DEPTH, ~is_held_out(), tested=True)
    with _cache_examples(rows, _residual(model)) as residuals, Booster(
        residuals, [fit_spec], max_bins
    ) as booster:
        history, (new_trees,), best_iteration = (
            [BoostingStep(*booster.errors()[0])],
            booster.trees,
            0,
        )
        while len(new_trees) < min(max_trees, best_iteration + patience):
            booster.add_trees(LEARNING_RATE)
            history.append(BoostingStep(*booster.errors()[0]))
            if (history[-1].holdout_rmse or 0) < (
                history[best_iteration].holdout_rmse or 0
            ):
                best_iteration = len(new_trees)
    return model.extended(new_trees[:best_iteration]), history


def _cache_examples(
    rows: DataFrame, label: Column, total: int | None = None
) -> AbstractContextManager[DataFrame]:
    """Cache the features and `label` in a deterministic order, independent of storage layout."""
    total = rows.count() if total is None else total
    if total == 0:
        raise ValueError("there are no usable training rows")
    examples = (
        rows.select("sample_id", *measured_features(), label.alias("label"))
        .repartition(estimate_task_count(rows.sparkSession, total), "sample_id")
        .sortWithinPartitions("sample_id")
    )
    return cached(examples)


def _fit_boosted_models(
    examples: DataFrame, fit_specs: Sequence[FitSpec], trees: int, max_bins: int
) -> list[WearModel]:
    with Booster(examples, fit_specs, max_bins) as booster:
        for iteration in range(trees):
            # The first tree has weight 1 and serves as the base prediction.
            booster.add_trees(LEARNING_RATE if iteration else 1.0)
    return [WearModel.from_nodes(nodes) for nodes in booster.trees]


def _evaluate_trials(
    rows: DataFrame,
    models: Mapping[tuple[int, int], WearModel],
    param_grid: Sequence[tuple[int, int]],
    num_folds: int,
) -> list[TuningTrial]:
    """Compute the out-of-fold RMSE per (size, depth), given models keyed by (depth, holdout fold)."""

    def compute_fold_residuals(fold: int) -> DataFrame:
        residuals = [
            _residual(models[depth, fold].first(size)) for size, depth in param_grid
        ]
        return rows.filter(assign_fold(num_folds) == fold).select(
            array(*residuals).alias("errors")
        )

    rmse_exprs = [root_mean_square(col("errors")[i]) for i in range(len(param_grid))]
    row_count, *rmses = (
        union_all([compute_fold_residuals(f) for f in range(num_folds)])
        .agg(count("*"), *rmse_exprs)
        .first()
    )
    return [
        TuningTrial(rmse, *params, row_count) for rmse, params in zip(rmses, param_grid)
    ]


def _residual(model: WearModel) -> Column:
    return col(LABEL) - model.predict(measured_features())
