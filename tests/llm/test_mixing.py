"""Tests for raking (iterative proportional fitting) against a NumPy reference, on synthetic data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from kerbline.llm import mixing, topics
from kerbline.llm.mixing import (
    Dimension,
    PowerScaledTarget,
    MixingConfig,
    WeightedTarget,
)
from tests.helpers import assert_rows
from tests.llm import plain


@pytest.fixture(scope="module")
def docs(spark):
    """A skewed corpus: one source has half the rows, and language and topic correlate with source."""
    return spark.range(12_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "1 + id % 7 AS words",
        "CAST(greatest(id % 4 - 1, 0) AS STRING) AS source",
        "CAST(CAST(pmod(hash(id), 10) < 3 + id % 4 AS INT) AS STRING) AS lang",
        "CAST(CAST(pmod(hash(id, 1), 10) < 6 - id % 4 AS INT) AS STRING) AS topic",
    )


def make_recipe(keep: float, **targets) -> MixingConfig:
    dimensions = [
        Dimension(name, col(name), target) for name, target in targets.items()
    ]
    return MixingConfig(dimensions, col("words"), keep, tolerance=1e-5)


def test_probabilities_match_iterative_proportional_fitting(docs):
    targets = {
        "source": PowerScaledTarget(0),
        "lang": WeightedTarget({"0": 2, "1": 3}),
        "topic": WeightedTarget({}),
    }
    result = mixing.draw(docs, make_recipe(0.3, **targets)).toPandas()
    cells = result.groupby(list(targets))
    tokens = cells.n_tokens.sum().to_numpy(float).reshape(3, 2, 2)
    target_shares = [
        np.full(3, 1 / 3),
        np.array([0.4, 0.6]),
        tokens.sum(axis=(0, 1)) / tokens.sum(),
    ]
    fitted = tokens.copy()
    for axis in [0, 1, 2] * 100:
        axis_view = np.moveaxis(fitted, axis, -1)
        axis_view *= (
            0.3 * tokens.sum() * target_shares[axis] / axis_view.sum(axis=(0, 1))
        )
    assert cells.probability.max().to_numpy() == pytest.approx(
        (fitted / tokens).ravel(), rel=1e-3
    )

    sampled = result[result.sampled]
    for name, expected_shares in zip(targets, target_shares):
        actual_shares = sampled.groupby(name).n_tokens.sum() / (0.3 * tokens.sum())
        assert actual_shares.to_numpy() == pytest.approx(expected_shares, abs=0.03)


def test_probability_is_one_for_unreachable_target_and_zero_for_zero_weight(docs):
    source_target = WeightedTarget({"0": 0, "1": 9, "2": 1, "absent": 5})
    cells = mixing.calibrate_sampling_rates(
        docs, make_recipe(0.5, source=source_target)
    ).collect()
    probabilities = {cell["values"].source: cell.probability for cell in cells}
    assert probabilities == pytest.approx({"0": 0, "1": 1, "2": 0.2}, abs=1e-3)


def test_full_sample_preserves_edge_case_rows(spark):
    rows = [
        (1, "a b", None, "en"),
        (1, "a b", None, "en"),
        (None, "c", "web", None),
        (2, None, "empty", "de"),
        (3, plain.generate_text(0, 50_000), "web", "de"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string"
    )
    docs = docs.withColumns(
        {name: lit("x") for name in ("row", "values", "sampled", "n")}
    )
    unscaled_dimensions = [
        Dimension(name, col(name), PowerScaledTarget(1)) for name in ("source", "lang")
    ]
    keep_all_config = MixingConfig(
        unscaled_dimensions, mixing.default_mixing_config().tokens, keep=1.0
    )
    assert_rows(mixing.sample(docs, keep_all_config), [(*row, *"xxxx") for row in rows])


def test_assigns_topic_with_most_keyword_matches(spark):
    expected = {
        "A License for the TOKEN server": "technical",
        "license token": "legal",
        "hello": "general",
        None: "general",
    }
    docs = plain.make_docs_df(spark, enumerate(expected))
    assert_rows(docs.select("text", topics.topic(col("text"))), expected.items())
