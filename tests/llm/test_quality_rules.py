"""Tests for document statistics and monotonically constrained trees, using synthetic data."""

import numpy as np
from pyspark.sql.functions import lit

from kerbline.llm import monotone_trees, quality_rules
from tests.helpers import assert_rows
from tests.llm import plain

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_text_statistics_handle_edge_case_rows(spark):
    texts = [None, "", " \n \n", "a a a a a a", "a b c d e a b c d e f"]
    texts.append("é\u00a0警 🙂<\x1c\nx\r\nx\nx\n\n")
    docs = [*enumerate(texts), (None, plain.generate_text(0, 50_000, 12)), (1, "")]
    stats_df = quality_rules.compute_text_statistics(
        plain.make_docs_df(spark, docs).withColumn("n_words", lit("x"))
    )
    expected = [(doc_id, *plain.quality_statistics(text)) for doc_id, text in docs]
    assert_rows(stats_df.select("doc_id", *COUNT_COLUMNS), expected)


def test_only_fixed_rules_apply_without_labels(spark):
    repeated = "a b c d e " * 2
    texts = [
        plain.generate_text(0, 9),
        plain.generate_text(0, 10),
        repeated + plain.generate_text(0, 40),
        repeated + "f " * 3,
    ]
    texts.append(repeated + plain.generate_text(0, 39))
    stats_df = quality_rules.compute_text_statistics(
        plain.make_docs_df(spark, enumerate(texts))
    )
    rules = quality_rules.fit(
        stats_df, spark.createDataFrame([(1, None)], "doc_id long, label int")
    )
    verdicts_df = rules.with_verdict(stats_df.withColumn("kept", lit("x")))
    assert_rows(
        verdicts_df.select("doc_id", "kept"),
        enumerate([False, True, True, False, False]),
    )


def test_monotonic_constraints_hold_despite_noise_and_non_monotonic_region():
    rng = np.random.default_rng(0)
    points = rng.random((4_000, 3))
    margin = points[:, 0] - points[:, 1] + 0.3 * np.sin(9 * points[:, 2])
    non_monotonic_offset = (points[:, 0] > 0.9) * 1.0
    labels = (
        margin - non_monotonic_offset + rng.normal(0, 0.1, len(points)) > 0
    ).astype(int)

    def compute_probability_deltas(model, feature: int) -> np.ndarray:
        grid = np.repeat(points[:50, None], 100, axis=1)
        grid[:, :, feature] = np.linspace(-1, 2, 100)
        return np.diff(model.probability(grid.reshape(-1, 3)).reshape(50, 100))

    constrained = monotone_trees.fit(points[:3_000], labels[:3_000], [1, -1, 0])
    unconstrained = monotone_trees.fit(points[:3_000], labels[:3_000], [0, 0, 0])
    assert (
        compute_probability_deltas(constrained, 0).min() > -1e-12
        and compute_probability_deltas(constrained, 1).max() < 1e-12
    )
    assert (
        compute_probability_deltas(constrained, 2).min()
        < 0
        < compute_probability_deltas(constrained, 2).max()
    )
    assert compute_probability_deltas(unconstrained, 0).min() < -0.1
    assert (
        (constrained.probability(points[3_000:]) > 0.5) == labels[3_000:]
    ).mean() > 0.82
    assert (
        (unconstrained.probability(points[3_000:]) > 0.5) == labels[3_000:]
    ).mean() > 0.9
