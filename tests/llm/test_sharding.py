"""Tests for exact shard sizes and the distribution of the random shuffle."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from kerbline.llm import hypergeometric
from kerbline.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_rows
from tests.llm import plain


def sample_hypergeometric(
    spark, successes: int, total: int, draws: int, num_samples: int
) -> np.ndarray:
    params = [lit(value).cast("long") for value in (successes, total, draws)]
    return np.ravel(
        spark.range(num_samples)
        .select(hypergeometric.draw(*params, col("id")))
        .collect()
    )


def test_draws_follow_hypergeometric_distribution(spark):
    observed_counts = Counter(sample_hypergeometric(spark, 7, 12, 8, 5_000).tolist())
    expected_pmf = {
        n: math.comb(7, n) * math.comb(5, 8 - n) / math.comb(12, 8) for n in range(3, 8)
    }
    assert {n: count / 5_000 for n, count in observed_counts.items()} == pytest.approx(
        expected_pmf, abs=0.02
    )

    large_population_samples = sample_hypergeometric(
        spark, 10**10, 4 * 10**10, 40_000, 300
    )
    assert large_population_samples.mean() == pytest.approx(10_000, abs=20)
    assert large_population_samples.std() == pytest.approx(math.sqrt(7_500), rel=0.15)


def test_communication_matrix_has_exact_row_and_column_sums(spark):
    row_sums = [0, 900, *range(35)]
    column_sums = [1, 0, 700, 294, 500]
    rows = sorted(
        hypergeometric.sample_communication_matrix(
            spark, row_sums, column_sums, seed=1
        ).collect()
    )
    matrix = np.diff([row.bounds for row in rows])
    assert [row.source for row in rows] == list(
        range(len(row_sums))
    ) and matrix.min() >= 0
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        row_sums,
        column_sums,
    )


def test_shards_are_balanced_contiguous_shuffled_and_deterministic(spark, tmp_path):
    docs_df = spark.range(4_003).selectExpr("id AS doc_id", "'copy' AS text")
    assigned_df = assign_shards(docs_df, shards=3, partitions=7)
    write_shards(
        assign_shards(docs_df.repartition(5), shards=3, partitions=7),
        str(tmp_path / "out"),
    )
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows(written_df.select(assigned_df.columns), assigned_df.collect())

    actual = assigned_df.toPandas().sort_values("doc_id")
    slots = [sorted(shard.slot) for _, shard in actual.groupby("shard")]
    assert slots == [list(range(size)) for size in (1_335, 1_334, 1_334)]
    assert abs(actual.doc_id.corr(actual.slot)) < 0.06
    assert (actual.shard.diff() == 0).mean() == pytest.approx(1 / 3, abs=0.03)
    reseeded = (
        assign_shards(docs_df, shards=3, seed=1, partitions=7)
        .toPandas()
        .sort_values("doc_id")
    )
    assert (reseeded.shard.values == actual.shard.values).mean() == pytest.approx(
        1 / 3, abs=0.03
    )


def test_rows_are_shuffled_only_twice(spark, capsys):
    assign_shards(spark.range(100).toDF("doc_id"), shards=2).explain()
    assert (
        capsys.readouterr().out.count("Exchange") == 3
    ), "twice for the rows, once for the matrix"


def test_every_edge_case_row_is_assigned_a_slot(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, None),
        (2, ""),
        (3, plain.generate_text(0, 50_000)),
    ]
    docs_df = plain.make_docs_df(spark, rows).withColumns(
        {n: lit("x") for n in ("shard", "row", "rank")}
    )
    assigned_df = assign_shards(docs_df, shards=8)
    assert_rows(assigned_df.drop("shard"), [(*row, "x", "x", 0) for row in rows])
    assert_rows(assigned_df.select("shard"), [(shard,) for shard in range(5)])
