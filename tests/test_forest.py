"""Tests for tree ensemble scoring and isolation forest training."""

import math
import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import lit

from kerbline.models import forest, track_forests, trees
from kerbline.models.features import FEATURES, measured_features, filter_scorable
from kerbline.models.store import ModelFolder
from kerbline.models.wear import WearModel
from kerbline.queries import fitting
from kerbline.sources.parquet import read_table
from tests.helpers import assert_rows, traverse_tree, read_pandas_table

FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


def random_tree(rng: random.Random, max_depth: int) -> list[dict]:
    """Build a random tree. Thresholds may repeat or conflict, making some leaves unreachable."""
    nodes = [{"depth": 0}]
    for node in nodes:
        if node["depth"] < max_depth and rng.random() < 0.95:
            node.update(feature=rng.randrange(4), threshold=float(rng.randrange(40)))
            node.update(left_child=len(nodes) + 1, right_child=len(nodes))
            nodes += [{"depth": node["depth"] + 1} for _ in range(2)]
        else:
            node["leaf_value"] = rng.random()
    return nodes


@pytest.mark.parametrize("depths", [[0], [1, 0, 3, 11, 2, 10, 0]])
def test_lookup_predictions_match_tree_traversal(spark, depths):
    rng = random.Random(2)
    ensemble = [random_tree(rng, depth) for depth in depths]
    points = {tuple(rng.randrange(-2, 82) / 2 for _ in FEATURES) for _ in range(700)}
    model = WearModel.from_nodes(ensemble)
    df = spark.createDataFrame(list(points), FEATURE_SCHEMA).coalesce(1)
    assert_rows(
        df.select("*", model.predict(measured_features())),
        [
            (*x, sum(traverse_tree(tree, x)[0]["leaf_value"] for tree in ensemble))
            for x in points
        ],
    )


def test_rejects_model_without_trees(spark):
    with pytest.raises(ValueError, match="a model needs"):
        WearModel.from_table(WearModel.from_nodes([]).to_table(spark))


def test_saves_loads_and_scores_large_ensemble(spark, tmp_path):
    rng = random.Random(3)
    ensemble = [random_tree(rng, 3) for _ in range(501)]
    point = (3.0, 17.0, 25.5, 31.0)
    store = ModelFolder(spark, tmp_path)
    store.save(WearModel.from_nodes(ensemble))
    running_sums = list(
        accumulate(traverse_tree(tree, point)[0]["leaf_value"] for tree in ensemble)
    )
    df = spark.createDataFrame([point], FEATURE_SCHEMA).selectExpr(
        "*", "0.0D AS tire_wear"
    )
    assert_rows(
        df.select(store.wear().predict(measured_features())), [running_sums[-1:]]
    )
    assert_rows(
        store.wear().errors_by_tree(df).select("trees", "bias"),
        enumerate(running_sums, 1),
    )


def test_enforces_model_size_limit_on_save_and_load(spark, tmp_path, small_dir, models):
    limited_spark = spark.newSession()
    limited_spark.conf.set(trees.MAX_NODES_SETTING, "100")
    with pytest.raises(trees.ModelTooLargeError, match=trees.MAX_NODES_SETTING):
        ModelFolder(limited_spark, tmp_path).save(*models)
    assert list(tmp_path.iterdir()) == []
    with pytest.raises(trees.ModelTooLargeError):
        ModelFolder(limited_spark, small_dir).wear()


def test_expected_path_length():
    actual = forest.expected_path_length(np.array([0, 1, 2, 256]))
    assert actual.tolist() == pytest.approx([0, 0, 1, 10.244771])


def test_samples_are_uniform_and_independent(spark, medium_dir):
    training = read_pandas_table(medium_dir, "wear_training")
    training = training[np.isfinite(training[list(FEATURES)]).all(axis=1)]
    samples = fitting.sample_forest_rows(spark, medium_dir).toPandas()

    assert not samples.duplicated().any()
    assert samples.groupby("tree_id").size().to_dict() == dict.fromkeys(range(100), 256)
    expected_distinct = len(training) * (1 - (1 - 256 / len(training)) ** 100)
    assert samples.sample_id.nunique() == pytest.approx(expected_distinct, rel=0.05)
    for column in ("sample_id", *FEATURES):
        for quartile_ids in np.array_split(
            training.sort_values(column).sample_id.to_numpy(), 4
        ):
            assert 0.23 <= samples.sample_id.isin(quartile_ids).mean() <= 0.27


def test_large_table_sample_overlap_matches_independent_sampling(spark):
    df = spark.range(100_000).toDF("sample_id")
    samples = forest.draw_samples(df, lit(100_000)).toPandas()
    assert len(samples) == 25_600
    assert samples.sample_id.nunique() == pytest.approx(
        100_000 * (1 - 0.99744**100), rel=0.01
    )


def test_fitted_trees_are_well_formed_and_use_every_feature(spark, medium_dir):
    nodes_df = fitting.fit_anomaly_forest(spark, medium_dir)
    nodes = {(node.tree_id, node.node_no): node for node in nodes_df.collect()}
    splits = [node for node in nodes.values() if node.feature is not None]
    assert [(nodes[t, 0].depth, nodes[t, 0].n_rows) for t in range(100)] == [
        (0, 256)
    ] * 100
    assert len(nodes) == 2 * len(splits) + 100
    for node in splits:
        left = nodes[node.tree_id, node.left_child]
        right = nodes[node.tree_id, node.right_child]
        assert left.depth == right.depth == node.depth + 1 <= 8
        assert (
            left.n_rows + right.n_rows == node.n_rows
            and min(left.n_rows, right.n_rows) > 0
        )
    split_fractions = np.bincount([node.feature for node in splits]) / len(splits)
    assert len(split_fractions) == 4 and all(
        0.2 <= fraction <= 0.3 for fraction in split_fractions
    )


def test_small_table_trees_split_only_on_distinct_values(spark):
    speeds = [300.0] * 6 + [math.nextafter(300.0, 400)] * 3 + [-1.7e308, 1.7e308]
    points = [(speed, 13_000.0, 25.0, 0.0) for speed in speeds]
    df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)],
        f"sample_id long, {FEATURE_SCHEMA}",
    )
    for tree in forest.grow_trees(df, lit(len(points))).toArrow().to_pylist():
        leaves = [traverse_tree(tree["nodes"], point)[0] for point in points]
        for leaf in leaves:
            leaf_points = [
                point for point, point_leaf in zip(points, leaves) if point_leaf is leaf
            ]
            assert leaf["n_rows"] == len(leaf_points)
            assert leaf["depth"] == 4 or len(set(leaf_points)) == 1
        assert all(node["n_rows"] > 0 for node in tree["nodes"])


def test_forest_depends_on_seed_but_not_on_partitioning_or_row_order(spark, small_dir):
    df = filter_scorable(read_table(spark, small_dir, "wear_training"))
    fitted_forest = forest.fit_forest(df)
    assert (
        forest.fit_forest(df.repartition(7).sortWithinPartitions("speed"))
        == fitted_forest
    )
    assert forest.fit_forest(df, seed=1) != fitted_forest


def test_scores_each_track_with_its_own_forest(spark, medium_dir):
    readings = read_pandas_table(medium_dir, "telemetry_readings").dropna(
        subset=["track", "rpm"]
    )
    readings = readings[np.isfinite(readings.speed)]
    scores = fitting.fit_track_anomaly_models(spark, medium_dir).toPandas()
    scored = readings.merge(scores, on=["seq", "track"])

    assert len(scored) == len(scores) == len(readings)
    for _, track in scored.groupby("track"):
        score = track.anomaly_score
        if len(track) < 256:
            assert score.isna().all()
            continue
        assert score.between(-1, 1).all()
        assert (score < 0).mean() <= 0.06 and (score <= 0).mean() >= 0.04
        outliers = (
            (track.speed - track.speed.mean()).abs().nlargest(len(track) // 100).index
        )
        assert score[outliers].mean() < score.drop(outliers).mean()


def test_track_scores_match_saved_forest_fitted_on_that_track_only(
    spark, small_dir, tmp_path
):
    track_a_df = filter_scorable(
        read_table(spark, small_dir, "wear_training")
    ).withColumn("track", lit("A"))
    track_b_df = track_a_df.withColumns(
        {
            "track": lit("B"),
            "sample_id": -track_a_df.sample_id,
            "speed": track_a_df.speed / 2,
        }
    )
    path = str(tmp_path / "forests")
    scores_df = track_forests.fit_and_score(
        track_a_df.union(track_b_df), path, shard_rows=150
    )

    saved_forest = forest.Forest.from_table(
        spark.read.parquet(path).where("track = 'A'")
    )
    assert saved_forest == forest.fit_forest(track_a_df)
    expected = track_a_df.select(
        "sample_id", "track", saved_forest.score(measured_features())
    ).collect()
    assert_rows(scores_df.where("track = 'A'"), expected)
