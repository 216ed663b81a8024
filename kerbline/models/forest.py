"""Anomaly detection with an isolation forest (Liu, Ting and Zhou, ICDM 2008).

Random splits isolate outliers in few steps, so a short mean path length indicates an anomaly.
Training draws the samples for all trees in a single scan, then builds each tree in its own group.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
    row_number,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from kerbline import defaults, schemas
from kerbline.functions.numeric import unit_hash
from kerbline.models.features import FEATURES, measured_features
from kerbline.models.trees import Ensemble, collect_trees
from kerbline.operators.quantiles import exact_quantile
from kerbline.session import SHUFFLE_PARTITIONS
from kerbline.sources.scratch import materialize

NUM_TREES = 100
SAMPLE_SIZE = 256
# Target fraction of training rows that score below zero.
CONTAMINATION = 0.05

_EULER_GAMMA = 0.5772156649
# Expected candidate rows per tree; the probability of fewer than SAMPLE_SIZE is below 1e-20.
_NUM_SAMPLE_CANDIDATES = 448
_NODES_WITH_DEPTH_TYPE = ArrayType(
    schemas.struct(schemas.ANOMALY_NODES.elementType, depth=schemas.INT)
)


@dataclass(frozen=True)
class Forest:
    """An isolation forest. `trees` has `tree_id` and `nodes`; `offset` is the raw score mapped to 0."""

    trees: pa.Table
    offset: float = 0.0

    @classmethod
    def from_table(cls, df: DataFrame) -> "Forest":
        trees = collect_trees(df, schemas.ANOMALY_TREES)
        return cls(trees.select(["tree_id", "nodes"]), trees["score_offset"][0].as_py())

    def to_table(self, spark: SparkSession) -> DataFrame:
        trees = spark.createDataFrame(self.trees).withColumn(
            "score_offset", lit(self.offset)
        )
        return trees.to(schemas.ANOMALY_TREES)

    def raw_score(self, features: Sequence[Column]) -> Column:
        """Return the uncalibrated score, ranging from -1 (most anomalous) towards 0."""
        total_path_length = build_path_length_ensemble(self.trees).total(features)
        return raw_score(total_path_length / len(self.trees))

    def score(self, features: Sequence[Column]) -> Column:
        """Return the raw score minus the offset; lower is more anomalous."""
        return self.raw_score(features) - self.offset


def build_path_length_ensemble(trees: pa.Table) -> Ensemble:
    """Build an ensemble whose leaf values are the depth plus the expected remaining path length."""

    def leaf_value(nodes: pa.StructArray, depth: np.ndarray) -> np.ndarray:
        return depth + expected_path_length(
            nodes.field("n_rows").to_numpy(zero_copy_only=False)
        )

    return Ensemble(trees["nodes"].combine_chunks(), leaf_value)


def expected_path_length(rows: np.ndarray | int) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of `rows` samples."""
    n = np.maximum(rows, 3)
    estimate = 2 * (np.log(n - 1) + _EULER_GAMMA) - 2 * (n - 1) / n
    return np.select([np.less(rows, 2), np.equal(rows, 2)], [0.0, 1.0], estimate)


def raw_score(mean_path_length: Column) -> Column:
    return -F.pow(2.0, -mean_path_length / float(expected_path_length(SAMPLE_SIZE)))


def draw_samples(
    rows: DataFrame,
    group_size: Column,
    group_cols: Sequence[str] = (),
    seed: int = defaults.SEED,
) -> DataFrame:
    """Draw a uniform sample without replacement for each group and `tree_id`.

    `group_size` is the row count of the row's group. Sampling is deterministic given the seed and
    `sample_id` values. Each tree Bernoulli-samples candidate rows and keeps the first `SAMPLE_SIZE`
    in random order. The first tree to select a row follows a geometric distribution, so most rows
    are filtered out with a single hash instead of one hash per tree.
    """

    def uniform_hash(salt: str, *columns: str) -> Column:
        return unit_hash(lit(f"{salt}:{seed}"), "sample_id", *columns)

    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    sample_prob = col("_chance")
    first_tree = col("_first_tree")
    geometric_skip = when(
        sample_prob < 1, floor(log(uniform_hash("first")) / log1p(-sample_prob))
    ).otherwise(0)
    sample_window = Window.partitionBy(*group_cols, "tree_id").orderBy(
        uniform_hash("order", "tree_id"), "sample_id"
    )
    return (
        rows.withColumn(
            "_chance", _NUM_SAMPLE_CANDIDATES / greatest(group_size, lit(1))
        )
        .withColumn("_first_tree", geometric_skip)
        .where(first_tree < NUM_TREES)
        .withColumn("tree_id", explode(sequence(first_tree, lit(NUM_TREES - 1))))
        .where(
            (col("tree_id") == first_tree)
            | (uniform_hash("offer", "tree_id") < sample_prob)
        )
        # An explicit partition count stops AQE from coalescing these small but CPU-heavy groups.
        .repartition(num_partitions, *group_cols, "tree_id")
        .withColumn("_turn", row_number().over(sample_window))
        .where(col("_turn") <= SAMPLE_SIZE)
        .select("tree_id", *rows.columns)
    )


def grow_trees(
    rows: DataFrame,
    group_size: Column,
    group_cols: Sequence[str] = (),
    seed: int = defaults.SEED,
) -> DataFrame:
    """Build one tree per group and `tree_id`, returned as a row of `nodes` with their depths."""
    keys = [*group_cols, "tree_id"]
    node_type = to_arrow_type(_NODES_WITH_DEPTH_TYPE)

    def build_tree(sample: pa.Table) -> pa.Table:
        points = np.column_stack([sample[name].to_numpy() for name in FEATURES])
        nodes = _build_isolation_tree(
            points, np.random.default_rng([seed, sample["tree_id"][0].as_py()])
        )
        return (
            sample.select(keys)
            .slice(0, 1)
            .append_column("nodes", pa.array([nodes], node_type))
        )

    samples = draw_samples(rows, group_size, group_cols, seed).select(
        *keys, *measured_features()
    )
    schema = schemas.struct(samples.select(*keys).schema, nodes=_NODES_WITH_DEPTH_TYPE)
    return samples.groupBy(*keys).applyInArrow(build_tree, schema)


def explode_tree_nodes(trees: DataFrame) -> DataFrame:
    """Explode the output of `grow_trees` into one row per node."""
    fields = ["depth", *schemas.ANOMALY_NODES.elementType.names]
    nodes = trees.select("tree_id", posexplode("nodes").alias("node_no", "node"))
    return nodes.select("tree_id", "node_no", *[f"node.{name}" for name in fields])


def compute_training_scores(forest: Forest, rows: DataFrame) -> DataFrame:
    """Compute each row's `raw_score` from its measured features, materialized for reuse."""
    return materialize(
        rows.select(forest.raw_score(measured_features()).alias("raw_score"))
    )


def compute_score_offset(
    scores: DataFrame, share: float = CONTAMINATION
) -> float | None:
    """Return the offset that shifts `share` of the raw scores below zero, or None for empty input."""
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, got {share}")
    return exact_quantile(scores, [], "raw_score", share, "offset").first().offset


def calibrate_forest(
    trees: DataFrame, rows: DataFrame, share: float = CONTAMINATION
) -> Forest:
    """Build a forest from newly trained trees and calibrate its score offset on `rows`."""
    forest = Forest.from_table(trees.withColumn("score_offset", lit(0.0)))
    return replace(
        forest,
        offset=compute_score_offset(compute_training_scores(forest, rows), share),
    )


def fit_forest(
    rows: DataFrame,
    seed: int = defaults.SEED,
    share: float = CONTAMINATION,
    total: int | None = None,
) -> Forest:
    """Fit and calibrate a forest on rows with a unique `sample_id` and four finite features.

    Pass the row count as `total`, if known, to avoid recounting.
    """
    row_count = lit(rows.count() if total is None else total)
    return calibrate_forest(grow_trees(rows, row_count, seed=seed), rows, share)


def _build_isolation_tree(points: np.ndarray, rng: np.random.Generator) -> list[dict]:
    """Build one isolation tree and return its nodes in pre-order."""
    max_depth = math.ceil(math.log2(len(points)))
    nodes: list[dict] = []

    def build_subtree(subset: np.ndarray, depth: int) -> int:
        node_index = len(nodes)
        node = {"n_rows": len(subset), "depth": depth}
        nodes.append(node)
        if depth == max_depth or len(subset) == 1:
            return node_index
        mins = subset.min(axis=0).tolist()
        maxs = subset.max(axis=0).tolist()
        splittable_features = [
            f for f, (low, high) in enumerate(zip(mins, maxs)) if low < high
        ]
        if splittable_features:
            feature = splittable_features[int(rng.random() * len(splittable_features))]
            fraction = rng.random()
            low, high = mins[feature], maxs[feature]
            # Clamp the threshold so that floating-point rounding cannot leave either child empty.
            threshold = min(
                max(low * (1 - fraction) + high * fraction, low),
                math.nextafter(high, low),
            )
            left_mask = subset[:, feature] <= threshold
            node.update(feature=feature, threshold=threshold)
            node["left_child"] = build_subtree(subset[left_mask], depth + 1)
            node["right_child"] = build_subtree(subset[~left_mask], depth + 1)
        return node_index

    build_subtree(points, 0)
    return nodes
