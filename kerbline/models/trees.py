"""Vectorised inference for ensembles of saved decision trees.

A forest has over ten thousand nodes, more than Spark can compile as one CASE expression, so trees
are evaluated on Arrow batches with NumPy. Tree traversal is replaced by a lookup based on
QuickScorer (Lucchese et al., SIGIR 2015): each feature's value selects a bitmask of the reachable
leaves, and ANDing the masks of all features leaves one bit set per tree.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Trees are serialised to every task. This limit bounds their size and that of their bitmasks.
MAX_NODES_SETTING = "spark.kerbline.model.maxNodes"
_DEFAULT_MAX_NODES = 250_000

_WORD_BITS = 64
# Mask size is quadratic in the number of trees per lookup, so large models are split into groups.
_TREES_PER_GROUP = 128
# Score rows in small blocks so that their masks stay in the CPU cache.
_BLOCK_ROWS = 256


class ModelTooLargeError(RuntimeError):
    """Raised when a model's node count exceeds the session's `MAX_NODES_SETTING`."""


def validate_model_size(spark: SparkSession, trees: pa.Table) -> None:
    """Raise if a model has no trees or too many nodes. Applies to both saving and loading."""
    if not len(trees):
        raise ValueError("a model needs at least one tree")
    if len(trees["nodes"].combine_chunks().flatten()) > (
        limit := _get_max_nodes(spark)
    ):
        raise ModelTooLargeError(
            f"the model has more than {limit} nodes; raise {MAX_NODES_SETTING}"
        )


def collect_trees(df: DataFrame, schema: StructType) -> pa.Table:
    """Collect a model's trees to the driver, validate the model size and sort by `tree_id`."""
    trees = df.to(schema).limit(_get_max_nodes(df.sparkSession) + 1).toArrow()
    validate_model_size(df.sparkSession, trees)
    return trees.sort_by("tree_id").cast(to_arrow_schema(schema))


def _get_max_nodes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_NODES_SETTING, str(_DEFAULT_MAX_NODES)))


class Ensemble:
    """A tree ensemble stored as flat arrays. `leaf_value` maps nodes and their depths to values.

    `nodes` has one list per tree, root first; a value at or below a node's threshold goes left.
    """

    def __init__(
        self,
        nodes: pa.ListArray,
        leaf_value: Callable[[pa.StructArray, np.ndarray], np.ndarray],
    ):
        self._nodes = nodes
        self._leaf_value = leaf_value

    def totals(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's sum of leaf values over all trees."""
        return sum(
            lookup.apply(features, lambda v: v.sum(axis=1)) for lookup in self._groves
        )

    def total(self, features: Sequence[Column]) -> Column:
        """Return `totals` as a column. Non-finite features yield an undefined value, not an error."""

        @arrow_udf("double")
        def sum_of_leaves(*columns: pa.Array) -> pa.Array:
            return pa.array(self.totals(_to_numpy(columns)))

        return sum_of_leaves(*features)

    def staged_totals(self, features: Sequence[Column]) -> Column:
        """Return an array column with the cumulative sum of leaf values after each tree."""

        @arrow_udf("array<double>")
        def running_sum_of_leaves(*columns: pa.Array) -> pa.Array:
            tree_values = [
                lookup.apply(_to_numpy(columns), lookup.by_tree)
                for lookup in self._groves
            ]
            sums = np.hstack(tree_values).cumsum(axis=1)
            offsets = np.arange(len(sums) + 1) * sums.shape[1]
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), sums.ravel())

        return running_sum_of_leaves(*features)

    @cached_property
    def _groves(self) -> list["_LeafLookup"]:
        starts = range(0, len(self._nodes), _TREES_PER_GROUP)
        return [
            _LeafLookup(self._nodes.slice(i, _TREES_PER_GROUP), self._leaf_value)
            for i in starts
        ]


class _LeafLookup:
    """Bitmask lookup for a group of trees, with one bit per leaf. Trees never share a word."""

    def __init__(self, trees: pa.ListArray, leaf_value: Callable):
        nodes = trees.flatten()
        sizes = trees.value_lengths().to_numpy()
        tree_index = np.repeat(np.arange(len(sizes)), sizes)
        feature = nodes.field("feature").fill_null(-1).to_numpy()
        threshold = nodes.field("threshold").to_numpy(zero_copy_only=False)
        self._cuts = [
            np.unique(threshold[feature == f]) for f in range(max(feature.max(), 0) + 1)
        ]
        low, high, depth = self._boxes(
            nodes, feature, threshold, np.cumsum(sizes) - sizes, tree_index
        )

        leaves = np.flatnonzero((feature < 0) & (low < high).all(axis=1))
        leaf_counts = np.bincount(tree_index[leaves])
        word_counts = -(-leaf_counts // _WORD_BITS)
        self._first_words = np.cumsum(word_counts) - word_counts
        padding = word_counts * _WORD_BITS - leaf_counts
        padding_before = padding.cumsum() - padding
        word, bit = divmod(
            np.arange(len(leaves)) + padding_before[tree_index[leaves]], _WORD_BITS
        )

        # Each word has a zero-valued sentinel slot, selected when the leaf is in another word.
        values = np.zeros((word_counts.sum(), _WORD_BITS + 1))
        values[word, bit] = leaf_value(nodes, depth)[leaves]
        self._values = values.ravel()
        self._word_starts = np.arange(len(values)) * (_WORD_BITS + 1)

        self._masks = []
        for f, edges in enumerate(self._cuts):
            toggles = np.zeros((len(edges) + 2, len(values)), np.uint64)
            for bound in (low, high):
                np.bitwise_xor.at(
                    toggles, (bound[leaves, f], word), 1 << bit.astype(np.uint64)
                )
            self._masks.append(np.bitwise_xor.accumulate(toggles, out=toggles))

    def apply(
        self,
        features: Sequence[np.ndarray],
        combine: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Look up the rows' leaf values block by block and aggregate them with `combine`."""
        bins = self.bins(features)
        starts = range(0, max(len(bins), 1), _BLOCK_ROWS)
        return np.concatenate(
            [combine(self.reached(bins[i : i + _BLOCK_ROWS])) for i in starts]
        )

    def by_tree(self, leaf_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(leaf_values, self._first_words, axis=1)

    def bins(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the bin index per row and feature: the number of thresholds below the value."""
        return np.column_stack(
            [np.searchsorted(edges, x) for edges, x in zip(self._cuts, features)]
        )

    def reached(self, bins: np.ndarray) -> np.ndarray:
        """Return the reached leaf's value per row and word, or 0 if the leaf is in another word."""
        leaf_mask = self._masks[0][bins[:, 0]]
        for f in range(1, len(self._masks)):
            leaf_mask &= self._masks[f][bins[:, f]]
        leaf_mask -= 1
        return self._values.take(self._word_starts + np.bitwise_count(leaf_mask))

    def _boxes(
        self,
        nodes: pa.StructArray,
        feature: np.ndarray,
        threshold: np.ndarray,
        roots: np.ndarray,
        tree_index: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's half-open bin range [low, high) per feature, and its depth."""
        left, right = (
            nodes.field(child_field).fill_null(0).to_numpy() + roots[tree_index]
            for child_field in ("left_child", "right_child")
        )
        first_bin_right = self.bins([threshold] * len(self._cuts)) + 1
        low = np.zeros(first_bin_right.shape, int)
        high = low + [len(edges) + 1 for edges in self._cuts]
        depth = np.zeros(len(nodes), int)
        parents = roots
        while len(parents := parents[feature[parents] >= 0]):
            split_feature = feature[parents]
            for children in (left[parents], right[parents]):
                low[children], high[children] = low[parents], high[parents]
                depth[children] = depth[parents] + 1
            high[left[parents], split_feature] = np.minimum(
                high[parents, split_feature], first_bin_right[parents, split_feature]
            )
            low[right[parents], split_feature] = np.maximum(
                low[parents, split_feature], first_bin_right[parents, split_feature]
            )
            parents = np.concatenate([left[parents], right[parents]])
        return low, high, depth


def _to_numpy(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    return [column.to_numpy(zero_copy_only=False) for column in columns]
