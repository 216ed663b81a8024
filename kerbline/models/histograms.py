"""Histogram-based training of gradient-boosted regression trees.

Features are binned once and cached as blocks of arrays. One pass over the blocks aggregates the
residuals per node, feature and bin, which is enough to add a level to a tree. Models trained
together share each pass, and the size of the collected result is independent of the row count.
The cost of a pass grows with the node count, so this suits the shallow trees used in boosting.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, array_contains, col, count_if, rand, when

from kerbline import defaults
from kerbline.models.features import FEATURES

# Approximate sample size per model for computing bin edges. Trees are fitted on all training rows.
_BIN_EDGE_SAMPLE_ROWS = 1 << 16
_BLOCK_ROWS = 1 << 16
# Re-cache predictions after this many trees, so that later passes cost no more than early ones.
_TREES_PER_CACHE = 5

_UNUSED, _TRAINING, _HELD_OUT = range(3)

# (model index, training or held-out split, binned features, labels, cached predictions)
_Block = tuple[int, int, np.ndarray, np.ndarray, np.ndarray | float]


class FitSpec(NamedTuple):
    """A model's maximum depth and training filter. If `tested`, the other rows are held out."""

    max_depth: int
    training: Column
    tested: bool = False


class Booster:
    """Train several boosted models together on `labelled_df`, which has the features and `label`.

    `trees` holds each model's node lists. Use as a context manager to unpersist the cached blocks.
    """

    def __init__(self, labelled_df: DataFrame, specs: Sequence[FitSpec], max_bins: int):
        self.trees: list[list[list[dict]]] = [[] for _ in specs]
        self._depths = [spec.max_depth for spec in specs]
        self._edges = _compute_bin_edges(labelled_df, specs, max_bins)
        self._max_bins = max_bins
        self._binned = _binned(labelled_df, specs, self._edges).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._blocks, self._cached_trees = self._binned, 0

    def __enter__(self) -> "Booster":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._blocks.unpersist()
        self._binned.unpersist()

    def add_trees(self, weight: float) -> None:
        """Add one tree to each model, fitted to its residuals and scaled by `weight`."""
        if len(self.trees[0]) - self._cached_trees == _TREES_PER_CACHE:
            self._cache_predictions()
        trees = [
            _GrowingTree(*params, weight) for params in zip(self._edges, self._depths)
        ]
        while growing := {
            i: (t.nodes, t.first_open) for i, t in enumerate(trees) if t.is_open()
        }:
            for model_index, histograms in self._sum(
                partial(_compute_histograms, growing, self._max_bins)
            ).items():
                trees[model_index].add_level(histograms)
        for model_trees, tree in zip(self.trees, trees):
            model_trees.append(tree.nodes)

    def errors(self) -> list[tuple[float | None, float | None]]:
        """Return each model's training RMSE and held-out RMSE."""
        rmse = {
            key: math.sqrt(total / n)
            for key, (n, total) in self._sum(_sum_squared_errors).items()
        }
        return [
            (rmse[i, _TRAINING], rmse.get((i, _HELD_OUT)))
            for i in range(len(self.trees))
        ]

    def _sum(self, block_stats: Callable[[_Block], dict]) -> dict:
        """Update each block's predictions, apply `block_stats` and sum the results by key."""
        uncached_trees = [trees[self._cached_trees :] for trees in self.trees]

        def sum_partition(blocks: Iterable[_Block]) -> list[dict]:
            return [
                reduce(
                    _add,
                    (
                        block_stats(_update_predictions(uncached_trees, block))
                        for block in blocks
                    ),
                    {},
                )
            ]

        # Limit the fan-in of each task, and of the driver, to about 64 partial sums.
        depth = max(1, math.ceil(math.log(self._blocks.getNumPartitions(), 64)))
        return self._blocks.mapPartitions(sum_partition).treeReduce(_add, depth)

    def _cache_predictions(self) -> None:
        if self._blocks is not self._binned:
            self._blocks.unpersist()
        # Recompute from the binned RDD each time to keep the lineage short.
        blocks = self._binned.map(
            partial(_update_predictions, [list(trees) for trees in self.trees])
        )
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached_trees = len(self.trees[0])


class _GrowingTree:
    """A tree built level by level as a root-first list. Nodes from `first_open` on can be split."""

    def __init__(self, edges: Sequence[np.ndarray], max_depth: int, weight: float):
        self.nodes: list[dict] = []
        self.first_open = 0
        self._edges = edges
        self._levels_left = max_depth
        self._weight = weight
        self._moments: list[np.ndarray] = []

    def is_open(self) -> bool:
        return not self.nodes or (
            self._levels_left > 0 and self.first_open < len(self.nodes)
        )

    def add_level(self, histograms: np.ndarray) -> None:
        """Split each open node on the feature and bin that most reduce the residual variance."""
        cumulative = histograms.cumsum(axis=-1)
        if not self.nodes:
            self._add_leaf(cumulative[0, :, 0, -1])
        level_start, self.first_open = self.first_open, len(self.nodes)
        if self._levels_left > 0:
            for node_index, left in enumerate(cumulative, level_start):
                self._split(node_index, left, left[..., -1:] - left)
        self._levels_left -= 1

    def _split(self, node_index: int, left: np.ndarray, right: np.ndarray) -> None:
        parent = self._moments[node_index]
        with np.errstate(all="ignore"):
            gain = _variance(parent)
            for child in (left, right):
                gain = gain - child[0] / parent[0] * _variance(child)
        gain[(left[0] == 0) | (right[0] == 0) | np.isnan(gain)] = 0
        feature, last_bin = divmod(int(gain.argmax()), gain.shape[1])
        if gain[feature, last_bin] > 0:
            self.nodes[node_index] = {
                "feature": feature,
                "last_bin": last_bin,
                "threshold": float(self._edges[feature][last_bin]),
                "left_child": self._add_leaf(left[:, feature, last_bin]),
                "right_child": self._add_leaf(right[:, feature, last_bin]),
            }

    def _add_leaf(self, moments: np.ndarray) -> int:
        self._moments.append(moments)
        self.nodes.append({"leaf_value": float(moments[1] / moments[0] * self._weight)})
        return len(self.nodes) - 1


def _variance(moments: np.ndarray) -> np.ndarray:
    count, total, sum_squares = moments
    return (sum_squares - total * total / count) / count


def _compute_bin_edges(
    df: DataFrame, specs: Sequence[FitSpec], max_bins: int
) -> list[list[np.ndarray]]:
    """Return the candidate split thresholds for each model and feature."""
    counts = df.agg(*[count_if(spec.training) for spec in specs]).first()
    if not all(counts):
        raise ValueError("there are no usable training rows")
    sample_filters = [
        spec.training & (col("draw") < _BIN_EDGE_SAMPLE_ROWS / n)
        for spec, n in zip(specs, counts)
    ]
    sample = (
        df.withColumn("draw", rand(defaults.SEED))
        .filter(array_contains(array(*sample_filters), True))
        .select(
            *FEATURES,
            *[
                is_sampled.alias(f"drawn_{i}")
                for i, is_sampled in enumerate(sample_filters)
            ],
        )
        .toArrow()
    )
    model_samples = (sample.filter(sample[f"drawn_{i}"]) for i in range(len(specs)))
    return [
        [_compute_quantile_edges(table[name].to_numpy(), max_bins) for name in FEATURES]
        for table in model_samples
    ]


def _compute_quantile_edges(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return near equal-frequency bin edges, placed midway between adjacent distinct values."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints
    edge_numbers = np.arange(1, max_bins)
    mid_ranks = (counts.cumsum() - counts / 2)[1:]
    nearest = np.searchsorted(
        mid_ranks, edge_numbers * len(sample) / max_bins, side="right"
    )
    # When a frequent value causes duplicate edges, shift them to the following values.
    indices = np.maximum.accumulate(nearest - edge_numbers) + edge_numbers
    return midpoints[indices[indices < len(midpoints)]]


def _binned(
    df: DataFrame, specs: Sequence[FitSpec], edges: list[list[np.ndarray]]
) -> RDD:
    """Return an RDD of binned blocks for all models, with predictions initialised to zero."""
    split_cols = [
        when(spec.training, _TRAINING).when(~spec.training & spec.tested, _HELD_OUT)
        for spec in specs
    ]
    split_cols = [
        split.otherwise(_UNUSED).alias(f"side_{i}")
        for i, split in enumerate(split_cols)
    ]
    num_columns = len(FEATURES) + 1 + len(specs)
    label_index = len(FEATURES)

    def build_blocks(packed_row: Row) -> Iterator[_Block]:
        columns = np.frombuffer(packed_row[0]).reshape(num_columns, -1)
        for model_index, (model_edges, row_splits) in enumerate(
            zip(edges, columns[label_index + 1 :])
        ):
            for split in (_TRAINING, _HELD_OUT):
                *features, labels = (
                    column[row_splits == split] for column in columns[: label_index + 1]
                )
                if len(labels):
                    bins = [
                        np.searchsorted(*pair) for pair in zip(model_edges, features)
                    ]
                    bin_dtype = np.min_scalar_type(max(map(len, model_edges)))
                    yield model_index, split, np.array(bins, bin_dtype), labels, 0.0

    selected_df = df.select(*FEATURES, "label", *split_cols)
    return selected_df.mapInArrow(_pack_batches, "columns binary").rdd.flatMap(
        build_blocks
    )


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack about `_BLOCK_ROWS` rows at a time into one binary value of column-major doubles."""

    def pack(chunks: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch({"columns": [np.hstack(chunks).tobytes()]})

    buffer = []
    for batch in batches:
        buffer.append(
            np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], float)
        )
        if sum(chunk.shape[1] for chunk in buffer) >= _BLOCK_ROWS:
            yield pack(buffer)
            buffer = []
    if buffer:
        yield pack(buffer)


def _find_leaf_indices(nodes: Sequence[dict], bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf index. Assumes that a right child directly follows its sibling."""
    indices = np.zeros(bins.shape[1], np.min_scalar_type(len(nodes)))
    for i, node in enumerate(nodes):
        if "feature" in node:
            goes_right = bins[node["feature"]] > node["last_bin"]
            indices += (indices == i) * (
                goes_right + indices.dtype.type(node["left_child"] - i)
            )
    return indices.astype(np.intp)


def _update_predictions(trees: Sequence[Sequence[list[dict]]], block: _Block) -> _Block:
    """Return the block with the output of its model's `trees` added to the predictions."""
    model_index, split, bins, labels, predictions = block
    for nodes in trees[model_index]:
        leaf_values = np.array([node.get("leaf_value", 0.0) for node in nodes])
        predictions = predictions + leaf_values.take(_find_leaf_indices(nodes, bins))
    return model_index, split, bins, labels, predictions


def _compute_histograms(
    growing: dict[int, tuple[list[dict], int]], max_bins: int, block: _Block
) -> dict:
    """Compute the count, sum and sum of squares of the residuals per open node, feature and bin."""
    model_index, split, bins, labels, predictions = block
    if split != _TRAINING or model_index not in growing:
        return {}
    nodes, first_open = growing[model_index]
    residuals = labels - predictions
    node_offsets = _find_leaf_indices(nodes, bins) * max_bins
    weights = (None, residuals, residuals * residuals)
    size = max(len(nodes), 1) * max_bins
    flat_indices = (node_offsets + feature_bins for feature_bins in bins)
    sums = np.array(
        [[np.bincount(indices, w, size) for w in weights] for indices in flat_indices]
    )
    return {
        model_index: sums.reshape(len(bins), len(weights), -1, max_bins).swapaxes(0, 2)[
            first_open:
        ]
    }


def _sum_squared_errors(block: _Block) -> dict:
    model_index, split, _, labels, predictions = block
    return {
        (model_index, split): np.array(
            [len(labels), np.square(labels - predictions).sum()]
        )
    }


def _add(totals: dict, more: dict) -> dict:
    return totals | {key: totals.get(key, 0) + value for key, value in more.items()}
