"""Distributed training of online learners using iterative parameter mixing.

Each task trains a copy of the model on its own partition of the examples. Spark averages the
resulting parameters, and the next pass starts from that average (McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from kerbline.llm.sampling import bounded_sample, uniform
from kerbline.session import cached
from kerbline.sources.scratch import materialize

_VALUES_PER_SLICE = 1 << 15


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size and iteration counts for training.

    Up to `max_examples` labelled documents are sampled by hash and split into partitions of about
    `part_examples` rows. Training runs `sweeps` passes, and in each pass a task iterates over its
    partition `epochs` times.
    """

    max_examples: int = 50_000
    part_examples: int = 2_000
    sweeps: int = 3
    epochs: int = 3


def sigmoid(margin: float | np.ndarray) -> float | np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def sample_labels(labels: DataFrame, docs: DataFrame, limit: int) -> DataFrame:
    """Return `doc_id` and `label` for at most `limit` of `docs`.

    The result is bounded in size, so it carries a broadcast hint. Labels other than 0 and 1 are
    ignored. If a document has both labels, 1 takes precedence.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    return broadcast(materialize(bounded_sample(valid_labels, "doc_id", limit)))


def cache_shuffled_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches the sampled examples in a deterministic random order.

    Each example has a binary `text` and a `label`.
    """
    sampled_labels = sample_labels(labels, docs, config.max_examples)
    num_partitions = max(1, math.ceil(sampled_labels.count() / config.part_examples))
    return cached(
        docs.select("doc_id", coalesce("text", lit("")).cast("binary").alias("text"))
        .join(sampled_labels, "doc_id")
        .repartitionById(
            num_partitions, (uniform("part", "doc_id") * num_partitions).cast("int")
        )
        .sortWithinPartitions(uniform("order", "doc_id"), "text")
        .select("text", "label")
    )


def train(
    examples: DataFrame,
    state: np.ndarray,
    featurize: Callable[[bytes], tuple[np.ndarray, np.ndarray]],
    update_fn: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
    config: TrainingConfig,
) -> np.ndarray:
    """Train a float32 model `state` that has one row per feature index.

    `featurize` returns a text's distinct feature indices and their values. `update_fn` takes the
    corresponding state rows, the feature values and the label, and returns the updated rows.
    """
    for _ in range(config.sweeps):
        state = _run_training_pass(examples, state, featurize, update_fn, config.epochs)
    return state


def _run_training_pass(
    examples: DataFrame,
    state: np.ndarray,
    featurize: Callable,
    update_fn: Callable,
    epochs: int,
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (*featurize(text.as_py()), label.as_py())
            for batch in batches
            for text, label in zip(batch["text"], batch["label"])
        ]
        if not rows:
            return
        local_state = state.copy()
        for indices, values, label in rows * epochs:
            local_state[indices] = update_fn(local_state[indices], values, label)
        offsets = range(0, local_state.size, _VALUES_PER_SLICE)
        slices = [
            local_state.ravel()[start : start + _VALUES_PER_SLICE].tobytes()
            for start in offsets
        ]
        yield pa.record_batch(
            {"start": offsets, "values": slices, "n": [len(rows)] * len(offsets)}
        )

    averaged_slices = (
        examples.mapInArrow(train_partition, "start long, values binary, n long")
        .groupBy("start")
        .applyInArrow(_average_slices, "start long, values binary")
        .collect()
    )
    state_bytes = b"".join(chunk for _, chunk in sorted(averaged_slices))
    return (
        np.frombuffer(state_bytes, np.float32).reshape(state.shape)
        if state_bytes
        else state
    )


def _average_slices(slices: pa.Table) -> pa.Table:
    values = [
        np.frombuffer(chunk, np.float32) for chunk in slices["values"].to_pylist()
    ]
    mean = np.average(values, axis=0, weights=slices["n"].to_numpy()).astype(np.float32)
    return pa.table({"start": slices["start"][:1], "values": [mean.tobytes()]})
