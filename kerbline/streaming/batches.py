"""Shared streaming utilities: sinks, and running aggregates persisted across micro-batches."""

import json
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from kerbline.operators.running import MeasureGroup, compute_final_aggregates
from kerbline.session import cached, run_concurrently
from kerbline.sources.files import Location
from kerbline.sources.tables import LoadDirectory, SnapshotTable


def foreach_batch(
    stream: DataFrame, checkpoint: str, *handlers: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call each handler with every micro-batch and its load name.

    The load name is an idempotency key. It is stable across retries and differs between
    checkpoints, so a table can skip a retried batch without confusing a new job's batch ids with
    an old job's. Multiple handlers run concurrently on one cached copy of the batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id is None:
            raise RuntimeError(
                "streaming jobs need PySpark's pinned thread mode, the default"
            )
        tasks = [
            partial(handler, batch_df, f"{query_id}-{batch_id}") for handler in handlers
        ]
        if len(tasks) == 1:
            return tasks[0]()
        with cached(batch_df):
            # Materialize the cache first, or the handlers would race to read and decode the batch.
            batch_df.count()
            run_concurrently(spark, *tasks)

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def to_parquet(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append a stream to a Parquet table through Spark's exactly-once file sink."""
    return stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a query until it has processed all currently available data. Raises if it fails."""
    writer.trigger(availableNow=True).start().awaitTermination()


class BatchDecisionLog:
    """Small per-batch values, persisted in the checkpoint to make retries deterministic."""

    def __init__(self, spark: SparkSession, path: str):
        self._loads = LoadDirectory(spark, path)

    def once(self, load: str, compute_fn: Callable[[], Any]) -> Any:
        """Return the result of `compute_fn`, computed once per `load` and round-tripped via JSON."""

        def get_entry_file(folder: str) -> Location:
            return Location(self._loads.root.spark, folder) / "note.json"

        self._loads.add(
            load,
            lambda folder: get_entry_file(folder).write_text(json.dumps(compute_fn())),
        )
        self._loads.retire()
        return json.loads(get_entry_file(self._loads.paths()[-1]).read_text())


class RunningState:
    """Running aggregate state, persisted as a table in the checkpoint directory.

    Spark's keyed state would send all rows of a hot driver or track key to one task, unsorted and
    through Python. Storing the state as a table with one row per key lets a micro-batch use the
    same skew-resistant, native plan as a batch job.
    """

    def __init__(
        self, stream: DataFrame, path: str, order: Sequence[str], *groups: MeasureGroup
    ):
        self._order = order
        self._groups = groups
        schema = compute_final_aggregates(stream, order, *groups).schema.toNullable()
        self._table = SnapshotTable(stream.sparkSession, path, schema)

    def before(self, load: str) -> DataFrame:
        """Return a micro-batch's initial state (`opening`), which is stable across retries."""
        return self._table.read(before=load)

    def advance(self, batch_df: DataFrame, load: str) -> None:
        """Update the state with a micro-batch and persist it."""
        new_state = compute_final_aggregates(
            batch_df, self._order, *self._groups, opening=self.before(load)
        )
        self._table.replace(new_state, load)
