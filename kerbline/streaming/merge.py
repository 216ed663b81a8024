"""Merge two independently consumed logs in arrival order.

Each streaming source advances at its own rate. On a backlog, a sparse weather topic can run days
ahead of the telemetry, or a throttled one can lag behind, so an unaligned micro-batch would join
readings to the wrong weather. Early rows are therefore buffered in a table in the checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from kerbline.operators import asof
from kerbline.session import run_concurrently
from kerbline.sources.tables import SnapshotTable
from kerbline.sources.topics import OrderedLog
from kerbline.streaming.batches import BatchDecisionLog, foreach_batch

# Flags an emitted right-side row that is retained only to track its partition's read position.
_DONE = "_done"


def merge_in_arrival_order(
    left: OrderedLog,
    right: OrderedLog,
    checkpoint: str,
    handler: Callable[[DataFrame, DataFrame, str], None],
) -> DataStreamWriter:
    """Call `handler` with the left rows, right rows and load name of consecutive time ranges.

    A right row is buffered until there is a left row with the same or a later arrival time. A left
    row is buffered only while the right log has an unread row with the same or an earlier arrival
    time, so an idle right log never blocks the left. A retried load receives the same rows.
    """
    left_stream = left.read_stream()
    right_stream = right.read_stream()
    stream = asof.union_with_side(left_stream, right_stream).withColumn(
        _DONE, lit(False)
    )
    spark = stream.sparkSession
    arrival_ms = col("broker_ms")
    buffer_table = SnapshotTable(
        spark, f"{checkpoint}/waiting", stream.schema.toNullable()
    )
    cutoff_log = BatchDecisionLog(spark, f"{checkpoint}/cuts")

    def compute_cutoff(events: DataFrame) -> dict:
        """Return the highest `broker_ms` to emit and the last `seq` of each right-side partition."""
        partition = when(~asof.is_left_row(), right.partition())
        read_positions = dict(
            events.groupBy(partition).agg(F.max(struct(arrival_ms, "seq"))).collect()
        )
        cutoff_ms, _ = read_positions.pop(None, (None, None))
        if (
            cutoff_ms is not None
            and (next_unread_ms := right.next_arrival(read_positions)) is not None
        ):
            cutoff_ms = min(cutoff_ms, next_unread_ms - 1)
        return {"cut": cutoff_ms, "last": [seq for _, seq in read_positions.values()]}

    def process_batch(batch_df: DataFrame, load: str) -> None:
        events = batch_df.unionByName(buffer_table.read(before=load))
        cutoff = cutoff_log.once(load, partial(compute_cutoff, events))
        is_within_cutoff = (
            lit(False) if cutoff["cut"] is None else arrival_ms <= cutoff["cut"]
        )
        ready_df = events.filter(is_within_cutoff & ~col(_DONE))
        is_last_in_partition = ~asof.is_left_row() & col("seq").isin(cutoff["last"])
        buffered_df = events.withColumn(_DONE, col(_DONE) | is_within_cutoff).filter(
            ~col(_DONE) | is_last_in_partition
        )
        left_df = ready_df.filter(asof.is_left_row()).select(*left_stream.columns)
        right_df = ready_df.filter(~asof.is_left_row()).select(*right_stream.columns)
        run_concurrently(
            batch_df.sparkSession,
            partial(handler, left_df, right_df, load),
            partial(buffer_table.replace, buffered_df, load),
        )

    return foreach_batch(stream, checkpoint, process_batch)
