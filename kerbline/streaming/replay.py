"""Replay stored tables through a streaming job to simulate live arrival."""

import math
from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from kerbline.functions.numeric import floor_div
from kerbline.operators.slices import SLICE_COLUMN, Slices, estimate_task_count
from kerbline.operators.union import union_all
from kerbline.plans.feeds import ARRIVAL_ORDER
from kerbline.session import SHUFFLE_PARTITIONS, overridden
from kerbline.sources.files import Location
from kerbline.sources.scratch import scratch_path
from kerbline.sources.tables import AppendTable

_DELIVERY, _TABLE = "delivery", "table_no"
_ROWS_PER_CORE = 4_000_000
# Tasks that read a delivery often decode it too, so they get fewer rows than usual.
_DECODING_WEIGHT = 2
_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class Replay:
    """Replays each table into its own log (`logs`, read via `streams`) in a series of deliveries.

    A delivery is a contiguous range of rows in a global sort order across all tables: the first
    column of `order`, then the table's argument position, then the remaining columns. There are
    at least `min_deliveries`, and more if needed to limit each to about `max_rows`, which by
    default scales with the cluster size. `batches` sets the number of micro-batches per delivery
    for each table (one by default).
    """

    def __init__(
        self,
        *tables: DataFrame,
        order: Sequence[str] = ARRIVAL_ORDER,
        min_deliveries: int = 3,
        max_rows: int | None = None,
        batches: Sequence[int] | None = None,
    ):
        self._spark = spark = tables[0].sparkSession
        replay_dir = Location(spark, scratch_path(spark, "replay"))
        self._staged = replay_dir / "staged"

        df = union_all(
            [t.withColumn(_TABLE, lit(index)) for index, t in enumerate(tables)]
        )
        total = df.count()
        max_rows = max_rows or _ROWS_PER_CORE * spark.sparkContext.defaultParallelism
        self._pending = deque(range(max(min_deliveries, math.ceil(total / max_rows))))
        self._rows_per_delivery = total // len(self._pending)
        batches = batches or [1] * len(tables)
        num_files = max(
            estimate_task_count(spark, self._rows_per_delivery * _DECODING_WEIGHT),
            *batches,
        )
        self._stage(df, [order[0], _TABLE, *order[1:]], total, num_files)

        self.logs = [
            AppendTable(
                spark,
                (replay_dir / str(index)).path,
                table.schema,
                math.ceil(num_files / num_batches),
            )
            for index, (table, num_batches) in enumerate(zip(tables, batches))
        ]
        self.streams = [log.read_stream() for log in self.logs]

    def run(self, writer: DataStreamWriter, deliveries: int | None = None) -> None:
        """Replay the next `deliveries` (all remaining by default), running `writer` after each.

        Each run processes all available data. Query failures are raised to the caller.
        """
        for _ in list(self._pending)[:deliveries]:
            self._deliver(f"{_DELIVERY}={self._pending.popleft()}")
            num_partitions = estimate_task_count(self._spark, self._rows_per_delivery)
            with overridden(
                self._spark, {SHUFFLE_PARTITIONS: str(num_partitions), **_SETTINGS}
            ):
                query = writer.trigger(availableNow=True).start()
            query.awaitTermination()

    def _deliver(self, partition_name: str) -> None:
        for index, log in enumerate(self.logs):
            staged_dir = self._staged / partition_name / f"{_TABLE}={index}"
            if staged_dir.exists():
                log.adopt(staged_dir)

    def _stage(
        self, df: DataFrame, order: Sequence[str], total: int, num_files: int
    ) -> None:
        slices = Slices.equal_parts(df, order, total, len(self._pending) * num_files)
        delivery_id = floor_div(
            col(SLICE_COLUMN).cast("long") * len(self._pending), slices.count
        )
        (
            slices.label(df)
            .repartitionById(slices.count, SLICE_COLUMN)
            .withColumn(_DELIVERY, delivery_id)
            .drop(SLICE_COLUMN)
            .write.partitionBy(_DELIVERY, _TABLE)
            .parquet(self._staged.path)
        )
