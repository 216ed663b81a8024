"""Interval join of each pit stop with the driver's readings shortly before it.

Either side may arrive days late, so no watermark could bound the join state without losing matches.
Instead, both sides are stored in time-partitioned tables, and each micro-batch is joined with the
partitions that overlap its join windows.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, pmod, sequence
from pyspark.sql.streaming import DataStreamWriter

from kerbline import schemas
from kerbline.functions.clock import DAY_MS, shift_timestamp
from kerbline.functions.numeric import floor_div
from kerbline.operators import asof
from kerbline.operators.joins import get_shuffle_partitions
from kerbline.plans.feeds import is_usable_reading
from kerbline.session import run_concurrently
from kerbline.sources.tables import AppendTable, PartitionedLog
from kerbline.streaming.batches import foreach_batch

LEAD_MS = 30_000

_BUCKET_JOIN_KEYS = ["driver_id", "bucket"]


def stream_pit_approaches(
    stops: DataFrame,
    readings: DataFrame,
    output_table: AppendTable,
    checkpoint: str,
    lead_ms: int = LEAD_MS,
    partition_ms: int = DAY_MS,
) -> DataStreamWriter:
    """Apply `join_pit_approaches` to two streams, appending each pair once both sides arrive."""
    stops = stops.filter(isnotnull("driver_id")).select(
        "seq", "driver_id", "timestamp_ms"
    )
    readings = readings.filter(is_usable_reading()).select(*stops.columns, "speed")
    spark = stops.sparkSession
    event_ms = col("timestamp_ms")
    partition_expr = floor_div(event_ms, partition_ms)
    stop_log = PartitionedLog(
        spark, f"{checkpoint}/stops", stops.schema, partition_expr
    )
    reading_log = PartitionedLog(
        spark, f"{checkpoint}/readings", readings.schema, partition_expr
    )

    def read_candidates(
        log: PartitionedLog, new_df: DataFrame, offset_ms: int, load_id: str
    ) -> DataFrame:
        """Read rows from earlier batches that may fall in the join window of a `new_df` row.

        Each window starts `offset_ms` after the row's timestamp and spans `lead_ms`.
        """
        start = shift_timestamp(event_ms, offset_ms)
        end = shift_timestamp(event_ms, offset_ms + lead_ms)
        partitions = sequence(
            floor_div(start, partition_ms), floor_div(end, partition_ms)
        )
        min_ms, max_ms = new_df.agg(F.min(start), F.max(end)).first()
        return log.read(new_df.select(explode(partitions)), load_id).filter(
            event_ms.between(min_ms, max_ms)
        )

    def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_reading = asof.is_left_row()
        return (
            batch.filter(~is_reading)[stops.columns],
            batch.filter(is_reading)[readings.columns],
        )

    def join_batch(batch: DataFrame, load_id: str) -> None:
        new_stops, new_readings = split_batch(batch)
        old_stops, old_readings = run_concurrently(
            batch.sparkSession,
            partial(read_candidates, stop_log, new_readings, 0, load_id),
            partial(read_candidates, reading_log, new_stops, -lead_ms, load_id),
        )
        matches = join_pit_approaches(
            new_stops, new_readings.union(old_readings), lead_ms
        )
        output_table.append(
            matches.union(join_pit_approaches(old_stops, new_readings, lead_ms)),
            load_id,
        )

    def update_state(batch: DataFrame, load_id: str) -> None:
        for log, new_df in zip((stop_log, reading_log), split_batch(batch)):
            log.append(new_df, load_id)

    return foreach_batch(
        asof.union_with_side(readings, stops), checkpoint, join_batch, update_state
    )


def join_pit_approaches(
    stops: DataFrame, readings: DataFrame, lead_ms: int = LEAD_MS
) -> DataFrame:
    """Join each stop with the same driver's readings from at most `lead_ms` before it.

    The join keys are the driver, a time bucket and a salt. Bucketing compares a stop only with
    nearby readings, and salting spreads a skewed driver across all tasks. A stop is replicated
    only to the salts that occur in its buckets.
    """
    event_ms = col("timestamp_ms")
    bucket, first_bucket = (
        floor_div(ts, 2 * lead_ms)
        for ts in (event_ms, shift_timestamp(event_ms, -lead_ms))
    )
    readings = readings.select(
        col("seq").alias("reading_seq"),
        "driver_id",
        event_ms,
        "speed",
        bucket.alias("bucket"),
        pmod(F.hash("seq"), lit(get_shuffle_partitions(stops))).alias("salt"),
    )
    stops = stops.select(
        col("seq").alias("pit_seq"),
        "driver_id",
        event_ms.alias("pit_ms"),
        explode(sequence(first_bucket, bucket)).alias("bucket"),
    )
    return (
        stops.join(
            readings.select(*_BUCKET_JOIN_KEYS, "salt").distinct(), _BUCKET_JOIN_KEYS
        )
        .join(readings, [*_BUCKET_JOIN_KEYS, "salt"])
        .withColumn("lead_ms", col("pit_ms") - event_ms)
        .filter(col("lead_ms").between(0, lead_ms))
        .select(*schemas.PIT_APPROACH.names)
    )
