"""Tables maintained incrementally from streams. Late rows always update their matching record."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from kerbline import schemas
from kerbline.functions.clock import DAY_MS, minute_start
from kerbline.functions.numeric import floor_div
from kerbline.operators.union import union_all
from kerbline.plans import dashboard, feeds
from kerbline.schemas import DOUBLE, INT, LONG, STRING
from kerbline.sources.tables import KeyedTable, SnapshotTable
from kerbline.streaming.batches import foreach_batch


class _MinuteAggregateTable:
    """Aggregates per key and minute, stored in time partitions of `partition_ms`.

    Each micro-batch's aggregates are merged into the stored ones. The table is the only state,
    so there is no state store to bound with a watermark, and late rows are never dropped.
    """

    KEY: str
    # Column name -> (data type, aggregate function that merges partial results).
    TOTALS: Mapping[str, tuple]

    def __init__(self, spark: SparkSession, path: str, partition_ms: int = DAY_MS):
        column_types = {name: data_type for name, (data_type, _) in self.TOTALS.items()}
        schema = schemas.struct(**{self.KEY: STRING}, minute_ms=LONG, **column_types)
        partition_expr = floor_div("minute_ms", partition_ms)
        self._table = KeyedTable(
            spark, path, schema, [self.KEY, "minute_ms"], partition_expr
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _fold_in(self, metrics: DataFrame, checkpoint: str) -> DataStreamWriter:
        aggs = [
            agg_func(name).alias(name) for name, (_, agg_func) in self.TOTALS.items()
        ]

        def process_batch(batch: DataFrame, load_id: str) -> None:
            self._table.accumulate(
                batch.groupBy(*self._table.keys).agg(*aggs), aggs, load_id
            )

        return foreach_batch(metrics, checkpoint, process_batch)


class SpeedWindows(_MinuteAggregateTable):
    """Reading count and mean, min and max speed per driver and minute of event time."""

    KEY = "driver_id"
    TOTALS = {
        "readings": (LONG, F.sum),
        "speed_total": (DOUBLE, F.sum),
        "min_speed": (DOUBLE, F.min),
        "max_speed": (DOUBLE, F.max),
    }

    def job(self, readings: DataFrame, checkpoint: str) -> DataStreamWriter:
        metrics = readings.filter(feeds.is_usable_reading()).select(
            "driver_id",
            minute_start("timestamp_ms").alias("minute_ms"),
            lit(1).alias("readings"),
            *[
                col("speed").alias(name)
                for name in ("speed_total", "min_speed", "max_speed")
            ],
        )
        return self._fold_in(metrics, checkpoint)

    def read(self) -> DataFrame:
        means = (
            super()
            .read()
            .withColumn("speed_total", col("speed_total") / col("readings"))
        )
        return means.withColumnRenamed("speed_total", "avg_speed")


class FeedHealth(_MinuteAggregateTable):
    """Message count, rejected count and payload bytes per feed and minute of arrival time."""

    KEY = "feed"
    TOTALS = {
        "messages": (LONG, F.sum),
        "rejected": (LONG, F.sum),
        "payload_bytes": (LONG, F.sum),
    }

    def job(
        self, messages: Mapping[feeds.Feed, DataFrame], checkpoint: str
    ) -> DataStreamWriter:
        feed_metrics = [
            feeds.decode(stream, feed).select(
                lit(feed.name).alias("feed"),
                minute_start("broker_ms").alias("minute_ms"),
                lit(1).alias("messages"),
                (~col("valid")).cast("int").alias("rejected"),
                zeroifnull(octet_length("msg_value")).alias("payload_bytes"),
            )
            for feed, stream in messages.items()
        ]
        return self._fold_in(union_all(feed_metrics), checkpoint)


class DriverStatus:
    """Each driver's latest reading and pit stop by event time, with reading and stop counts."""

    _SCHEMA = schemas.struct(
        driver_id=STRING,
        reading_ms=LONG,
        track=STRING,
        speed=DOUBLE,
        lat=DOUBLE,
        lon=DOUBLE,
        pit_ms=LONG,
        tire=STRING,
        readings=LONG,
        stops=LONG,
    )

    def __init__(self, spark: SparkSession, path: str, partitions: int = 16):
        """Hash drivers into `partitions`, so an update rewrites only that driver's partition."""
        partition_expr = pmod(xxhash64("driver_id"), lit(partitions))
        self._table = KeyedTable(
            spark, path, self._SCHEMA, ["driver_id"], partition_expr
        )

    def job(
        self, readings: DataFrame, stops: DataFrame, checkpoint: str
    ) -> DataStreamWriter:
        """Upsert from a streaming aggregation, which pre-aggregates hot keys before the shuffle."""
        event_ms = col("timestamp_ms")
        reading = struct(
            event_ms.alias("reading_ms"), "seq", "track", "speed", "lat", "lon"
        )
        stop = struct(event_ms.alias("pit_ms"), "seq", "tire")
        events = [
            readings.filter(feeds.is_usable_reading()).select(
                "driver_id", reading.alias("reading")
            ),
            stops.filter(isnotnull("driver_id")).select(
                "driver_id", stop.alias("stop")
            ),
        ]
        status = (
            union_all(events)
            .groupBy("driver_id")
            .agg(
                F.max("reading").alias("reading"),
                F.max("stop").alias("stop"),
                count("reading").alias("readings"),
                count("stop").alias("stops"),
            )
            .select(
                "driver_id",
                "reading.*",
                "stop.pit_ms",
                "stop.tire",
                "readings",
                "stops",
            )
        )
        # Update mode emits the full row for each changed driver, so the upsert is idempotent.
        writer = foreach_batch(
            status, checkpoint, lambda updates, _: self._table.upsert(updates)
        )
        return writer.outputMode("update")

    def read(self) -> DataFrame:
        return self._table.read()


class LiveSnapshot:
    """The dashboard snapshot, updated from a stream of result rows."""

    _SCHEMA = schemas.struct(schemas.RESULT, recency=INT)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        selection: dashboard.Selection = dashboard.Selection(),
    ):
        self._table = SnapshotTable(spark, path, self._SCHEMA)
        self._selection = selection

    def job(self, results: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Refresh the snapshot on each micro-batch.

        The state holds the latest rows across all drivers, as any driver can evict a displayed row.
        """
        state = SnapshotTable(
            results.sparkSession, f"{checkpoint}/fetched", schemas.RESULT
        )

        def process_batch(batch: DataFrame, load_id: str) -> None:
            candidates = batch.select(*schemas.RESULT.names).unionByName(
                state.read(before=load_id)
            )
            state.replace(dashboard.newest(candidates, dashboard.FETCH_LIMIT), load_id)
            self._table.replace(
                dashboard.snapshot(state.read(), self._selection), load_id
            )

        return foreach_batch(results, checkpoint, process_batch)

    def read(self) -> DataFrame:
        return self._table.read()
