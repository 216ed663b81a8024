"""Message topics backed by Kafka or a directory. Both use the `schemas.MESSAGE` schema."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, shiftleft, struct, unix_millis

from kerbline import schemas
from kerbline.sources.parquet import read_parquet
from kerbline.sources.tables import AppendTable

_KAFKA_SCHEME = "kafka://"
# A Kafka message's seq packs its offset into the high bits and its partition into these low bits.
_PARTITION_BITS = 16


class OrderedLog(Protocol):
    """A log whose rows are read in (`broker_ms`, `seq`) order within each partition."""

    def read_stream(self) -> DataFrame:
        """Stream all rows, starting from the earliest."""

    def partition(self) -> Column:
        """Return an expression for a row's partition id."""

    def next_arrival(self, read_positions: Mapping[int, tuple[int, int]]) -> int | None:
        """Return the earliest `broker_ms` after each partition's (`broker_ms`, `seq`), if any."""


class Topic(OrderedLog, Protocol):
    def read(self) -> DataFrame:
        """Read all retained messages."""

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Publish messages. A folder topic skips a retried `load`; Kafka publishes it again."""


class FolderTopic(AppendTable):
    """A topic stored as Parquet files, for backfills, replays and deployments without a broker."""

    def __init__(
        self, spark: SparkSession, path: str, max_batch_files: int | None = None
    ):
        super().__init__(spark, path, schemas.MESSAGE, max_batch_files)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka connector, to which `options` are passed."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def stream_options(self) -> dict[str, str]:
        subscription_options = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {
            **subscription_options,
            "maxOffsetsPerTrigger": "5000000",
            **self._shared_options,
        }

    def options_after(self, seq: int) -> dict[str, str]:
        """Return options to read the partition of `seq` from the next offset, without a group id."""
        offset, partition = divmod(seq, 1 << _PARTITION_BITS)
        client_options = {
            k: v for k, v in self._shared_options.items() if k.startswith("kafka.")
        }
        client_options.pop("kafka.group.id", None)
        return {
            **client_options,
            "assign": json.dumps({self.name: [partition]}),
            "startingOffsets": json.dumps({self.name: {partition: offset + 1}}),
        }

    def read(self) -> DataFrame:
        return self._read({"subscribe": self.name, **self._shared_options})

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.stream_options)
        return from_kafka(reader.load())

    def partition(self) -> Column:
        return col("seq") % (1 << _PARTITION_BITS)

    def next_arrival(self, read_positions: Mapping[int, tuple[int, int]]) -> int | None:
        next_messages = [
            self._read(self.options_after(seq)).first()
            for _, seq in read_positions.values()
        ]
        return min(
            (message.broker_ms for message in next_messages if message is not None),
            default=None,
        )

    def append(self, df: DataFrame, load: str | None = None) -> None:
        to_kafka(df).write.format("kafka").options(
            topic=self.name, **self._shared_options
        ).save()

    @property
    def _shared_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _read(self, options: Mapping[str, str]) -> DataFrame:
        return from_kafka(self.spark.read.format("kafka").options(**options).load())


def open_topic(
    spark: SparkSession, uri: str, kafka_options: Mapping[str, str] | None = None
) -> Topic:
    """Open the topic at `uri`, which is either `kafka://HOST:PORT/NAME` or a directory path.

    The URI may end in `?OPTION=VALUE&...`. For Kafka these are connector options, such as
    `kafka.group.id` or `maxOffsetsPerTrigger`, and take precedence over `kafka_options`.
    A folder topic supports only `maxFilesPerTrigger`.
    """
    base_uri, _, query = uri.partition("?")
    options = dict(parse_qsl(query, strict_parsing=True))
    if not base_uri.startswith(_KAFKA_SCHEME):
        max_files = options.pop("maxFilesPerTrigger", None)
        if options:
            raise ValueError(f"a folder topic has no option {', '.join(options)}")
        return FolderTopic(spark, base_uri, max_files and int(max_files))
    servers, _, name = base_uri.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}HOST:PORT/TOPIC, got {base_uri}")
    return KafkaTopic(spark, servers, name, {**(kafka_options or {}), **options})


def read_messages(
    spark: SparkSession, uri: str, kafka_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read all retained messages from a Kafka topic, or from any Parquet file or directory."""
    if uri.startswith(_KAFKA_SCHEME):
        return open_topic(spark, uri, kafka_options).read()
    return read_parquet(spark, schemas.MESSAGE, uri)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("seq"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        unix_millis("timestamp").alias("broker_ms"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. A `seq` header lets consumers deduplicate redeliveries."""
    seq = col("seq").cast("string").cast("binary")
    return messages.select(
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
        array(struct(lit("seq").alias("key"), seq.alias("value"))).alias("headers"),
    )
