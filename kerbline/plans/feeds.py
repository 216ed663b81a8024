"""Definitions of the three message feeds, with conversions between messages and typed rows.

Everything here supports both batch and streaming DataFrames, except `build_timeline` (batch only).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from kerbline import schemas
from kerbline.functions import strict_json
from kerbline.functions.numeric import all_finite
from kerbline.functions.strict_json import FieldType
from kerbline.operators.running import MeasureGroup, count, with_running_aggregates
from kerbline.operators.union import union_all

ARRIVAL_ORDER = ("broker_ms", "seq")
EVENT_ORDER = ("timestamp_ms", "seq")


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed definition: its payload `fields`, the `required` ones, and the message `key` field."""

    name: str
    topic: str
    schema: StructType
    fields: Mapping[str, FieldType]
    required: tuple[str, ...]
    key: str | None = None


TELEMETRY = Feed(
    "telemetry",
    "telemetry_stream",
    schemas.TELEMETRY,
    {
        "driver_id": FieldType.NAME,
        "track": FieldType.TEXT,
        "timestamp": FieldType.INT64,
        "speed": FieldType.NUMBER,
        "rpm": FieldType.INT32,
        "lat": FieldType.NUMBER,
        "lon": FieldType.NUMBER,
    },
    required=("driver_id", "speed"),
    key="driver_id",
)
WEATHER = Feed(
    "weather",
    "weather_stream",
    schemas.WEATHER,
    {
        "track": FieldType.TEXT,
        "timestamp": FieldType.INT64,
        "temperature": FieldType.NUMBER,
        "rain_intensity": FieldType.NUMBER,
    },
    required=("track", "timestamp"),
)
PIT_STOPS = Feed(
    "pitstop",
    "pitstop_stream",
    schemas.PIT_STOP,
    {
        "driver_id": FieldType.NAME,
        "timestamp": FieldType.INT64,
        "pit_duration": FieldType.NUMBER,
        "tire": FieldType.TEXT,
    },
    required=("driver_id",),
)


def decode(messages: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns, `is_object` and `valid`. Never fails on malformed messages.

    `timestamp_ms` is the payload timestamp, falling back to the broker timestamp.
    """
    payload = col("payload")
    return strict_json.with_json_fields(
        messages, "msg_value", feed.fields, "payload"
    ).select(
        *messages.columns,
        *[payload[name].alias(name) for name in feed.fields if name != "timestamp"],
        coalesce(payload["timestamp"], "broker_ms").alias("timestamp_ms"),
        payload.isNotNull().alias("is_object"),
        reduce(and_, [payload[name].isNotNull() for name in feed.required]).alias(
            "valid"
        ),
    )


def decode_valid_records(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid messages as rows of the feed's schema, plus `broker_ms`."""
    return (
        decode(messages, feed).filter("valid").select(*feed.schema.names, "broker_ms")
    )


def decode_telemetry(messages: DataFrame) -> DataFrame:
    """Decode telemetry, keeping the raw key and value only for rejected messages to save space."""
    return decode(messages, TELEMETRY).withColumns(
        {name: when(~col("valid"), col(name)) for name in ("msg_key", "msg_value")}
    )


def encode(records: DataFrame, feed: Feed) -> DataFrame:
    """Serialize archived records as the feed's messages, without validating or filtering them."""
    records = records.withColumnRenamed("timestamp_ms", "timestamp")
    return encode_messages(records, records.select(*feed.fields).schema, feed.key)


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Build a dead-letter message containing the raw payload of each invalid row from `decode`."""
    rejected = decoded.filter(~col("valid"))
    error_records = rejected.withColumns({"_error": lit(True), "raw": col("msg_value")})
    return encode_messages(error_records, schemas.DEAD_LETTER_PAYLOAD)


def encode_messages(
    df: DataFrame, payload_schema: StructType, key_column: str | None = None
) -> DataFrame:
    """Serialize each row as a message whose value is a JSON object matching `payload_schema`."""
    return df.select(
        "seq",
        (col(key_column) if key_column else lit(None).cast("string")).alias("msg_key"),
        strict_json.to_json_object(payload_schema).alias("msg_value"),
        "broker_ms",
    )


def parse_messages(messages: DataFrame, payload_schema: StructType) -> DataFrame:
    """Return `seq` and the payload fields of messages written by `encode_messages`."""
    return messages.select("seq", inline(array(from_json("msg_value", payload_schema))))


def build_timeline(records_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the records of all feeds, tagged with `feed` and numbered by `arrival_no`.

    Ties within a millisecond are broken by the order of the feeds in `records_by_feed`.
    """
    tagged = union_all(
        [
            df.withColumns({"feed": lit(feed.name), "_rank": lit(rank)})
            for rank, (feed, df) in enumerate(records_by_feed.items())
        ]
    )
    return with_running_aggregates(
        tagged, ["broker_ms", "_rank", "seq"], MeasureGroup(arrival_no=count())
    ).drop("_rank")


def is_usable_reading() -> Column:
    """Return whether an archived telemetry row has a non-null driver and a finite speed."""
    return isnotnull("driver_id") & all_finite("speed")
