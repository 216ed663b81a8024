"""Ingest telemetry messages into a typed table and recover rejected messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from kerbline import schemas
from kerbline.functions import strict_json
from kerbline.functions.numeric import finite_or
from kerbline.plans import feeds
from kerbline.schemas import MESSAGE_KEY
from kerbline.session import cached
from kerbline.sources.tables import AppendTable
from kerbline.sources.topics import FolderTopic

_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


class TelemetryArchive:
    """A directory containing the typed `readings` table and the raw `rejected` messages."""

    def __init__(self, spark: SparkSession, path: str):
        schema = schemas.struct(
            schemas.with_broker_time(schemas.TELEMETRY), recovered=schemas.BOOLEAN
        )
        self.readings = AppendTable(spark, f"{path}/readings", schema)
        self.rejected = FolderTopic(spark, f"{path}/rejected")

    def ingest(self, messages: DataFrame) -> None:
        """Decode `messages` once and route them to `readings` or `rejected`, skipping existing keys."""
        with cached(feeds.decode_telemetry(messages)) as decoded:
            valid = decoded.filter("valid").withColumn("recovered", lit(False))
            self.readings.insert_missing(valid, *MESSAGE_KEY)
            self.rejected.insert_missing(decoded.filter(~col("valid")), *MESSAGE_KEY)

    def recover(self) -> None:
        """Repair rejected messages where possible and insert them into `readings`."""
        self.readings.insert_missing(
            repair_rejected_readings(self.rejected.read()), *MESSAGE_KEY
        )

    def dead_letters(self) -> DataFrame:
        """Return the rejected messages that have not been recovered."""
        return self.readings.missing(self.rejected.read(), *MESSAGE_KEY)


def repair_rejected_readings(rejected: DataFrame) -> DataFrame:
    """Repair rejected JSON objects and return the readings that become valid.

    An invalid `driver_id` falls back to the message key, and a `speed` sent as a plain decimal
    string is cast to double.
    """
    json_objects = feeds.decode(rejected, feeds.TELEMETRY).filter("is_object")
    with_speed_text = strict_json.with_json_fields(
        json_objects, "msg_value", {"speed": strict_json.FieldType.TEXT}, "text"
    )
    speed_text = col("text.speed")
    parsed_speed = finite_or(
        when(speed_text.rlike(_DECIMAL_PATTERN), speed_text.try_cast("double"))
    )
    repairs = {
        "driver_id": coalesce("driver_id", "msg_key"),
        "speed": coalesce("speed", parsed_speed),
        "recovered": lit(True),
    }
    return with_speed_text.withColumns(repairs).filter(feeds.is_usable_reading())
