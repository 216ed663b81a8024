"""Schemas of the tables and topics that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BOOLEAN, STRING = BooleanType(), StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by one nullable field per keyword."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def with_broker_time(schema: StructType) -> StructType:
    """Extend a decoded record's schema with the time the broker received the message."""
    return struct(schema, broker_ms=LONG)


MESSAGE = struct(seq=LONG, msg_key=STRING, msg_value=STRING, broker_ms=LONG)
# Sequence numbers restart in every log, so the key also needs the broker timestamp to be unique.
MESSAGE_KEY = ("seq", "broker_ms")

TELEMETRY = struct(
    seq=LONG,
    driver_id=STRING,
    track=STRING,
    timestamp_ms=LONG,
    speed=DOUBLE,
    rpm=INT,
    lat=DOUBLE,
    lon=DOUBLE,
)
WEATHER = struct(
    seq=LONG, track=STRING, timestamp_ms=LONG, temperature=DOUBLE, rain_intensity=DOUBLE
)
PIT_STOP = struct(
    seq=LONG, driver_id=STRING, timestamp_ms=LONG, pit_duration=DOUBLE, tire=STRING
)
START_LINE = struct(
    line_id=LONG, track=STRING, a_lat=DOUBLE, a_lon=DOUBLE, b_lat=DOUBLE, b_lon=DOUBLE
)

WITH_WEATHER = struct(
    seq=LONG, weather_seq=LONG, temperature=DOUBLE, rain_intensity=DOUBLE
)
WITH_ANY_WEATHER = struct(
    struct(seq=LONG, driver_id=STRING, speed=DOUBLE), WITH_WEATHER[1:]
)
WITH_MEAN_SPEED = struct(
    seq=LONG, driver_id=STRING, readings_so_far=LONG, rolling_avg_speed=DOUBLE
)

RESULT = struct(
    id=LONG,
    driver_id=STRING,
    speed=DOUBLE,
    temperature=DOUBLE,
    rain_intensity=DOUBLE,
    rolling_avg_speed=DOUBLE,
    lap=INT,
    event_time=LONG,
    anomaly_score=DOUBLE,
    tire_health=DOUBLE,
    lat=DOUBLE,
    lon=DOUBLE,
)
# Source message fields stored alongside the result columns.
SOURCE_METADATA = struct(
    seq=LONG, broker_ms=LONG, track=STRING, timestamp=LONG, rpm=INT
)

PIT_APPROACH = struct(
    pit_seq=LONG, reading_seq=LONG, driver_id=STRING, lead_ms=LONG, speed=DOUBLE
)
ALERT_NOTIFICATION = struct(
    id=LONG, driver_id=STRING, event_time=LONG, anomaly_score=DOUBLE, held_back=LONG
)

DEAD_LETTER_PAYLOAD = struct(_error=BOOLEAN, raw=STRING)
ALERT_PAYLOAD = struct(
    driver_id=STRING,
    track=STRING,
    timestamp=LONG,
    speed=DOUBLE,
    rpm=INT,
    lat=DOUBLE,
    lon=DOUBLE,
    temperature=DOUBLE,
    rain_intensity=DOUBLE,
    rolling_avg_speed=DOUBLE,
    anomaly_score=DOUBLE,
    tire_health=DOUBLE,
)

TRAINING = struct(
    sample_id=LONG,
    speed=DOUBLE,
    rpm=INT,
    temperature=DOUBLE,
    rain_intensity=DOUBLE,
    tire_wear=DOUBLE,
)

_SPLIT_FIELDS = struct(feature=INT, threshold=DOUBLE, left_child=INT, right_child=INT)
ANOMALY_NODES = ArrayType(struct(_SPLIT_FIELDS, n_rows=INT))
WEAR_NODES = ArrayType(struct(_SPLIT_FIELDS, leaf_value=DOUBLE))
ANOMALY_TREES = struct(tree_id=LONG, score_offset=DOUBLE, nodes=ANOMALY_NODES)
WEAR_TREES = struct(tree_id=LONG, nodes=WEAR_NODES)

# Schemas of the tables in a data directory, each stored as NAME.parquet.
TABLES = {
    "telemetry_messages": MESSAGE,
    "weather_messages": MESSAGE,
    "pitstop_messages": MESSAGE,
    "telemetry_readings": with_broker_time(TELEMETRY),
    "weather_readings": with_broker_time(WEATHER),
    "pit_stops": with_broker_time(PIT_STOP),
    "telemetry_processed": RESULT,
    "wear_training": TRAINING,
    "anomaly_trees": ANOMALY_TREES,
    "wear_trees": WEAR_TREES,
    "start_lines": START_LINE,
}
