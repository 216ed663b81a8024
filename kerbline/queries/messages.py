"""Queries that ingest, publish and profile the message feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbline import schemas
from kerbline.functions.clock import WEEK_MS
from kerbline.operators.union import union_all
from kerbline.plans import feeds, quality
from kerbline.plans.ingest import TelemetryArchive
from kerbline.session import run_concurrently
from kerbline.sources.parquet import (
    read_log,
    read_parquet,
    read_table,
    stream_table,
    write_table,
)
from kerbline.sources.scratch import scratch_path
from kerbline.sources.topics import FolderTopic
from kerbline.streaming import resent, stages
from kerbline.streaming.batches import run_available_now
from kerbline.streaming.monitors import FeedHealth
from kerbline.streaming.replay import Replay

_LOGS = {
    feeds.TELEMETRY: "telemetry_messages",
    feeds.WEATHER: "weather_messages",
    feeds.PIT_STOPS: "pitstop_messages",
}
# The order of the entries breaks ties between records that arrive in the same millisecond.
_ARCHIVES = {
    feeds.WEATHER: "weather_readings",
    feeds.PIT_STOPS: "pit_stops",
    feeds.TELEMETRY: "telemetry_readings",
}


def ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid telemetry messages as typed readings and quarantine the invalid ones."""
    return (
        _ingest_to_archive(spark, data_dir)
        .readings.read()
        .select(*schemas.TELEMETRY.names)
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge repairable dead letters into the typed readings and return all readings.

    Recovery is run twice to exercise idempotency; the second run is a no-op.
    """
    archive = _ingest_to_archive(spark, data_dir)
    archive.recover()
    archive.recover()
    return archive.readings.read().select(*schemas.TELEMETRY.names, "recovered")


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid weather messages as typed records."""
    valid_df = feeds.decode_valid_records(
        read_log(spark, data_dir, "weather_messages"), feeds.WEATHER
    )
    return write_table(valid_df, scratch_path(spark, "weather")).select(
        *schemas.WEATHER.names
    )


def ingest_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pit-stop feed into a typed table and return its contents."""
    work_dir = scratch_path(spark, "pit-stops")
    messages_df = stream_table(spark, data_dir, "pitstop_messages")
    run_available_now(
        stages.ingest(
            messages_df, feeds.PIT_STOPS, f"{work_dir}/table", f"{work_dir}/state"
        )
    )
    return read_parquet(spark, schemas.PIT_STOP, f"{work_dir}/table")


def publish_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invalid telemetry to the dead-letter topic and return its parsed messages."""
    work_dir = scratch_path(spark, "dead-letters")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    messages_df = stream_table(spark, data_dir, "telemetry_messages")
    run_available_now(stages.dead_letters(messages_df, topic, f"{work_dir}/state"))
    return feeds.parse_messages(topic.read(), schemas.DEAD_LETTER_PAYLOAD)


def publish_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each of the three archives to its own topic as JSON messages."""
    work_dir = scratch_path(spark, "topics")

    def publish_feed(feed: feeds.Feed, table_name: str) -> DataFrame:
        topic = FolderTopic(spark, f"{work_dir}/{feed.topic}")
        topic.append(feeds.encode(read_table(spark, data_dir, table_name), feed))
        return topic.read().select(
            lit(feed.topic).alias("topic"), "seq", "msg_key", "msg_value"
        )

    return union_all(
        run_concurrently(
            spark, *[partial(publish_feed, *item) for item in _ARCHIVES.items()]
        )
    )


def merge_feed_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three archives into one timeline, numbered in arrival order."""
    archive_dfs = {
        feed: read_table(spark, data_dir, name) for feed, name in _ARCHIVES.items()
    }
    return feeds.build_timeline(archive_dfs).select(
        *(
            "arrival_no",
            "feed",
            "seq",
            "broker_ms",
            "timestamp_ms",
            "driver_id",
            "track",
        ),
        *(
            "speed",
            "rpm",
            "lat",
            "lon",
            "temperature",
            "rain_intensity",
            "pit_duration",
            "tire",
        ),
    )


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected telemetry messages by day and reason."""
    return quality.reject_reasons(read_log(spark, data_dir, "telemetry_messages"))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields and JSON types observed in each feed."""
    return quality.profile_payload_fields(
        {feed: read_log(spark, data_dir, name) for feed, name in _LOGS.items()}
    )


def sensor_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and out-of-range sensor values for each car and weather station."""
    sender_cols = {"telemetry_readings": "driver_id", "weather_readings": "track"}
    return union_all(
        [
            quality.count_sensor_faults(read_table(spark, data_dir, name), col)
            for name, col in sender_cols.items()
        ]
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays and out-of-order telemetry per driver."""
    return quality.summarize_late_arrivals(
        read_table(spark, data_dir, "telemetry_readings")
    )


def approx_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readings and drivers per day, and distinct drivers in the trailing week."""
    return quality.estimate_daily_activity(
        read_table(spark, data_dir, "telemetry_readings")
    )


def stream_drop_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the telemetry stream by dropping messages resent within a minute."""
    work_dir = scratch_path(spark, "drop-resent")
    deduplicated_topic = FolderTopic(spark, f"{work_dir}/topic")
    replay = Replay(read_table(spark, data_dir, "telemetry_messages"))
    replay.run(
        resent.drop_resent(*replay.streams, deduplicated_topic, f"{work_dir}/state")
    )
    return deduplicated_topic.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count messages, rejects and payload bytes per streamed feed and minute."""
    work_dir = scratch_path(spark, "feed-health")
    feed_health = FeedHealth(spark, f"{work_dir}/table", partition_ms=WEEK_MS)
    replay = Replay(*[read_table(spark, data_dir, name) for name in _LOGS.values()])
    replay.run(feed_health.job(dict(zip(_LOGS, replay.streams)), f"{work_dir}/state"))
    return feed_health.read()


def _ingest_to_archive(spark: SparkSession, data_dir: str) -> TelemetryArchive:
    archive = TelemetryArchive(spark, scratch_path(spark, "telemetry"))
    archive.ingest(read_log(spark, data_dir, "telemetry_messages"))
    return archive
