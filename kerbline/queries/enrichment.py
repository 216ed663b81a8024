"""Batch and streaming enrichment of archived readings with weather and running averages."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.clock import WEEK_MS
from kerbline.plans import enrich, feeds, quality
from kerbline.plans.maintenance import WeatherEnrichmentTable
from kerbline.schemas import (
    WITH_ANY_WEATHER,
    WITH_MEAN_SPEED,
    WITH_WEATHER,
    with_broker_time,
)
from kerbline.session import run_concurrently
from kerbline.sources.parquet import read_table, read_tables, write_table
from kerbline.sources.scratch import materialize, scratch_path
from kerbline.sources.tables import AppendTable
from kerbline.streaming import stages
from kerbline.streaming.replay import Replay

_ARCHIVES = ("telemetry_readings", "weather_readings")


def weather_asof_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the weather on its track, by event time."""
    readings_df, weather_df = read_tables(spark, data_dir, *_ARCHIVES)
    return enrich.with_weather(readings_df, weather_df).select(*WITH_WEATHER.names)


def weather_last_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the latest weather from any track, by arrival time."""
    readings_df, weather_df = read_tables(spark, data_dir, *_ARCHIVES)
    return enrich.with_weather(readings_df, weather_df, "broker_ms", by=()).select(
        *WITH_WEATHER.names
    )


def running_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's running average speed at every reading, in event-time order."""
    valid_df = read_table(spark, data_dir, "telemetry_readings").filter(
        feeds.is_usable_reading()
    )
    return enrich.with_mean_speed(valid_df, feeds.EVENT_ORDER).select(
        *WITH_MEAN_SPEED.names
    )


def enrich_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table: valid readings with weather and running average speed."""
    readings_df, weather_df = read_tables(spark, data_dir, *_ARCHIVES)
    work_dir = scratch_path(spark, "enriched")
    write_table(readings_df.filter(~feeds.is_usable_reading()), f"{work_dir}/set_aside")
    return write_table(
        enrich.build_analysis_table(readings_df, weather_df), f"{work_dir}/table"
    )


def weather_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each track's readings get default or stale weather."""
    return quality.summarize_weather_staleness(
        *read_tables(spark, data_dir, *_ARCHIVES)
    )


def correct_late_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weather by arrival time, then correct it using the event-time join.

    The correction is applied twice to exercise idempotency; the second run is a no-op.
    """
    readings_df, weather_df = read_tables(spark, data_dir, *_ARCHIVES)
    table = WeatherEnrichmentTable(
        spark, scratch_path(spark, "attached-weather"), partition_ms=WEEK_MS
    )
    _, event_time_df = run_concurrently(
        spark,
        lambda: table.record(enrich.with_weather(readings_df, weather_df, "broker_ms")),
        lambda: materialize(
            enrich.with_weather(readings_df, weather_df)[
                with_broker_time(WITH_WEATHER).names
            ]
        ),
    )
    table.correct(event_time_df)
    table.correct(event_time_df)
    return table.read()


def stream_weather_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed reading with the latest weather for its track as of its arrival."""
    readings_df, weather_df = read_tables(spark, data_dir, *_ARCHIVES)
    work_dir = scratch_path(spark, "live-weather")
    table = AppendTable(spark, f"{work_dir}/table", WITH_WEATHER)
    replay = Replay(weather_df, readings_df.select("seq", "track", "broker_ms"))
    weather_log, reading_log = replay.logs
    replay.run(
        stages.attach_weather(reading_log, weather_log, table, f"{work_dir}/state")
    )
    return table.read()


def stream_keyless_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid telemetry message with the last weather to arrive from any track.

    The weather topic is read at half the rate of the telemetry, and the job is restarted once.
    """
    work_dir = scratch_path(spark, "keyless-weather")
    table = AppendTable(spark, f"{work_dir}/table", WITH_ANY_WEATHER)
    message_dfs = read_tables(spark, data_dir, "weather_messages", "telemetry_messages")
    replay = Replay(*message_dfs, min_deliveries=2, batches=(2, 1))
    weather_log, telemetry_log = replay.logs
    for max_deliveries in (1, None):
        job = stages.attach_weather(
            telemetry_log,
            weather_log,
            table,
            f"{work_dir}/state",
            by=(),
            merge=stages.valid_events,
        )
        replay.run(job, max_deliveries)
    return table.read()


def stream_running_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's running average speed at every streamed reading, in arrival order."""
    readings_df = read_table(spark, data_dir, "telemetry_readings")
    work_dir = scratch_path(spark, "live-means")
    table = AppendTable(spark, f"{work_dir}/table", WITH_MEAN_SPEED)
    replay = Replay(readings_df.select("seq", "driver_id", "speed", "broker_ms"))
    replay.run(stages.attach_mean_speed(*replay.streams, table, f"{work_dir}/state"))
    return table.read()
