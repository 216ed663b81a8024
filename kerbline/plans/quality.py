"""Data quality reports: rejects, schema drift, sensor faults, late arrivals and stale weather."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    theta_sketch_estimate,
    when,
)

from kerbline.functions import strict_json
from kerbline.functions.clock import MINUTE_MS, utc_day
from kerbline.functions.numeric import all_finite
from kerbline.operators.quantiles import aggregate_with_median
from kerbline.operators.running import MeasureGroup, highest, with_running_aggregates
from kerbline.operators.sketches import (
    distinct_sketch,
    group_for_sketches,
    merge_sketches,
)
from kerbline.operators.union import aggregate_to_rows, union_all
from kerbline.plans import feeds
from kerbline.plans.enrich import with_weather

_DAYS_PER_WEEK = 7

# Inclusive (min, max) range of values that a working sensor can report.
PLAUSIBLE_RANGES = {
    "speed": (0, 500),
    "rpm": (0, 20_000),
    "lat": (-90, 90),
    "lon": (-180, 180),
    "temperature": (-20, 60),
    "rain_intensity": (0, 1),
}


def reject_reasons(messages: DataFrame) -> DataFrame:
    """Count rejected telemetry messages by UTC arrival day and first matching reason."""
    reason = (
        when(isnull("msg_value") | (col("msg_value") == ""), "empty")
        .when(~col("is_object"), "not_object")
        .when(isnull("driver_id"), "bad_driver")
        .otherwise("bad_speed")
    )
    return (
        feeds.decode(messages, feeds.TELEMETRY)
        .filter(~col("valid"))
        .groupBy(utc_day("broker_ms").alias("utc_day"), reason.alias("reason"))
        .agg(
            count("*").alias("messages"),
            count_distinct("msg_key").alias("senders"),
            F.min("seq").alias("first_seq"),
        )
    )


def profile_payload_fields(
    messages_by_feed: Mapping[feeds.Feed, DataFrame],
) -> DataFrame:
    """Profile each feed's top-level fields and JSON types, with first-seen and last-seen times.

    Nearly all messages share a few JSON shapes, so they are pre-aggregated by shape and each shape
    is parsed only once.
    """
    tagged = union_all(
        [df.withColumn("feed", lit(feed.name)) for feed, df in messages_by_feed.items()]
    )
    shape_stats = tagged.groupBy(
        "feed", strict_json.shape("msg_value").alias("shape")
    ).agg(
        count("*").alias("messages"),
        F.min("broker_ms").alias("first_broker_ms"),
        F.max("broker_ms").alias("last_broker_ms"),
    )
    return (
        strict_json.explode_field_types(shape_stats, "shape")
        .groupBy("feed", "field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_broker_ms").alias("first_broker_ms"),
            F.max("last_broker_ms").alias("last_broker_ms"),
        )
    )


def count_sensor_faults(records: DataFrame, sender_column: str) -> DataFrame:
    """Count null, non-finite and out-of-range values per sender and sensor.

    The jobs do not validate ranges, so error codes such as a speed of -1 propagate into averages
    and model inputs.
    """
    sensor_aggregates = []
    for sensor in [name for name in PLAUSIBLE_RANGES if name in records.columns]:
        is_out_of_range = all_finite(sensor) & ~col(sensor).between(
            *PLAUSIBLE_RANGES[sensor]
        )
        sensor_aggregates.append(
            struct(
                lit(sensor).alias("sensor"),
                count("*").alias("records"),
                count_if(isnull(sensor)).alias("missing"),
                count_if(isnotnull(sensor) & ~all_finite(sensor)).alias("not_finite"),
                count_if(is_out_of_range).alias("impossible"),
                F.max(when(is_out_of_range, col("timestamp_ms"))).alias(
                    "last_impossible_ms"
                ),
            )
        )
    return aggregate_to_rows(
        records.groupBy(col(sender_column).alias("sender")), sensor_aggregates
    )


def summarize_late_arrivals(readings: DataFrame) -> DataFrame:
    """Summarize each driver's arrival delay and lateness relative to the max event time so far."""
    arrivals = with_running_aggregates(
        readings.filter(isnotnull("driver_id")),
        feeds.ARRIVAL_ORDER,
        MeasureGroup("driver_id", newest_ms=highest("timestamp_ms")),
    )
    delay_ms = col("broker_ms") - col("timestamp_ms")
    lateness_ms = col("newest_ms") - col("timestamp_ms")
    return arrivals.groupBy("driver_id").agg(
        count("*").alias("readings"),
        avg(delay_ms).alias("mean_delay_ms"),
        F.max(delay_ms).alias("max_delay_ms"),
        count_if(lateness_ms > 0).alias("out_of_order"),
        F.max(lateness_ms).alias("max_behind_ms"),
    )


def summarize_weather_staleness(
    readings: DataFrame, weather: DataFrame, stale_after_ms: int = MINUTE_MS
) -> DataFrame:
    """Count readings with missing or stale weather per track, with median and max weather age."""
    age_ms = (col("timestamp_ms") - col("weather.timestamp_ms")).alias("age_ms")
    weather_ages = with_weather(readings.filter(isnotnull("track")), weather).select(
        "track", age_ms
    )
    return aggregate_with_median(
        weather_ages,
        ["track"],
        "age_ms",
        "median_age_ms",
        count("*").alias("readings"),
        count_if(isnull("age_ms")).alias("without_weather"),
        count_if(col("age_ms") > stale_after_ms).alias("stale"),
        F.max("age_ms").alias("max_age_ms"),
    ).select(
        "track", "readings", "without_weather", "stale", "median_age_ms", "max_age_ms"
    )


def estimate_daily_activity(readings: DataFrame) -> DataFrame:
    """Estimate distinct readings, distinct drivers and trailing 7-day drivers per UTC day.

    The 7-day count merges the daily sketches, so the readings are scanned only once.
    """
    estimate = theta_sketch_estimate
    readings_with_driver = readings.filter(isnotnull("driver_id"))
    daily_stats = group_for_sketches(
        readings_with_driver, utc_day("timestamp_ms").alias("utc_day")
    ).agg(
        count("*").alias("readings"),
        estimate(distinct_sketch("driver_id", "timestamp_ms")).alias(
            "distinct_readings"
        ),
        distinct_sketch("driver_id").alias("drivers"),
    )

    def same_day_value(value: Column) -> Column:
        return F.max(when(col("days_later") == 0, value))

    return (
        daily_stats.withColumn("days_later", explode(lit(list(range(_DAYS_PER_WEEK)))))
        .groupBy(date_add("utc_day", "days_later").alias("utc_day"))
        .agg(
            same_day_value(col("readings")).alias("readings"),
            same_day_value(col("distinct_readings")).alias("distinct_readings"),
            same_day_value(estimate("drivers")).alias("drivers"),
            estimate(merge_sketches("drivers")).alias("drivers_7d"),
        )
        .filter(isnotnull("readings"))
    )
