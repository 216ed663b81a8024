"""Pit stop analytics: stint summaries, predicted wear at each stop, and duration rankings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    struct,
    when,
)

from kerbline.functions.clock import MINUTE_MS
from kerbline.functions.numeric import all_finite, floor_div
from kerbline.models.features import live_features
from kerbline.models.wear import WearModel
from kerbline.operators import asof
from kerbline.operators.bursts import first_per_group
from kerbline.operators.quantiles import aggregate_with_median
from kerbline.operators.running import (
    MeasureGroup,
    count,
    with_running_aggregates,
    total,
)
from kerbline.plans.enrich import with_weather
from kerbline.plans.feeds import EVENT_ORDER, is_usable_reading
from kerbline.plans.outings import with_segments
from kerbline.sources.scratch import materialize


def deduplicate_stops(stops: DataFrame) -> DataFrame:
    """Keep the last stop sent for each driver and timestamp, dropping stops with no driver."""
    stops_with_driver = stops.filter(isnotnull("driver_id"))
    return first_per_group(
        stops_with_driver, ["driver_id", "timestamp_ms"], [desc("seq")]
    )


def summarize_stints(readings: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the tire and pace of each stint, which runs from a stop to the driver's next stop."""
    shared_columns = ("driver_id", "timestamp_ms", "seq")
    events = asof.union_with_side(
        readings.filter(is_usable_reading()).select(*shared_columns, "speed"),
        materialize(deduplicate_stops(stops).select(*shared_columns, "tire")),
    )
    is_stop = ~asof.is_left_row()
    stop_count = col("stops_so_far")
    numbered = with_running_aggregates(
        events,
        asof.asof_sort_columns("timestamp_ms"),
        MeasureGroup("driver_id", stops_so_far=count(is_stop)),
    )
    # A stop belongs to two stints: it ends one and starts the next.
    stint_numbers = when(is_stop, array(stop_count - 1, stop_count)).otherwise(
        array(stop_count)
    )
    is_stint_start = is_stop & (col("stint_no") == stop_count)
    is_stint_end = col("stint_no") < stop_count

    def max_if(condition: Column, column_name: str) -> Column:
        return F.max(when(condition, col(column_name)))

    return (
        numbered.withColumn("stint_no", explode(stint_numbers))
        .filter(col("stint_no") > 0)
        .groupBy("driver_id", "stint_no")
        .agg(
            max_if(is_stint_start, "timestamp_ms").alias("start_ms"),
            max_if(is_stint_end, "timestamp_ms").alias("end_ms"),
            max_if(is_stint_start, "tire").alias("tire"),
            F.count("speed").alias("readings"),
            avg("speed").alias("avg_speed"),
        )
    )


def compute_pace_by_tire_age(
    readings: DataFrame, stops: DataFrame, gap_ms: int = MINUTE_MS
) -> DataFrame:
    """Aggregate pace by compound and tire age in whole minutes, to show tire degradation.

    A stop sets the tire for the rest of the outing that contains it, or that starts at most
    `gap_ms` after it. The tire is unknown in later outings, so readings before their outing's first
    stop are excluded. Compound names are trimmed and lowercased, and blank names become null.
    """
    compound = nullif(lower(regexp_replace("tire", r"^\s+|\s+$", "")), lit(""))
    tire_change = struct(compound.alias("tire"), col("timestamp_ms").alias("fitted_ms"))
    outing_readings = with_segments(readings, gap_ms).select(
        "driver_id", *EVENT_ORDER, "speed", "start_ms"
    )
    readings_with_tire = asof.asof_join(
        materialize(outing_readings),
        stops.withColumn("fitting", tire_change),
        "fitting",
        by=["driver_id"],
        time="timestamp_ms",
    ).filter(col("fitting.fitted_ms") >= col("start_ms") - gap_ms)
    age_minutes = floor_div(col("timestamp_ms") - col("fitting.fitted_ms"), MINUTE_MS)
    return readings_with_tire.groupBy(
        "fitting.tire", age_minutes.alias("age_minutes")
    ).agg(
        F.count("*").alias("readings"),
        count_distinct("driver_id").alias("drivers"),
        avg("speed").alias("avg_speed"),
    )


def predict_wear_at_stops(
    stops: DataFrame, readings: DataFrame, weather: DataFrame, wear_model: WearModel
) -> DataFrame:
    """As-of join each stop to the driver's latest reading and predict the wear for that reading.

    The join runs first, so only matched readings are enriched with weather and scored.
    """
    reading_struct = struct(
        col("seq").alias("reading_seq"), "track", "timestamp_ms", "speed"
    )
    matched = asof.asof_join(
        stops.filter(isnotnull("driver_id")).select("seq", "driver_id", "timestamp_ms"),
        readings.filter(all_finite("speed")).withColumn("reading", reading_struct),
        "reading",
        by=["driver_id"],
        time="timestamp_ms",
    ).select(
        "seq",
        "driver_id",
        "reading.reading_seq",
        "reading.track",
        "reading.speed",
        (col("timestamp_ms") - col("reading.timestamp_ms")).alias("age_ms"),
        coalesce("reading.timestamp_ms", "timestamp_ms").alias("timestamp_ms"),
    )
    predicted_wear = when(isnotnull("reading_seq"), wear_model.predict(live_features()))
    return with_weather(materialize(matched), weather).select(
        "seq",
        "driver_id",
        "reading_seq",
        "track",
        "age_ms",
        predicted_wear.alias("tire_health"),
    )


def rank_pit_stops(stops: DataFrame) -> DataFrame:
    """Rank drivers per tire by best stop duration, with their stop count and median duration."""
    valid_stops = deduplicate_stops(stops).filter(
        isnotnull("tire") & all_finite("pit_duration")
    )
    driver_stats = materialize(
        aggregate_with_median(
            valid_stops.select("tire", "driver_id", "pit_duration"),
            ["tire", "driver_id"],
            "pit_duration",
            "median_duration",
            F.count("*").alias("stops"),
            F.min("pit_duration").alias("best_duration"),
        )
    )
    tie_counts = driver_stats.groupBy("tire", "best_duration").count()
    ranks = with_running_aggregates(
        tie_counts, ["best_duration"], MeasureGroup("tire", as_fast=total("count"))
    ).select(
        "tire", "best_duration", (col("as_fast") - col("count") + 1).alias("place")
    )
    return driver_stats.join(ranks, ["tire", "best_duration"]).select(
        *driver_stats.columns, "place"
    )
