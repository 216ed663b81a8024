"""Enrich telemetry with weather and each driver's cumulative mean speed.

`time` selects the ordering column: `timestamp_ms` for event time (the conditions when a reading was
taken) or `broker_ms` for arrival time (what was known when it arrived). `opening` is the initial
state carried over from earlier micro-batches of a stream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, struct, try_divide

from kerbline import defaults
from kerbline.functions.numeric import finite_or
from kerbline.operators import asof
from kerbline.operators.running import (
    MeasureGroup,
    count,
    latest,
    with_running_aggregates,
    total,
)
from kerbline.plans.feeds import is_usable_reading

_WEATHER_MATCH_COLUMNS = ("seq", "track", "timestamp_ms", "broker_ms")


def latest_weather_measures(by: Sequence[str] = ("track",)) -> MeasureGroup:
    """Track the latest weather record. Each fully replaces the previous one and never expires."""
    return MeasureGroup(*by, weather=latest("weather", sparse=True))


def driver_total_measures() -> MeasureGroup:
    return MeasureGroup(
        "driver_id",
        readings_so_far=count(isnotnull("speed")),
        speed_total=total("speed"),
    )


def merge_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Union readings and weather (batch or streaming), dropping weather records with no track."""
    weather_struct = struct(
        "seq", "timestamp_ms", "temperature", "rain_intensity"
    ).alias("weather")
    shared_columns = [
        name for name in _WEATHER_MATCH_COLUMNS if name in readings.columns
    ]
    return asof.union_with_side(
        readings,
        weather.filter(isnotnull("track")).select(*shared_columns, weather_struct),
    )


def attach_weather(
    events: DataFrame,
    time: str,
    *extra_measures: MeasureGroup,
    by: Sequence[str] = ("track",),
    opening: DataFrame | None = None,
) -> DataFrame:
    """As-of join each reading from `merge_weather` to the latest weather record at or before it.

    Adds the `weather` struct, `weather_seq`, `temperature` and `rain_intensity`. The last two fall
    back to defaults when no record matches or the value is not finite.
    Running aggregates in `extra_measures` are computed in the same shuffle.
    """
    aggregated = with_running_aggregates(
        events,
        asof.asof_sort_columns(time),
        latest_weather_measures(by),
        *extra_measures,
        opening=opening,
    )
    return (
        aggregated.filter(asof.is_left_row())
        .drop(asof.SIDE_COLUMN)
        .withColumns(
            {
                "weather_seq": col("weather.seq"),
                "temperature": finite_or("weather.temperature", defaults.TEMPERATURE),
                "rain_intensity": finite_or(
                    "weather.rain_intensity", defaults.RAIN_INTENSITY
                ),
            }
        )
    )


def with_weather(
    readings: DataFrame,
    weather: DataFrame,
    time: str = "timestamp_ms",
    by: Sequence[str] = ("track",),
) -> DataFrame:
    """Apply `attach_weather` to two tables. If `by` is empty, weather from any track matches."""
    return attach_weather(merge_weather(readings, weather), time, by=by)


def with_mean_speed(
    readings: DataFrame, order_by: Sequence[str], opening: DataFrame | None = None
) -> DataFrame:
    """Add `readings_so_far` and `rolling_avg_speed`, a cumulative mean over an unbounded window."""
    totals = with_running_aggregates(
        readings, order_by, driver_total_measures(), opening=opening
    )
    return totals.withColumn("rolling_avg_speed", _mean_speed()).drop("speed_total")


def enrich(
    events: DataFrame,
    time: str,
    *extra_measures: MeasureGroup,
    by: Sequence[str] = ("track",),
    opening: DataFrame | None = None,
) -> DataFrame:
    """Add the columns of `attach_weather` and `with_mean_speed` in a single shuffle."""
    readings = attach_weather(
        events, time, driver_total_measures(), *extra_measures, by=by, opening=opening
    )
    return readings.withColumn("rolling_avg_speed", _mean_speed()).drop("speed_total")


def build_analysis_table(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the usable archived readings, enriched in event-time order."""
    events = merge_weather(readings.filter(is_usable_reading()), weather)
    reading_columns = ("seq", "driver_id", "track", "timestamp_ms", "speed")
    return enrich(events, "timestamp_ms").select(
        *reading_columns, "temperature", "rain_intensity", "rolling_avg_speed"
    )


def _mean_speed() -> Column:
    return try_divide("speed_total", "readings_so_far")
