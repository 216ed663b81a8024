"""Sessionize telemetry into outings per driver and track, and detect the laps within them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    cos,
    count,
    degrees,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    radians,
    rint,
    sequence,
    signum,
    sin,
    struct,
    when,
)

from kerbline.functions.clock import MINUTE_MS
from kerbline.functions.geo import bearing_turns, great_circle_km, has_position
from kerbline.functions.numeric import floor_div
from kerbline.operators import asof
from kerbline.operators.bursts import find_burst_starts, first_per_group
from kerbline.operators.joins import broadcast_if_small
from kerbline.operators.running import (
    Measure,
    MeasureGroup,
    before,
    highest,
    latest,
    with_running_aggregates,
    total,
)
from kerbline.operators.sketches import approx_quantile, group_for_sketches
from kerbline.operators.union import union_all
from kerbline.plans.feeds import EVENT_ORDER, is_usable_reading
from kerbline.sources.scratch import materialize

_CAR_KEY = ("driver_id", "track")
OUTING_KEY = (*_CAR_KEY, "start_ms")
# Maximum backward movement attributed to position or timestamp jitter, in turns (1 = 360 degrees).
_MAX_BACKWARD_TURNS = 0.15


def summarize_outings(readings: DataFrame, gap_ms: int = MINUTE_MS) -> DataFrame:
    """Aggregate duration, pace and distance per outing. A gap over `gap_ms` ends an outing."""
    segment_km = great_circle_km(col("origin"), col("position"))
    return (
        with_segments(readings, gap_ms)
        .groupBy(*OUTING_KEY)
        .agg(
            F.max("timestamp_ms").alias("end_ms"),
            count("*").alias("readings"),
            avg("speed").alias("avg_speed"),
            F.max("speed").alias("top_speed"),
            coalesce(F.sum(segment_km), lit(0.0)).alias("distance_km"),
        )
    )


def with_laps(readings: DataFrame, gap_ms: int = MINUTE_MS) -> DataFrame:
    """Add `lap`, the number of completed laps, to the readings with a driver and a finite speed.

    The start line is unknown, so a lap is a full revolution around the track centre, in either
    direction, measured from where the outing began. This works for any circuit that encloses its
    centre, unless positions are missing for most of a lap. The count never decreases within an
    outing. Readings without a position carry it forward, and readings without a track get lap 0.
    """
    bearing_delta = col("step")
    # A large forward bearing change is indistinguishable from a small backward one, so accumulate
    # progress for both directions of travel and pick one by majority vote of the deltas so far.
    rotation_measures = MeasureGroup(
        *OUTING_KEY,
        leftward=total(bearing_delta - floor(bearing_delta + _MAX_BACKWARD_TURNS)),
        rightward=total(-bearing_delta - floor(_MAX_BACKWARD_TURNS - bearing_delta)),
        votes=total(signum(bearing_delta - rint(bearing_delta))),
    )
    progress = when(col("votes") >= 0, col("leftward")).otherwise(col("rightward"))
    raw_laps = with_running_aggregates(
        _with_bearing_deltas(_filter_usable_with_track(readings), gap_ms),
        EVENT_ORDER,
        rotation_measures,
    ).select(
        *readings.columns, "start_ms", greatest(floor(progress), lit(0)).alias("lap")
    )
    monotonic_laps = with_running_aggregates(
        materialize(raw_laps),
        EVENT_ORDER,
        MeasureGroup(*OUTING_KEY, lap=highest("lap")),
    )
    without_track = readings.filter(is_usable_reading() & isnull("track")).withColumn(
        "lap", lit(0)
    )
    return union_all([monotonic_laps, without_track]).withColumn(
        "lap", col("lap").cast("int")
    )


def compute_lap_pace(readings: DataFrame, gap_ms: int = MINUTE_MS) -> DataFrame:
    """Return one row per completed lap, timed from its first reading to the next lap's first."""
    laps = materialize(
        with_laps(readings, gap_ms)
        .filter(isnotnull("track"))
        .groupBy(*OUTING_KEY, "lap")
        .agg(
            F.min("timestamp_ms").alias("lap_start_ms"),
            count("*").alias("readings"),
            avg("speed").alias("avg_speed"),
            F.max("speed").alias("top_speed"),
        )
    )
    lap_ends = laps.select(*OUTING_KEY, "lap", col("lap_start_ms").alias("lap_end_ms"))
    return (
        laps.withColumn("lap", col("lap") + 1)
        .join(lap_ends, [*OUTING_KEY, "lap"])
        .select(
            *_CAR_KEY,
            col("start_ms").alias("outing_start_ms"),
            col("lap").alias("lap_no"),
            "lap_start_ms",
            (col("lap_end_ms") - col("lap_start_ms")).alias("lap_ms"),
            "readings",
            "avg_speed",
            "top_speed",
        )
    )


def resample(
    readings: DataFrame, tick_ms: int = 1_000, gap_ms: int = MINUTE_MS
) -> DataFrame:
    """Resample each outing's speed and position at every multiple of `tick_ms` that it spans.

    Values are linearly interpolated between the nearest readings; the `gap_ms` output column is the
    time between those readings. Readings with the same timestamp are deduplicated, keeping the last
    one sent. Positions are not extrapolated before the first or after the last known one.
    """
    timestamp = col("timestamp_ms")
    tick = col("tick_ms")
    deduplicated = first_per_group(
        _filter_usable_with_track(readings), [*_CAR_KEY, timestamp], [desc("seq")]
    )
    deduplicated = materialize(
        deduplicated.select(*_CAR_KEY, *EVENT_ORDER, "speed", "lat", "lon")
    )
    reading_struct = when(asof.is_left_row(), struct(timestamp, "speed"))
    segments = with_segments(
        deduplicated, gap_ms, previous=before(latest(reading_struct))
    )
    segments = materialize(
        segments.withColumn("previous", _if_same_outing("previous")).drop("position")
    )

    def interpolate(df: DataFrame, start: Column, *columns: str) -> DataFrame:
        """Interpolate `columns` at each tick after the `start` reading, up to the row's timestamp."""
        first_tick = floor_div(coalesce(start.timestamp_ms, timestamp - 1), tick_ms) + 1
        last_tick = floor_div(timestamp, tick_ms)
        span_ms = timestamp - start.timestamp_ms
        fraction = (tick - start.timestamp_ms) / span_ms
        interpolated = {
            name: start[name] + (col(name) - start[name]) * fraction for name in columns
        }
        return (
            df.withColumn(
                "tick_ms",
                explode(when(first_tick <= last_tick, sequence(first_tick, last_tick))),
            )
            .withColumn("tick_ms", tick * tick_ms)
            .withColumns(
                {
                    name: when(tick == timestamp, col(name)).otherwise(
                        interpolated[name]
                    )
                    for name in columns
                }
            )
            .select(
                *_CAR_KEY,
                tick,
                *columns,
                when(tick == timestamp, 0).otherwise(span_ms).alias("gap_ms"),
            )
        )

    positions = interpolate(
        segments.filter(has_position()), col("origin"), "lat", "lon"
    ).drop("gap_ms")
    return interpolate(segments, col("previous"), "speed").join(
        positions, [*_CAR_KEY, "tick_ms"], "left"
    )


def with_segments(
    readings: DataFrame, gap_ms: int = MINUTE_MS, **extra_measures: Measure
) -> DataFrame:
    """Return the usable readings that have a track, each with its outing's `start_ms`.

    Also adds `position`, `origin` (the previous position in the same outing), and any
    `extra_measures`, computed per driver and track.
    """
    readings = _filter_usable_with_track(readings)
    outing_starts = find_burst_starts(
        readings.select(*_CAR_KEY, *EVENT_ORDER), _CAR_KEY, EVENT_ORDER, gap_ms
    )
    position = when(has_position(), struct("timestamp_ms", "lat", "lon"))
    events = asof.union_with_side(
        readings.withColumn("position", position), materialize(outing_starts)
    )
    car_measures = MeasureGroup(
        *_CAR_KEY,
        start_ms=highest(when(~asof.is_left_row(), col("timestamp_ms"))),
        origin=before(latest("position")),
        **extra_measures,
    )
    return (
        with_running_aggregates(
            events, asof.asof_sort_columns("timestamp_ms"), car_measures
        )
        .filter(asof.is_left_row())
        .withColumn("origin", _if_same_outing("origin"))
    )


def _filter_usable_with_track(readings: DataFrame) -> DataFrame:
    return readings.filter(is_usable_reading() & isnotnull("track"))


def _if_same_outing(struct_column: str) -> Column:
    return when(col(struct_column).timestamp_ms >= col("start_ms"), col(struct_column))


def _with_bearing_deltas(readings: DataFrame, gap_ms: int) -> DataFrame:
    """Add `start_ms` and `step`: the change in bearing from the track's centre, in turns."""
    centre = col("centre")
    bearing_delta = bearing_turns(centre, col("position")) - bearing_turns(
        centre, col("origin")
    )
    return materialize(
        with_segments(readings, gap_ms)
        .join(
            broadcast_if_small(materialize(_estimate_track_centres(readings))),
            "track",
            "left",
        )
        .select(*readings.columns, "start_ms", bearing_delta.alias("step"))
    )


def _estimate_track_centres(readings: DataFrame) -> DataFrame:
    """Estimate each track's `centre` as the midpoint of p10 and p90, to ignore GPS outliers."""

    def interdecile_midpoint(value: Column) -> Column:
        deciles = approx_quantile(value, [0.1, 0.9])
        return (deciles[0] + deciles[1]) / 2

    # Use the sine and cosine of longitude to avoid the discontinuity at the antimeridian.
    lon_radians = radians("lon")
    centre = struct(
        interdecile_midpoint(col("lat")).alias("lat"),
        degrees(
            atan2(
                interdecile_midpoint(sin(lon_radians)),
                interdecile_midpoint(cos(lon_radians)),
            )
        ).alias("lon"),
    )
    return group_for_sketches(readings.filter(has_position()), "track").agg(
        centre.alias("centre")
    )
