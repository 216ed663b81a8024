"""Track assignment, lap times and session standings, derived from track start lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bitwise_not,
    col,
    collect_list,
    desc,
    isnotnull,
    isnull,
    lit,
    rint,
    struct,
    transform,
    try_subtract,
    when,
)

from kerbline.functions import geo
from kerbline.functions.clock import MINUTE_MS
from kerbline.operators import asof
from kerbline.operators.bursts import first_per_group
from kerbline.operators.joins import broadcast_if_small
from kerbline.operators.running import (
    MeasureGroup,
    before,
    count,
    highest,
    latest,
    with_running_aggregates,
    total,
)
from kerbline.plans import outings
from kerbline.plans.feeds import EVENT_ORDER
from kerbline.sources.scratch import materialize

_SESSION_KEYS = ["track", "session_start_ms"]


def get_latest_start_lines(start_lines_df: DataFrame) -> DataFrame:
    """Return each track's latest start line with two valid endpoints, as structs `a` and `b`."""
    endpoints = [
        struct(col(f"{e}_lat").alias("lat"), col(f"{e}_lon").alias("lon")) for e in "ab"
    ]
    is_valid = isnotnull("track") & geo.has_position("a_") & geo.has_position("b_")
    start_lines_df = (
        start_lines_df.filter(is_valid)
        .select("track", "line_id", *endpoints)
        .toDF("track", "line_id", *"ab")
    )
    return first_per_group(start_lines_df, ["track"], [desc("line_id")])


def assign_nearest_track(
    results_df: DataFrame,
    start_lines_df: DataFrame,
    max_km: float = 5.0,
    max_gap_ms: int = MINUTE_MS,
) -> DataFrame:
    """Return each result's `id`, nearest `track` and `distance_km` to start line endpoint `a`.

    The track is null if none is within `max_km`. For a row without a position, it is forward-filled
    from the driver's last row with one, if their event times are at most `max_gap_ms` apart. A
    spatial grid join limits each row's candidates to the start lines in range of its cell.
    """
    cell_km = 4 * max_km
    lines_by_cell_df = (
        geo.with_spatial_cells(
            get_latest_start_lines(start_lines_df), col("a"), cell_km, reach_km=max_km
        )
        .groupBy(*geo.CELL_COLUMNS)
        .agg(collect_list(struct("track", "line_id", "a")).alias("lines"))
    )
    position = when(geo.has_position(), struct("lat", "lon"))

    def build_sort_key(line: Column) -> Column:
        """Return a struct that sorts by distance, breaking ties by latest start line."""
        distance = geo.great_circle_km(position, line.a)
        return struct(distance.alias("km"), bitwise_not(line.line_id), line.track)

    nearest = array_min(
        F.filter(transform("lines", build_sort_key), lambda line: line.km <= max_km)
    )
    nearest_df = materialize(
        geo.with_spatial_cells(results_df, position, cell_km)
        .join(
            broadcast_if_small(materialize(lines_by_cell_df)), geo.CELL_COLUMNS, "left"
        )
        .select("id", "driver_id", "event_time", position.isNotNull(), nearest)
        .toDF("id", "driver_id", "event_time", "has_position", "nearest")
    )
    track_fix = when(col("has_position"), struct("nearest.track", "event_time"))
    gap_ms = try_subtract("event_time", "last_fix.event_time")
    has_recent_fix = isnotnull("driver_id") & gap_ms.between(-max_gap_ms, max_gap_ms)
    track = when(col("has_position") | has_recent_fix, col("last_fix.track"))
    return with_running_aggregates(
        nearest_df, ["id"], MeasureGroup("driver_id", last_fix=latest(track_fix))
    ).select("id", track.alias("track"), col("nearest.km").alias("distance_km"))


def compute_lap_times(readings_df: DataFrame, start_lines_df: DataFrame) -> DataFrame:
    """Return one row per lap of an outing, timed between consecutive start line crossings.

    A crossing occurs when the segment between two consecutive positions intersects the start line
    from the line's right to its left. The crossing time is interpolated along the segment.
    """
    laps_df = _detect_laps(outings.with_segments(readings_df), start_lines_df)
    return laps_df.withColumnRenamed("start_ms", "outing_start_ms")


def compute_standings(readings_df: DataFrame, start_lines_df: DataFrame) -> DataFrame:
    """Compute lap count, best and mean lap time, and `place` per session and driver with a lap.

    A session is a chain of time-overlapping outings on one track, including outings without laps.
    """
    segments_df = outings.with_segments(readings_df).select(
        *outings.OUTING_KEY, *EVENT_ORDER, "position", "origin"
    )
    segments_df = materialize(segments_df)
    # An as-of join suffices: each lap starts within its session, and a track's sessions are disjoint.
    laps_df = materialize(_detect_laps(segments_df, start_lines_df, "seq"))
    driver_stats_df = materialize(
        asof.asof_join(
            laps_df, _build_sessions(segments_df), "session", ["track"], "start_ms"
        )
        .select("*", "session.*")
        .groupBy(*_SESSION_KEYS, "session_end_ms", "driver_id")
        .agg(
            F.count("*").alias("laps"),
            F.min("lap_ms").alias("best_lap_ms"),
            avg("lap_ms").alias("mean_lap_ms"),
        )
    )
    tie_counts_df = driver_stats_df.groupBy(*_SESSION_KEYS, "best_lap_ms").count()
    rank_measures = MeasureGroup(
        *_SESSION_KEYS, as_fast=total("count"), lead=highest(-col("best_lap_ms"))
    )
    ranks_df = with_running_aggregates(tie_counts_df, ["best_lap_ms"], rank_measures)
    return driver_stats_df.join(ranks_df, [*_SESSION_KEYS, "best_lap_ms"]).select(
        *driver_stats_df.columns,
        (col("as_fast") - col("count") + 1).alias("place"),
        (-col("lead")).alias("session_best_ms"),
    )


def _detect_laps(
    segments_df: DataFrame, start_lines_df: DataFrame, *extra_cols: str
) -> DataFrame:
    def offset_from_a(point: str) -> tuple[Column, Column]:
        delta_lon = col(f"{point}.lon") - col("a.lon")
        return delta_lon - 360 * rint(delta_lon / 360), col(f"{point}.lat") - col(
            "a.lat"
        )

    def cross_product(first: str, second: str) -> Column:
        """Return the 2D cross product about `a`, positive if `second` is left of `first`."""
        (x1, y1), (x2, y2) = offset_from_a(first), offset_from_a(second)
        return x1 * y2 - y1 * x2

    prev_side = cross_product("b", "origin")
    curr_side = cross_product("b", "position")
    crosses_line = (
        (prev_side < 0)
        & (curr_side >= 0)
        & cross_product("origin", "position").between(0, curr_side - prev_side)
    )
    origin_ms = col("origin.timestamp_ms")
    elapsed_ms = (
        origin_ms
        - col("start_ms")
        + (col("timestamp_ms") - origin_ms) * (prev_side / (prev_side - curr_side))
    )
    crossings_df = materialize(
        segments_df.join(
            broadcast_if_small(materialize(get_latest_start_lines(start_lines_df))),
            "track",
        )
        .filter(crosses_line)
        .select(*outings.OUTING_KEY, *EVENT_ORDER, elapsed_ms.alias("elapsed_ms"))
    )
    lap_measures = MeasureGroup(
        *outings.OUTING_KEY,
        lap_no=before(count()),
        began_ms=before(latest("elapsed_ms")),
    )
    return (
        with_running_aggregates(crossings_df, EVENT_ORDER, lap_measures)
        .filter(isnotnull("began_ms"))
        .select(
            *outings.OUTING_KEY,
            "lap_no",
            (col("start_ms") + col("began_ms")).alias("lap_start_ms"),
            (col("elapsed_ms") - col("began_ms")).alias("lap_ms"),
            *extra_cols,
        )
    )


def _build_sessions(segments_df: DataFrame) -> DataFrame:
    """Merge overlapping outings into one row per `session`, for an as-of join on `start_ms`."""
    intervals_df = segments_df.groupBy("track", "start_ms").agg(
        F.max("timestamp_ms").alias("end_ms")
    )
    prev_end_measures = MeasureGroup("track", until=before(highest("end_ms")))
    prev_end_df = with_running_aggregates(
        materialize(intervals_df), ["start_ms"], prev_end_measures
    )
    new_session_start = when(
        isnull("until") | (col("start_ms") > col("until")), col("start_ms")
    )
    return (
        with_running_aggregates(
            materialize(prev_end_df),
            ["start_ms"],
            MeasureGroup("track", session_start_ms=highest(new_session_start)),
        )
        .groupBy(*_SESSION_KEYS)
        .agg(F.max("end_ms").alias("session_end_ms"))
        .select(
            "track",
            col("session_start_ms").alias("start_ms"),
            lit(0).alias("seq"),
            struct("session_start_ms", "session_end_ms").alias("session"),
        )
    )
