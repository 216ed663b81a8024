"""Detection of battles: periods in which two cars ran close together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    sequence,
    struct,
    when,
)

from kerbline.functions import geo
from kerbline.functions.clock import shift_timestamp
from kerbline.functions.numeric import floor_div
from kerbline.operators.running import (
    MeasureGroup,
    before,
    highest,
    with_running_aggregates,
)
from kerbline.sources.scratch import materialize

_PAIR_KEYS = ("track", "driver_a", "driver_b")


def find_battles(
    readings_df: DataFrame,
    within_m: float = 50.0,
    within_ms: int = 1_000,
    max_gap_ms: int = 30_000,
) -> DataFrame:
    """Sessionize each driver pair's contacts into battles, splitting on gaps over `max_gap_ms`.

    A contact is a pair of readings from two drivers on the same track, at most `within_m` and
    `within_ms` apart. Returns one row per battle.
    """
    # Contacts in the same `max_gap_ms` bucket always belong to one battle, so pre-aggregate them.
    buckets_df = materialize(
        _find_contacts(readings_df, within_m, within_ms)
        .groupBy(*_PAIR_KEYS, floor_div("at_ms", max_gap_ms).alias("stretch"))
        .agg(
            F.min("at_ms").alias("first_ms"),
            F.max("at_ms").alias("last_ms"),
            F.sum("contacts").alias("contacts"),
            F.min("metres").alias("metres"),
        )
    )
    lagged_df = with_running_aggregates(
        buckets_df,
        ["stretch"],
        MeasureGroup(*_PAIR_KEYS, since_ms=before(highest("last_ms"))),
    )
    is_new_battle = isnull("since_ms") | (
        col("first_ms") - col("since_ms") > max_gap_ms
    )
    start_measures = MeasureGroup(
        *_PAIR_KEYS, start_ms=highest(when(is_new_battle, col("first_ms")))
    )
    return (
        with_running_aggregates(materialize(lagged_df), ["stretch"], start_measures)
        .groupBy(*_PAIR_KEYS, "start_ms")
        .agg(
            F.max("last_ms").alias("end_ms"),
            F.sum("contacts").alias("contacts"),
            F.min("metres").alias("closest_m"),
        )
    )


def _find_contacts(
    readings_df: DataFrame, within_m: float, within_ms: int
) -> DataFrame:
    """Find nearby pairs of readings with a self-join on spatial cells and time buckets.

    Duplicate readings are collapsed into a count before the join instead of being paired one by one.
    """
    timestamp = col("timestamp_ms")
    positions_df = (
        readings_df.filter(
            isnotnull("driver_id") & isnotnull("track") & geo.has_position()
        )
        .groupBy("track", timestamp, "driver_id", "lat", "lon")
        .agg(count("*").alias("copies"))
        .select(
            "track",
            timestamp,
            struct(timestamp, "driver_id", "lat", "lon", "copies").alias("fix"),
        )
    )
    cell_km = 10 * within_m / 1000
    bucket_ms = 2 * within_ms
    time_buckets = sequence(
        floor_div(timestamp, bucket_ms),
        floor_div(shift_timestamp(timestamp, within_ms), bucket_ms),
    )
    left_df = geo.with_spatial_cells(
        positions_df, col("fix"), cell_km, reach_km=within_m / 1000
    ).select(
        "track",
        *geo.CELL_COLUMNS,
        explode(time_buckets).alias("moment"),
        col("fix").alias("first"),
    )
    right_df = geo.with_spatial_cells(positions_df, col("fix"), cell_km).select(
        "track",
        *geo.CELL_COLUMNS,
        floor_div(timestamp, bucket_ms).alias("moment"),
        col("fix").alias("second"),
    )
    first, second = col("first"), col("second")
    return (
        left_df.join(right_df, ["track", *geo.CELL_COLUMNS, "moment"])
        .filter((first < second) & (first.driver_id != second.driver_id))
        .filter(second.timestamp_ms - first.timestamp_ms <= within_ms)
        .select(
            "track",
            least(first.driver_id, second.driver_id).alias("driver_a"),
            greatest(first.driver_id, second.driver_id).alias("driver_b"),
            first.timestamp_ms.alias("at_ms"),
            (first.copies * second.copies).alias("contacts"),
            (1000 * geo.great_circle_km(first, second)).alias("metres"),
        )
        .filter(col("metres") <= within_m)
    )
