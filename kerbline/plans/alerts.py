"""Alert reports based on the scores stored in the results table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from kerbline.functions.clock import utc_day
from kerbline.functions.geo import has_position, grid_cell_columns
from kerbline.functions.numeric import all_finite, finite_or
from kerbline.models.scoring import is_alert
from kerbline.operators.components import with_region
from kerbline.operators.running import MeasureGroup, count, with_running_aggregates
from kerbline.operators.union import aggregate_to_rows


def compute_alert_rates(results_df: DataFrame) -> DataFrame:
    """Compute alert counts and rates per driver and UTC day, per driver, and overall."""
    daily_df = (
        results_df.filter(isnotnull("driver_id") & isnotnull("event_time"))
        .filter(all_finite("anomaly_score"))
        .groupBy("driver_id", utc_day("event_time").alias("utc_day"))
        .agg(
            F.count("*").alias("readings"),
            count_if(is_alert()).alias("alerts"),
            F.min("anomaly_score").alias("worst_score"),
        )
    )
    level = (
        when(grouping("driver_id") == 1, "total")
        .when(grouping("utc_day") == 1, "driver")
        .otherwise("driver_day")
    )
    rollup_df = daily_df.rollup("driver_id", "utc_day").agg(
        level.alias("level"),
        F.sum("readings").alias("readings"),
        F.sum("alerts").alias("alerts"),
        (F.sum("alerts") / F.sum("readings")).alias("alert_rate"),
        F.min("worst_score").alias("worst_score"),
    )
    return rollup_df.select(
        "level", *[name for name in rollup_df.columns if name != "level"]
    )


def find_alert_episodes(results_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive alerts for a driver, with runs defined by id order.

    Uses gaps and islands: alerts in the same run have the same count of preceding non-alert rows.
    """
    scored_df = results_df.filter(isnotnull("driver_id") & all_finite("anomaly_score"))
    return (
        with_running_aggregates(
            scored_df, ["id"], MeasureGroup("driver_id", calm_before=count(~is_alert()))
        )
        .filter(is_alert())
        .groupBy("driver_id", "calm_before")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("alerts"),
            F.min("anomaly_score").alias("worst_score"),
            min_by("id", struct("anomaly_score", "id")).alias("worst_id"),
            (F.max("event_time") - F.min("event_time")).alias("duration_ms"),
        )
        .drop("calm_before")
    )


def sweep_thresholds(
    results_df: DataFrame, threshold_hundredths: Sequence[int] = range(-20, 6)
) -> DataFrame:
    """Count the alerts and affected drivers that each candidate threshold would produce.

    A single per-driver aggregation covers all thresholds, so rows are not replicated or sorted.
    """
    count_cols = {step: f"below_{i}" for i, step in enumerate(threshold_hundredths)}
    per_driver_df = (
        results_df.filter(all_finite("anomaly_score"))
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("readings"),
            *[
                count_if(col("anomaly_score") < s / 100).alias(n)
                for s, n in count_cols.items()
            ],
        )
    )
    threshold_stats = [
        struct(
            lit(step).alias("hundredths"),
            lit(step / 100).alias("threshold"),
            zeroifnull(F.sum(name)).alias("alerts"),
            F.count(when(col(name) > 0, col("driver_id"))).alias("drivers"),
            (F.sum(name) / F.sum("readings")).alias("alert_rate"),
        )
        for step, name in count_cols.items()
    ]
    return aggregate_to_rows(per_driver_df.groupBy(), threshold_stats)


def build_heatmap(results_df: DataFrame) -> DataFrame:
    """Compute reading, driver and alert counts and mean speed for each non-empty grid cell."""
    return (
        results_df.filter(has_position())
        .groupBy(*grid_cell_columns())
        .agg(
            F.count("*").alias("readings"),
            count_distinct("driver_id").alias("drivers"),
            avg(finite_or("speed")).alias("avg_speed"),
            count_if(is_alert()).alias("alerts"),
        )
    )


def find_hot_zones(results_df: DataFrame, readings_per_alert: int = 20) -> DataFrame:
    """Find connected regions of grid cells with alert rates of 1 / `readings_per_alert` or more."""
    hot_cells_df = (
        results_df.filter(has_position() & all_finite("anomaly_score"))
        .groupBy(*grid_cell_columns())
        .agg(F.count("*").alias("readings"), count_if(is_alert()).alias("alerts"))
        .filter(col("alerts") * readings_per_alert >= col("readings"))
    )
    return (
        with_region(hot_cells_df, "lat_cell", "lon_cell")
        .groupBy("region.lat_cell", "region.lon_cell")
        .agg(
            F.count("*").alias("cells"),
            F.sum("readings").alias("readings"),
            F.sum("alerts").alias("alerts"),
        )
    )
