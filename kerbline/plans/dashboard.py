"""Dashboard data: a snapshot of the latest results and the panels derived from it."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    concat,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from kerbline import defaults
from kerbline.functions.numeric import all_finite, format_two_decimals
from kerbline.models.scoring import is_alert, with_scores
from kerbline.models.store import ModelFolder
from kerbline.operators.running import MeasureGroup, count, with_running_aggregates
from kerbline.session import run_concurrently
from kerbline.sources.tables import SnapshotTable

FETCH_LIMIT = 500
MIN_REPLAY_DEPTH = 10
LATEST_ROWS_LIMIT = 20
RECENT_ANOMALIES_LIMIT = 10
CHART_METRICS = ("speed", "rolling_avg_speed", "anomaly_score")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Selection:
    """The drivers and replay depth selected by a viewer."""

    drivers: Sequence[str] = defaults.DRIVERS
    depth: int = 200

    def __post_init__(self) -> None:
        if not MIN_REPLAY_DEPTH <= self.depth <= FETCH_LIMIT:
            raise ValueError(
                f"depth must be {MIN_REPLAY_DEPTH} to {FETCH_LIMIT}, got {self.depth}"
            )


def newest(df: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` rows with the highest ids, ranked by `recency` (1 is the latest)."""
    recency = row_number().over(Window.orderBy(desc("id")))
    return df.orderBy(desc("id")).limit(limit).withColumn("recency", recency)


def fetch_latest_results(results_df: DataFrame, limit: int = FETCH_LIMIT) -> DataFrame:
    """Return the same rows as `newest`, optimized for large tables.

    An id-only scan finds a lower bound for the requested ids, and only that value is collected
    from the executors. Predicate pushdown on the bound then avoids reading the other columns of
    nearly every row group.
    """

    def find_lower_bound(ids_df: DataFrame) -> int | None:
        top_ids_df = ids_df.orderBy(desc("id")).limit(limit)
        return top_ids_df.agg(when(F.count("*") == limit, F.min("id"))).first()[0]

    ids_df = results_df.select("id")
    if ids_df.rdd.getNumPartitions() > limit:
        # With this many partitions, the per-partition maximum ids already prune most rows.
        coarse_bound = find_lower_bound(
            ids_df.groupBy(spark_partition_id()).agg(F.max("id").alias("id"))
        )
        ids_df = (
            ids_df if coarse_bound is None else ids_df.filter(col("id") >= coarse_bound)
        )
    min_id = find_lower_bound(ids_df)
    return newest(
        results_df if min_id is None else results_df.filter(col("id") >= min_id), limit
    )


def filter_by_drivers(
    df: DataFrame, drivers: Sequence[str] = defaults.DRIVERS
) -> DataFrame:
    return df.filter(col("driver_id").isin(list(drivers)))


def snapshot(fetched_df: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Return the latest fetched rows that match a viewer's selection.

    Drivers missing from `fetched_df` are not backfilled from older rows.
    """
    return newest(filter_by_drivers(fetched_df, selection.drivers), selection.depth)


def build_viewer_snapshots(
    fetched_df: DataFrame, viewers: Mapping[str, Selection]
) -> DataFrame:
    """Build the `snapshot` for every `viewer` from a single fetch."""
    selection_structs = [
        struct(
            lit(name).alias("viewer"),
            lit(list(selection.drivers)).cast("array<string>").alias("drivers"),
            lit(selection.depth).alias("depth"),
        )
        for name, selection in viewers.items()
    ]
    recency = row_number().over(Window.partitionBy("viewer").orderBy(desc("id")))
    return (
        fetched_df.select(inline(array(*selection_structs)), "*")
        .filter(array_contains("drivers", col("driver_id")))
        .withColumn("recency", recency)
        .filter(col("recency") <= col("depth"))
        .drop("drivers", "depth")
        .withColumn("in_latest", in_latest())
    )


def in_latest() -> Column:
    return col("recency") <= LATEST_ROWS_LIMIT


def get_recent_anomalies(snapshot_df: DataFrame) -> DataFrame:
    """Return the snapshot's most recent anomalies, regardless of severity."""
    return newest(snapshot_df.filter(is_alert()), RECENT_ANOMALIES_LIMIT)


def positions(df: DataFrame) -> DataFrame:
    """Return a map point per row, using the default location if `lat` or `lon` is not a column."""
    if {"lat", "lon"} <= set(df.columns):
        return df.select("id", "lat", "lon")
    return df.select(
        "id", lit(defaults.LAT).alias("lat"), lit(defaults.LON).alias("lon")
    )


def charts(df: DataFrame, drivers: Sequence[str] = defaults.DRIVERS) -> DataFrame:
    """Build line chart data: one row per `metric` and id with a finite value, pivoted by driver.

    Ids are unique, so the pivot needs no aggregation. Points are numbered before the metrics are
    unpivoted, so each row is shuffled only once.
    """
    metrics = [name for name in CHART_METRICS if name in df.columns]
    numbered_df = with_running_aggregates(
        filter_by_drivers(df, drivers).select("id", "driver_id", *metrics),
        ["id"],
        MeasureGroup(**{f"{name}_no": count(all_finite(name)) for name in metrics}),
    )
    point_structs = [
        struct(
            lit(name).alias("metric"),
            col(f"{name}_no").alias("point_no"),
            col(name).alias("value"),
        )
        for name in metrics
    ]
    driver_cols = [
        when(col("driver_id") == driver, col("value")).alias(column_name)
        for driver, column_name in _chart_column_names(drivers).items()
    ]
    return (
        numbered_df.select("id", "driver_id", inline(array(*point_structs)))
        .filter(all_finite("value"))
        .select("metric", "id", "point_no", *driver_cols)
    )


def headline(snapshot_df: DataFrame) -> DataFrame:
    """Return whether the snapshot has any anomaly, and its latest metrics formatted as text.

    The result is empty if the snapshot is empty.
    """
    latest_metrics = max_by(
        struct("tire_health", "temperature", "rain_intensity"), "id"
    )
    return (
        snapshot_df.agg(
            F.max("id").alias("newest_id"),
            bool_or(is_alert()).alias("any_anomaly"),
            latest_metrics.alias("figures"),
        )
        .filter(isnotnull("newest_id"))
        .select(
            "newest_id",
            "any_anomaly",
            format_two_decimals("figures.tire_health").alias("wear_text"),
            concat(format_two_decimals("figures.temperature"), lit(" °C")).alias(
                "temperature_text"
            ),
            format_two_decimals("figures.rain_intensity").alias("rain_text"),
        )
    )


class Dashboard:
    """Maintains one small table per panel under `path` for a front end to render."""

    def __init__(
        self, path: str, models: ModelFolder, selection: Selection = Selection()
    ):
        self.path = path
        self.models = models
        self.selection = selection
        self.panels: dict[str, SnapshotTable] = {}

    def refresh(self, results_df: DataFrame) -> DataFrame:
        """Overwrite every panel and return the rescored snapshot with panel membership flags."""
        self._deliver(
            "snapshot",
            self._rescored(snapshot(fetch_latest_results(results_df), self.selection)),
        )
        snapshot_df = self.panels["snapshot"].read()
        panel_dfs = {
            "latest": snapshot_df.filter(in_latest()),
            "positions": positions(snapshot_df),
            "charts": charts(snapshot_df, self.selection.drivers),
            "anomalies": get_recent_anomalies(snapshot_df),
            "headline": headline(snapshot_df),
        }
        run_concurrently(
            results_df.sparkSession,
            *[partial(self._deliver, *p) for p in panel_dfs.items()],
        )

        running_alert_count = count_if(is_alert()).over(Window.orderBy("recency"))
        return snapshot_df.limit(FETCH_LIMIT).withColumns(
            {
                "in_latest": in_latest(),
                "in_recent_anomalies": is_alert()
                & (running_alert_count <= RECENT_ANOMALIES_LIMIT),
            }
        )

    def _rescored(self, df: DataFrame) -> DataFrame:
        try:
            models = self.models.load()
        except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
            _log.warning(
                "Showing the stored scores, as the models can't be loaded: %s", error
            )
            return df
        return with_scores(df, models).drop("scored")

    def _deliver(self, name: str, df: DataFrame) -> None:
        if name not in self.panels:
            self.panels[name] = SnapshotTable(
                df.sparkSession, f"{self.path}/{name}", df.schema
            )
        self.panels[name].replace(df)


def _chart_column_names(drivers: Sequence[str]) -> dict[str, str]:
    """Map each driver to a lowercase column name, appending underscores to avoid collisions."""
    used_names = {"metric", "id", "point_no", ""}
    column_names = {}
    for driver in dict.fromkeys(drivers):
        column_name = driver.lower()
        while column_name in used_names:
            column_name += "_"
        used_names.add(column_name)
        column_names[driver] = column_name
    return column_names
