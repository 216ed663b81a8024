"""Dashboard panel and alert report queries over the stored results."""

from pyspark.sql import DataFrame, SparkSession

from kerbline import schemas
from kerbline.models.store import ModelFolder
from kerbline.plans import alerts, dashboard
from kerbline.plans.dashboard import Selection
from kerbline.sources.parquet import read_table
from kerbline.sources.scratch import scratch_path
from kerbline.sources.tables import AppendTable
from kerbline.streaming.monitors import LiveSnapshot
from kerbline.streaming.replay import Replay
from kerbline.streaming.throttle import throttle_alerts

VIEWERS = {
    "default": Selection(),
    "deep": Selection(depth=500),
    "single": Selection(["XEL"], 10),
    "nobody": Selection([]),
}


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard once, writing every panel, and return the rescored snapshot."""
    results_dashboard = dashboard.Dashboard(
        scratch_path(spark, "dashboard"), ModelFolder(spark, data_dir)
    )
    return results_dashboard.refresh(_read_results(spark, data_dir))


def newest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recently stored rows."""
    return dashboard.fetch_latest_results(_read_results(spark, data_dir))


def replay_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot for each viewer, using that viewer's driver filter and row limit."""
    return dashboard.build_viewer_snapshots(newest_rows(spark, data_dir), VIEWERS)


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest anomalies in the default snapshot, based on stored scores."""
    return dashboard.get_recent_anomalies(
        dashboard.snapshot(newest_rows(spark, data_dir))
    )


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default snapshot's anomaly flag and latest wear, temperature and rain as text."""
    return dashboard.headline(dashboard.snapshot(newest_rows(spark, data_dir)))


def driver_chart_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the default drivers' full history into series for the three line charts."""
    return dashboard.charts(_read_results(spark, data_dir))


def track_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reading, driver and alert counts and average speed per grid cell."""
    return alerts.build_heatmap(_read_results(spark, data_dir))


def alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert counts and rates per driver and day, with rollup totals."""
    return alerts.compute_alert_rates(_read_results(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each driver's consecutive alerts into episodes."""
    return alerts.find_alert_episodes(_read_results(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each candidate threshold would have raised."""
    return alerts.sweep_thresholds(_read_results(spark, data_dir))


def alert_hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of grid cells with a high alert rate."""
    return alerts.find_hot_zones(_read_results(spark, data_dir))


def stream_dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the default snapshot from the results stream and return it."""
    work_dir = scratch_path(spark, "live-snapshot")
    snapshot = LiveSnapshot(spark, f"{work_dir}/table")
    replay = Replay(_read_results(spark, data_dir), order=["id"])
    replay.run(snapshot.job(*replay.streams, f"{work_dir}/state"))
    return snapshot.read()


def stream_throttled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle streamed alerts to at most one per driver per minute and return those sent."""
    work_dir = scratch_path(spark, "throttled")
    results_df = _read_results(spark, data_dir).select(
        "id", "driver_id", "event_time", "anomaly_score"
    )
    notifications_table = AppendTable(
        spark, f"{work_dir}/table", schemas.ALERT_NOTIFICATION
    )
    replay = Replay(results_df, order=["id"])
    replay.run(
        throttle_alerts(*replay.streams, notifications_table, f"{work_dir}/state")
    )
    return notifications_table.read()


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry_processed")
