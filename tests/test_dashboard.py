import pytest
from pyspark.sql.functions import col, when

from kerbline.models.store import ModelFolder
from kerbline.plans import dashboard
from kerbline.plans.dashboard import Dashboard, Selection
from kerbline.queries import monitoring_sql
from kerbline.sources.parquet import read_table
from kerbline.sources.results import ResultTable
from tests.helpers import assert_matches_sql, assert_rows


def test_limit_is_applied_before_driver_filter(spark):
    driver = when(col("id") <= 100, "QUV").otherwise("XEL")
    latest_df = dashboard.fetch_latest_results(
        spark.range(1, 601).withColumn("driver_id", driver)
    )
    assert_rows(dashboard.snapshot(latest_df, Selection(["QUV"])), [])
    assert_rows(
        dashboard.snapshot(latest_df, Selection(["XEL"], 10)),
        [(601 - recency, "XEL", recency) for recency in range(1, 11)],
    )


def test_fetches_latest_results_when_partition_count_exceeds_limit(spark):
    ids_df = spark.range(4_000, numPartitions=400).select(
        (col("id") * 7 % 4_000).alias("id")
    )
    assert_rows(
        dashboard.fetch_latest_results(ids_df, 20),
        [(4_000 - n, n) for n in range(1, 21)],
    )


def test_result_table_reads_only_files_needed_for_limit(spark, tmp_path):
    table = ResultTable(spark, tmp_path)
    for batch_id in range(6):
        rows = [{"id": 2 * batch_id + n} for n in (1, 2)]
        table.append(spark.createDataFrame(rows, table.schema).coalesce(1))
    assert [len(table.newest(limit).inputFiles()) for limit in (2, 7, 500)] == [1, 4, 6]
    assert_rows(
        dashboard.fetch_latest_results(table.newest(3), 3).select("id"),
        [(10,), (11,), (12,)],
    )


@pytest.mark.parametrize("depth", [9, 501])
def test_rejects_out_of_range_depth(depth):
    with pytest.raises(ValueError, match="10 to 500"):
        Selection(depth=depth)


def test_positions_use_default_location_when_coordinate_column_is_missing(spark):
    df = spark.createDataFrame([(1, 5.0, None)], "id long, lat double, lon double")
    assert_rows(dashboard.positions(df), [(1, 5.0, None)])
    assert_rows(dashboard.positions(df.drop("lon")), [(1, 19.076, 72.877)])


def test_charts_keep_one_column_per_driver_despite_name_collisions(spark):
    df = spark.createDataFrame(
        [(7, "quv", 1.0), (9, "ID", 2.0)], ["id", "driver_id", "speed"]
    )
    chart_df = dashboard.charts(df, ["QUV", "quv", "ID"])
    assert chart_df.columns == ["metric", "id", "point_no", "quv", "quv_", "id_"]
    assert_rows(
        chart_df, [("speed", 7, 1, None, 1.0, None), ("speed", 9, 2, None, None, 2.0)]
    )


@pytest.mark.parametrize("corrupt", [False, True], ids=["missing", "corrupt"])
def test_panels_fall_back_to_stored_scores_without_models(
    spark, odd_dir, tmp_path, corrupt
):
    if corrupt:
        for name in ("anomaly_trees", "wear_trees"):
            (tmp_path / f"{name}.parquet").write_text("not Parquet")
    board = Dashboard(str(tmp_path / "panels"), ModelFolder(spark, tmp_path))
    snapshot_df = board.refresh(read_table(spark, odd_dir, "telemetry_processed"))

    panels = {name: panel.read() for name, panel in board.panels.items()}
    assert_matches_sql(panels["anomalies"], monitoring_sql.RECENT_ANOMALIES, odd_dir)
    assert_matches_sql(panels["headline"], monitoring_sql.HEADLINE_FIGURES, odd_dir)
    assert_rows(
        panels["latest"].select("id"),
        snapshot_df.filter("in_latest").select("id").collect(),
    )
    assert_rows(panels["positions"], snapshot_df.select("id", "lat", "lon").collect())
    assert {row.metric for row in panels["charts"].collect()} == set(
        dashboard.CHART_METRICS
    )


def test_refresh_with_empty_table_clears_all_panels(spark, small_dir, tmp_path):
    results_df = read_table(spark, small_dir, "telemetry_processed")
    board = Dashboard(str(tmp_path), ModelFolder(spark, small_dir))
    board.refresh(results_df)
    assert_rows(board.refresh(results_df.limit(0)), [])
    assert all(panel.read().isEmpty() for panel in board.panels.values())
