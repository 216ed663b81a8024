"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from kerbline.operators.bursts import first_per_group
from kerbline.plans import feeds, pipeline
from kerbline.queries import enrichment, monitoring
from kerbline.session import overridden
from kerbline.sources.parquet import read_table, read_tables
from kerbline.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df: DataFrame) -> str:
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_validity_filter_does_not_repeat_json_parsing(spark, small_dir, explain):
    messages_df = read_table(spark, small_dir, "telemetry_messages")
    assert (
        explain(feeds.decode_valid_records(messages_df, feeds.TELEMETRY)).count(
            "from_json("
        )
        == 2
    )


def test_pipeline_has_one_row_shuffle_and_one_python_udf_evaluation(
    spark, small_dir, models, explain
):
    logs = read_tables(spark, small_dir, "telemetry_messages", "weather_messages")
    events_df = pipeline.filter_accepted_events(
        materialize(pipeline.decode_events(*logs))
    )
    plan = explain(pipeline.process_events(events_df, "timestamp_ms", models))
    assert plan.count("Exchange shufflepartitionidpassthrough") == 1
    assert plan.count("ArrowEvalPython") == 1
    assert "Join" not in plan
    assert plan.count("FileScan") == 2, "one scan for the rows and one for all seeds"


def test_running_avg_speed_uses_column_pruning_and_predicate_pushdown(
    spark, small_dir, explain
):
    plan = explain(enrichment.running_avg_speed(spark, small_dir))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<seq:bigint,driver_id:string,timestamp_ms:bigint,speed:double>"
    }
    assert "LessThan(speed,Infinity)" in plan


def test_first_per_group_partially_deduplicates_before_shuffle(
    spark, small_dir, explain
):
    results_df = read_table(spark, small_dir, "telemetry_processed")
    plan = explain(first_per_group(results_df, ["driver_id"], ["id"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_newest_rows_pushes_down_id_filter(spark, small_dir, explain):
    assert "GreaterThanOrEqual(id," in explain(monitoring.newest_rows(spark, small_dir))
