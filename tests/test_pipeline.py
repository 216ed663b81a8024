"""End-to-end tests of the pipeline in batch and streaming modes, using synthetic messages."""

import json
import logging
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from kerbline import schemas
from kerbline.operators.slices import MAX_ROWS_SETTING
from kerbline.plans.pipeline import Options, OutputFolder, backfill
from kerbline.queries import processing
from kerbline.sources.printing import print_rows
from kerbline.sources.topics import FolderTopic
from kerbline.streaming.batches import run_available_now
from kerbline.streaming.live import Sinks, build_live_job
from tests.helpers import assert_rows

COLUMNS = ("id", "driver_id", "temperature", "rain_intensity", "rolling_avg_speed")
# The reading at 5000 matches the weather record with the same timestamp. That record has no
# rain_intensity, so the default applies.
EXPECTED_ROWS = [
    (1, "QUV", 25.0, 0.0, 300.0),
    (2, "XEL", 30.0, 0.5, 280.0),
    (3, "QUV", 30.0, 0.5, 310.0),
    (4, "QUV", 22.0, 0.0, 240.0),
    (5, "XEL", 22.0, 0.0, 285.0),
]
MAX_TASK_ROWS = 20_000


def make_message(timestamp_ms: int, **fields: object) -> tuple:
    return (
        timestamp_ms,
        None,
        json.dumps({"track": "Ring", "timestamp": timestamp_ms, **fields}),
        timestamp_ms,
    )


@pytest.fixture(scope="module")
def logs(spark):
    telemetry = [
        make_message(1000, driver_id="QUV", speed=300),
        make_message(3000, driver_id="XEL", speed=280),
        make_message(4000, driver_id="QUV", speed=320),
        (4500, "QUV", '{"driver_id": "QUV", "sp', 4500),
        make_message(5000, driver_id="QUV", speed=100, rpm=14_000, gear=3),
        make_message(6000, driver_id="XEL", speed=290),
    ]
    weather = [
        make_message(2000, temperature=30, rain_intensity=0.5),
        make_message(5000, temperature=22),
    ]
    return [spark.createDataFrame(log, schemas.MESSAGE) for log in (telemetry, weather)]


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "out"))


@pytest.fixture
def small_tasks(spark):
    spark.conf.set(MAX_ROWS_SETTING, str(MAX_TASK_ROWS))
    yield
    spark.conf.unset(MAX_ROWS_SETTING)


def create_null_rows(spark, schema, num_rows: int, *index_columns: str) -> DataFrame:
    """Create rows in four partitions with a 0-based index in `index_columns` and nulls elsewhere."""
    columns = {
        f.name: col("n") if f.name in index_columns else lit(None) for f in schema
    }
    df = spark.range(num_rows, numPartitions=4).toDF("n")
    return df.select(*[columns[f.name].cast(f.dataType).alias(f.name) for f in schema])


def max_rows_per_task(df: DataFrame, *extra_columns: str) -> int:
    partition_ids = df.select(
        spark_partition_id().alias("task"), *extra_columns
    ).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


class StreamingJobHarness:
    """Publishes subsets of the logs to folder topics and restarts the job on a shared checkpoint."""

    def __init__(self, spark, base_dir, logs, models):
        self.topics = [
            FolderTopic(spark, base_dir / name) for name in ("telemetry", "weather")
        ]
        self.checkpoint = str(base_dir / "checkpoint")
        self.logs = logs
        self.models = models

    def publish(self, condition: str) -> None:
        for topic, log in zip(self.topics, self.logs):
            topic.append(log.filter(condition))

    def run(self, sinks: Sinks, options: Options = Options()) -> None:
        run_available_now(
            build_live_job(*self.topics, self.models, sinks, self.checkpoint, options)
        )


@pytest.fixture
def live(spark, tmp_path, logs, models):
    return StreamingJobHarness(spark, tmp_path, logs, models)


def test_backfill_writes_all_outputs_idempotently(logs, models, outputs):
    for _ in range(2):
        backfill(*logs, models, outputs)
    assert_rows(outputs.results.read().select(*COLUMNS), EXPECTED_ROWS)

    [dead_letter] = outputs.dead_letters.read().collect()
    assert json.loads(dead_letter.msg_value) == {
        "_error": True,
        "raw": '{"driver_id": "QUV", "sp',
    }
    [alert] = outputs.alerts.read().collect()
    payload = json.loads(alert.msg_value)
    assert list(payload) == schemas.ALERT_PAYLOAD.names
    assert (payload["timestamp"], payload["rpm"], payload["lat"]) == (
        5000,
        14_000,
        None,
    )
    assert dead_letter.msg_key is None and alert.msg_key is None


def test_backfill_lowers_task_row_limit_for_wide_rows(
    spark, logs, models, outputs, tiny_slices
):
    spark.conf.set(MAX_ROWS_SETTING, "6")
    try:
        backfill(*logs, models, outputs)
    finally:
        spark.conf.unset(MAX_ROWS_SETTING)
    assert outputs.results.read().select(
        "_metadata.file_path"
    ).distinct().count() == len(EXPECTED_ROWS)
    assert_rows(outputs.stored().select(*COLUMNS), EXPECTED_ROWS)


def test_incremental_backfill_appends_only_new_messages(logs, models, outputs):
    backfill(*[log.filter("seq <= 4500") for log in logs], models, outputs)
    backfill(*logs, models, outputs)
    rows_with_reset_avg = [(4, "QUV", 22.0, 0.0, 100.0), (5, "XEL", 22.0, 0.0, 290.0)]
    assert_rows(
        outputs.results.read().select(*COLUMNS), EXPECTED_ROWS[:3] + rows_with_reset_avg
    )
    assert outputs.dead_letters.read().count() == 1


def test_unprocessed_respects_task_row_limit_on_large_log(spark, outputs, small_tasks):
    key_columns = schemas.MESSAGE_KEY
    log_df = create_null_rows(spark, schemas.MESSAGE, 240_000, *key_columns)
    outputs.results.append(
        create_null_rows(spark, outputs.results.schema, 119_990, "id", *key_columns)
    )
    outputs.dead_letters.append(log_df.filter("seq BETWEEN 119990 AND 119999"))

    unprocessed_df = outputs.unprocessed(log_df)
    assert max_rows_per_task(unprocessed_df) <= MAX_TASK_ROWS
    assert sorted(unprocessed_df.toArrow()["seq"].to_pylist()) == list(
        range(120_000, 240_000)
    )
    assert outputs.unprocessed(log_df.filter("seq < 120000")) is None


def test_backfill_ingests_new_log_with_reused_offsets(logs, models, outputs):
    telemetry_df, weather_df = logs
    next_day_df = telemetry_df.withColumn(
        "broker_ms", telemetry_df.broker_ms + 86_400_000
    )
    for log_df in (telemetry_df, next_day_df, next_day_df):
        backfill(log_df, weather_df, models, outputs)
    assert_rows(outputs.results.read().select("id"), [(n,) for n in range(1, 11)])
    assert (outputs.alerts.read().count(), outputs.dead_letters.read().count()) == (
        2,
        2,
    )


def test_backfill_resumes_after_write_failure(logs, models, outputs, monkeypatch):
    def fail_write(*_, **__):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(outputs.results, "append", fail_write)
        backfill(*logs, models, outputs)
    backfill(*logs, models, outputs)
    assert_rows(outputs.results.read().select(*COLUMNS), EXPECTED_ROWS)
    assert (outputs.alerts.read().count(), outputs.dead_letters.read().count()) == (
        1,
        1,
    )


def test_outcomes_respect_task_row_limit_with_many_alerts(spark, outputs, small_tasks):
    key_columns = schemas.MESSAGE_KEY
    outputs.results.append(
        create_null_rows(spark, outputs.results.schema, 160_000, "id", *key_columns)
    )
    messages_df = create_null_rows(spark, schemas.MESSAGE, 160_010, *key_columns)
    for _ in range(2):
        outputs.alerts.append(messages_df.filter("seq % 2 = 0 AND seq < 160000"))
        outputs.dead_letters.append(messages_df.filter("seq >= 160000"))

    outcomes_df = outputs.outcomes()
    assert max_rows_per_task(outcomes_df, "alerted") <= MAX_TASK_ROWS
    assert_rows(
        outcomes_df.groupBy("outcome", col("seq") % 2, "alerted").count(),
        [("stored", 0, True, 80_000), ("stored", 1, False, 80_000)]
        + [("rejected", 0, False, 5), ("rejected", 1, False, 5)],
    )


def test_outcomes_do_not_shuffle_historical_rows_into_one_partition(
    spark, outputs, small_tasks
):
    outputs.results.start_from(create_null_rows(spark, schemas.RESULT, 30_000, "id"))
    outputs.alerts.append(
        create_null_rows(spark, schemas.MESSAGE, 160_000, *schemas.MESSAGE_KEY)
    )
    outcomes_df = outputs.outcomes()
    assert max_rows_per_task(outcomes_df, "alerted") <= MAX_TASK_ROWS
    assert_rows(
        outcomes_df.groupBy("outcome", "alerted").count(), [("stored", False, 30_000)]
    )


def test_backfill_applies_threshold_and_insert_clock_options(logs, models, outputs):
    start_ms = int(time.time() * 1000)
    backfill(*logs, models, outputs, Options(threshold=1.0, insert_clock=True))
    assert outputs.alerts.read().count() == len(EXPECTED_ROWS)
    for row in outputs.results.read().collect():
        assert start_ms <= row.event_time <= time.time() * 1000


def test_live_job_restores_weather_averages_and_ids_after_restart(
    live, outputs, capsys
):
    for batch_filter in ("seq < 3000", "seq >= 3000"):
        live.publish(batch_filter)
        live.run(Sinks(outputs.alerts, outputs.results, outputs.dead_letters))
    assert_rows(outputs.results.read().select(*COLUMNS), EXPECTED_ROWS)
    assert capsys.readouterr().out.count("QUV") == 3


@pytest.mark.parametrize("slow", [0, 1], ids=["weather ahead", "weather behind"])
def test_live_job_output_is_independent_of_topic_lag(live, outputs, slow):
    def fail_once(stored_df, _load):
        if not failures and not stored_df.isEmpty():
            failures.append(True)
            raise OSError("stopped")

    failures = []
    live.logs = [log.coalesce(1) for log in live.logs]
    live.topics[slow].max_batch_files = 1
    for batch_filter in ("seq <= 3000", "seq > 3000"):
        live.publish(batch_filter)
    sinks = Sinks(outputs.alerts, outputs.results, outputs.dead_letters, fail_once)
    with pytest.raises(StreamingQueryException, match="stopped"):
        live.run(sinks)
    assert 0 < outputs.results.read().count() < len(EXPECTED_ROWS)
    live.run(sinks)
    assert_rows(outputs.results.read().select(*COLUMNS), EXPECTED_ROWS)


def test_idle_weather_topic_does_not_block_and_track_join_key_is_optional(
    spark, live, outputs
):
    telemetry_topic, weather_topic = live.topics
    sinks = Sinks(outputs.alerts, outputs.results)
    any_track_options = Options(weather_by=())
    telemetry_topic.append(live.logs[0].filter("seq = 1000"))
    live.run(sinks, any_track_options)
    assert outputs.results.read().count() == 1

    other_track_message = make_message(2000, track="Loop", temperature=12)
    weather_topic.append(spark.createDataFrame([other_track_message], schemas.MESSAGE))
    telemetry_topic.append(live.logs[0].filter("seq = 3000"))
    live.run(sinks, any_track_options)
    assert_rows(
        outputs.results.read().select("id", "temperature"), [(1, 25.0), (2, 12.0)]
    )


def test_prints_all_rows_without_truncation(spark, capsys):
    print_rows(
        spark.range(100).selectExpr("99 - id AS id", "repeat('Ü', 400) AS driver_id")
    )
    printed_rows = map(json.loads, capsys.readouterr().out.splitlines())
    assert list(printed_rows) == [{"id": n, "driver_id": "Ü" * 400} for n in range(100)]


def test_resume_after_stop_triggers_injected_failure(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, processing.__name__):
        processing.resume_after_stop(spark, small_dir)
    assert "Restarting after the planned failure" in caplog.text


def test_live_job_with_new_checkpoint_appends_to_existing_table(
    live, outputs, tmp_path
):
    live.publish("seq < 3000")
    for checkpoint in ("first", "second"):
        live.checkpoint = str(tmp_path / checkpoint)
        live.run(Sinks(outputs.alerts, outputs.results))
    assert_rows(outputs.results.read().select("id", "seq"), [(1, 1000), (2, 1000)])
