"""End-to-end pipeline runs on the message logs: streaming, backfill, recovery and cold start."""

import logging
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from kerbline import defaults, schemas
from kerbline.models.store import ModelFolder
from kerbline.plans import feeds, pipeline, training
from kerbline.sources.parquet import read_log, read_table, read_tables
from kerbline.sources.printing import TextFolder
from kerbline.sources.scratch import scratch_path
from kerbline.streaming.live import Sinks, build_live_job
from kerbline.streaming.replay import Replay

_LOGS = ("telemetry_messages", "weather_messages")
_PLANNED_FAILURE = "planned failure after storing a micro-batch"

_log = logging.getLogger(__name__)


def process_telemetry_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the logs in one event-time batch run and return the result table."""
    outputs = pipeline.OutputFolder(spark, scratch_path(spark, "backfill"))
    models = ModelFolder(spark, data_dir).load()
    pipeline.backfill(*_read_logs(spark, data_dir), models, outputs)
    return outputs.stored()


def append_to_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the logs to a copy of the result table twice; the second load is a no-op."""
    outputs = pipeline.OutputFolder(spark, scratch_path(spark, "append"))
    outputs.results.start_from(read_table(spark, data_dir, "telemetry_processed"))
    models = ModelFolder(spark, data_dir).load()
    for _ in range(2):
        pipeline.backfill(*_read_logs(spark, data_dir), models, outputs)
    return outputs.stored()


def cold_start_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models into an empty model store, run a backfill and return its results."""
    work_dir = scratch_path(spark, "cold-start")
    training_df = read_table(spark, data_dir, "wear_training")
    models, _ = training.load_or_train(
        training_df, ModelFolder(spark, f"{work_dir}/models")
    )
    outputs = pipeline.OutputFolder(spark, work_dir)
    pipeline.backfill(*_read_logs(spark, data_dir), models, outputs)
    stored = outputs.outcomes().filter(col("outcome") == "stored")
    return stored.drop("seq", "lap", "event_time", "lat", "lon", "outcome")


def process_telemetry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs and return the result table. Printed output goes to text files."""
    runner = _LiveJobRunner(spark, data_dir)
    runner.replay.run(runner.job(runner.sinks))
    return runner.outputs.stored()


def publish_alerts(
    spark: SparkSession, data_dir: str, threshold: float = defaults.ALERT_THRESHOLD
) -> DataFrame:
    """Run the streaming job with only the alert sink and return the decoded alert topic."""
    runner = _LiveJobRunner(spark, data_dir)
    runner.replay.run(
        runner.job(Sinks(runner.outputs.alerts), pipeline.Options(threshold))
    )
    alerts = feeds.parse_messages(runner.outputs.alerts.read(), schemas.ALERT_PAYLOAD)
    return alerts.withColumnRenamed("timestamp", "timestamp_ms")


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's outcome after the streaming job recovers from a stop and a crash.

    The failure is injected after a micro-batch is stored but before it is checkpointed, so the
    restarted job reprocesses that batch. Each restart is a new job restored from the checkpoint alone.
    """

    def inject_failure(_stored_df: DataFrame, _load_id: str) -> None:
        raise RuntimeError(_PLANNED_FAILURE)

    runner = _LiveJobRunner(spark, data_dir)
    quiet_sinks = replace(runner.sinks, on_stored=None)
    runner.replay.run(runner.job(quiet_sinks), deliveries=1)
    try:
        runner.replay.run(
            runner.job(replace(quiet_sinks, on_stored=inject_failure)), deliveries=1
        )
    except StreamingQueryException as exc:
        if _PLANNED_FAILURE not in str(exc):
            raise
        _log.info("Restarting after the %s", _PLANNED_FAILURE)
    runner.replay.run(runner.job(quiet_sinks))
    return runner.outputs.outcomes().select(
        "seq",
        "outcome",
        "id",
        "temperature",
        "rain_intensity",
        "rolling_avg_speed",
        "alerted",
    )


def _read_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_log(spark, data_dir, name) for name in _LOGS]


class _LiveJobRunner:
    """Replays a data directory's logs as streams, with its models, new sinks and a checkpoint."""

    def __init__(self, spark: SparkSession, data_dir: str):
        telemetry, weather = read_tables(spark, data_dir, *_LOGS)
        self._work = scratch_path(spark, "live")
        self._models = ModelFolder(spark, data_dir).load()
        self.replay = Replay(weather, telemetry)
        self.outputs = outputs = pipeline.OutputFolder(spark, self._work)
        text_sink = TextFolder(spark, f"{self._work}/printed")
        self.sinks = Sinks(
            outputs.alerts, outputs.results, outputs.dead_letters, text_sink
        )

    def job(
        self, sinks: Sinks, options: pipeline.Options = pipeline.Options()
    ) -> DataStreamWriter:
        weather, telemetry = self.replay.logs
        return build_live_job(
            telemetry, weather, self._models, sinks, f"{self._work}/state", options
        )
