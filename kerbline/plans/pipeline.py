"""End-to-end pipeline: validate, enrich, score, alert and store. Shared with the streaming job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from kerbline import defaults, schemas
from kerbline.functions.clock import now_ms
from kerbline.models.scoring import Models, is_alert, with_scores
from kerbline.operators import asof
from kerbline.operators.joins import prepare_join_keys
from kerbline.operators.running import MeasureGroup, count
from kerbline.plans import enrich, feeds
from kerbline.session import run_concurrently
from kerbline.sources.results import ResultTable
from kerbline.sources.scratch import workspace
from kerbline.sources.topics import FolderTopic

_MESSAGE_KEY = list(schemas.MESSAGE_KEY)
# Task memory footprint of a result row, relative to a narrow row.
_RESULT_WEIGHT = 2
# Task memory footprint of a message with its raw payload, relative to a narrow row.
_MESSAGE_WEIGHT = 4


@dataclass(frozen=True)
class Options:
    """Pipeline settings. With `insert_clock`, `event_time` is the insert time, not the reading's.

    `weather_by` lists the weather join keys; if it is empty, weather from any track matches.
    """

    threshold: float = defaults.ALERT_THRESHOLD
    insert_clock: bool = False
    weather_by: tuple[str, ...] = ("track",)


class OutputFolder:
    """A directory containing the pipeline's three sinks: results, alerts and dead letters."""

    def __init__(self, spark: SparkSession, path: str):
        self.results = ResultTable(spark, f"{path}/results")
        self.alerts = FolderTopic(spark, f"{path}/alerts")
        self.dead_letters = FolderTopic(spark, f"{path}/dead_letters")

    def unprocessed(self, telemetry: DataFrame) -> DataFrame | None:
        """Return the messages not yet stored or dead-lettered, or None if all have been processed.

        Only the key columns are read, unless the log mixes processed and new messages.
        """
        stored_keys = self.results.read().select(_MESSAGE_KEY).filter(isnotnull("seq"))
        processed_keys = stored_keys.union(
            self.dead_letters.read().select(_MESSAGE_KEY)
        )
        if processed_keys.isEmpty():
            return telemetry
        message_count = telemetry.count()
        processed_count = telemetry.join(
            prepare_join_keys(processed_keys, message_count), _MESSAGE_KEY, "left_semi"
        ).count()
        if processed_count == 0:
            return telemetry
        if processed_count == message_count:
            return None
        return telemetry.join(
            prepare_join_keys(processed_keys, message_count, _MESSAGE_WEIGHT),
            _MESSAGE_KEY,
            "left_anti",
        )

    def stored(self) -> DataFrame:
        """Return the result columns of all stored rows."""
        return self.results.read().select(*schemas.RESULT.names)

    def outcomes(self) -> DataFrame:
        """Return each processed message's result columns, `outcome` and `alerted` flag."""
        stored = self.results.read().withColumn("outcome", lit("stored"))
        rejected = self.dead_letters.read().select(
            *_MESSAGE_KEY, lit("rejected").alias("outcome")
        )
        message_count = stored.count() + rejected.count()
        alert_keys = prepare_join_keys(
            self.alerts.read().select(_MESSAGE_KEY), message_count, _RESULT_WEIGHT
        )
        # Legacy rows have null keys and bypass the join, which would skew them into a single task.
        has_key = isnotnull("seq")
        return (
            stored.filter(has_key)
            .unionByName(rejected.distinct(), allowMissingColumns=True)
            .join(
                alert_keys.distinct().withColumn("alerted", lit(True)),
                _MESSAGE_KEY,
                "left",
            )
            .unionByName(stored.filter(~has_key), allowMissingColumns=True)
            .select("seq", *schemas.RESULT.names, "outcome", "alerted")
            .fillna({"alerted": False})
        )


def decode_events(telemetry: DataFrame, weather: DataFrame) -> DataFrame:
    """Decode and union all telemetry and the valid weather messages (batch or streaming)."""
    return enrich.merge_weather(
        feeds.decode_telemetry(telemetry).drop("msg_key", "is_object"),
        feeds.decode_valid_records(weather, feeds.WEATHER),
    )


def filter_accepted_events(events: DataFrame) -> DataFrame:
    """Drop rejected telemetry from the output of `decode_events`."""
    return events.filter(col("valid") | ~asof.is_left_row()).drop("valid", "msg_value")


def process_events(
    events: DataFrame,
    time_column: str,
    models: Models,
    options: Options = Options(),
    opening: DataFrame | None = None,
) -> DataFrame:
    """Add weather, mean speed, scores and `row_no` to the readings from `filter_accepted_events`."""
    row_number_measures = MeasureGroup(row_no=count(asof.is_left_row()))
    enriched = enrich.enrich(
        events, time_column, row_number_measures, by=options.weather_by, opening=opening
    )
    scored = with_scores(enriched, models).withColumnRenamed(
        "timestamp_ms", "timestamp"
    )
    return scored.select("row_no", "seq", "broker_ms", *schemas.ALERT_PAYLOAD.names)


def build_alert_messages(processed: DataFrame, options: Options) -> DataFrame:
    alerts = processed.filter(is_alert(threshold=options.threshold))
    return feeds.encode_messages(alerts, schemas.ALERT_PAYLOAD)


def build_result_rows(
    processed: DataFrame, last_id: int, options: Options
) -> DataFrame:
    """Build result table rows with ids starting after `last_id`. `lap` is always 0 here."""
    return processed.withColumns(
        {
            "id": col("row_no") + last_id,
            "lap": lit(0),
            "event_time": now_ms() if options.insert_clock else col("timestamp"),
        }
    ).select(*schemas.RESULT.names, *schemas.SOURCE_METADATA.names)


def backfill(
    telemetry: DataFrame,
    weather: DataFrame,
    models: Models,
    outputs: OutputFolder,
    options: Options = Options(),
) -> None:
    """Process retained message logs in event-time order, appending to `outputs`.

    Idempotent: messages already in the outputs are skipped, so a run can be repeated, resumed after
    a failure, or given a log that has grown. Ids continue across runs, but running means reset.
    Messages are keyed by (`seq`, `broker_ms`), so another log may reuse `seq` values.
    """
    new_messages = outputs.unprocessed(telemetry)
    if new_messages is None:
        return

    def publish_dead_letters() -> None:
        outputs.dead_letters.append(feeds.dead_letters(events))

    def publish_alerts(staged_results: DataFrame) -> None:
        outputs.alerts.insert_missing(
            build_alert_messages(staged_results, options), *_MESSAGE_KEY
        )

    def write_results() -> None:
        processed = process_events(
            filter_accepted_events(events), "timestamp_ms", models, options
        )
        result_rows = build_result_rows(
            processed, outputs.results.highest_id(), options
        )
        # A committed row marks its message as processed, so its alert must be published first.
        outputs.results.append(result_rows, before_publishing=publish_alerts)

    with workspace(telemetry.sparkSession) as materialize:
        events = materialize(decode_events(new_messages, weather))
        run_concurrently(telemetry.sparkSession, publish_dead_letters, write_results)
