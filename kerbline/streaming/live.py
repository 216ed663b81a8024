"""The live job: validate, enrich, score, alert on and store messages in arrival order."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from kerbline import schemas
from kerbline.models.scoring import Models
from kerbline.operators import asof
from kerbline.plans import enrich, feeds, pipeline
from kerbline.session import cached, run_concurrently
from kerbline.sources.printing import print_rows
from kerbline.sources.results import ResultStore
from kerbline.sources.topics import OrderedLog, Topic
from kerbline.streaming.batches import BatchDecisionLog, RunningState
from kerbline.streaming.merge import merge_in_arrival_order

_TIME_COLUMN = "broker_ms"


@dataclass(frozen=True)
class Sinks:
    """The live job's sinks. `on_stored` is called with each load's rows and name once stored."""

    alerts: Topic
    results: ResultStore | None = None
    dead_letters: Topic | None = None
    on_stored: Callable[[DataFrame, str], None] | None = print_rows


def build_live_job(
    telemetry: OrderedLog,
    weather: OrderedLog,
    models: Models,
    sinks: Sinks,
    checkpoint: str,
    options: pipeline.Options = pipeline.Options(),
) -> DataStreamWriter:
    """Build an append-only job over two topics, which may be consumed at different rates.

    A write error fails the job. When restarted from the same checkpoint, it restores its read
    positions, weather state, driver totals and ids, and stores no duplicate rows.
    """
    streams = telemetry.read_stream(), weather.read_stream()
    template_df = pipeline.filter_accepted_events(pipeline.decode_events(*streams))
    measure_groups = (
        enrich.latest_weather_measures(options.weather_by),
        enrich.driver_total_measures(),
    )
    state = RunningState(
        template_df,
        f"{checkpoint}/running",
        asof.asof_sort_columns(_TIME_COLUMN),
        *measure_groups,
    )
    last_id_log = BatchDecisionLog(template_df.sparkSession, f"{checkpoint}/ids")

    def publish_dead_letters(events: DataFrame, load: str) -> None:
        if sinks.dead_letters is not None:
            sinks.dead_letters.append(feeds.dead_letters(events), load)

    def write_results(processed_df: DataFrame, load: str) -> None:
        if sinks.results is None:
            return
        last_id = last_id_log.once(load, sinks.results.highest_id)
        results_df = pipeline.build_result_rows(processed_df, last_id, options)
        sinks.results.append(results_df, load)
        if sinks.on_stored is not None:
            sinks.on_stored(results_df.select(*schemas.RESULT.names), load)

    def write_alerts_and_results(processed_df: DataFrame, load: str) -> None:
        with cached(processed_df):
            sinks.alerts.append(
                pipeline.build_alert_messages(processed_df, options), load
            )
            write_results(processed_df, load)

    def process_batch(
        telemetry_messages: DataFrame, weather_messages: DataFrame, load: str
    ) -> None:
        with cached(
            pipeline.decode_events(telemetry_messages, weather_messages)
        ) as events:
            accepted_df = pipeline.filter_accepted_events(events)
            # Building the plan counts the events, materializing the cache for all three writers.
            processed_df = pipeline.process_events(
                accepted_df, _TIME_COLUMN, models, options, state.before(load)
            )
            run_concurrently(
                events.sparkSession,
                partial(write_alerts_and_results, processed_df, load),
                partial(publish_dead_letters, events, load),
                partial(state.advance, accepted_df, load),
            )

    return merge_in_arrival_order(telemetry, weather, checkpoint, process_batch)
