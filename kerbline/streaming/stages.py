"""Individual stages of the live job that can run standalone."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter

from kerbline import defaults
from kerbline.models.scoring import Models, is_alert, with_scores
from kerbline.operators import asof
from kerbline.plans import enrich, feeds, pipeline
from kerbline.session import cached, run_concurrently
from kerbline.sources.printing import print_rows
from kerbline.sources.tables import AppendTable
from kerbline.sources.topics import OrderedLog, Topic
from kerbline.streaming.batches import RunningState, foreach_batch, to_parquet
from kerbline.streaming.merge import merge_in_arrival_order


def ingest(
    messages: DataFrame, feed: feeds.Feed, path: str, checkpoint: str
) -> DataStreamWriter:
    """Append a feed's valid messages to a typed Parquet table."""
    records = feeds.decode_valid_records(messages, feed).select(*feed.schema.names)
    return to_parquet(records, path, checkpoint)


def dead_letters(
    telemetry: DataFrame, topic: Topic, checkpoint: str
) -> DataStreamWriter:
    """Publish telemetry messages that fail validation to a dead-letter topic."""
    rejected = feeds.dead_letters(feeds.decode(telemetry, feeds.TELEMETRY))
    return foreach_batch(rejected, checkpoint, topic.append)


def scored(readings: DataFrame, models: Models) -> DataFrame:
    """Add model scores and `is_alert` to a stream of readings. Null speeds get the default."""
    filled = readings.withColumn("speed", coalesce("speed", lit(defaults.SPEED)))
    return with_scores(filled, models).withColumn("is_alert", is_alert())


def attach_weather(
    readings: OrderedLog,
    weather: OrderedLog,
    table: AppendTable,
    checkpoint: str,
    by: Sequence[str] = ("track",),
    merge: Callable[[DataFrame, DataFrame], DataFrame] = enrich.merge_weather,
) -> DataStreamWriter:
    """As-of join readings with their track's weather by arrival time, and append them to `table`.

    Each reading gets the latest weather record that arrived before it. If `by` is empty, records
    from any track match. For logs of raw messages, pass `valid_events` as `merge`.
    """
    template_df = merge(readings.read_stream(), weather.read_stream())
    order = asof.asof_sort_columns("broker_ms")
    measures = enrich.latest_weather_measures(by)
    state = RunningState(template_df, f"{checkpoint}/running", order, measures)

    def process_batch(
        readings_batch: DataFrame, weather_batch: DataFrame, load_id: str
    ) -> None:
        with cached(merge(readings_batch, weather_batch)) as events:
            enriched = enrich.attach_weather(
                events, "broker_ms", by=by, opening=state.before(load_id)
            )
            writes = partial(table.append, enriched, load_id), partial(
                state.advance, events, load_id
            )
            run_concurrently(events.sparkSession, *writes)

    return merge_in_arrival_order(readings, weather, checkpoint, process_batch)


def valid_events(telemetry: DataFrame, weather: DataFrame) -> DataFrame:
    """Decode and merge both feeds, keeping the messages that pass their own feed's validation."""
    return pipeline.filter_accepted_events(pipeline.decode_events(telemetry, weather))


def attach_mean_speed(
    readings: DataFrame, table: AppendTable, checkpoint: str
) -> DataStreamWriter:
    """Append each usable reading with its driver's running mean speed, in arrival order."""
    usable = readings.filter(feeds.is_usable_reading())
    order = feeds.ARRIVAL_ORDER
    state = RunningState(
        usable, f"{checkpoint}/running", order, enrich.driver_total_measures()
    )

    def append_batch(batch: DataFrame, load_id: str) -> None:
        table.append(
            enrich.with_mean_speed(batch, order, state.before(load_id)), load_id
        )

    return foreach_batch(usable, checkpoint, append_batch, state.advance)


def store_and_print(
    results: DataFrame,
    table: AppendTable,
    checkpoint: str,
    sink: Callable[[DataFrame, str], None] = print_rows,
) -> DataStreamWriter:
    """Append result rows to `table`, then pass them to `sink`, which by default prints them in full."""

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            table.append(batch, load_id)
            sink(batch, load_id)

    return foreach_batch(results, checkpoint, process_batch)
