"""The command line: one command per job."""

import argparse
import inspect
import os
import time
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from kerbline import defaults, schemas
from kerbline.models.scoring import Models, with_scores
from kerbline.models.store import ModelFolder
from kerbline.plans import feeds, pipeline, training
from kerbline.plans.dashboard import FETCH_LIMIT, Dashboard, Selection
from kerbline.plans.maintenance import repair_results
from kerbline.plans.retention import RetainedResults
from kerbline.queries.catalog import all_queries
from kerbline.session import build_session
from kerbline.sources.database import ResultDatabase
from kerbline.sources.files import Location
from kerbline.sources.parquet import read_parquet, write_table
from kerbline.sources.printing import TextFolder, print_rows
from kerbline.sources.results import ResultTable
from kerbline.sources.tables import AppendTable
from kerbline.sources.topics import open_topic, read_messages
from kerbline.streaming import monitors, resent, stages
from kerbline.streaming.live import Sinks, build_live_job

Arguments = argparse.Namespace

_FEEDS = {feed.name: feed for feed in (feeds.TELEMETRY, feeds.WEATHER, feeds.PIT_STOPS)}
# JDBC properties, and the environment variables that keep them off the command line.
_CREDENTIALS = {"user": "KERBLINE_DB_USER", "password": "KERBLINE_DB_PASSWORD"}
_TOPIC = (
    "kafka://HOST:PORT/NAME or a folder of Parquet messages, then any ?OPTION=VALUE&..."
)
_RESULTS = "the result table: a folder or a JDBC URL"


def train(spark: SparkSession, args: Arguments) -> None:
    """Fit, calibrate and save both models."""
    rows = read_parquet(spark, schemas.TRAINING, args.training)
    training.summarize_fit(
        rows, training.train(rows, ModelFolder(spark, args.models))
    ).show()


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Process retained messages as a batch, in event time."""
    logs = [
        read_messages(spark, log, _read_kafka_options(args))
        for log in (args.telemetry, args.weather)
    ]
    outputs = pipeline.OutputFolder(spark, args.output)
    if args.history is not None:
        outputs.results.start_from(_read_results(spark, args.history))
    pipeline.backfill(
        *logs, _models(spark, args), outputs, _build_pipeline_options(args)
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Process live messages: validate, enrich, score, alert and store."""
    addresses = args.telemetry, args.weather, args.alerts, args.dead_letters
    *inputs, alerts, dead_letters = [
        open_topic(spark, at, _read_kafka_options(args)) for at in addresses
    ]
    open_results = _database if _is_jdbc_url(args.results) else ResultTable
    sinks = Sinks(
        alerts,
        open_results(spark, args.results),
        dead_letters,
        _build_output_writer(spark, args),
    )
    _run_streaming_job(
        build_live_job(
            *inputs,
            _models(spark, args),
            sinks,
            args.checkpoint,
            _build_pipeline_options(args),
        ),
        args,
    )


def attach(spark: SparkSession, args: Arguments) -> None:
    """Stream valid telemetry into a table with the last weather to arrive, and nothing else."""
    topics = [
        open_topic(spark, at, _read_kafka_options(args))
        for at in (args.telemetry, args.weather)
    ]
    table = AppendTable(spark, args.table, schemas.WITH_ANY_WEATHER)
    by = args.weather_by
    _run_streaming_job(
        stages.attach_weather(*topics, table, args.checkpoint, by, stages.valid_events),
        args,
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream one feed's valid messages into a typed table."""
    messages = open_topic(spark, args.topic, _read_kafka_options(args)).read_stream()
    _run_streaming_job(
        stages.ingest(messages, _FEEDS[args.feed], args.table, args.checkpoint), args
    )


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Keep a table of feed health, speeds per minute or driver status up to date."""
    messages = {
        feed: open_topic(
            spark, getattr(args, name), _read_kafka_options(args)
        ).read_stream()
        for name, feed in _FEEDS.items()
    }
    readings = feeds.decode_valid_records(messages[feeds.TELEMETRY], feeds.TELEMETRY)
    if args.kind == "feeds":
        job = monitors.FeedHealth(spark, args.table).job(messages, args.checkpoint)
    elif args.kind == "speeds":
        job = monitors.SpeedWindows(spark, args.table).job(readings, args.checkpoint)
    else:
        stops = feeds.decode_valid_records(messages[feeds.PIT_STOPS], feeds.PIT_STOPS)
        job = monitors.DriverStatus(spark, args.table).job(
            readings, stops, args.checkpoint
        )
    _run_streaming_job(job, args)


def deduplicate(spark: SparkSession, args: Arguments) -> None:
    """Copy a topic as it grows, without the messages that are resent within a minute."""
    messages = open_topic(spark, args.topic, _read_kafka_options(args)).read_stream()
    kept = open_topic(spark, args.output, _read_kafka_options(args))
    _run_streaming_job(resent.drop_resent(messages, kept, args.checkpoint), args)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Replay an archive onto a topic as JSON messages."""
    feed = _FEEDS[args.feed]
    records = read_parquet(spark, schemas.with_broker_time(feed.schema), args.archive)
    messages = feeds.encode(records.orderBy(*feeds.ARRIVAL_ORDER), feed)
    open_topic(spark, args.topic, _read_kafka_options(args)).append(messages)


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh the dashboard's panels, and print them."""
    selection = Selection(args.drivers, args.depth)
    board = Dashboard(args.panels, ModelFolder(spark, args.models), selection)
    while True:
        board.refresh(_read_results(spark, args.results, newest=FETCH_LIMIT))
        for name, panel in board.panels.items():
            print(name)
            panel.read().show()
        if args.every is None:
            return
        time.sleep(args.every)


def rescore(spark: SparkSession, args: Arguments) -> None:
    """Copy the result table with both scores replaced by those of the saved models."""
    models = ModelFolder(spark, args.models).load()
    write_table(with_scores(_read_results(spark, args.results), models), args.output)


def repair(spark: SparkSession, args: Arguments) -> None:
    """Copy the result table without readings inserted twice, and with running means rebuilt."""
    write_table(repair_results(_read_results(spark, args.results)), args.output)


def expire(spark: SparkSession, args: Arguments) -> None:
    """Bring a bounded copy of the results up to date, and fold its old rows into summaries."""
    retained = RetainedResults(spark, args.retained)
    retained.catch_up(_read_results(spark, args.results))
    retained.expire(args.before)
    print("No longer needed:", *retained.results.superseded(), sep="\n")


def export(spark: SparkSession, args: Arguments) -> None:
    """Add the result table's rows to a database that doesn't have them yet."""
    database = _database(spark, args.database)
    database.append(_read_results(spark, args.results))
    database.preview().show()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a data folder."""
    result = all_queries()[args.name](spark, args.data)
    (write_table(result, args.output) if args.output else result).show()


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(build_session(f"kerbline {args.run.__name__}"), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "kerbline", description="Motor-racing telemetry on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, **required: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        added = commands.add_parser(run.__name__, help=summary, description=summary)
        added.set_defaults(run=run)
        for name, meaning in required.items():
            added.add_argument(
                f"--{name.replace('_', '-')}", required=True, help=meaning
            )
        return added

    models = {"models": "the model folder"}
    inputs = {"telemetry": _TOPIC, "weather": _TOPIC, **models}
    copy = {"results": _RESULTS, "output": "a new folder for the copy"}

    command(train, training="the training table", **models)
    batch = command(
        backfill, **inputs, output="the folder for results, alerts and dead letters"
    )
    live = command(
        stream, **inputs, results=_RESULTS, alerts=_TOPIC, dead_letters=_TOPIC
    )
    attaching = command(
        attach, telemetry=_TOPIC, weather=_TOPIC, table="the table's folder"
    )
    ingesting = command(ingest, topic=_TOPIC, table="the folder of the typed table")
    all_topics = {name: _TOPIC for name in _FEEDS}
    watching = command(
        monitor, **all_topics, table="the folder of the table to keep up"
    )
    deduplicating = command(deduplicate, topic=_TOPIC, output=_TOPIC)
    publishing = command(publish, archive="the table of archived records", topic=_TOPIC)
    board = command(
        dashboard, results=_RESULTS, **models, panels="the folder for the panels"
    )
    command(rescore, **copy, **models)
    command(repair, **copy)
    expiring = command(
        expire, results=_RESULTS, retained="the folder of the bounded copy"
    )
    command(export, results=_RESULTS, database="a JDBC URL")
    named = command(query, data="the folder that holds the tables")

    for job in (batch, live):
        job.add_argument("--training", help="a table to train on if a model is missing")
        job.add_argument(
            "--threshold",
            type=float,
            default=defaults.ALERT_THRESHOLD,
            help="alert below this",
        )
        job.add_argument(
            "--insert-clock", action="store_true", help="store the time of the insert"
        )
    for job in (batch, live, attaching):
        job.add_argument(
            "--any-track",
            dest="weather_by",
            action="store_const",
            const=(),
            default=pipeline.Options.weather_by,
            help="attach the last weather of whichever track",
        )
    for job in (batch, live, attaching, ingesting, watching, deduplicating, publishing):
        job.add_argument(
            "--kafka-config", help="a file of client properties, such as credentials"
        )
    for job in (live, attaching, ingesting, watching, deduplicating):
        job.add_argument(
            "--checkpoint", required=True, help="a shared folder for the job's state"
        )
        job.add_argument(
            "--interval", type=int, default=15, help="seconds between micro-batches"
        )
        job.add_argument(
            "--once", action="store_true", help="stop after what is available now"
        )
    for job in (ingesting, publishing):
        job.add_argument("--feed", required=True, choices=_FEEDS)
    live.add_argument(
        "--print", default="console", help="console, nothing, or a folder for text"
    )
    expiring.add_argument(
        "--before", type=int, required=True, help="the cut-off, in epoch ms"
    )
    batch.add_argument(
        "--history", help="earlier results for a new result table to start from"
    )
    watching.add_argument("kind", choices=("feeds", "speeds", "drivers"))
    board.add_argument("--drivers", nargs="*", default=Selection.drivers)
    board.add_argument(
        "--depth", type=int, default=Selection.depth, help="10 to 500 rows"
    )
    board.add_argument(
        "--every", type=float, help="keep refreshing, so many seconds apart"
    )
    named.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    named.add_argument("--output", help="a new folder for the whole result")
    return parser


def _build_pipeline_options(args: Arguments) -> pipeline.Options:
    return pipeline.Options(args.threshold, args.insert_clock, args.weather_by)


def _read_kafka_options(args: Arguments) -> dict[str, str]:
    """The `KEY=VALUE` lines of the client's configuration file, as options of the connector."""
    lines = (
        Path(args.kafka_config).read_text().splitlines() if args.kafka_config else []
    )
    settings = [
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    ]
    return {f"kafka.{key.strip()}": value.strip() for key, value in settings}


def _build_output_writer(
    spark: SparkSession, args: Arguments
) -> Callable[[DataFrame, str], None] | None:
    named = {"console": print_rows, "nothing": None}
    return named[args.print] if args.print in named else TextFolder(spark, args.print)


def _models(spark: SparkSession, args: Arguments) -> Models:
    folder = ModelFolder(spark, args.models)
    if args.training is None:
        return folder.load()
    return training.load_or_train(
        read_parquet(spark, schemas.TRAINING, args.training), folder
    )[0]


def _is_jdbc_url(address: str) -> bool:
    return address.startswith("jdbc:")


def _database(spark: SparkSession, url: str) -> ResultDatabase:
    given = {
        key: os.environ[name]
        for key, name in _CREDENTIALS.items()
        if name in os.environ
    }
    return ResultDatabase(spark, url, properties=given)


def _read_results(
    spark: SparkSession, address: str, newest: int | None = None
) -> DataFrame:
    """The result table, or as little of it as is sure to hold the `newest` rows."""
    if _is_jdbc_url(address):
        database = _database(spark, address)
        return database.read() if newest is None else database.newest(newest)
    if (
        newest
        and Location(spark, address).exists()
        and ResultTable.fits(spark, address)
    ):
        return ResultTable(spark, address).newest(newest).select(*schemas.RESULT.names)
    return read_parquet(spark, schemas.RESULT, address)


def _run_streaming_job(job: DataStreamWriter, args: Arguments) -> None:
    if args.once:
        job = job.trigger(availableNow=True)
    else:
        job = job.trigger(processingTime=f"{args.interval} seconds")
    job.start().awaitTermination()
