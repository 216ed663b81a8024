"""End-to-end tests of the CLI commands, chained as an operator would run them."""

import pytest

from kerbline import cli, schemas
from kerbline.plans.retention import RetainedResults
from kerbline.queries import enrichment_sql, messages_sql, processing_sql, storage_sql
from kerbline.sources.parquet import read_parquet, read_table, table_path
from kerbline.sources.topics import FolderTopic
from kerbline.streaming import monitors
from tests.helpers import assert_matches_sql, assert_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)

    def run_command(*args: str, **options: object) -> None:
        flags = [f"--{key.replace('_', '-')}={value}" for key, value in options.items()]
        cli.main([*args, *flags])

    return run_command


def test_backfill_then_dashboard(spark, run, small_dir, tmp_path, capsys):
    log_paths = {
        feed: table_path(small_dir, f"{feed}_messages")
        for feed in ("telemetry", "weather")
    }
    run("backfill", **log_paths, models=small_dir, output=tmp_path)
    results_df = read_parquet(spark, schemas.RESULT, str(tmp_path / "results"))
    assert_matches_sql(results_df, processing_sql.PROCESS_TELEMETRY_BACKFILL, small_dir)

    run(
        "dashboard",
        results=tmp_path / "results",
        models=small_dir,
        panels=tmp_path / "panels",
    )
    assert "°C" in capsys.readouterr().out


def test_publish_then_stream(spark, run, small_dir, tmp_path):
    for feed in ("telemetry", "weather"):
        archive_path = table_path(small_dir, f"{feed}_readings")
        run("publish", feed=feed, archive=archive_path, topic=tmp_path / feed)
    names = ("telemetry", "weather", "results", "alerts", "dead_letters", "checkpoint")
    run(
        "stream",
        "--once",
        models=small_dir,
        **{name: tmp_path / name for name in names},
    )

    results_df, rejected_df = (
        spark.read.parquet(str(tmp_path / n)) for n in ("results", "dead_letters")
    )
    published_df = read_table(spark, small_dir, "telemetry_readings").select("seq")
    assert_rows(
        results_df.select("seq").union(rejected_df.select("seq")),
        published_df.collect(),
    )


def test_streams_handle_topics_consumed_at_different_rates(
    spark, run, small_dir, tmp_path
):
    for feed in ("telemetry", "weather"):
        messages_df = read_table(spark, small_dir, f"{feed}_messages")
        repartitioned_df = messages_df.repartitionByRange(2, "broker_ms", "seq")
        FolderTopic(spark, tmp_path / feed).append(repartitioned_df)
    topics = {feed: f"{tmp_path / feed}" for feed in ("telemetry", "weather")}

    def with_rate_limit(feed: str) -> dict[str, str]:
        return {**topics, feed: f"{topics[feed]}?maxFilesPerTrigger=1"}

    names = ("results", "alerts", "dead_letters", "checkpoint")
    outputs = {name: tmp_path / name for name in names}
    run(
        "stream",
        "--once",
        models=small_dir,
        print="nothing",
        **with_rate_limit("telemetry"),
        **outputs,
    )
    results_df = read_parquet(spark, schemas.RESULT, str(outputs["results"]))
    assert_matches_sql(results_df, processing_sql.PROCESS_TELEMETRY_STREAM, small_dir)

    outputs = {"table": tmp_path / "attached", "checkpoint": tmp_path / "attaching"}
    run("attach", "--once", "--any-track", **with_rate_limit("weather"), **outputs)
    enriched_df = read_parquet(spark, schemas.WITH_ANY_WEATHER, str(outputs["table"]))
    assert_matches_sql(enriched_df, enrichment_sql.STREAM_KEYLESS_WEATHER, small_dir)


def test_expire(spark, run, small_dir, tmp_path):
    results_path = table_path(small_dir, "telemetry_processed")
    run("expire", results=results_path, retained=tmp_path, before=1_710_460_800_000)
    summary_df = RetainedResults(spark, tmp_path).account()
    assert_matches_sql(summary_df, storage_sql.EXPIRE_OLD_RESULTS, small_dir)


def test_publish_then_ingest(spark, run, small_dir, tmp_path):
    feed_options = {"feed": "pitstop", "topic": tmp_path / "topic"}
    run("publish", **feed_options, archive=table_path(small_dir, "pit_stops"))
    run(
        "ingest",
        "--once",
        **feed_options,
        table=tmp_path / "table",
        checkpoint=tmp_path / "checkpoint",
    )
    expected_df = read_table(spark, small_dir, "pit_stops").filter(
        "driver_id IS NOT NULL"
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "table")),
        expected_df.drop("broker_ms").collect(),
    )


def test_monitor_and_deduplicate(spark, run, small_dir, tmp_path):
    topics = {feed: tmp_path / feed for feed in ("telemetry", "weather", "pitstop")}
    for feed, path in topics.items():
        read_table(spark, small_dir, f"{feed}_messages").write.parquet(str(path))
    for kind in ("feeds", "speeds", "drivers"):
        outputs = {"table": tmp_path / kind, "checkpoint": tmp_path / f"{kind}-state"}
        run("monitor", kind, "--once", **topics, **outputs)
    outputs = {"output": tmp_path / "kept", "checkpoint": tmp_path / "kept-state"}
    run("deduplicate", "--once", topic=topics["telemetry"], **outputs)

    health_df = monitors.FeedHealth(spark, tmp_path / "feeds").read()
    assert_matches_sql(health_df, messages_sql.STREAM_FEED_HEALTH, small_dir)
    valid_count = (
        health_df.filter("feed = 'telemetry'")
        .selectExpr("sum(messages - rejected)")
        .collect()
    )
    for kind, table_cls in {
        "speeds": monitors.SpeedWindows,
        "drivers": monitors.DriverStatus,
    }.items():
        assert_rows(
            table_cls(spark, tmp_path / kind).read().selectExpr("sum(readings)"),
            valid_count,
        )
    deduplicated_df = FolderTopic(spark, tmp_path / "kept").read()
    assert_matches_sql(deduplicated_df, messages_sql.STREAM_DROP_RESENT, small_dir)


def test_rescore_and_repair(spark, run, small_dir, tmp_path):
    results_path = table_path(small_dir, "telemetry_processed")
    rescored_path = str(tmp_path / "rescored")
    repaired_path = str(tmp_path / "repaired")
    run("rescore", results=results_path, models=small_dir, output=rescored_path)
    run("repair", results=results_path, output=repaired_path)
    assert_matches_sql(
        spark.read.parquet(rescored_path), storage_sql.RESCORE_RESULT_TABLE, small_dir
    )
    assert_matches_sql(
        spark.read.parquet(repaired_path), storage_sql.REPAIR_RESULT_TABLE, small_dir
    )


def test_runs_query_by_name(spark, run, small_dir, tmp_path):
    output_path = str(tmp_path / "reasons")
    run("query", "reject_reasons", data=small_dir, output=output_path)
    assert_matches_sql(
        spark.read.parquet(output_path), messages_sql.REJECT_REASONS, small_dir
    )
