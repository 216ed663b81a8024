"""Check that streaming results are unaffected by restarts and reprocessed micro-batches."""

import random
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from kerbline import schemas
from kerbline.operators.union import union_all
from kerbline.queries import enrichment_sql, messages_sql, monitoring_sql, racing_sql
from kerbline.session import overridden
from kerbline.sources.parquet import read_tables
from kerbline.sources.tables import AppendTable
from kerbline.sources.topics import FolderTopic
from kerbline.streaming import monitors, resent, stages
from kerbline.streaming.batches import foreach_batch
from kerbline.streaming.pit_approach import stream_pit_approaches
from kerbline.streaming.replay import Replay
from kerbline.streaming.throttle import throttle_alerts
from tests.helpers import assert_matches_sql, assert_rows

NUM_DELIVERIES = 4


@pytest.fixture
def replay_of(spark, odd_dir):
    def make_replay(*table_names: str, **options) -> Replay:
        return Replay(
            *read_tables(spark, odd_dir, *table_names),
            min_deliveries=NUM_DELIVERIES,
            **options,
        )

    return make_replay


def run_with_restarts(
    replay: Replay, make_job: Callable[[str], DataStreamWriter], base_dir: Path
):
    """Restart the job for each delivery, deleting one checkpoint commit to force a batch rerun."""
    checkpoint = base_dir / "checkpoint"
    for delivery in range(NUM_DELIVERIES):
        replay.run(make_job(str(checkpoint)), deliveries=1)
        if delivery == 1:
            last_batch_id = max(
                int(commit.name) for commit in (checkpoint / "commits").glob("[0-9]*")
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (checkpoint / "commits" / name).unlink()


def test_replay_preserves_global_order_across_sources(spark, replay_of, tmp_path):
    replay = replay_of("weather_readings", "telemetry_readings")
    keys_df = union_all(
        [
            s.select("broker_ms", lit(n).alias("n"), "seq")
            for n, s in enumerate(replay.streams)
        ]
    )
    batches = []
    replay.run(
        foreach_batch(
            keys_df, str(tmp_path), lambda df, _: batches.append(df.collect())
        )
    )

    received_rows = [row for batch in batches for row in sorted(batch)]
    assert len(batches) == NUM_DELIVERIES and len(received_rows) == 675
    assert received_rows == sorted(received_rows)
    assert {source.name for source in (tmp_path / "sources").iterdir()} == {"0", "1"}


def test_replay_limits_rows_per_delivery(replay_of, tmp_path):
    replay = replay_of("telemetry_readings", max_rows=100)
    batch_sizes = []
    replay.run(
        foreach_batch(
            *replay.streams, str(tmp_path), lambda df, _: batch_sizes.append(df.count())
        )
    )
    assert batch_sizes == [100] * 6


def test_attach_mean_speed(spark, replay_of, odd_dir, tmp_path):
    replay = replay_of("telemetry_readings")
    sink = AppendTable(spark, tmp_path / "table", schemas.WITH_MEAN_SPEED)
    run_with_restarts(
        replay,
        lambda checkpoint: stages.attach_mean_speed(*replay.streams, sink, checkpoint),
        tmp_path,
    )
    assert_matches_sql(sink.read(), enrichment_sql.STREAM_RUNNING_AVG, odd_dir)


@pytest.mark.parametrize(
    "batches", [(1, 2), (2, 1)], ids=["weather ahead", "weather behind"]
)
def test_attach_weather(spark, replay_of, odd_dir, tmp_path, batches):
    replay = replay_of("weather_readings", "telemetry_readings", batches=batches)
    sink = AppendTable(spark, tmp_path / "table", schemas.WITH_WEATHER)
    logs = replay.logs[::-1]
    run_with_restarts(
        replay,
        lambda checkpoint: stages.attach_weather(*logs, sink, checkpoint),
        tmp_path,
    )
    assert_matches_sql(sink.read(), enrichment_sql.STREAM_WEATHER_ENRICHMENT, odd_dir)


def test_deduplicates_resent_messages(spark, replay_of, odd_dir, tmp_path):
    replay = replay_of("telemetry_messages")
    sink = FolderTopic(spark, tmp_path / "kept")
    run_with_restarts(
        replay,
        lambda checkpoint: resent.drop_resent(*replay.streams, sink, checkpoint),
        tmp_path,
    )
    assert_matches_sql(sink.read(), messages_sql.STREAM_DROP_RESENT, odd_dir)


def test_throttle_alerts(spark, replay_of, odd_dir, tmp_path):
    replay = replay_of("telemetry_processed", order=["id"])
    sink = AppendTable(spark, tmp_path / "table", schemas.ALERT_NOTIFICATION)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        run_with_restarts(
            replay,
            lambda checkpoint: throttle_alerts(*replay.streams, sink, checkpoint),
            tmp_path,
        )
    assert_matches_sql(sink.read(), monitoring_sql.STREAM_THROTTLED_ALERTS, odd_dir)


@pytest.mark.usefixtures("tiny_slices")
def test_throttles_sustained_alert_storm(spark, tmp_path):
    rng = random.Random(4)
    alerts = [
        (n, rng.choice("AAAB"), n // 3 + rng.randint(-40, 5), -0.1) for n in range(3000)
    ]
    next_allowed_ms = {}
    suppressed_counts = Counter()
    expected = []
    for row in alerts:
        _, driver, time, _ = row
        if time >= next_allowed_ms.get(driver, time):
            expected.append((*row, suppressed_counts.pop(driver, 0)))
            next_allowed_ms[driver] = time + 20
        else:
            suppressed_counts[driver] += 1

    replay = Replay(
        spark.createDataFrame(alerts, schemas.ALERT_NOTIFICATION.names[:4]),
        order=["id"],
    )
    sink = AppendTable(spark, tmp_path / "table", schemas.ALERT_NOTIFICATION)
    replay.run(
        throttle_alerts(*replay.streams, sink, str(tmp_path / "state"), quiet_ms=20)
    )
    assert_rows(sink.read(), expected)


@pytest.mark.parametrize(
    ("monitor", "tables", "order", "statement"),
    [
        (
            monitors.SpeedWindows,
            ["telemetry_readings"],
            "seq",
            racing_sql.STREAM_SPEED_WINDOWS,
        ),
        (
            monitors.DriverStatus,
            ["telemetry_readings", "pit_stops"],
            "seq",
            racing_sql.STREAM_DRIVER_STATUS,
        ),
        (
            monitors.LiveSnapshot,
            ["telemetry_processed"],
            "id",
            monitoring_sql.STREAM_DASHBOARD_SNAPSHOT,
        ),
    ],
    ids=["speed windows", "driver status", "snapshot"],
)
def test_monitors_handle_out_of_order_events(
    spark, odd_dir, tmp_path, monitor, tables, order, statement
):
    arrival_order = xxhash64(order).alias("turn")
    unordered_dfs = [
        df.select("*", arrival_order) for df in read_tables(spark, odd_dir, *tables)
    ]
    replay = Replay(*unordered_dfs, order=["turn"], min_deliveries=NUM_DELIVERIES)
    path = str(tmp_path / "table")
    run_with_restarts(
        replay,
        lambda checkpoint: monitor(spark, path).job(*replay.streams, checkpoint),
        tmp_path,
    )
    assert_matches_sql(monitor(spark, path).read(), statement, odd_dir)


def test_pit_approach_emits_all_pairs_for_out_of_order_events(spark, odd_dir, tmp_path):
    source_dfs = read_tables(spark, odd_dir, "pit_stops", "telemetry_readings")
    unordered_dfs = [df.withColumn("turn", xxhash64("seq")) for df in source_dfs]
    replay = Replay(*unordered_dfs, order=["turn"], min_deliveries=NUM_DELIVERIES)
    sink = AppendTable(spark, tmp_path / "table", schemas.PIT_APPROACH)
    run_with_restarts(
        replay,
        lambda checkpoint: stream_pit_approaches(*replay.streams, sink, checkpoint),
        tmp_path,
    )
    assert_matches_sql(sink.read(), racing_sql.STREAM_PIT_APPROACH, odd_dir)


def test_pit_approach_handles_extreme_timestamps(spark, tmp_path):
    timestamps = enumerate([-(2**63), 0, 1_700_000_000_000, 2**63 - 1])
    events = [
        (seq, "QUV", timestamp_ms, 300.0, seq) for seq, timestamp_ms in timestamps
    ]
    df = spark.createDataFrame(
        events, ["seq", "driver_id", "timestamp_ms", "speed", "broker_ms"]
    )
    replay = Replay(df, df, min_deliveries=1)
    sink = AppendTable(spark, tmp_path / "table", schemas.PIT_APPROACH)
    replay.run(stream_pit_approaches(*replay.streams, sink, str(tmp_path / "state")))
    assert_rows(sink.read(), [(seq, seq, "QUV", 0, 300.0) for seq in range(4)])
