"""Tests for Parquet tables, topics and the scratch directory."""

from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, raise_error, when

from kerbline import schemas
from kerbline.functions.clock import DAY_MS, WEEK_MS
from kerbline.operators.running import MeasureGroup, count, with_running_aggregates
from kerbline.plans.maintenance import WeatherEnrichmentTable
from kerbline.plans.retention import RetainedResults
from kerbline.sources import scratch, tables, topics
from kerbline.sources.files import Location
from kerbline.sources.parquet import write_table
from kerbline.sources.results import ResultTable
from kerbline.sources.tables import (
    AppendTable,
    KeyedTable,
    PartitionedLog,
    SnapshotTable,
)
from kerbline.streaming.monitors import DriverStatus
from kerbline.streaming.replay import Replay
from tests.helpers import assert_rows

SCHEMA = schemas.struct(key=schemas.LONG, value=schemas.LONG)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA)


def test_append_is_idempotent_per_load_id(spark, tmp_path, rows):
    assert_rows(AppendTable(spark, tmp_path, SCHEMA).read(), [])
    for load_id, pair in [("a-1", (1, 1)), ("a-1", (9, 9)), ("a-11", (2, 2))]:
        AppendTable(spark, tmp_path, SCHEMA).append(rows(pair), load_id)
    assert_rows(
        spark.read.parquet(str(tmp_path)).drop("volume", "load"), [(1, 1), (2, 2)]
    )


def test_failed_load_leaves_no_files_and_can_be_retried(spark, tmp_path, rows):
    table = AppendTable(spark, tmp_path, SCHEMA)
    failing_col = when(col("key") == 2, raise_error("disk full")).otherwise(
        col("value")
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.append(
            rows((1, 1), (2, 2)).coalesce(1).withColumn("value", failing_col), "a"
        )
    assert list(tmp_path.iterdir()) == []
    table.append(rows((1, 1)), "a")
    assert_rows(table.read(), [(1, 1)])


def test_append_lists_only_latest_volumes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "LOADS_PER_VOLUME", 3)
    loads = tables.SegmentedLoadDirectory(spark, tmp_path)
    assert all(loads.add(f"n{n}", lambda _: None) for n in range(30))
    listed_paths, original_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda loc, *args: listed_paths.append(loc.path) or original_names(loc, *args),
    )
    assert loads.add("n30", lambda _: None) and not loads.add("n29", lambda _: None)
    assert len(set(listed_paths)) == 4


def test_partitioned_log_reads_only_requested_partitions(spark, tmp_path, rows):
    log = PartitionedLog(spark, tmp_path, SCHEMA, col("key"))
    for load_id, value in [("a", 0), ("b", 1), ("b", 2)]:
        log.append(rows((1, value), (2, value)), load_id)
    assert_rows(log.read(spark.range(2)), [(1, 0), (1, 1)])
    assert_rows(log.read(spark.range(2, 4), before="b"), [(2, 0)])


def list_latest_partitions(table_dir) -> list:
    return list(max(table_dir.glob("load=*")).glob("part=*"))


def test_correcting_one_reading_rewrites_one_partition(spark, tmp_path):
    readings = [(day, 1, 20.0, 0.0, day * DAY_MS) for day in range(3)]
    live_df = spark.createDataFrame(
        readings, schemas.with_broker_time(schemas.WITH_WEATHER)
    )
    table = WeatherEnrichmentTable(spark, tmp_path)
    table.record(live_df)
    assert len(list_latest_partitions(tmp_path)) == 3
    table.correct(live_df.withColumn("weather_seq", greatest("seq", "weather_seq")))
    assert len(list_latest_partitions(tmp_path)) == 1


def test_updating_one_driver_rewrites_one_partition(spark, tmp_path):
    drivers = enumerate("ABCDEFGH" + "A" * 8)
    events = [
        {"seq": n, "driver_id": d, "speed": 1.0, "broker_ms": n} for n, d in drivers
    ]
    readings_df = spark.createDataFrame(
        events, schemas.with_broker_time(schemas.TELEMETRY)
    )
    pit_stops_df = spark.createDataFrame([], schemas.with_broker_time(schemas.PIT_STOP))
    replay = Replay(readings_df, pit_stops_df, min_deliveries=2)
    status = DriverStatus(spark, tmp_path / "t")
    replay.run(status.job(*replay.streams, str(tmp_path / "state")))
    assert (
        len(list_latest_partitions(tmp_path / "t"))
        == 1
        < len(status.read().inputFiles())
    )


def test_partially_failed_expiry_does_not_double_count(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("disk full")

    records = [
        {"id": n, "event_time": n * WEEK_MS, "speed": 10.0 * n} for n in range(4)
    ]
    results_df = spark.createDataFrame(records, schemas.RESULT)
    retained = RetainedResults(spark, tmp_path)
    retained.catch_up(results_df.filter("id < 3"))
    monkeypatch.setattr(retained.results, "delete", fail)
    with pytest.raises(OSError):
        retained.expire(2 * WEEK_MS)

    retained = RetainedResults(spark, tmp_path)
    retained.expire(3 * WEEK_MS)
    retained.catch_up(results_df)
    assert_rows(
        retained.account().drop("driver_id", "utc_month"), [(1, 3, 0, 10.0, 20.0)]
    )
    assert_rows(retained.results.read(), results_df.filter("id = 3").collect())
    assert len(retained.results.superseded()) == 3


def test_insert_missing_preserves_existing_rows(spark, tmp_path, rows):
    table = AppendTable(spark, tmp_path, SCHEMA)
    table.insert_missing(rows((1, 1)), "key")
    table.insert_missing(rows((1, 5), (2, 5)), "key")
    assert_rows(table.read(), [(1, 1), (2, 5)])


def test_snapshot_table_deletes_only_its_own_old_loads(spark, tmp_path, rows):
    SnapshotTable(spark, tmp_path, SCHEMA).replace(rows((0, 0)), "earlier")
    table = SnapshotTable(spark, tmp_path, SCHEMA)
    for n in range(1, 7):
        table.replace(rows((n, n)), f"n{n}")
    assert_rows(table.read(), [(6, 6)])
    assert_rows(table.read(before="n6"), [(5, 5)])
    remaining_loads = [
        load_dir.name.partition("-")[2] for load_dir in sorted(tmp_path.iterdir())
    ]
    assert remaining_loads == ["earlier", "n3", "n4", "n5", "n6"]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], floor(col("key") / 10))
    table.upsert(rows((-1, 0), (11, 0), (12, 0)))
    for n in range(1, 7):
        table.upsert(rows((11, n), (21, n)))
    table.upsert(rows())
    assert_rows(table.read(), [(-1, 0), (11, 6), (12, 0), (21, 6)])
    assert len(list(tmp_path.glob("*/part=4095"))) == 1
    assert len(list(tmp_path.iterdir())) == 5


def test_redelivered_batch_is_accumulated_once(spark, tmp_path, rows):
    for load_id in ("a", "b", "b"):
        table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
        table.accumulate(rows((1, 5)), [F.sum("value").alias("value")], load_id)
    assert_rows(table.read(), [(1, 10)])


def test_result_table_seeds_history_once_and_rejects_unmanaged_files(spark, tmp_path):
    history_df = spark.createDataFrame([{"id": 7}], schemas.RESULT)
    table = ResultTable(spark, tmp_path / "new")
    table.start_from(history_df)
    table.start_from(history_df)
    table.append(table.read().limit(0))
    assert (table.read().count(), table.highest_id()) == (1, 7)

    write_table(history_df, str(tmp_path / "old"))
    with pytest.raises(ValueError, match="holds other files"):
        ResultTable(spark, tmp_path / "old")


def test_retried_tasks_write_each_row_exactly_once(spark, tmp_path, tiny_slices):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    numbered_df = with_running_aggregates(
        spark.range(50_000).toDF("key"), ["key"], MeasureGroup(value=count())
    )
    table = AppendTable(spark, tmp_path, SCHEMA)
    table.append(numbered_df.mapInArrow(fail_on_first_attempt, SCHEMA))
    assert_rows(table.read(), [(key, key + 1) for key in range(50_000)])


def test_write_table_fails_if_path_exists(tmp_path, rows):
    write_table(rows((1, 1)), str(tmp_path / "table"))
    with pytest.raises(PySparkException, match="already exists"):
        write_table(rows((2, 2)), str(tmp_path / "table"))


def test_scratch_paths_are_unique_and_under_session_checkpoint_dir(spark):
    first, second = (scratch.scratch_path(spark, "test") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get(scratch.CHECKPOINT_SETTING, ""))


def test_kafka_topics_are_read_from_earliest_offset(spark):
    topic = topics.open_topic(
        spark, "kafka://one.example:9092,two.example:9092/telemetry_stream"
    )
    assert topic.stream_options == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "telemetry_stream",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5000000",
    }
    with pytest.raises(ValueError, match="HOST:PORT/TOPIC"):
        topics.open_topic(spark, "kafka://one.example:9092")


def test_consumer_options_come_from_uri_and_client_config(spark, tmp_path):
    uri = "kafka://one.example:9092/weather?kafka.group.id=pits&maxOffsetsPerTrigger=10"
    topic = topics.open_topic(spark, uri, {"kafka.security.protocol": "SSL"})
    client_options = {
        "kafka.bootstrap.servers": "one.example:9092",
        "kafka.security.protocol": "SSL",
    }
    expected_options = {
        **client_options,
        "kafka.group.id": "pits",
        "maxOffsetsPerTrigger": "10",
    }
    assert expected_options.items() <= topic.stream_options.items()
    assert topic.options_after(7 << 16 | 2) == {
        **client_options,
        "assign": '{"weather": [2]}',
        "startingOffsets": '{"weather": {"2": 8}}',
    }
    assert (
        topics.open_topic(spark, f"{tmp_path}?maxFilesPerTrigger=3").max_batch_files
        == 3
    )


def test_converts_between_kafka_records_and_messages(spark):
    broker_time = datetime.fromtimestamp(1.5, UTC)
    records_df = spark.createDataFrame(
        [("Ü".encode(), b"{}", 2, 1, broker_time), (None, None, 0, 1, broker_time)],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    messages_df = topics.from_kafka(records_df)
    assert_rows(messages_df, [(65_538, "Ü", "{}", 1500), (65_536, None, None, 1500)])
    assert_rows(
        topics.to_kafka(messages_df),
        [("Ü".encode(), b"{}", [("seq", b"65538")]), (None, None, [("seq", b"65536")])],
    )
