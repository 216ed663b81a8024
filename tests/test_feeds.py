"""Tests for publishing archives as messages and recovering rejected messages."""

import json
import math

import pyarrow.parquet as pq
import pytest

from kerbline import schemas
from kerbline.plans import feeds
from kerbline.plans.ingest import TelemetryArchive
from kerbline.queries.messages import publish_feeds
from kerbline.sources.parquet import table_path
from tests.helpers import assert_rows

ARCHIVE_TABLES = {
    "telemetry_stream": "telemetry_readings",
    "weather_stream": "weather_readings",
    "pitstop_stream": "pit_stops",
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_published_messages_preserve_archived_values_exactly(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {}
    for topic, table_name in ARCHIVE_TABLES.items():
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist():
            seq, _, row["timestamp"] = (
                row.pop("seq"),
                row.pop("broker_ms"),
                row.pop("timestamp_ms"),
            )
            payload = {
                name: (
                    None
                    if isinstance(value, float) and not math.isfinite(value)
                    else value
                )
                for name, value in row.items()
            }
            key = row["driver_id"] if topic == feeds.TELEMETRY.topic else None
            expected[topic, seq] = key, json.dumps(payload, sort_keys=True)

    actual = publish_feeds(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for topic, seq, key, value in actual:
        assert (key, json.dumps(json.loads(value), sort_keys=True)) == expected[
            topic, seq
        ]


def test_unrecoverable_messages_remain_in_dead_letter_queue(spark, tmp_path):
    # Synthetic messages; all but the first are deliberately malformed.
    messages = [
        (1, "XEL", '{"driver_id": "QUV", "speed": 300}', 10),
        (2, "XEL", '{"driver_id": null, "speed": "-12.5"}', 20),
        (3, None, '{"speed": 300}', 30),
        (4, "XEL", '{"speed": "300 km/h"}', 40),
        (5, "XEL", '{"speed": 300', 50),
    ]
    archive = TelemetryArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.ingest(spark.createDataFrame(messages, schemas.MESSAGE))
        archive.recover()
    readings_df = archive.readings.read().select(
        "seq", "driver_id", "speed", "recovered"
    )
    assert_rows(readings_df, [(1, "QUV", 300.0, False), (2, "XEL", -12.5, True)])
    assert_rows(archive.dead_letters(), messages[2:])
