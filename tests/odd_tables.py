"""Generate a small dataset of edge-case rows.

All data is synthetic, including the deliberately corrupted payloads. Timestamps fall on or next to
minute and window boundaries and have many ties, the data is skewed towards one driver and one
track, IDs are unordered and need all 64 bits, and any value may be null, NaN or infinite.
"""

import json
import math
import random
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline import schemas
from kerbline.sources.parquet import table_path

MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "null",
    "42",
    '"driver_id"',
    "pit lane closed",
    "{}",
    "]}",
    '["driver_id", "speed"]',
    '[{"driver_id": "QUV", "speed": 1}]',
    "{'driver_id': 'QUV', 'speed': 1}",
    '{"driver_id": "QUV", "speed": 1,}',
    '{"driver_id": "QUV", "speed": 1} x',
    '{"driver_id": "QUV", "speed": 1}}',
    '{"driver_id": "QUV", "speed": 1}{"driver_id": "QUV", "speed": 1}',
    '{"driver_id": "QUV", "speed": 1},{"end": ""}]}',
    '{"driver_id": "QUV", "speed": 1, "note": NaN}',
    '{"driver_id": "QUV", "speed": 01}',
    '{"driver_id": "QUV", "speed": 1, "note": "a\nb"}',
    '{"driver_id": "Q\\xV", "speed": 1}',
    '{"driver_id": "QUV", "speed": 1e999}',
    '{"driver_id": "QUV", "speed": "300.5"}',
    '{"driver_id": "QUV", "speed": "300.5\\n"}',
    '{"driver_id": "QUV", "speed": "3e2"}',
    '{"driver_id": "QUV", "Speed": 300}',
    '{"driver_id": "QUV", "speed": 300, "speed": "fast"}',
    '{"driver_id": "QUV", "car": {"speed": 300}}',
    '{"driver_id": true, "speed": 300}',
    '{"driver_id": 44.0, "speed": "-7"}',
    '{"driver_id": {"code": "QUV"}, "speed": 300}',
    '{"driver_id": "QUV", "spe',
]
EDGE_CASE_PAYLOADS = [
    ' \t{"driver_id": "QUV", "speed": 300}\r\n',
    '{"driver_id": 44, "speed": -1, "track": 7, "tire": 7}',
    '{"driver_id": 123456789012345678901234567890, "speed": 3E2}',
    '{"driver_id": "true", "speed": "fast", "speed": 300, "_error": true, "malformed": "x"}',
    '{"driver\\u005fid": "\\u00dcVE", "speed": 300, "track": "{\\"a\\": [1,]}", "": []}',
    '{"driver_id": "", "speed": 300, "rpm": 2147483648, "timestamp": 9223372036854775808}',
    '{"driver_id": "~", "speed": 300, "rpm": 13000.0, "lat": "1", "lon": {"a": 1, "a": 2}}',
    '{"track": "Ring", "timestamp": 1706745600000, "temperature": 1e999, "rain_intensity": "0"}',
]

_FEBRUARY_START_MS = 1_706_745_600_000
_DRIVERS = ["QUV"] * 7 + [
    "XEL",
    "XEL",
    "OZK",
    "quv",
    "QUV ",
    "",
    "ÜVE",
    "L" * 400,
    None,
]
_TRACKS = ["Ring"] * 5 + ["Loop", "Loop", "ring", "Ring ", "", None]
# Covers superseded, invalid and null-track lines, two lines sharing endpoint A, and an unused track.
_START_LINES = [
    (-(2**63), "Ring", 10.0, 10.0, 10.0, 10.01),
    (2, "Ring", 0.0, 0.0, 0.0, 0.009),
    (3, "Ring", math.nan, 0.0, 0.0, 0.009),
    (4, "Loop", 0.0, 0.0, 0.006, -0.006),
    (5, "Loop", 0.0, 0.0, 95.0, 0.0),
    (6, None, 0.004, 0.004, 0.0, 0.0),
    (7, "ring", -0.00513, 0.00431, 0.003, 0.003),
    (8, "Unused", 0.0447, 0.0, 0.05, 0.0),
]


def write_edge_case_tables(
    output_dir: str, models_from: str, num_rows: int = 600, seed: int = 1
) -> None:
    """Write all tables to `output_dir`, with shuffled, renumbered copies of the saved models."""
    generator = _RandomDataGenerator(seed)
    make_reading = generator.reading
    make_weather = generator.weather
    make_pit_stop = generator.pit_stop
    tables = {
        "telemetry_readings": generator.rows(num_rows, "seq", make_reading),
        "weather_readings": generator.rows(num_rows // 8, "seq", make_weather),
        "pit_stops": generator.rows(num_rows // 8, "seq", make_pit_stop),
        "telemetry_messages": generator.messages(num_rows // 2, make_reading),
        "weather_messages": generator.messages(num_rows // 10, make_weather),
        "pitstop_messages": generator.messages(num_rows // 10, make_pit_stop),
        "telemetry_processed": generator.rows(num_rows, "id", generator.result),
        "wear_training": generator.rows(num_rows // 2, "sample_id", generator.sample),
        "start_lines": [
            dict(zip(schemas.START_LINE.names, line)) for line in _START_LINES
        ],
    }
    for name in ("anomaly_trees", "wear_trees"):
        trees = pq.read_table(table_path(models_from, name)).to_pylist()
        tables[name] = [{**tree, "tree_id": 7 * tree["tree_id"] - 20} for tree in trees]
        generator.random.shuffle(tables[name])
    for name, rows in tables.items():
        write_rows(output_dir, name, rows)


def write_rows(output_dir: str, table_name: str, rows: list[dict]) -> None:
    table = pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[table_name]))
    pq.write_table(table, table_path(output_dir, table_name))


class _RandomDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def rows(
        self, count: int, id_column: str, row_factory: Callable[[], dict]
    ) -> list[dict]:
        records: list[dict] = []
        for _ in range(count):
            is_duplicate = records and self.random.random() < 0.15
            records.append(self.pick(records) if is_duplicate else row_factory())
        return self.numbered(records, id_column)

    def numbered(self, rows: list[dict], id_column: str) -> list[dict]:
        ids = self.random.sample(range(3 * len(rows)), len(rows))
        return [
            {**row, id_column: self.pick([-(2**62), 0, 2**62]) + i}
            for row, i in zip(rows, ids)
        ]

    def messages(self, count: int, row_factory: Callable[[], dict]) -> list[dict]:
        def serialize(row: dict) -> str:
            fields = {name.removesuffix("_ms"): value for name, value in row.items()}
            return json.dumps(fields, ensure_ascii=self.pick([True, False]))

        payloads = [serialize(row_factory()) for _ in range(count)]
        if count:
            payloads += (
                MALFORMED_PAYLOADS + EDGE_CASE_PAYLOADS + 8 * [None, *payloads[:3]]
            )
        keys = ["QUV", "QUV", None]
        messages = [
            {"msg_key": self.pick(keys), "msg_value": payload, "broker_ms": self.time()}
            for payload in payloads
        ]
        return self.numbered(messages, "seq")

    def time(self) -> int:
        base_ms = self.pick(
            [_FEBRUARY_START_MS] * 6 + [_FEBRUARY_START_MS + 29 * 86_400_000, 0]
        )
        return (
            base_ms + 30_000 * self.random.randint(-8, 8) + self.pick([0, 0, 0, 1, -1])
        )

    def times(self) -> dict:
        event_ms = self.time()
        return {
            "timestamp_ms": event_ms,
            "broker_ms": event_ms + self.pick([0, 0, 1, -30_000, 240_000]),
        }

    def number(self, low: float, high: float, digits: int = 1) -> float | None:
        if self.random.random() < 0.1:
            return self.pick([None, None, math.nan, math.inf, -math.inf, 0.0, 555.0])
        return round(self.random.uniform(low, high), digits)

    def car(self) -> dict:
        return {
            "driver_id": self.pick(_DRIVERS),
            "speed": self.number(200, 400, -1),
            "lat": self.number(-0.008, 0.008, 3),
            "lon": self.number(-0.008, 0.008, 3),
        }

    def climate(self) -> dict:
        return {
            "temperature": self.number(20, 40, 3),
            "rain_intensity": self.number(0, 1),
        }

    def reading(self) -> dict:
        rpm = self.pick([None, *range(12_000, 15_000, 200)])
        return {**self.car(), **self.times(), "track": self.pick(_TRACKS), "rpm": rpm}

    def weather(self) -> dict:
        return {**self.climate(), **self.times(), "track": self.pick(_TRACKS)}

    def pit_stop(self) -> dict:
        tire = self.pick(["Soft", "Soft", "soft", "", None])
        driver = self.pick(_DRIVERS)
        duration = self.number(2, 4, 0)
        return {
            **self.times(),
            "driver_id": driver,
            "pit_duration": duration,
            "tire": tire,
        }

    def result(self) -> dict:
        return {
            **self.car(),
            **self.climate(),
            "rolling_avg_speed": self.number(280, 320),
            "lap": self.pick([0, 0, None]),
            "event_time": self.time() if self.random.random() < 0.95 else None,
            "anomaly_score": self.number(-0.12, 0.08, 2),
            "tire_health": self.number(80, 150, 3),
        }

    def sample(self) -> dict:
        return {**self.reading(), **self.climate(), "tire_wear": self.number(80, 150)}
