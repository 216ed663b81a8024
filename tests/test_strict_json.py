"""Test the strict JSON reader against Python's parser, using synthetic and corrupted payloads."""

import json
import math
import random

import pytest

from kerbline.functions import strict_json
from kerbline.functions.strict_json import FieldType
from kerbline.plans import feeds
from tests.helpers import assert_rows
from tests.odd_tables import MALFORMED_PAYLOADS, EDGE_CASE_PAYLOADS

FIELDS = feeds.TELEMETRY.fields
FIELD_NAMES = [*FIELDS, "end", "items", "malformed", "~speed", "sp\\u0065ed", ""]
JSON_VALUES = [
    *(
        "null",
        "true",
        "0",
        "-12",
        "2147483648",
        "9223372036854775807",
        "1.0",
        "2.5e2",
        "1e999",
    ),
    *(
        '"QUV"',
        '""',
        '"12"',
        '"NaN"',
        '"true"',
        '"a\\"}b"',
        '"\\\\"',
        '"é\\n警"',
        '"~"',
        '"{"',
    ),
    *("[]", "[10, 20]", '[1, "x"]', '{"speed": 1}', "0.1234567890123456789", "1" * 40),
]
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def parse(text: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def coerce_value(field_type: FieldType, value: object) -> object:
    if type(value) is str:
        return value if field_type in (FieldType.TEXT, FieldType.NAME) else None
    if field_type is FieldType.NUMBER:
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )
    if type(value) is not int or field_type is FieldType.TEXT:
        return None
    if field_type is FieldType.NAME:
        return str(value)
    limit = 2**31 if field_type is FieldType.INT32 else 2**63
    return value if -limit <= value < limit else None


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    cases = [
        *MALFORMED_PAYLOADS,
        *EDGE_CASE_PAYLOADS,
        '{"driver_id": 1, "speed": 1, "note": "' + 'x\\"' * 200_000 + '"}',
        '{"driver_id": 1, "speed": 1, "note": "' + '\\"' * 200_000,
        '{"driver_id": 1, "speed": 1, "note": ' + "[" * 900 + "]" * 900 + "}",
        '{"driver_id": 1, "speed": 0.' + "1" * 3000 + ', "' + "n" * 40_000 + '": 1}',
        '{"speed": ' + "[" * 100_000,
    ]
    for _ in range(6000):
        members = [
            f'"{rng.choice(FIELD_NAMES)}": {rng.choice(JSON_VALUES)}'
            for _ in range(rng.randint(0, 4))
        ]
        text = "{" + ", ".join(members) + "}"
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            pos = rng.randint(0, len(text))
            mutation = rng.choice(["", *"\"\\,:{}[] \n\t'0e.\0﻿"])
            text = text[:pos] + mutation + text[pos + rng.randint(0, 1) :]
        cases.append(text)
    return cases


@pytest.fixture(scope="module")
def payloads(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "n long, text string")


def test_parsed_fields_match_reference_parser(payloads, texts):
    expected = [
        (
            n,
            *[
                coerce_value(field_type, record.get(name))
                for name, field_type in FIELDS.items()
            ],
        )
        for n, record in enumerate(map(parse, texts))
        if record is not None
    ]
    parsed_df = strict_json.with_json_fields(payloads, "text", FIELDS, "payload")
    assert 0.3 < len(expected) / len(texts) < 0.8
    assert_rows(
        parsed_df.filter("payload IS NOT NULL").select("n", "payload.*"), expected
    )


@pytest.mark.parametrize("emptied", [False, True], ids=["text", "shape"])
def test_field_types_use_last_value_of_duplicate_keys(payloads, texts, emptied):
    if emptied:
        payloads = payloads.withColumn("text", strict_json.shape("text"))
    expected = [
        (n, name, JSON_TYPES[type(value)])
        for n, record in enumerate(map(parse, texts))
        for name, value in (record or {}).items()
    ]
    assert_rows(
        strict_json.explode_field_types(payloads, "text").drop("text"), expected
    )


def test_handles_long_field_names_and_deeply_nested_values(spark):
    long_name = "n" * 60_000
    nested = '[{"a":' * 30_000 + "1" + "}]" * 30_000
    valid = [
        (f'"{long_name}": 1', long_name, "number"),
        (f'"lat": {nested}', "lat", "array"),
        (f'"note" : {{"{long_name}": {nested}}}', "note", "object"),
        (f'"lon": {"9" * 60_000}', "lon", "number"),
        (f'"track": "{long_name}\\": ["', "track", "string"),
    ]
    malformed = [
        f'"{long_name}\\q": 1',
        f'"{long_name}"',
        f'"lat": {nested[:-1]}',
        f'"lat": ["{long_name}": []]',
    ]
    members = [member for member, _, _ in valid] + malformed
    texts = enumerate(f'{{"rpm": 7, {member}, "speed": 1}}' for member in members)
    df = spark.createDataFrame(texts, "n long, text string")

    parsed_df = strict_json.with_json_fields(df, "text", FIELDS, "payload").filter(
        "payload IS NOT NULL"
    )
    fields_df = parsed_df.select(
        "n", "payload.rpm", "payload.speed", "payload.lat", "payload.lon"
    )
    assert_rows(fields_df, [(n, 7, 1.0, None, None) for n in range(len(valid))])
    field_types_df = strict_json.explode_field_types(
        df.select(strict_json.shape("text")).toDF("s"), "s"
    )
    extra_fields_df = field_types_df.filter("field_name NOT IN ('rpm', 'speed')").drop(
        "s"
    )
    assert_rows(extra_fields_df, [case[1:] for case in valid])
