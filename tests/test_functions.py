import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from kerbline.functions.clock import minute_start, utc_day
from kerbline.functions.geo import great_circle_km
from kerbline.functions.numeric import (
    all_finite,
    finite_or,
    floor_div,
    format_two_decimals,
)
from kerbline.models.scoring import is_alert


def evaluate_expression(spark, expression, values, data_type="double"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_all_finite_and_finite_or_never_return_null(spark):
    values = [1.5, -1e308, None, math.nan, math.inf, -math.inf]
    assert evaluate_expression(spark, all_finite("x"), values) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate_expression(spark, finite_or("x", 7.0), values) == [
        1.5,
        -1e308,
        7.0,
        7.0,
        7.0,
        7.0,
    ]


def test_floor_div_rounds_down_across_full_long_range(spark):
    values = [0, 59_999, 60_000, -1, -60_000, -60_001, 2**63 - 1, -(2**63)]
    assert evaluate_expression(spark, floor_div("x", 60_000), values, "long") == [
        v // 60_000 for v in values
    ]


def test_day_and_minute_truncation_use_utc(spark):
    values = [-1, 86_399_999, 86_400_000, 2**63 - 1]
    expected_days = [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 2), None]
    assert evaluate_expression(spark, utc_day("x"), values, "long") == expected_days
    assert evaluate_expression(spark, minute_start("x"), values[:2], "long") == [
        -60_000,
        86_340_000,
    ]


def test_format_two_decimals_rounds_exact_binary_value(spark):
    cases = {
        0.125: "0.12",
        2.675: "2.67",
        0.005: "0.01",
        1234.5: "1234.50",
        -0.001: "-0.00",
    }
    assert evaluate_expression(spark, format_two_decimals("x"), [*cases, math.nan]) == [
        *cases.values(),
        None,
    ]


def test_is_alert_requires_finite_score_strictly_below_threshold(spark):
    scores = [-0.06, -0.05, 0.0, -math.inf, math.nan, None]
    assert evaluate_expression(spark, is_alert("x"), scores) == [True] + [False] * 5


def test_great_circle_distance(spark):
    point_pairs = [
        ((0.0, 179.5), (0.0, -179.5)),
        ((10.0, 20.0), (-10.0, -160.0)),
        ((5.0, 5.0), None),
    ]
    point_type = "struct<lat: double, lon: double>"
    distance = great_circle_km(col("x.a"), col("x.b"))
    actual = evaluate_expression(
        spark, distance, point_pairs, f"struct<a: {point_type}, b: {point_type}>"
    )
    assert actual == [
        pytest.approx(6371 * math.pi / 180),
        pytest.approx(6371 * math.pi),
        None,
    ]
