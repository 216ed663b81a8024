"""Tests that approximate reports stay within their documented error bounds."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from kerbline.plans import pace, quality
from kerbline.queries import messages, racing, scoring
from tests.helpers import assert_rows, read_pandas_table


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_approx_quantile(estimate: float, values: pd.Series, quantile: float) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_speed_quantiles(spark, data_dir):
    readings = read_pandas_table(data_dir, "telemetry_readings")
    speeds_by_driver = dict(
        list(readings[np.isfinite(readings.speed)].groupby("driver_id").speed)
    )
    actual = racing.approx_speed_quantiles(spark, data_dir).collect()
    assert {row.driver_id: row.readings for row in actual} == {
        d: len(s) for d, s in speeds_by_driver.items()
    }
    for driver, _, *estimates in actual:
        for estimate, quantile in zip(
            estimates, (0.01, 0.05, 0.5, 0.95, 0.99), strict=True
        ):
            assert_approx_quantile(estimate, speeds_by_driver[driver], quantile)


def test_speed_quantiles_for_driver_spanning_many_partitions(spark):
    speed = (col("id") + 1.0).alias("speed")
    readings_df = (
        spark.range(2_000_000)
        .repartition(40)
        .select(lit("QUV").alias("driver_id"), speed)
    )
    _, count, *estimates = pace.estimate_speed_quantiles(readings_df).first()
    expected = [round(quantile * count) for quantile in (0.01, 0.05, 0.5, 0.95, 0.99)]
    assert estimates == pytest.approx(expected, abs=count / 5000)


def test_track_offsets(spark, data_dir):
    readings = read_pandas_table(data_dir, "telemetry_readings")
    scored = scoring.score_anomalies(spark, data_dir).toPandas().merge(readings)
    scores_by_track = dict(list(scored.groupby("track").raw_score))
    actual = scoring.approx_track_offsets(spark, data_dir).collect()
    assert {row.track: row.readings for row in actual} == {
        t: len(s) for t, s in scores_by_track.items()
    }
    for track, _, offset in actual:
        assert_approx_quantile(offset, scores_by_track[track], 0.05)


def test_daily_activity_is_exact_at_low_cardinality(spark, data_dir):
    readings = read_pandas_table(data_dir, "telemetry_readings").dropna(
        subset="driver_id"
    )
    days = pd.to_datetime(readings.timestamp_ms, unit="ms").dt.date
    expected = [
        (
            day,
            len(rows),
            len(rows.drop_duplicates(["driver_id", "timestamp_ms"])),
            rows.driver_id.nunique(),
            readings.driver_id[days.between(day - timedelta(6), day)].nunique(),
        )
        for day, rows in readings.groupby(days)
    ]
    assert_rows(messages.approx_daily_activity(spark, data_dir), expected)


def test_duplicate_rows_do_not_change_high_cardinality_estimates(spark):
    readings_df = spark.range(300_000).select(
        (col("id") % 100_000).cast("string").alias("driver_id"),
        col("id").alias("timestamp_ms"),
    )
    baseline = quality.estimate_daily_activity(readings_df).first()
    with_duplicates = quality.estimate_daily_activity(
        readings_df.union(readings_df).repartition(7)
    ).first()
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((300_000, 100_000, 100_000), rel=0.05)
    )
