"""Tests for lap counting and timing on synthetic circuit telemetry."""

import math

import numpy as np
import pytest

from kerbline import schemas
from kerbline.plans import circuits, outings, pit_stops
from kerbline.queries import racing
from tests.helpers import assert_rows, read_pandas_table

pytestmark = pytest.mark.usefixtures("tiny_slices")

SECONDS_PER_LAP = 20.3


def simulate_laps(
    driver: str, track: str, lon: float, start: int, seconds: int, direction: int
) -> list:
    """Return one (reading, completed lap count) pair per second around an asymmetric circuit."""
    readings = []
    for second in range(seconds):
        angle = start + direction * 2 * math.pi * second / SECONDS_PER_LAP
        radius = 0.008 + 0.003 * math.sin(3 * angle)
        reading = {
            "driver_id": driver,
            "track": track,
            "timestamp_ms": 1000 * (start + second),
            "speed": 300.0,
            "lat": 50 + radius * math.sin(angle),
            "lon": (lon + 2 * radius * math.cos(angle) + 180) % 360 - 180,
        }
        readings.append((reading, int(second / SECONDS_PER_LAP)))
    return readings


def create_telemetry_df(spark, samples: list):
    rows = [{**reading, "seq": seq} for seq, (reading, _) in enumerate(samples)]
    return spark.createDataFrame(rows, schemas.TELEMETRY)


def test_counts_laps_per_outing_in_either_direction(spark):
    samples = [
        *simulate_laps("QUV", "Ring", 10, start=0, seconds=70, direction=1),
        *simulate_laps("QUV", "Ring", 10, start=500, seconds=45, direction=1),
        *simulate_laps("XEL", "Ring", 10, start=7, seconds=50, direction=-1),
        *simulate_laps("XEL", "Date Line", 180, start=900, seconds=65, direction=1),
    ]
    samples[25][0]["lat"] = None
    samples[26][0]["lon"] = math.nan
    samples += [samples[30], ({**samples[60][0], "track": None}, 0)]
    laps_df = outings.with_laps(create_telemetry_df(spark, samples))
    assert_rows(
        laps_df.select("seq", "lap"),
        [(seq, lap) for seq, (_, lap) in enumerate(samples)],
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_lap_count_tolerates_long_dropout_and_start_line_jitter(spark, direction):
    samples = simulate_laps(
        "QUV", "Ring", 10, start=0, seconds=110, direction=direction
    )
    samples[22][0].update(lat=samples[20][0]["lat"], lon=samples[20][0]["lon"])
    del samples[50:63]
    laps_df = outings.with_laps(create_telemetry_df(spark, samples))
    assert_rows(
        laps_df.select("seq", "lap"),
        [(seq, lap) for seq, (_, lap) in enumerate(samples)],
    )


def test_only_completed_laps_are_timed(spark):
    telemetry_df = create_telemetry_df(
        spark, simulate_laps("QUV", "Ring", 10, start=0, seconds=70, direction=1)
    )
    laps_df = outings.compute_lap_pace(telemetry_df).select(
        "lap_no", "lap_start_ms", "lap_ms", "readings"
    )
    assert_rows(
        laps_df, [(1, 0, 21_000, 21), (2, 21_000, 20_000, 20), (3, 41_000, 20_000, 20)]
    )


def test_lap_times_use_start_line_crossings_in_racing_direction_only(spark):
    samples = [
        *simulate_laps("QUV", "Date Line", 180, start=1, seconds=70, direction=1),
        *simulate_laps("XEL", "Date Line", 180, start=1, seconds=70, direction=-1),
    ]
    start_line = (1, "Date Line", 50.0, 179.999, 50.0, -179.9)
    start_line_df = spark.createDataFrame([start_line], schemas.START_LINE)
    laps = (
        circuits.compute_lap_times(create_telemetry_df(spark, samples), start_line_df)
        .toPandas()
        .sort_values("lap_no")
    )
    assert list(zip(laps.driver_id, laps.lap_no)) == [("QUV", 1), ("QUV", 2)]
    assert laps.lap_ms.tolist() == pytest.approx([1000 * SECONDS_PER_LAP] * 2, abs=100)


def test_tire_age_uses_elapsed_minutes_within_one_outing(spark):
    def make_event(seq: int, driver: str, minute: int, **fields: object) -> dict:
        return {
            "seq": seq,
            "driver_id": driver,
            "timestamp_ms": 60_000 * minute,
            **fields,
        }

    driver_minutes = [("QUV", minute) for minute in [*range(-2, 75), 30_000]] + [
        ("XEL", 6)
    ]
    readings = [
        make_event(n, *pair, track="Ring", speed=300.0)
        for n, pair in enumerate(driver_minutes)
    ]
    stops = [
        make_event(1, "QUV", 0, tire=" Soft"),
        make_event(2, "XEL", 5, tire="sOFT"),
    ]
    pace_df = pit_stops.compute_pace_by_tire_age(
        spark.createDataFrame(readings, schemas.TELEMETRY),
        spark.createDataFrame(stops, schemas.PIT_STOP),
    )
    assert_rows(
        pace_df,
        [("soft", age, 1 + (age == 1), 1 + (age == 1), 300.0) for age in range(75)],
    )


def test_assigns_lap_to_every_valid_edge_case_reading(spark, odd_dir):
    readings = read_pandas_table(odd_dir, "telemetry_readings").dropna(
        subset="driver_id"
    )
    result = racing.count_laps(spark, odd_dir).toPandas()
    assert sorted(result.seq) == sorted(readings.seq[np.isfinite(readings.speed)])
    assert (result.lap >= 0).all()


@pytest.mark.parametrize("query", [racing.lap_times, racing.lap_pace])
def test_lap_times_are_close_to_track_median(spark, medium_dir, query):
    laps = query(spark, medium_dir).toPandas()
    ratio = laps.lap_ms / laps.groupby("track").lap_ms.transform("median")
    assert len(laps) > 100 and ratio.between(0.7, 1.3).mean() > 0.95
