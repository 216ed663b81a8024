"""Race analytics queries: pace, outings, laps and pit stops."""

from pyspark.sql import DataFrame, SparkSession

from kerbline import schemas
from kerbline.functions.clock import WEEK_MS
from kerbline.models.store import ModelFolder
from kerbline.plans import battles, circuits, outings, pace, pit_stops
from kerbline.sources.parquet import read_table, read_tables
from kerbline.sources.scratch import scratch_path
from kerbline.sources.tables import AppendTable
from kerbline.streaming.monitors import DriverStatus, SpeedWindows
from kerbline.streaming.pit_approach import stream_pit_approaches
from kerbline.streaming.replay import Replay

_READINGS = "telemetry_readings"
_WEATHER = "weather_readings"
_STOPS = "pit_stops"
_LINES = "start_lines"


def trailing_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's mean speed over a trailing one-minute window at every reading."""
    return pace.compute_trailing_mean_speed(read_table(spark, data_dir, _READINGS))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed quantiles per driver."""
    return pace.estimate_speed_quantiles(read_table(spark, data_dir, _READINGS))


def rain_pace_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed and predicted tire wear by track and rain intensity band."""
    wear_model = ModelFolder(spark, data_dir).wear()
    return pace.compute_rain_profile(
        *read_tables(spark, data_dir, _READINGS, _WEATHER), wear_model
    )


def driver_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duration, pace and distance of each driver's outings on a track."""
    return outings.summarize_outings(read_table(spark, data_dir, _READINGS))


def count_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable reading with the number of laps completed so far in its outing."""
    laps_df = outings.with_laps(read_table(spark, data_dir, _READINGS))
    return laps_df.drop("rpm", "broker_ms").withColumnRenamed(
        "start_ms", "outing_start_ms"
    )


def lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lap times between consecutive crossings of the track's start line."""
    return circuits.compute_lap_times(*read_tables(spark, data_dir, _READINGS, _LINES))


def lap_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time and pace of every complete lap, without requiring a start line."""
    return outings.compute_lap_pace(read_table(spark, data_dir, _READINGS))


def session_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by best lap time within each track session."""
    return circuits.compute_standings(*read_tables(spark, data_dir, _READINGS, _LINES))


def resample_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample speed and position to whole seconds so drivers can be charted on one time axis."""
    return outings.resample(read_table(spark, data_dir, _READINGS))


def track_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which two cars ran within 50 metres of each other."""
    return battles.find_battles(read_table(spark, data_dir, _READINGS))


def tire_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each driver's stints between pit stops, with tire and pace."""
    return pit_stops.summarize_stints(*read_tables(spark, data_dir, _READINGS, _STOPS))


def pace_by_tire_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed by tire and by minutes since the tire was fitted."""
    return pit_stops.compute_pace_by_tire_age(
        *read_tables(spark, data_dir, _READINGS, _STOPS)
    )


def wear_at_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tire wear as of each pit stop."""
    tables = read_tables(spark, data_dir, _STOPS, _READINGS, _WEATHER)
    return pit_stops.predict_wear_at_stops(*tables, ModelFolder(spark, data_dir).wear())


def pit_stop_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by pit-stop duration for each tire."""
    return pit_stops.rank_pit_stops(read_table(spark, data_dir, _STOPS))


def stream_speed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each driver's streamed speeds into one-minute tumbling windows."""
    work_dir = scratch_path(spark, "speed-windows")
    windows = SpeedWindows(spark, f"{work_dir}/table", partition_ms=WEEK_MS)
    readings = read_table(spark, data_dir, _READINGS)
    replay = Replay(
        readings.select("seq", "driver_id", "timestamp_ms", "speed", "broker_ms")
    )
    replay.run(windows.job(*replay.streams, f"{work_dir}/state"))
    return windows.read()


def stream_driver_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's latest reading and pit stop, updated incrementally from both streams."""
    work_dir = scratch_path(spark, "driver-status")
    status = DriverStatus(spark, f"{work_dir}/table")
    replay = Replay(*read_tables(spark, data_dir, _READINGS, _STOPS))
    replay.run(status.job(*replay.streams, f"{work_dir}/state"))
    return status.read()


def stream_pit_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed pit stop to the driver's readings from the preceding 30 seconds."""
    work_dir = scratch_path(spark, "pit-approach")
    output_table = AppendTable(spark, f"{work_dir}/table", schemas.PIT_APPROACH)
    replay = Replay(*read_tables(spark, data_dir, _STOPS, _READINGS))
    replay.run(
        stream_pit_approaches(
            *replay.streams, output_table, f"{work_dir}/state", partition_ms=WEEK_MS
        )
    )
    return output_table.read()
