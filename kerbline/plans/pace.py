"""Speed metrics: trailing averages, per-driver quantiles, and breakdowns by rain intensity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, floor, isnotnull, least, lit

from kerbline.functions.clock import MINUTE_MS
from kerbline.models.wear import WearModel
from kerbline.operators.quantiles import aggregate_with_median
from kerbline.operators.sketches import approx_quantile, group_for_sketches
from kerbline.operators.trailing import with_trailing_totals
from kerbline.plans.diagnostics import get_scorable_readings, with_predicted_wear
from kerbline.plans.feeds import is_usable_reading

_SPEED_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
_RAIN_BANDS = 10


def compute_trailing_mean_speed(
    readings: DataFrame, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute the driver's mean speed over the window ending at each reading's time, inclusive."""
    usable = readings.filter(is_usable_reading())
    return with_trailing_totals(
        usable, ["driver_id"], "timestamp_ms", "speed", window_ms
    ).select(
        "seq",
        "driver_id",
        col("trailing_count").alias("window_readings"),
        (col("trailing_sum") / col("trailing_count")).alias("trailing_avg_speed"),
    )


def estimate_speed_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate each driver's median and tail speed quantiles, with a rank error within 0.02%."""
    estimates = approx_quantile("speed", list(_SPEED_QUANTILES.values()))
    return (
        group_for_sketches(readings.filter(is_usable_reading()), "driver_id")
        .agg(count("*").alias("readings"), estimates.alias("estimates"))
        .select(
            "driver_id",
            "readings",
            *[
                col("estimates")[i].alias(name)
                for i, name in enumerate(_SPEED_QUANTILES)
            ],
        )
    )


def compute_rain_profile(
    readings: DataFrame, weather: DataFrame, wear_model: WearModel
) -> DataFrame:
    """Aggregate speed and predicted wear by track and 0.1-wide band of measured rain intensity."""
    with_measured_rain = get_scorable_readings(
        readings.filter(isnotnull("track")), weather
    ).filter(col("weather.rain_intensity").between(0, 1))
    band = least(floor(col("rain_intensity") * _RAIN_BANDS), lit(_RAIN_BANDS - 1))
    banded = with_predicted_wear(with_measured_rain, wear_model).select(
        "track", band.cast("int").alias("rain_band"), "speed", "tire_health"
    )
    return aggregate_with_median(
        banded,
        ["track", "rain_band"],
        "speed",
        "median_speed",
        count("*").alias("readings"),
        avg("speed").alias("avg_speed"),
        avg("tire_health").alias("avg_wear"),
    ).select("track", "rain_band", "readings", "avg_speed", "median_speed", "avg_wear")
