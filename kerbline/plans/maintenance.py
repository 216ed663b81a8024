"""Repair stored results after restarts and late-arriving messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, try_divide, when

from kerbline import schemas
from kerbline.functions.clock import DAY_MS
from kerbline.functions.numeric import all_finite, floor_div
from kerbline.operators.bursts import first_per_group
from kerbline.operators.running import (
    MeasureGroup,
    count,
    with_running_aggregates,
    total,
)
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import KeyedTable


def repair_results(results: DataFrame) -> DataFrame:
    """Deduplicate readings and recompute each driver's running mean speed.

    Duplicates share the same driver, speed and position; the row with the lowest id is kept. Rows
    with a null or non-finite value in any of these cannot be matched and are always kept.
    """
    has_dedup_key = isnotnull("driver_id") & all_finite("speed", "lat", "lon")
    dedup_key = ["driver_id", "speed", "lat", "lon", when(~has_dedup_key, col("id"))]
    deduplicated = materialize(
        first_per_group(results.drop("rolling_avg_speed"), dedup_key, ["id"])
    )

    is_usable = isnotnull("driver_id") & all_finite("speed")
    totals = MeasureGroup(
        "driver_id",
        counted=count(is_usable),
        summed=total(when(is_usable, col("speed"))),
    )
    return (
        with_running_aggregates(deduplicated, ["id"], totals)
        .withColumn("rolling_avg_speed", try_divide("summed", "counted"))
        .select(*results.columns)
    )


class WeatherEnrichmentTable:
    """Stores the weather matched to each reading and supports corrections for late-arriving data."""

    _SCHEMA = schemas.struct(
        schemas.WITH_WEATHER, corrected=schemas.BOOLEAN, live_weather_seq=schemas.LONG
    )

    def __init__(self, spark: SparkSession, path: str, partition_ms: int = DAY_MS):
        """Partition arrival time by `partition_ms`, so a correction rewrites only its partition."""
        schema = schemas.with_broker_time(self._SCHEMA)
        partition = floor_div("broker_ms", partition_ms)
        self._table = KeyedTable(spark, path, schema, schemas.MESSAGE_KEY, partition)

    def read(self) -> DataFrame:
        return self._table.read().drop("broker_ms")

    def record(self, live_readings: DataFrame) -> None:
        """Upsert readings with the weather that was known at arrival time."""
        audit_columns = {
            "corrected": lit(False),
            "live_weather_seq": col("weather_seq"),
        }
        self._table.upsert(live_readings.withColumns(audit_columns))

    def correct(self, recomputed: DataFrame) -> None:
        """Update the stored rows whose `weather_seq` differs from the one in `recomputed`."""
        join_keys = self._table.keys
        stored_weather_seq = col("weather_seq").alias("stored")
        stored = self._table.read().select(
            *join_keys, "live_weather_seq", stored_weather_seq
        )
        has_changed = ~col("weather_seq").eqNullSafe(col("stored"))
        corrections = recomputed.join(stored.hint("merge"), join_keys).filter(
            has_changed
        )
        self._table.upsert(corrections.withColumn("corrected", lit(True)))
