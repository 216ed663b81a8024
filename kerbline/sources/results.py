"""Parquet storage for results, with one layout optimized for appends and one for lookups."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbline import schemas
from kerbline.functions.clock import WEEK_MS
from kerbline.functions.numeric import floor_div
from kerbline.sources.parquet import read_parquet
from kerbline.sources.tables import AppendTable

_WEEK_COLUMN = "event_week"


class ResultStore(Protocol):
    """The live job's result sink, implemented by `ResultTable` and `ResultDatabase`."""

    def highest_id(self) -> int:
        """Return the highest stored id, or 0 if the store is empty."""

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append `df` idempotently, so that a retry adds no duplicates."""


class ResultTable(AppendTable):
    """A table of the twelve result columns, plus nullable `schemas.SOURCE_METADATA` columns.

    Ids increase monotonically from one load to the next.
    """

    def __init__(self, spark: SparkSession, path: str):
        if not self.fits(spark, path):
            raise ValueError(
                f"{path} holds other files; give them as history to a new table"
            )
        super().__init__(
            spark, path, schemas.struct(schemas.RESULT, schemas.SOURCE_METADATA)
        )

    def start_from(self, history: DataFrame) -> None:
        """Seed the table with a previous deployment's results, unless it already has a load."""
        if not any(self._loads.newest_first()):
            null_metadata = {
                field.name: lit(None).cast(field.dataType)
                for field in schemas.SOURCE_METADATA
            }
            self.append(history.withColumns(null_metadata), "history")

    def highest_id(self) -> int:
        max_ids = (df.agg(F.max("id")).first()[0] for df in self.ever_further_back())
        return next((max_id for max_id in max_ids if max_id is not None), 0)

    def newest(self, limit: int) -> DataFrame:
        """Read just enough recent loads to include the `limit` rows with the highest ids."""
        for df in self.ever_further_back():
            if df.count() >= limit:
                break
        return df


def write_for_lookups(results: DataFrame, path: str) -> None:
    """Write results partitioned by week and sorted by driver and event time.

    Lookups skip other weeks by partition pruning and other drivers by row-group statistics. The id
    is the last range partitioning key, so a skewed driver or timestamp is split across files.
    """
    sort_columns = [_WEEK_COLUMN, "driver_id", "event_time", "id"]
    (
        results.withColumn(_WEEK_COLUMN, floor_div("event_time", WEEK_MS))
        .orderBy(*sort_columns)
        .write.partitionBy(_WEEK_COLUMN)
        .parquet(path)
    )


def look_up_driver_results(
    spark: SparkSession, path: str, driver_id: str, start_ms: int, end_ms: int
) -> DataFrame:
    """Read a driver's rows with event_time in [start_ms, end_ms) from `write_for_lookups` output."""
    results = read_parquet(
        spark, schemas.struct(schemas.RESULT, **{_WEEK_COLUMN: schemas.LONG}), path
    )
    return results.filter(
        col(_WEEK_COLUMN).between(start_ms // WEEK_MS, (end_ms - 1) // WEEK_MS)
        & (col("driver_id") == driver_id)
        & (col("event_time") >= start_ms)
        & (col("event_time") < end_ms)
    ).drop(_WEEK_COLUMN)
