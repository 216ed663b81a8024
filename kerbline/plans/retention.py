"""Retention for the result table: roll up expired rows into monthly summaries per driver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, try_divide, unix_date, zeroifnull
from pyspark.sql.types import DateType

from kerbline import schemas
from kerbline.functions.clock import WEEK_MS, utc_day
from kerbline.functions.numeric import all_finite, finite_or, floor_div
from kerbline.models.scoring import is_alert
from kerbline.operators.union import union_all
from kerbline.schemas import DOUBLE, LONG, STRING
from kerbline.sources.tables import KeyedTable

_SUMMARY_KEY = ("driver_id", "utc_month")
# Maps each summary column to its data type and the function that merges its partial aggregates.
_SUMMARY_AGGREGATES = {
    "expired_rows": (LONG, F.sum),
    "alerts": (LONG, F.sum),
    "speeds": (LONG, F.sum),
    "speed_total": (DOUBLE, F.sum),
    "top_speed": (DOUBLE, F.max),
    "last_id": (LONG, F.max),
}


class RetainedResults:
    """Stores recent `results`, partitioned by week, and a `summary` of the expired rows.

    Expiry first updates the summary, using a load ID made of the results version it read and the
    cutoff, and then deletes the rows. A failure between the two steps can therefore be detected,
    and the pending delete is completed before any other write.
    """

    def __init__(self, spark: SparkSession, path: str):
        week_partition = zeroifnull(floor_div("event_time", WEEK_MS))
        self.results = KeyedTable(
            spark, f"{path}/results", schemas.RESULT, ["id"], week_partition
        )
        column_types = {
            name: data_type for name, (data_type, _) in _SUMMARY_AGGREGATES.items()
        }
        schema = schemas.struct(driver_id=STRING, utc_month=DateType(), **column_types)
        month_partition = zeroifnull(unix_date("utc_month"))
        self.summary = KeyedTable(
            spark, f"{path}/summary", schema, _SUMMARY_KEY, month_partition
        )

    def catch_up(self, results_df: DataFrame) -> None:
        """Upsert rows with an id above the high-water mark of both retained and expired rows."""
        self._complete_expiry()
        ids_df = (
            self.results.read()
            .select("id")
            .union(self.summary.read().select("last_id"))
        )
        max_id = ids_df.agg(F.max("id")).first()[0]
        self.results.upsert(
            results_df if max_id is None else results_df.filter(col("id") > max_id)
        )

    def expire(self, cutoff_ms: int) -> None:
        """Summarize and delete rows with `event_time` before the cutoff; null times are kept."""
        self._complete_expiry()
        row_metrics = {
            "expired_rows": lit(1),
            "alerts": is_alert().cast("int"),
            "speeds": all_finite("speed").cast("int"),
            "speed_total": finite_or("speed"),
            "top_speed": finite_or("speed"),
            "last_id": col("id"),
        }
        expired_df = (
            self._by_month()
            .filter(col("event_time") < cutoff_ms)
            .withColumns(row_metrics)
        )
        agg_exprs = [
            agg_fn(name).alias(name)
            for name, (_, agg_fn) in _SUMMARY_AGGREGATES.items()
        ]
        load_id = f"{self.results.version()}_{cutoff_ms}"
        self.summary.accumulate(
            expired_df.groupBy(*_SUMMARY_KEY).agg(*agg_exprs), agg_exprs, load_id
        )
        self._complete_expiry()

    def account(self) -> DataFrame:
        """Return retained and expired row counts, and expired-row metrics, per driver and month."""
        retained_df = self._by_month().select(*_SUMMARY_KEY, lit(1).alias("kept_rows"))
        count_cols = ("kept_rows", "expired_rows", "alerts")
        return (
            union_all([retained_df, self.summary.read()])
            .groupBy(*_SUMMARY_KEY)
            .agg(
                *[zeroifnull(F.sum(name)).alias(name) for name in count_cols],
                try_divide(F.sum("speed_total"), F.sum("speeds")).alias("avg_speed"),
                F.max("top_speed").alias("top_speed"),
            )
        )

    def _by_month(self) -> DataFrame:
        return self.results.read().withColumn(
            "utc_month", trunc(utc_day("event_time"), "month")
        )

    def _complete_expiry(self) -> None:
        results_version, _, cutoff_ms = (self.summary.version() or "").rpartition("_")
        if results_version == self.results.version():
            self.results.delete(col("event_time") < int(cutoff_ms))
