"""Deduplication to the first row per group, or per burst (gap-based session) of a key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, row_number, struct

from kerbline.functions.numeric import floor_div


def first_per_group(
    df: DataFrame, by: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, ordered by `order_by`.

    Spark also applies the rank limit before the shuffle, so each map task emits one row per group.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def find_burst_starts(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], gap: int
) -> DataFrame:
    """Return rows with no preceding row of the same key within `gap`, inclusive.

    Null keys compare equal, and `order_by` must start with the time column. In a time bucket of
    width `gap`, only a key's first row can start a burst, and only the previous bucket needs
    checking, so a hot key is never shuffled to a single partition.
    """
    time = col(order_by[0])
    bucketed_df = df.withColumns({"_key": struct(*by), "_bucket": floor_div(time, gap)})
    previous_bucket_df = bucketed_df.groupBy(
        "_key", (col("_bucket") + 1).alias("_bucket")
    ).agg(F.max(time).alias("_time_before"))
    return (
        first_per_group(bucketed_df, ["_key", "_bucket"], order_by)
        .join(previous_bucket_df.hint("merge"), ["_key", "_bucket"], "left")
        .filter(isnull("_time_before") | (time - col("_time_before") > gap))
        .select(*df.columns)
    )
