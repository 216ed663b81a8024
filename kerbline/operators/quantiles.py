"""Exact quantiles for groups of any size.

The built-in `percentile` holds all distinct values of a group in one task's memory. Here values
are range-partitioned into slices, per-slice counts identify the one or two slices that contain
the target rank, and only those are shuffled and sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, when

from kerbline.operators.slices import SLICE_COLUMN, Slices
from kerbline.sources.scratch import materialize


def exact_quantile(
    df: DataFrame, by: Sequence[str], value_col: str, quantile: float, output_col: str
) -> DataFrame:
    """Return one row per group with the exact `quantile` of `value_col` as `output_col`.

    The result is linearly interpolated at 0-based rank `quantile` * (n - 1). Keys must be non-null
    and values finite or null; null values are ignored. With no keys the result is always one row.
    `df` is scanned several times, so materialize it first if it is expensive to compute.
    """
    values_df = df.select(*by, value_col).filter(isnotnull(value_col))
    values_df = Slices.of(values_df, [value_col]).label(values_df)
    count = col("count")
    start = col("_start")
    target_rank = col("_rank")

    def contains_rank(rank: Column) -> Column:
        return (start <= rank) & (rank < start + count)

    group_window = Window.partitionBy(*by)
    target_slices_df = (
        values_df.groupBy(*by, SLICE_COLUMN)
        .count()
        .withColumn(
            "_start", F.sum(count).over(group_window.orderBy(SLICE_COLUMN)) - count
        )
        .withColumn("_rank", (F.sum(count).over(group_window) - 1) * float(quantile))
        .filter(contains_rank(floor(target_rank)) | contains_rank(ceil(target_rank)))
        .drop("count")
    )
    # Materialize the target slices so that Spark knows their size and broadcasts them only if small.
    slice_window = Window.partitionBy(*by, SLICE_COLUMN).orderBy(value_col)
    ranked_df = (
        values_df.join(materialize(target_slices_df), [*by, SLICE_COLUMN])
        .groupBy(*by, SLICE_COLUMN, start, target_rank, value_col)
        .count()
        .withColumn("_start", start + F.sum(count).over(slice_window) - count)
    )
    value = col(value_col).cast("double")
    lower = F.max(when(contains_rank(floor(target_rank)), value))
    upper = F.max(when(contains_rank(ceil(target_rank)), value))
    fraction = F.max(target_rank - floor(target_rank))
    interpolated = when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
    return ranked_df.groupBy(*by).agg(interpolated.alias(output_col))


def aggregate_with_median(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    output_col: str,
    *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` per group, plus the exact median of `value_col` as `output_col`."""
    df = materialize(df)
    medians_df = exact_quantile(df, by, value_col, 0.5, output_col)
    return df.groupBy(*by).agg(*aggregates).join(medians_df, list(by), "left")
