"""Sketch-based aggregations: approximate quantiles and distinct counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    percentile_approx,
    theta_sketch_agg,
    theta_union_agg,
    xxhash64,
)

# The rank error of a quantile is at most 1 / 5000 of the group's row count.
_QUANTILE_ACCURACY = 5000
# 2**14 hashes per sketch: exact up to that many distinct values, 0.8% standard error beyond.
_DISTINCT_BITS = 14
_MAX_SKETCHES_PER_GROUP = 8192


def group_for_sketches(df: DataFrame, *keys: Column | str) -> GroupedData:
    """Group `df` for sketch aggregation, capping the number of input partitions.

    Each input task emits a sketch of about 100 kB for a hot key, and a single task merges them all.
    Without the cap, a very large table could have a million input tasks.
    """
    return df.coalesce(_MAX_SKETCHES_PER_GROUP).groupBy(*keys)


def approx_quantile(value: Column | str, quantile: float | Sequence[float]) -> Column:
    return percentile_approx(value, quantile, _QUANTILE_ACCURACY)


def distinct_sketch(*columns: str) -> Column:
    """Build a theta sketch. Unlike HyperLogLog, its estimate doesn't depend on row order."""
    # Hash first, because a sketch accepts a single value and ignores empty strings.
    return theta_sketch_agg(xxhash64(*columns), _DISTINCT_BITS)


def merge_sketches(sketch_col: str) -> Column:
    return theta_union_agg(sketch_col, _DISTINCT_BITS)
