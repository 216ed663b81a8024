"""Helpers for unioning DataFrames and aggregation results."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, inline


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def aggregate_to_rows(grouped: GroupedData, agg_structs: Sequence[Column]) -> DataFrame:
    """Return one row per group and aggregate struct: a single-pass union of aggregations."""
    aggregated_df = grouped.agg(array(*agg_structs).alias("_summaries"))
    return aggregated_df.select("*", inline("_summaries")).drop("_summaries")
