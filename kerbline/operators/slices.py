"""Range partitioning of an ordered table into contiguous slices of roughly equal size.

A window partitioned by driver sends all rows of a high-volume driver to one task. Partitioning by
slice and driver avoids this skew, because every slice is small. Boundaries are sampled from the
data and use the full sort key, so bursts, id gaps and many rows with the same timestamp are all
split evenly. The boundaries become literals in the query plan, so slice assignment is deterministic
across passes and task attempts.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, get, lit, struct, when
from pyspark.sql.types import ArrayType, StructType

SLICE_COLUMN = "_slice"

# Tables with up to this many rows are faster to process in a single task than to partition.
SMALL_TABLE_SETTING = "spark.kerbline.slice.smallTableRows"
_DEFAULT_SMALL_TABLE_ROWS = 60_000
MAX_ROWS_SETTING = "spark.kerbline.slice.maxRows"
_DEFAULT_MAX_ROWS = 2_000_000

# These limit the sample collected to compute the boundaries to about 4 million sort keys.
_MAX_SLICES = 1 << 17
_SAMPLES_PER_SLICE = 32
_MIN_SAMPLES = 2048


def estimate_task_count(
    spark: SparkSession, row_count: int, row_weight: float = 1
) -> int:
    """Estimate the number of tasks needed to process `row_count` rows.

    Uses all cores when the input is large enough to benefit, and more tasks if needed to keep each
    one small. `row_weight` is a row's memory footprint relative to a narrow row.
    """
    small_table_rows = int(
        spark.conf.get(SMALL_TABLE_SETTING, str(_DEFAULT_SMALL_TABLE_ROWS))
    )
    if row_count <= small_table_rows:
        return 1
    tasks_for_parallelism = min(
        4 * row_count / small_table_rows, spark.sparkContext.defaultParallelism
    )
    tasks_for_memory = (
        row_weight
        * row_count
        / int(spark.conf.get(MAX_ROWS_SETTING, str(_DEFAULT_MAX_ROWS)))
    )
    return math.ceil(max(tasks_for_parallelism, tasks_for_memory))


@dataclass(frozen=True)
class Slices:
    """Ascending range boundaries on a sort key of finite numbers, with nulls first.

    Each entry in `cuts` is the inclusive lower bound of a slice.
    """

    key: StructType
    cuts: list[dict]

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], row_weight: float = 1
    ) -> "Slices":
        """Split `df` into task-sized slices. See `estimate_task_count` for `row_weight`."""
        row_count = df.count()
        return cls.equal_parts(
            df,
            order_by,
            row_count,
            estimate_task_count(df.sparkSession, row_count, row_weight),
        )

    @classmethod
    def equal_parts(
        cls, df: DataFrame, order_by: Sequence[str], total: int, num_slices: int
    ) -> "Slices":
        """Split a table of `total` rows into `num_slices` slices, capped at `_MAX_SLICES`."""
        keys_df, num_slices = df.select(*order_by), min(num_slices, _MAX_SLICES)
        if num_slices == 1 or total == 0:
            return cls(keys_df.schema, [])
        fraction = min(1.0, max(_MIN_SAMPLES, _SAMPLES_PER_SLICE * num_slices) / total)
        sample = keys_df.sample(fraction, seed=0).toArrow()
        sample = sample.sort_by(
            [(name, "ascending") for name in order_by], null_placement="at_start"
        )
        boundary_indices = [len(sample) * i // num_slices for i in range(1, num_slices)]
        return cls(keys_df.schema, sample.take(boundary_indices).to_pylist())

    @property
    def count(self) -> int:
        return len(self.cuts) + 1

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index, using a binary search unrolled into projections."""
        sort_key = struct(*self.key.names)
        slice_index = col(SLICE_COLUMN)
        df = df.withColumn(SLICE_COLUMN, lit(0))
        for level in reversed(range(len(self.cuts).bit_length())):
            step = 1 << level
            pivots = from_json(
                lit(json.dumps(self.cuts[step - 1 :: 2 * step])), ArrayType(self.key)
            )
            upper_half = when(sort_key >= get(pivots, slice_index), 1).otherwise(0)
            df = df.withColumn(SLICE_COLUMN, 2 * slice_index + upper_half)
        return df
