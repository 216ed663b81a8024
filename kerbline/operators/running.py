"""Skew-resistant running aggregates that spread each key's rows across tasks.

This is a parallel prefix scan. The table is range-partitioned into slices by sort order, each slice
is aggregated to one row per key, and a window over those partial aggregates gives each key's value
before each slice. That value is prepended to the slice as a seed row, so a regular window within
the slice produces the final result. Aggregates over different keys share a single shuffle by slice.

Streaming works the same way: `compute_final_aggregates` of one micro-batch seeds the next.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    last,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from kerbline.functions.numeric import as_column
from kerbline.operators.slices import SLICE_COLUMN, Slices
from kerbline.operators.union import union_all

# First column of the sort key used to compute slice boundaries.
_LEAD_COLUMN = "_lead"
# Index of the measure group that a summary row belongs to.
_GROUP_COLUMN = "_group"
# Rows with up to this many columns have weight 1 when sizing slices; wider rows weigh more.
_NARROW_ROW_COLUMNS = 8


class Measure(NamedTuple):
    """A running aggregate: its per-row input, window function and group-by aggregate function."""

    value: Column
    fold: Callable[[str], Column]
    reduce: Callable[[str, str], Column]
    frame_end: int = Window.currentRow
    sparse: bool = False


def total(value: Column | str) -> Measure:
    """Return a running sum of non-null values, which is null until the first such value."""
    return Measure(as_column(value), F.sum, lambda name, _: F.sum(name))


def count(condition: Column | None = None) -> Measure:
    """Return a running count of all rows, or only of those matching `condition`."""
    return total(lit(1) if condition is None else when(condition, 1).otherwise(0))


def highest(value: Column | str) -> Measure:
    """Return a running maximum."""
    return Measure(as_column(value), F.max, lambda name, _: F.max(name))


def latest(value: Column | str, sparse: bool = False) -> Measure:
    """Return a measure of the last non-null value, up to and including the current row.

    Set `sparse` to reduce work when most values are null.
    """
    return Measure(
        as_column(value),
        lambda name: last(name, ignorenulls=True),
        max_by,
        sparse=sparse,
    )


def before(measure: Measure) -> Measure:
    """Return `measure` with the current row excluded from its window frame."""
    return measure._replace(frame_end=-1)


class MeasureGroup:
    """Named measures partitioned by `keys`, or computed over all rows if there are no keys."""

    def __init__(self, *keys: str, **measures: Measure):
        self.keys = keys
        self.measures = measures

    def has_value(self) -> Column:
        return reduce(or_, map(isnotnull, self.measures))


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    *groups: MeasureGroup,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Add a column with the running value of each measure, in ascending `order_by` order.

    The `order_by` columns must be numeric, non-null and together unique within each key. `df` is
    scanned several times, a few columns at a time, so materialize it first if it is expensive.
    `opening` is the initial state: the output of `compute_final_aggregates` for the same groups
    over all earlier rows.
    """
    # Slicing by the keys shared by all groups keeps most keys in one slice, so they need no seed.
    shared_keys = [
        key for key in groups[0].keys if all(key in group.keys for group in groups)
    ]
    df = df.withColumn(
        _LEAD_COLUMN, xxhash64(*shared_keys) if shared_keys else lit(0).cast("long")
    )
    if opening is not None:
        # Without shared keys, initial state rows get their own slices, ahead of all others.
        sort_prefix = (
            xxhash64(*shared_keys)
            if shared_keys
            else -1 - pmod(xxhash64("*"), lit(1 << 32))
        )
        opening = opening.withColumn(_LEAD_COLUMN, sort_prefix)
    df = _build_contributions(df, groups, opening)

    # Each group sorts its own full-width copy of a slice in the same task.
    row_weight = len(groups) * max(1, len(df.columns) / _NARROW_ROW_COLUMNS)
    slices = Slices.of(df, [_LEAD_COLUMN, *order_by], row_weight)
    result_df = slices.label(df)
    if slices.cuts:
        boundary_keys = ", ".join(
            str(boundary[_LEAD_COLUMN]) for boundary in slices.cuts
        )
        split_keys_df = (
            result_df.filter(f"{_LEAD_COLUMN} IN ({boundary_keys})")
            if shared_keys
            else result_df
        )
        result_df = union_all(
            [result_df, _compute_slice_prefixes(split_keys_df, order_by, groups)]
        )

    # Seed rows have null ordering columns, so they sort first and are easy to filter out later.
    result_df = result_df.repartitionById(slices.count, SLICE_COLUMN)
    for group in groups:
        window = Window.partitionBy(*group.keys, SLICE_COLUMN).orderBy(*order_by)
        result_df = result_df.withColumns(
            {
                name: m.fold(name).over(
                    window.rowsBetween(Window.unboundedPreceding, m.frame_end)
                )
                for name, m in group.measures.items()
            }
        )
    return result_df.filter(isnotnull(order_by[0])).drop(SLICE_COLUMN, _LEAD_COLUMN)


def compute_final_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    *groups: MeasureGroup,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Return the final value of every measure, with one row per group and key."""
    summaries_df = _summaries(
        _build_contributions(df, groups, opening), order_by, groups
    )
    return summaries_df.filter(_merge_groups(groups).has_value()).drop(_GROUP_COLUMN)


def _build_contributions(
    df: DataFrame, groups: Sequence[MeasureGroup], opening: DataFrame | None
) -> DataFrame:
    df = df.withColumns(
        {name: m.value for g in groups for name, m in g.measures.items()}
    )
    return df if opening is None else union_all([df, opening])


def _merge_groups(groups: Sequence[MeasureGroup]) -> MeasureGroup:
    keys = dict.fromkeys(key for group in groups for key in group.keys)
    return MeasureGroup(
        *keys, **{name: m for group in groups for name, m in group.measures.items()}
    )


def _summaries(
    df: DataFrame,
    order_by: Sequence[str],
    groups: Sequence[MeasureGroup],
    *extra_keys: str,
) -> DataFrame:
    """Aggregate the measures per `_GROUP_COLUMN` and key in a single pass.

    Keys and measures that don't belong to a row's group are null.
    """
    merged = _merge_groups(groups)
    order_cols = {name: f"_{name}_at" for name in merged.measures}
    agg_exprs = {
        name: m.reduce(name, order_cols[name]).alias(name)
        for name, m in merged.measures.items()
    }
    df = df.withColumns(
        {
            order_cols[name]: when(isnotnull(name), struct(*order_by))
            for name in order_cols
        }
    )

    sparse_cols = [name for name, measure in merged.measures.items() if measure.sparse]
    if sparse_cols or len(groups) > 1:
        # Aggregating structs requires a sort. Using the few sparse values as grouping keys avoids
        # sorting every row.
        dense_cols = [name for name in order_cols if name not in sparse_cols]
        df = df.groupBy(
            *extra_keys,
            *merged.keys,
            *sparse_cols,
            *[order_cols[name] for name in sparse_cols],
        ).agg(
            F.count("*"),
            *[agg_exprs[name] for name in dense_cols],
            *[F.max(order_cols[name]).alias(order_cols[name]) for name in dense_cols],
        )

    def mask_outside_group(name: str) -> Column:
        group_ids = [
            i
            for i, group in enumerate(groups)
            if name in (*group.keys, *group.measures)
        ]
        return when(col(_GROUP_COLUMN).isin(group_ids), col(name))

    return (
        df.withColumn(_GROUP_COLUMN, explode(lit(list(range(len(groups))))))
        .withColumns(
            {
                name: mask_outside_group(name)
                for name in (*merged.keys, *merged.measures)
            }
        )
        .groupBy(_GROUP_COLUMN, *extra_keys, *merged.keys)
        .agg(*agg_exprs.values())
    )


def _compute_slice_prefixes(
    sliced_df: DataFrame, order_by: Sequence[str], groups: Sequence[MeasureGroup]
) -> DataFrame:
    """Return seed rows: for each slice, group and key, the measures over all preceding slices."""
    merged = _merge_groups(groups)
    # This window sees at most one row per key and slice, however skewed the input is.
    key_window = Window.partitionBy(_GROUP_COLUMN, *merged.keys).orderBy(SLICE_COLUMN)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _summaries(sliced_df, order_by, groups, SLICE_COLUMN)
        .withColumns(
            {
                name: m.fold(name).over(preceding_window)
                for name, m in merged.measures.items()
            }
        )
        .filter(merged.has_value())
        .drop(_GROUP_COLUMN)
    )
