"""As-of join: match each left row to the latest right row at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from kerbline.operators.running import MeasureGroup, latest, with_running_aggregates
from kerbline.operators.union import union_all

# Sorts right rows before left rows with the same timestamp, so that exact matches are included.
SIDE_COLUMN = "_side"


def union_with_side(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union two batch or streaming DataFrames, tagging each row with its join side."""
    return union_all(
        [
            left_df.withColumn(SIDE_COLUMN, lit(1)),
            right_df.withColumn(SIDE_COLUMN, lit(0)),
        ]
    )


def is_left_row() -> Column:
    """Return whether a row of `union_with_side` came from the left input."""
    return col(SIDE_COLUMN) == 1


def asof_sort_columns(time: str, tiebreak_col: str = "seq") -> list[str]:
    return [time, SIDE_COLUMN, tiebreak_col]


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    value_col: str,
    by: Sequence[str],
    time: str,
    tiebreak_col: str = "seq",
) -> DataFrame:
    """Add `value_col` to `left_df` from the latest right row at or before `time`, joining on `by`.

    Ties on `time` resolve to the highest `tiebreak_col`. Lookback is unbounded, null keys never
    match, and unmatched rows get null. To join several columns, pack them into one struct.
    """
    right_df = right_df.select(*by, time, tiebreak_col, value_col)
    for key in by:
        right_df = right_df.filter(isnotnull(key))
    forward_fill = MeasureGroup(*by, **{value_col: latest(value_col)})
    joined_df = with_running_aggregates(
        union_with_side(left_df, right_df),
        asof_sort_columns(time, tiebreak_col),
        forward_fill,
    )
    return joined_df.filter(is_left_row()).drop(SIDE_COLUMN)
