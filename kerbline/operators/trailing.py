"""Trailing time-window sums, computed in linear time with bounded window partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit, pmod, when

from kerbline.functions.numeric import floor_div
from kerbline.operators.joins import get_shuffle_partitions


def with_trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    span: int,
    id_col: str = "seq",
) -> DataFrame:
    """Add `trailing_count` and `trailing_sum` of `value_col` per key over (t - span, t].

    Time is bucketed into blocks of length `span`, so each trailing window is a suffix of one block
    plus a prefix of the next. This takes two running sums, whereas a sliding frame would recompute
    the whole window for each row. Rows are pre-aggregated by timestamp, which limits each window
    partition to 2 * `span` rows. Keys and values must be non-null.
    """
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(id_col), lit(get_shuffle_partitions(df)))
    )
    per_timestamp_df = salted_df.groupBy(*keys, time_col).agg(
        count(value_col).alias("trailing_count"),
        F.sum(value_col).alias("trailing_sum"),
        collect_set("_salt").alias("_salts"),
    )

    shift, offset = col("_shift"), col("_offset")
    exploded_df = per_timestamp_df.withColumn(
        "_shift", explode(lit([0, 1]))
    ).withColumns(
        {
            "_block": floor_div(time_col, span) + shift,
            "_offset": pmod(time_col, lit(span)),
        }
    )
    block_window = Window.partitionBy(*keys, "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def sum_over_span(name: str) -> Column:
        current_block_sum = F.sum(when(shift == 0, col(name))).over(
            block_window.orderBy(offset)
        )
        previous_block_sum = F.sum(when(shift == 1, col(name)).otherwise(0))
        return current_block_sum + previous_block_sum.over(
            block_window.orderBy(offset.desc(), shift)
        )

    totals_df = exploded_df.withColumns(
        {n: sum_over_span(n) for n in ("trailing_count", "trailing_sum")}
    )
    # Salt the join to handle skewed timestamps. Each total is replicated only to the salts in use.
    replicated_df = totals_df.filter(shift == 0).select(
        *per_timestamp_df.columns, explode("_salts").alias("_salt")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, time_col, "_salt"]).drop(
        "_salt", "_salts"
    )
