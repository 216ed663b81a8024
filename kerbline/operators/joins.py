"""Join helpers that broadcast only tables known to be small and avoid skew from hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, struct, to_json

from kerbline.operators.slices import estimate_task_count
from kerbline.session import SHUFFLE_PARTITIONS

MAX_BROADCAST_BYTES = 32 << 20
MAX_BROADCAST_KEYS = 100_000
MAX_HOT_KEYS = 20_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it measures at most `MAX_BROADCAST_BYTES`."""
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(table) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else table


def prepare_join_keys(keys_df: DataFrame, row_count: int, weight: int = 1) -> DataFrame:
    """Prepare materialized numeric keys for a join on all their columns against `row_count` rows.

    Small key sets are broadcast. Larger ones are split into enough partitions to keep each task's
    sorts small, and Spark repartitions the other side to match. The keys must not be skewed.
    See `estimate_task_count` for `weight`.
    """
    if (key_count := keys_df.count()) <= MAX_BROADCAST_KEYS:
        return broadcast(keys_df)
    num_partitions = max(
        estimate_task_count(keys_df.sparkSession, key_count + weight * row_count),
        get_shuffle_partitions(keys_df),
    )
    # Force a sort-merge join: keys compress so well that Spark would auto-broadcast millions.
    return keys_df.repartition(num_partitions, *keys_df.columns).hint("merge")


def skew_aware_join(df: DataFrame, counted: DataFrame, key: str) -> DataFrame:
    """Inner join `df` with `counted`, broadcasting hot keys and shuffling only the rest.

    `counted` is a materialized table with one narrow row per key, where `n` is the key's row count
    in `df`. A key is hot if it has more than 1 / `MAX_HOT_KEYS` of all rows, so there are at most
    `MAX_HOT_KEYS` of them.
    """
    key_count, total_rows = counted.agg(count("*"), F.sum("n")).first()
    if key_count <= MAX_HOT_KEYS:
        return df.join(broadcast(counted), key)
    is_hot = col("n") > total_rows / MAX_HOT_KEYS
    hot_keys_df = broadcast(counted.filter(is_hot))
    cold_joined_df = df.join(hot_keys_df, key, "left_anti").join(
        counted.filter(~is_hot), key
    )
    return df.join(hot_keys_df, key).unionByName(cold_joined_df)
