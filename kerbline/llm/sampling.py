"""Deterministic hash-based sampling, so that a retried task produces the same results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def uniform(seed: int | str, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the keys."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return up to `limit` rows, choosing those whose unique `key` has the lowest hashes.

    Rows are pre-filtered before sorting, so the tasks emit about `limit` rows in total, regardless
    of the number of tasks.
    """
    random_value = uniform("sample", key)
    fraction = (1.1 * limit + 100) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value, key).limit(limit)
