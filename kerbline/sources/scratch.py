"""Temporary storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbline.session import SHUFFLE_PARTITIONS
from kerbline.sources.files import Location, OwnedFolder
from kerbline.sources.parquet import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_NARROW_PARTITIONS_PER_FILE = 32

_owned_folders: dict[str, str] = {}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access. It is deleted on application exit."""
    shared_dir = _get_shared_folder(spark)
    if shared_dir not in _owned_folders:
        temp_dir = OwnedFolder(Location(spark, shared_dir), "kerbline-")
        temp_dir.remove_at_exit()
        _owned_folders[shared_dir] = temp_dir.location.path
    return f"{_owned_folders[shared_dir]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary table that survives executor loss, and read it back."""
    return write_table(df, scratch_path(df.sparkSession, "rows"))


def compact_partitions(df: DataFrame) -> DataFrame:
    """Repartition a narrow DataFrame, such as ids or counts, to avoid writing small files.

    The session's shuffle partition count is tuned for full rows, which are hundreds of times wider.
    """
    spark = df.sparkSession
    num_partitions = (
        int(spark.conf.get(SHUFFLE_PARTITIONS)) // _NARROW_PARTITIONS_PER_FILE
    )
    return df.repartition(max(num_partitions, spark.sparkContext.defaultParallelism))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    temp_dir = OwnedFolder(Location(spark, _get_shared_folder(spark)), "kerbline-work-")
    try:
        yield lambda df: write_table(df, (temp_dir.location / uuid.uuid4().hex).path)
    finally:
        temp_dir.remove()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
