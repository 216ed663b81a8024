"""Parquet tables with idempotent writes, so that jobs and micro-batches can be retried safely.

Every write is a named load. It is staged in a hidden directory and committed with a single rename,
as with Spark's own file committer. A load whose name is already committed is skipped. Nothing is
overwritten in place. A table supports one writer at a time and any number of readers.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, pmod, when
from pyspark.sql.types import StructType

from kerbline.session import cached
from kerbline.sources.files import Location, OwnedFolder
from kerbline.sources.parquet import stream_parquet

_LOAD, _VOLUME = "load=", "volume="
_LOAD_NAME = re.compile(r"[\w.-]+")
_PART = "part"
# Partition values wrap around at this limit, so outlier keys can't create unbounded directories.
_MAX_PARTS = 4096
# Number of recent loads retained even when superseded, so that in-flight readers can finish.
_GRACE_LOADS = 4
LOADS_PER_VOLUME = 512

# Takes the existing rows of the affected partitions and the changes, and returns the merged rows.
_MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def load_name(path: str) -> str:
    return path.rpartition(f"/{_LOAD}")[2].partition("-")[2]


def _parse_load_number(path: str) -> int:
    return int(path.rpartition(f"/{_LOAD}")[2].partition("-")[0])


class LoadDirectory:
    """A directory of `load=NUMBER-NAME` subdirectories, numbered in commit order."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)
        self._own: dict[str, OwnedFolder] = {}

    def paths(self, without: str | None = None) -> list[str]:
        """Return the load paths, oldest first, excluding the load named `without`."""
        paths = [f"{self.root.path}/{folder}" for folder in self.root.names(_LOAD)]
        return [path for path in paths if load_name(path) != without]

    def add(self, name: str | None, write_fn: Callable[[str], None]) -> bool:
        """Commit a new load using `write_fn`. Skip it and return False if `name` already exists."""
        folder = _commit_load(
            self.root, self.paths(), lambda _: self.root, name, write_fn
        )
        if folder is not None:
            self._own[folder.location.path] = folder
        return folder is not None

    def retire(self, active_paths: Collection[str] = ()) -> None:
        """Delete the expired loads committed by this instance, except those in `active_paths`."""
        for path in list(self._own)[:-_GRACE_LOADS]:
            if path not in active_paths:
                self._own.pop(path).remove()


class SegmentedLoadDirectory:
    """Permanently retained loads, grouped into volume directories so that no write lists them all.

    Duplicate load names are only detected within the last two volumes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)

    def newest_first(self) -> Iterator[str]:
        for volume in reversed(self.root.names(_VOLUME)):
            yield from reversed(
                LoadDirectory(self.root.spark, (self.root / volume).path).paths()
            )

    def add(self, name: str | None, write_fn: Callable[[str], None]) -> bool:
        recent_paths = list(islice(self.newest_first(), LOADS_PER_VOLUME + 1))
        return (
            _commit_load(self.root, recent_paths[::-1], self._volume, name, write_fn)
            is not None
        )

    def _volume(self, number: int) -> Location:
        volume = self.root / f"{_VOLUME}{number // LOADS_PER_VOLUME:07d}"
        volume.make_folder()
        return volume


def _commit_load(
    root: Location,
    committed_paths: Sequence[str],
    get_parent_dir: Callable[[int], Location],
    name: str | None,
    write_fn: Callable[[str], None],
) -> OwnedFolder | None:
    """Stage and commit the next load, or return None if a committed load already has `name`."""
    if name is not None and not _LOAD_NAME.fullmatch(name):
        raise ValueError(
            f"a load name holds only letters, digits, _ . and -, got {name!r}"
        )
    if name in map(load_name, committed_paths):
        return None
    number = _parse_load_number(committed_paths[-1]) + 1 if committed_paths else 0
    folder = OwnedFolder(root, "_pending-")
    try:
        write_fn(folder.location.path)
        folder.move_to(
            get_parent_dir(number) / f"{_LOAD}{number:010d}-{name or uuid.uuid4().hex}"
        )
    except Exception:
        folder.remove()
        raise
    return folder


class _BaseTable:
    _LAYOUT = LoadDirectory

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        """Open the table at `path`, creating it if it does not exist."""
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self._loads = self._LAYOUT(spark, self.path)
        self._loads.root.make_folder()

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*paths)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _add(self, df: DataFrame, load: str | None) -> bool:
        return self._loads.add(load, self._conform(df).write.mode("append").parquet)


class AppendTable(_BaseTable):
    """An append-only table whose directory can be read by any Parquet reader.

    Streaming reads return up to `max_batch_files` files per micro-batch, ordered by load and then
    by partition within each load.
    """

    _LAYOUT = SegmentedLoadDirectory

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        max_batch_files: int | None = None,
    ):
        super().__init__(spark, path, schema)
        self.max_batch_files = max_batch_files

    @staticmethod
    def fits(spark: SparkSession, path: str) -> bool:
        """Return whether `path` is missing, empty or laid out as an `AppendTable`."""
        return all(
            name.startswith((_VOLUME, "_", "."))
            for name in Location(spark, path).names()
        )

    def read(self) -> DataFrame:
        return self._scan([self.path])

    def read_stream(self) -> DataFrame:
        """Stream all rows, starting from the earliest load and picking up new ones."""
        return stream_parquet(self.spark, self.schema, self.path, self.max_batch_files)

    def ever_further_back(self) -> Iterator[DataFrame]:
        """Yield scans of the latest 1, 4, 16, ... loads, ending with a full table scan."""
        num_loads = 1
        while (
            len(paths := list(islice(self._loads.newest_first(), num_loads + 1)))
            > num_loads
        ):
            yield self._scan(paths[:num_loads])
            num_loads *= 4
        yield self.read()

    def partition(self) -> Column:
        """Return a constant partition id, since the table acts as a single-partition log."""
        return lit(0)

    def next_arrival(self, read_positions: Mapping[int, tuple[int, int]]) -> int | None:
        """Return the earliest `broker_ms` after the (`broker_ms`, `seq`) read position, if any."""
        is_unread = lit(True)
        if read_positions:
            last_ms, last_seq = read_positions[0]
            is_same_time = col("broker_ms") == last_ms
            is_unread = (col("broker_ms") > last_ms) | is_same_time & (
                col("seq") > last_seq
            )
        min_unread_ms = F.min(when(is_unread, col("broker_ms")))
        for df in self.ever_further_back():
            next_arrival_ms, has_consumed_rows = df.agg(
                min_unread_ms, bool_or(~is_unread)
            ).first()
            if has_consumed_rows:
                break
        return next_arrival_ms

    def append(
        self,
        df: DataFrame,
        load: str | None = None,
        before_publishing: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Append `df`, unless a load with this name has already been committed.

        `before_publishing` is called with the staged rows. If it raises, the table is unchanged.
        """

        def write_load(folder: str) -> None:
            self._conform(df).write.mode("append").parquet(folder)
            if before_publishing is not None:
                before_publishing(self._scan([f"{folder}/part-*"]))
            Location(self.spark, folder).date_in_order("part-")

        self._loads.add(load, write_load)

    def adopt(self, written: Location) -> None:
        """Move a Spark output directory into the table as a new load. Its schema must match."""
        written.date_in_order("part-")
        self._loads.add(None, partial(_move_into, written))

    def missing(self, df: DataFrame, *key: str) -> DataFrame:
        """Return the rows of `df` whose `key` is not in the table."""
        if not any(self._loads.newest_first()):
            return df
        # Force a sort-merge join: keys compress so well that Spark would broadcast millions of them.
        existing_keys = self.read().select(*key).hint("merge")
        return df.join(existing_keys, list(key), "left_anti").select(*df.columns)

    def insert_missing(self, df: DataFrame, *key: str) -> None:
        """Insert the rows whose `key` is not in the table, leaving existing rows unchanged."""
        self.append(self.missing(df, *key))


class PartitionedLog(_BaseTable):
    """An append-only table whose reads scan only the requested partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition: Column
    ):
        super().__init__(spark, path, schema)
        self._partition = partition

    def read(self, partitions: DataFrame, before: str | None = None) -> DataFrame:
        """Read a superset of the rows in `partitions`, excluding the load named `before`."""
        partition_ids = (
            partitions.select(pmod(partitions[0], _MAX_PARTS)).distinct().collect()
        )
        load_dirs = [
            LoadDirectory(self.spark, f"{self.path}/{_PART}={part}")
            for (part,) in partition_ids
        ]
        return self._scan(
            [path for load_dir in load_dirs for path in load_dir.paths(without=before)]
        )

    def append(self, df: DataFrame, load: str) -> None:
        """Append `df`, skipping any partition that already has a load with this name."""
        staging_dir = OwnedFolder(self._loads.root, "_pending-")
        try:
            df = self._conform(df).withColumn(_PART, pmod(self._partition, _MAX_PARTS))
            df.write.mode("append").partitionBy(_PART).parquet(
                staging_dir.location.path
            )
            for part in staging_dir.location.names(f"{_PART}="):
                LoadDirectory(self.spark, f"{self.path}/{part}").add(
                    load, partial(_move_into, staging_dir.location / part)
                )
        finally:
            staging_dir.remove()


def _move_into(written: Location, folder: str) -> None:
    written.move_to(Location(written.spark, folder) / "rows")


class SnapshotTable(_BaseTable):
    """A table in which each write replaces the previous snapshot."""

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest snapshot, ignoring the load named `before` if given."""
        return self._scan(self._loads.paths(without=before)[-1:])

    def replace(self, df: DataFrame, load: str | None = None) -> None:
        if self._add(df, load):
            self._loads.retire()


class KeyedTable(_BaseTable):
    """A table with one row per key. An upsert rewrites only the affected partitions.

    `partition` is a non-null integer expression over the keys, such as the day of a minute key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._partitioned = partition is not None
        self._partition = pmod(partition if self._partitioned else 0, _MAX_PARTS).alias(
            _PART
        )

    def read(self) -> DataFrame:
        return self._scan(
            [f"{load}/{part}" for part, load in self._newest_loads().items()]
        )

    def upsert(self, changes: DataFrame) -> None:
        """Insert or replace rows by key. `changes` must have one row per key."""

        def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, self.keys, "left_anti").unionByName(
                updates_df
            )

        self._rewrite(changes, merge, load=None)

    def accumulate(
        self, changes: DataFrame, aggregates: Sequence[Column], load: str
    ) -> None:
        """Upsert `changes` (one row per key), merging them with existing rows using `aggregates`."""

        def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(updates_df).groupBy(*self.keys).agg(*aggregates)
            )

        self._rewrite(changes, merge, load)

    def delete(self, condition: Column) -> None:
        """Delete the rows for which `condition` is true."""

        def drop_matching_rows(existing_df: DataFrame, _: DataFrame) -> DataFrame:
            return existing_df.filter(~condition.eqNullSafe(True))

        self._replace_partitions(
            self.read().filter(condition), drop_matching_rows, load=None
        )

    def version(self) -> str | None:
        """Return the name of the last committed load, or None if there is none."""
        return next(map(load_name, reversed(self._loads.paths())), None)

    def superseded(self) -> list[str]:
        """Return stale partition directories, which can be deleted once no reader is using them."""
        latest_loads = self._newest_loads()
        return [
            f"{load}/{part}"
            for part, load in self._parts()
            if latest_loads[part] != load
        ]

    def _parts(self) -> Iterator[tuple[str, str]]:
        for load in self._loads.paths():
            yield from (
                (part, load) for part in Location(self.spark, load).names(f"{_PART}=")
            )

    def _newest_loads(self) -> dict[str, str]:
        """Map each partition directory name to the path of the load with its current rows."""
        return dict(self._parts())

    def _rewrite(
        self, changes: DataFrame, merge: _MergeFunction, load: str | None
    ) -> None:
        if self.version() is None:
            self._write(self._conform(changes), load)
            return
        with cached(self._conform(changes)) as updates_df:
            self._replace_partitions(updates_df, merge, load)

    def _replace_partitions(
        self, changes: DataFrame, merge: _MergeFunction, load: str | None
    ) -> None:
        latest_loads = self._newest_loads()
        partition_ids = changes.select(self._partition).distinct().collect()
        affected_parts = {f"{_PART}={part}" for (part,) in partition_ids}
        existing_df = self._scan(
            [
                f"{latest_loads[part]}/{part}"
                for part in affected_parts & latest_loads.keys()
            ]
        )
        if affected_parts and self._write(
            merge(existing_df, changes), load, affected_parts
        ):
            self._loads.retire(
                {
                    path
                    for part, path in latest_loads.items()
                    if part not in affected_parts
                }
            )

    def _write(
        self, df: DataFrame, load: str | None, replaced_parts: Collection[str] = ()
    ) -> bool:
        df = df.select(*self.schema.names, self._partition)
        if self._partitioned:
            df = df.hint("rebalance", _PART)

        def write_load(path: str) -> None:
            df.write.mode("append").partitionBy(_PART).parquet(path)
            # If all rows of a partition were deleted, supersede it with an empty directory.
            folder = Location(self.spark, path)
            for part in set(replaced_parts).difference(folder.names()):
                (folder / part).make_folder()

        return self._loads.add(load, write_load)
