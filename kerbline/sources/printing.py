"""Console and text file sinks that write untruncated rows as JSON Lines."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from kerbline.sources.tables import SegmentedLoadDirectory

_LINES_PER_FETCH = 50_000


def format_rows(rows: DataFrame) -> DataFrame:
    """Serialize all columns as JSON. NaN and infinities are quoted, and line breaks are escaped."""
    return rows.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("line")
    )


def print_rows(rows: DataFrame, load: str | None = None) -> None:
    """Print all rows in id order, fetching one partition at a time to the driver.

    All output goes through one process, so high-volume jobs should use a `TextFolder` or disable
    printing. Not idempotent: a retried `load` is printed again.
    """
    num_partitions = max(1, math.ceil(rows.count() / _LINES_PER_FETCH))
    sorted_df = rows.repartitionByRange(num_partitions, "id").sortWithinPartitions("id")
    for (line,) in format_rows(sorted_df).toLocalIterator():
        print(line)


class TextFolder:
    """A sink that writes the `print_rows` format to files from the executors, once per load."""

    def __init__(self, spark: SparkSession, path: str):
        self._loads = SegmentedLoadDirectory(spark, path)
        self._loads.root.make_folder()

    def __call__(self, rows: DataFrame, load: str | None = None) -> None:
        self._loads.add(load, format_rows(rows).write.mode("append").text)

    def read(self, schema: StructType) -> DataFrame:
        """Read back all written rows, parsing them with `schema`."""
        reader = self._loads.root.spark.read.schema(schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.json(self._loads.root.path, mode="FAILFAST")
