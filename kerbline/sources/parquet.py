"""Readers and writers for plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline import schemas

_BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read the columns of `schema` from files or directories, without schema inference."""
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from a data directory."""
    return read_parquet(spark, schemas.TABLES[name], table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a message log, repartitioning it if it has too few splits to decode in parallel."""
    messages = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    needs_repartition = 2 * messages.rdd.getNumPartitions() < num_cores
    return messages.repartition(num_cores, "seq") if needs_repartition else messages


def stream_parquet(
    spark: SparkSession,
    schema: StructType,
    path: str,
    max_batch_files: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, oldest file first.

    Micro-batches are limited to `max_batch_files`, or by default sized for a few tasks per core.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_batch_files is not None:
        return reader.option("maxFilesPerTrigger", max_batch_files).parquet(path)
    max_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table `name` directly from a data directory, with no ordering guarantee."""
    # The file stream source only accepts a single file if its path is a glob pattern.
    return stream_parquet(
        spark, schemas.TABLES[name], table_path(data_dir, f"{{{name}}}")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fails if `path` already exists."""
    df.write.parquet(path)
    return read_parquet(df.sparkSession, df.schema, path)
