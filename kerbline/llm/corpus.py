"""Corpus table readers and the train/holdout split for labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from kerbline.sources.parquet import table_path

NUM_FOLDS = 5


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set reserved for model evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Return `doc_id` and `label` (from `label_col`) for documents outside the holdout set."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))
