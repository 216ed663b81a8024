"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes the Spark session, the previous stage's output and the corpus directory. The first
four stages filter rows without modifying them, and the last adds `shard` and `slot`. Text is never
truncated, extra columns of any name pass through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm import corpus, decontamination, mixing, near_dedup, sharding, toxicity
from kerbline.llm.queries import NUM_SHARDS
from kerbline.session import build_session
from kerbline.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the `labels` table and drop documents classified as toxic.

    Null text is scored as an empty string, and duplicate rows get the same prediction.
    """
    return toxicity.fit(
        docs, corpus.load_training_labels(spark, sf_dir, "toxic")
    ).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID.

    Rows with no words or a null ID are always kept.
    """
    return near_dedup.drop_duplicates(
        docs, near_dedup.Settings(shingle_words=5, threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a `benchmark` item. Rows with null text are kept."""
    return decontamination.drop_contaminated(
        docs, corpus.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target proportions. A null source or language forms its own group."""
    return mixing.sample(docs, mixing.default_mixing_config())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and `slot`, overwriting those columns if they exist."""
    return sharding.assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Empty input produces empty output.

    Each stage's output is materialized in the shared checkpoint directory for the next stage.
    """
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder, which gets a subfolder per shard")
    args = parser.parse_args()
    sharding.write_shards(
        run(build_session("corpus pipeline"), args.corpus), args.output
    )


if __name__ == "__main__":
    main()
