"""Queries that run each operator on the full tables of a corpus and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
)

from kerbline.llm import (
    corpus,
    decontamination,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    sharding,
    substring_dedup,
    toxicity,
    url_filter,
)
from kerbline.llm.words import WORD_PATTERN
from kerbline.sources.scratch import materialize

NUM_SHARDS = 8
QUALITY_THRESHOLD = 0.3


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability and whether it is in the balanced sample."""
    return mixing.draw(
        corpus.read(spark, data_dir, "documents"), mixing.default_mixing_config()
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its shuffled text.

    `law` is `rows`: shards are balanced by row count, so adding one would require a full reshuffle.
    """
    return sharding.assign_shards(
        corpus.read(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        (octet_length(_text_or_empty()).cast("long") + 1).alias("size"),
        crc32(_text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = corpus.read(spark, data_dir, "documents")
    model = quality_classifier.fit(
        docs, corpus.load_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(model.with_score(docs), QUALITY_THRESHOLD)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate spans removed from each document and a digest of its remaining words."""
    deduped = substring_dedup.remove_duplicate_substrings(
        corpus.read(spark, data_dir, "documents"), min_words=13
    )
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    remaining_text = array_join(
        regexp_extract_all(_text_or_empty(), lit(WORD_PATTERN), 0), " "
    )
    digest = sha2(remaining_text, 256).alias("kept_sha256")
    return deduped.select(
        "doc_id", "n_words", n_removed.alias("n_removed"), digest, "spans"
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the curated list and rules mined from seed-word labels."""
    pages = corpus.read(spark, data_dir, "pages")
    mined_rules = url_filter.mine_rules(url_filter.generate_weak_labels(pages))
    return url_filter.classify_urls(
        pages, url_filter.create_curated_rules(spark), mined_rules
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = corpus.read(spark, data_dir, "documents")
    model = toxicity.fit(docs, corpus.load_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(model.with_score(docs), toxicity.THRESHOLD)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and boosted trees."""
    stats_df = materialize(
        quality_rules.compute_text_statistics(corpus.read(spark, data_dir, "documents"))
    )
    rules = quality_rules.fit(
        stats_df, corpus.load_training_labels(spark, data_dir, "quality")
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return rules.with_verdict(stats_df).select(
        "doc_id", *stat_columns, "base_failed", "kept", "score"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, and where."""
    docs, benchmark = (
        corpus.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a Jaccard threshold of 0.8."""
    config = near_dedup.Settings(shingle_words=2, threshold=0.8)
    return near_dedup.find_duplicates(corpus.read(spark, data_dir, "documents"), config)


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", predicted
    )
