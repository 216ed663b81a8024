"""Quality filtering on document statistics, using two fixed rules followed by boosted trees.

The trees have monotonic constraints: regardless of label noise, more repetition, symbols, capitals
or exclamation marks never raise a document's score, and a higher word count never lowers it.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, greatest, lit

from kerbline.llm import learning, monotone_trees
from kerbline.llm.words import coverage_mask, hash_ngrams, hash_words, apply_text_udf

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_COUNTED_CHARACTERS = {
    "n_symbols": list(b"#*$%&|<>"),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
    "n_exclamations": list(b"!"),
}
# Bytes that start a word character: anything but whitespace and UTF-8 continuation bytes.
_WORD_CHARACTERS = [
    byte for byte in range(256) if byte >> 6 != 2 and not bytes([byte]).isspace()
]

STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoed_words",
    *_COUNTED_CHARACTERS,
)


@dataclass(frozen=True)
class FeatureSpec:
    """A statistic or a ratio of two statistics, with the direction of its monotonic constraint."""

    statistic: str
    per: str | None
    direction: int

    def column(self) -> Column:
        return col(self.statistic) / (greatest(self.per, lit(1)) if self.per else 1)


FEATURES = (
    FeatureSpec("n_words", None, 1),
    FeatureSpec("word_chars", "n_words", 0),
    FeatureSpec("n_words", "n_lines", 0),
    FeatureSpec("n_digits", "word_chars", 0),
    FeatureSpec("n_symbols", "word_chars", -1),
    FeatureSpec("n_capitals", "word_chars", -1),
    FeatureSpec("n_exclamations", "n_words", -1),
    FeatureSpec("n_dup_lines", "n_lines", -1),
    FeatureSpec("n_repeat_words", "n_words", -1),
    FeatureSpec("n_echoed_words", "n_words", -1),
)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `STATISTICS` of the full text for each row, all 0 for a null text.

    `word_chars` counts the characters in words. `n_lines` counts non-blank lines, and `n_dup_lines`
    those that duplicate an earlier line. `n_repeat_words` counts the words in five-word windows
    that occur more than once, and `n_echoed_words` the words equal to the previous word. Null and
    duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    counts = apply_text_udf(
        _count_text_statistics, pa.struct([(name, pa.int64()) for name in STATISTICS])
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


@dataclass(frozen=True)
class QualityRules:
    features: tuple[FeatureSpec, ...]
    trees: monotone_trees.MonotoneEnsemble

    def with_verdict(self, stats_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add or replace `base_failed`, `score` and `kept` in `compute_text_statistics` output.

        A document fails the fixed rules if it is too short or too repetitive. Otherwise it is kept
        if its score from the trees is at least `threshold`.
        """

        @arrow_udf("double")
        def predict_probability(*columns: pa.Array) -> pa.Array:
            return pa.array(self.trees.probability(np.column_stack(columns)))

        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        quality_columns = {
            "base_failed": (n_words < MIN_WORDS)
            | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
            "score": predict_probability(
                *[feature.column() for feature in self.features]
            ),
        }
        is_kept = ~col("base_failed") & (col("score") >= threshold)
        return stats_df.withColumns(quality_columns).withColumn("kept", is_kept)


def fit(
    stats_df: DataFrame,
    labels: DataFrame,
    features: tuple[FeatureSpec, ...] = FEATURES,
    boosting_config: monotone_trees.BoostingConfig = monotone_trees.BoostingConfig(),
    max_examples: int = 50_000,
) -> QualityRules:
    """Train the trees on at most `max_examples` rows of `compute_text_statistics` output.

    `labels` has `doc_id` and `label`, where 1 is good. Only the sampled features are collected to
    the driver. Null ids and labels are ignored, and a duplicate id counts once. With no training
    examples, the trees reject nothing.
    """
    examples = (
        stats_df.select(
            "doc_id", array(*[feature.column() for feature in features]).alias("row")
        )
        .join(learning.sample_labels(labels, stats_df, max_examples), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("row").alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        examples["row"].combine_chunks().flatten().to_numpy().reshape(-1, len(features))
    )
    constraints = [feature.direction for feature in features]
    trees = monotone_trees.fit(
        feature_matrix, examples["label"].to_numpy(), constraints, boosting_config
    )
    return QualityRules(features, trees)


def _count_text_statistics(text: bytes) -> dict[str, int]:
    words = hash_words(text.split())
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ngrams = hash_ngrams(words, REPEAT_WINDOW)
    _, inverse, ngram_counts = np.unique(
        ngrams, return_inverse=True, return_counts=True
    )
    repeat_starts = np.flatnonzero(ngram_counts[inverse] > 1)
    return {
        "n_words": len(words),
        "word_chars": byte_counts[_WORD_CHARACTERS].sum(),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": coverage_mask(repeat_starts, REPEAT_WINDOW, len(words)).sum(),
        "n_echoed_words": (words[1:] == words[:-1]).sum(),
        **{
            name: byte_counts[byte_values].sum()
            for name, byte_values in _COUNTED_CHARACTERS.items()
        },
    }
