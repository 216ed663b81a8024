"""Document quality scoring with logistic regression on hashed word n-grams.

The weights are learned with FTRL-Proximal (McMahan et al., 2013), whose L1 term keeps most of them
at exactly zero. Scoring takes a sparse dot product of a text's n-gram features and the weights.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline.llm import learning
from kerbline.llm.words import hash_ngrams, hash_words, apply_text_udf

# A token is a word or a run of punctuation.
_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
# Placeholder hash for a token equal to the previous one, so all such repeats share one feature.
_DITTO = 1


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes word n-grams of 1 to `max_words` words into `buckets` feature indices."""

    buckets: int = 1 << 18
    max_words: int = 2

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and the square roots of their relative frequencies.

        The last index is the intercept.
        """
        words = hash_words(_TOKEN.findall(text))
        words[1:][words[1:] == words[:-1]] = _DITTO
        ngrams = np.concatenate(
            [hash_ngrams(words, n + 1) for n in range(self.max_words)]
        )
        indices, counts = np.unique(
            (ngrams % self.buckets).astype(np.int32), return_counts=True
        )
        values = np.sqrt(counts / max(len(ngrams), 1))
        return np.append(indices, self.buckets), np.append(values, 1).astype(np.float32)


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularised-leader optimizer with per-coordinate learning rates.

    Each feature's state is its adjusted sum of gradients (`z` in the paper) and its sum of squared
    gradients (`n`).
    """

    rate: float = 2.0
    smoothing: float = 0.5
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state.T
        denominator = (self.smoothing + np.sqrt(n)) / self.rate + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / denominator

    def step(self, state: np.ndarray, values: np.ndarray, label: int) -> np.ndarray:
        z, n = state.T
        weights = self.weights(state)
        gradient = (learning.sigmoid(weights @ values) - label) * values
        new_n = n + gradient * gradient
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.rate
        return np.column_stack([z + gradient - sigma * weights, new_n])


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per feature index, so `features.buckets` fixes its size."""

    features: HashedNgrams
    weights: np.ndarray

    def score_text(self, text: bytes) -> float:
        indices, values = self.features(text)
        return float(learning.sigmoid(float(self.weights[indices] @ values)))

    def with_score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability of label 1, without a shuffle.

        Texts are not truncated. A null or empty text is scored on the intercept alone. Identical
        texts get the same score, other columns pass through, and empty input returns no rows.
        """
        return docs.withColumn("score", apply_text_udf(self.score_text, pa.float64()))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    updates: FtrlOptimizer = FtrlOptimizer(),
    schedule: learning.TrainingConfig = learning.TrainingConfig(),
) -> QualityModel:
    """Train on at most `schedule.max_examples` of `docs`, using `labels` (`doc_id`, `label`).

    Null ids and labels are ignored, and each copy of a duplicate document counts as an example.
    With no training examples, every score is 0.5.
    """
    state = np.zeros((features.buckets + 1, 2), np.float32)
    with learning.cache_shuffled_examples(docs, labels, schedule) as examples:
        state = learning.train(examples, state, features, updates.step, schedule)
    return QualityModel(features, updates.weights(state))
