"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and every pair of terms in a text contributes the
dot product of their vectors. This captures interactions that a linear model cannot, such as an
insult being toxic alongside a mention of a group but not alongside a mention of a machine.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, log, when

from kerbline.llm import learning
from kerbline.llm.words import distinct, hash_words, apply_text_udf

THRESHOLD = 0.5

# Terms are runs of letters and digits. All other characters are replaced with spaces.
_SEPARATORS = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
)
_FOREIGN_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
# Initial intercept in log-odds, so an untrained model treats texts as non-toxic.
_PRIOR_MARGIN = -2.0
# Pseudo-count of non-toxic words that smooths the marked-term density of very short texts.
_PRIOR_WORDS = 50


@dataclass(frozen=True)
class ToxicityConfig:
    """Hyperparameters for the factorization machine and its AdaGrad optimizer.

    Terms are hashed into `buckets` feature slots. Up to `max_marked` terms get a dedicated slot if
    they are `min_lift` times as common in toxic texts, with a G-test of at least `min_evidence`.
    """

    buckets: int = 1 << 16
    factors: int = 8
    max_marked: int = 1 << 13
    min_lift: float = 20.0
    min_evidence: float = 12.0
    rate: float = 0.3
    l2: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class HashedTerms:
    """Featurizer that encodes a text's lowercased terms as a sparse vector.

    The values of `marked` (high-lift) terms are independent of text length. All other terms are
    L2-normalized together, so thousands of harmless words can't outweigh a few insults. The density
    of marked terms is also a feature, which lets them share what is learned about each other.
    """

    buckets: int
    marked: np.ndarray

    @property
    def slots(self) -> int:
        return self.buckets + len(self.marked) + 2

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return feature indices and values. The last two are the density and the intercept."""
        terms, counts = _count_terms(text)
        positions = np.searchsorted(self.marked, terms)
        is_marked = np.searchsorted(self.marked, terms, side="right") > positions
        bucket_ids = distinct(terms[~is_marked] % self.buckets)
        indices = [
            bucket_ids,
            self.buckets + positions[is_marked],
            [self.slots - 2, self.slots - 1],
        ]
        l2_scale = max(len(bucket_ids), 1) ** -0.5
        marked_pct = 100 * counts[is_marked].sum() / (counts.sum() + _PRIOR_WORDS)
        dense_values = [2 * np.log1p(marked_pct), 1]
        values = [
            np.full(len(bucket_ids), l2_scale),
            1 + np.log(counts[is_marked]),
            dense_values,
        ]
        return np.concatenate(indices), np.concatenate(values, dtype=np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine, with its size bounded by `ToxicityConfig`.

    `parameters` has one row per feature slot: the linear weight followed by the latent vector.
    """

    features: HashedTerms
    parameters: np.ndarray

    def score_text(self, text: bytes) -> float:
        indices, values = self.features(text)
        return float(
            learning.sigmoid(_margin_and_gradient(self.parameters[indices], values)[0])
        )

    def with_score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score` column, the probability of label 1, without a shuffle.

        Texts are never truncated. Null or empty texts are scored on the intercept alone. Scoring is
        deterministic, other columns pass through, and empty input produces empty output.
        """
        return docs.withColumn("score", apply_text_udf(self.score_text, pa.float64()))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, unchanged."""
        return docs.filter(apply_text_udf(self.score_text, pa.float64()) < threshold)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityConfig = ToxicityConfig(),
    schedule: learning.TrainingConfig = learning.TrainingConfig(),
) -> ToxicityModel:
    """Train a model on at most `schedule.max_examples` of `docs` and `labels` (`doc_id`, `label`).

    Null IDs and labels are ignored, and duplicate documents are not deduplicated. With no training
    examples, texts score about 0.12.
    """
    params_per_slot = 1 + config.factors

    def adagrad_step(state: np.ndarray, values: np.ndarray, label: int) -> np.ndarray:
        parameters = state[:, :params_per_slot]
        sum_squared_grads = state[:, params_per_slot:]
        margin, margin_gradient = _margin_and_gradient(parameters, values)
        gradient = float(learning.sigmoid(margin) - label) * margin_gradient
        gradient[:, 1:] += config.l2 * parameters[:, 1:]
        sum_squared_grads += gradient * gradient
        parameters -= config.rate * gradient / np.sqrt(sum_squared_grads + 1)
        return state

    with learning.cache_shuffled_examples(docs, labels, schedule) as examples:
        marked_terms, initial_weights = _select_high_lift_terms(examples, config)
        featurizer = HashedTerms(config.buckets, marked_terms)
        state = np.zeros((featurizer.slots, 2 * params_per_slot), np.float32)
        rng = np.random.default_rng(config.seed)
        state[:, 1:params_per_slot] = rng.normal(
            0, 0.02, (featurizer.slots, config.factors)
        )
        # Warm-start from counts: parameter averaging converges slowly for terms in few partitions.
        state[config.buckets : -2, 0] = initial_weights
        state[-1, 0] = _PRIOR_MARGIN
        state = learning.train(examples, state, featurizer, adagrad_step, schedule)
    return ToxicityModel(featurizer, state[:, :params_per_slot].copy())


def _margin_and_gradient(
    parameters: np.ndarray, values: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log-odds and its gradient, summing pairwise interactions in linear time."""
    scaled = parameters * values[:, None]
    total = scaled.sum(axis=0)
    sum_of_others = total - scaled
    margin = total[0] + 0.5 * (scaled[:, 1:] * sum_of_others[:, 1:]).sum()
    sum_of_others[:, 0] = 1
    return float(margin), sum_of_others * values[:, None]


def _count_terms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    if not text.isascii():
        text = _FOREIGN_SEPARATOR.sub(
            " ", text.decode(errors="replace").lower()
        ).encode()
    terms = text.lower().translate(_SEPARATORS).split()
    return np.unique(hash_words(terms).view(np.int64), return_counts=True)


def _select_high_lift_terms(
    examples: DataFrame, config: ToxicityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the high-lift terms and their initial weights.

    Each weight is half the term's log lift, shrunk towards zero when its significance is low.
    """

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [_count_terms(text.as_py())[0] for text in batch["text"]]
            terms = pa.array(terms, pa.list_(pa.int64()))
            yield pa.record_batch({"terms": terms, "label": batch["label"]})

    num_docs, num_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    doc_freq = col("texts")
    toxic_freq = col("hits")
    g_statistic = 2 * (
        _log_likelihood(toxic_freq, doc_freq)
        + _log_likelihood(num_toxic - toxic_freq, num_docs - doc_freq)
        - _log_likelihood(lit(num_toxic), lit(num_docs))
    )
    lift = (
        (toxic_freq + 1)
        / (doc_freq - toxic_freq + 1)
        * (num_docs - num_toxic)
        / max(num_toxic, 1)
    )
    weight = log(lift) / 2 * (1 - config.min_evidence / g_statistic)
    top_terms = (
        examples.mapInArrow(extract_terms, "terms array<long>, label int")
        .select(explode("terms").alias("term"), "label")
        .groupBy("term")
        .agg(count("*").alias("texts"), F.sum("label").alias("hits"))
        .filter(
            toxic_freq * (num_docs - num_toxic)
            > config.min_lift * (doc_freq - toxic_freq) * num_toxic
        )
        .filter(g_statistic >= config.min_evidence)
        .orderBy(g_statistic.desc(), "term")
        .limit(config.max_marked)
        .select("term", weight.alias("weight"))
        .toArrow()
        .sort_by("term")
    )
    return top_terms["term"].to_numpy(), top_terms["weight"].to_numpy()


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of `successes` in `trials` at the observed rate."""
    summands = [
        when(n > 0, n * log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    ]
    return summands[0] + summands[1]
