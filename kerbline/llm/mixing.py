"""Sampling a corpus so that its tokens meet target shares along several dimensions at once.

Documents are summed into cells, one per combination of source, language, topic or whatever else
is to be balanced. Iterative proportional fitting (Deming and Stephan, 1940) scales the cells to
each dimension's targets in turn, until all hold together. A cell's fitted tokens over its actual
tokens is the probability with which its documents are sampled.

No document is repeated, so probabilities stop at 1, and other cells make up the shortfall where
they can. Everything is DataFrame operations, and the documents are never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    regexp_count,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from kerbline.llm import topics
from kerbline.llm.sampling import uniform
from kerbline.llm.words import WORD_PATTERN
from kerbline.operators.joins import skew_aware_join
from kerbline.sources.scratch import materialize

_ITERATIONS_PER_JOB = 5
_CELLS_PER_TASK = 1_000_000
# Where a target is out of reach, its cells' rates would otherwise grow without end.
_MAX_RATE = 1e12


@dataclass(frozen=True)
class WeightedTarget:
    """The listed values divide their tokens by these weights. Others keep the share they have."""

    weights: Mapping[str, float]

    def pull(self, value: Column, tokens: Column) -> Column:
        listed = [
            when(value == name, float(weight)) for name, weight in self.weights.items()
        ]
        return coalesce(*listed, lit(None).cast("double"))


@dataclass(frozen=True)
class PowerScaledTarget:
    """Shares follow the tokens to this power: 1 leaves them as they are, 0 makes them equal."""

    exponent: float

    def pull(self, value: Column, tokens: Column) -> Column:
        return F.pow(tokens, self.exponent)


@dataclass(frozen=True)
class Dimension:
    name: str
    value: Column
    target: WeightedTarget | PowerScaledTarget


@dataclass(frozen=True)
class MixingConfig:
    """What to balance, how to count a document's `tokens`, and the share of them to `keep`.

    Fitting ends after `max_sweeps`, or once no probability moves by more than `tolerance`.
    """

    dimensions: Sequence[Dimension]
    tokens: Column
    keep: float = 0.5
    seed: int = 0
    max_sweeps: int = 50
    tolerance: float = 1e-3


def default_mixing_config() -> MixingConfig:
    """Half of the words, with large sources and topics toned down and English held to a half."""
    languages = WeightedTarget({"en": 0.5, "de": 0.17, "fr": 0.18, "es": 0.15})
    dimensions = (
        Dimension("source", col("source"), PowerScaledTarget(0.5)),
        Dimension("lang", col("lang"), languages),
        Dimension("topic", topics.topic(col("text")), PowerScaledTarget(0.9)),
    )
    return MixingConfig(dimensions, tokens=regexp_count("text", lit(WORD_PATTERN)))


def draw(docs: DataFrame, recipe: MixingConfig) -> DataFrame:
    """For each row `doc_id`, its dimensions, `n_tokens`, its `probability` and `sampled`.

    Null is a value of its own in every dimension, and a null text has no tokens. The draw follows
    from the seed, `doc_id` and `text`, so repeated rows share it. Texts count whole, however long.
    Other columns are ignored, and an empty table gives no rows.
    """
    decided = _flag_sampled(docs, recipe)
    return decided.select(
        "row.doc_id", "values.*", "n_tokens", "probability", "sampled"
    )


def sample(docs: DataFrame, recipe: MixingConfig) -> DataFrame:
    """The rows of `docs`, unchanged, that `draw` marks as sampled."""
    return _flag_sampled(docs, recipe).filter("sampled").select("row.*")


def calibrate_sampling_rates(docs: DataFrame, recipe: MixingConfig) -> DataFrame:
    """For each `cell`, its `values`, its `n` documents, their `tokens` and their `probability`."""
    cells = _annotate_documents(docs, recipe).groupBy("values")
    cells = materialize(
        cells.agg(count("*").alias("n"), F.sum("n_tokens").alias("tokens"))
    )
    # A cell table that fits one task is raked there, without a shuffle for every step.
    parts = cells.count() // _CELLS_PER_TASK + 1
    cells = _with_token_targets(cells.coalesce(parts), recipe).withColumn(
        "rate", lit(recipe.keep)
    )
    probability = least("rate", lit(1.0))

    for done in range(0, recipe.max_sweeps, _ITERATIONS_PER_JOB):
        for _ in range(min(_ITERATIONS_PER_JOB, recipe.max_sweeps - done)):
            cells = cells.withColumn("before", probability)
            for number in range(len(recipe.dimensions)):
                reached = F.sum(col("tokens") * probability).over(
                    _dimension_window(number)
                )
                factor = coalesce(try_divide(col("targets")[number], reached), lit(1.0))
                cells = cells.withColumn(
                    "rate", least(col("rate") * factor, lit(_MAX_RATE))
                )
        cells = materialize(cells).coalesce(parts)
        if cells.filter(
            F.abs(probability - col("before")) > recipe.tolerance
        ).isEmpty():
            break
    return cells.select(
        _cell(), "values", "n", "tokens", probability.alias("probability")
    )


def _annotate_documents(docs: DataFrame, recipe: MixingConfig) -> DataFrame:
    values = struct(
        *[dimension.value.alias(dimension.name) for dimension in recipe.dimensions]
    )
    tokens = coalesce(recipe.tokens, lit(0)).cast("long")
    # Made by a generator, the values are computed once, not again in each expression on them.
    once = explode(array(values)).alias("values")
    return docs.select(struct("*").alias("row"), once, tokens.alias("n_tokens"))


def _cell() -> Column:
    return xxhash64(to_json("values")).alias("cell")


def _dimension_window(number: int) -> Window:
    return Window.partitionBy(f"value_{number}")


def _with_token_targets(cells: DataFrame, recipe: MixingConfig) -> DataFrame:
    """Add `targets`: for each dimension, the tokens to keep of the value that the cell has."""
    tokens, targets = col("tokens"), []
    for number, dimension in enumerate(recipe.dimensions):
        held = col(f"held_{number}")
        cells = cells.withColumn(f"value_{number}", col("values")[dimension.name])
        cells = cells.withColumn(
            f"held_{number}", F.sum(tokens).over(_dimension_window(number))
        )
        pull = when(held > 0, dimension.target.pull(col(f"value_{number}"), held))
        steered, all_pull = cells.agg(
            F.sum(when(pull.isNotNull(), tokens)),
            F.sum(pull * try_divide(tokens, held)),
        ).first()
        targets.append(
            recipe.keep * coalesce(pull * (steered or 0) / (all_pull or 1), held)
        )
    return cells.withColumn("targets", array(*targets))


def _flag_sampled(docs: DataFrame, recipe: MixingConfig) -> DataFrame:
    cells = calibrate_sampling_rates(docs, recipe).select("cell", "n", "probability")
    rows = skew_aware_join(
        _annotate_documents(docs, recipe).select("*", _cell()), cells, "cell"
    )
    chance = uniform(f"mixing {recipe.seed}", "row.doc_id", "row.text")
    return rows.withColumn("sampled", chance < col("probability"))
