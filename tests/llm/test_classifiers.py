"""Tests for the quality and toxicity classifiers on synthetic texts. The insults are fictional."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from kerbline.llm import learning, quality_classifier, toxicity
from tests.helpers import assert_rows
from tests.llm import plain

SCHEDULE = learning.TrainingConfig(part_examples=400, sweeps=2, epochs=8)


def create_labelled_df(spark, examples):
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def accuracy(model, examples) -> float:
    return np.mean(
        [(model.score_text(text.encode()) >= 0.5) == label for text, label in examples]
    )


def test_factorization_machine_learns_interactions_that_linear_model_cannot(spark):
    rng, examples = random.Random(0), []
    for n in range(1_000):
        is_insult = rng.random() < 0.5
        is_group = rng.random() < 0.5
        phrase = f"{'blorgs' if is_group else 'printers'} are {'useless' if is_insult else 'people'}"
        examples.append(
            (
                f"{phrase} {plain.generate_text(n, 3, vocabulary=30)}",
                int(is_insult == is_group),
            )
        )
    docs = create_labelled_df(spark, examples[:800])
    fm_model = toxicity.fit(
        docs, docs, toxicity.ToxicityConfig(buckets=4_096), SCHEDULE
    )
    linear_model = toxicity.fit(
        docs, docs, toxicity.ToxicityConfig(buckets=4_096, factors=0), SCHEDULE
    )
    assert accuracy(fm_model, examples[800:]) > 0.97
    assert accuracy(linear_model, examples[800:]) < 0.8


def test_detects_toxicity_at_end_of_long_text(spark):
    insults = "You SNARK, you grumkin!"
    labels = [int(n % 8 == 0) for n in range(400)]
    texts = [
        f"{plain.generate_text(n, 80)} {insults * label}"
        for n, label in enumerate(labels)
    ]
    docs = create_labelled_df(spark, zip(texts, labels))
    model = toxicity.fit(docs, docs, schedule=SCHEDULE)
    long_text = plain.generate_text(-1_000, 50_000)
    clean_rows = [(1, long_text), (None, "hello"), (2, None), (3, ""), (3, "")]
    input_df = plain.make_docs_df(
        spark, [*clean_rows, (4, f"{long_text} {insults}"), (None, insults)]
    )
    result = model.drop_toxic(input_df.withColumn("score", lit(1.0)))
    assert_rows(result, [(*row, 1.0) for row in clean_rows])


def test_quality_model_learns_word_order_and_repetition_with_sparse_weights(spark):
    def make_example(n: int) -> tuple[str, int]:
        endings = [
            ("fine day", 1),
            ("day fine", 0),
            ("fine day", 1),
            (f"new{n} " * 6, 0),
        ]
        ending, label = endings[n % 4]
        return f"{plain.generate_text(n, 10, vocabulary=200)} {ending}", label

    docs = create_labelled_df(spark, map(make_example, range(800)))
    optimizer = quality_classifier.FtrlOptimizer(l1=0.5)
    model = quality_classifier.fit(docs, docs, updates=optimizer, schedule=SCHEDULE)
    assert accuracy(model, map(make_example, range(800, 1_000))) > 0.97
    assert np.count_nonzero(model.weights) < 500
    refitted = quality_classifier.fit(
        docs.repartition(3), docs, updates=optimizer, schedule=SCHEDULE
    )
    assert refitted.weights == pytest.approx(model.weights)


def test_first_ftrl_update_matches_closed_form():
    optimizer = quality_classifier.FtrlOptimizer(rate=1, smoothing=1, l1=0.2, l2=1)
    state = optimizer.step(np.zeros((2, 2)), np.array([2.0, 0.2]), label=1)
    assert state == pytest.approx(np.array([[-1, 1], [-0.1, 0.01]]))
    assert optimizer.weights(state) == pytest.approx([0.8 / 3, 0])


@pytest.mark.parametrize(
    ("learner", "prior"), [(quality_classifier, 0.5), (toxicity, 0.12)]
)
def test_scores_default_to_prior_without_usable_labels(spark, learner, prior):
    rows = [
        (1, None, None),
        (2, "", 7),
        (None, "a", 1),
        (None, "a", 1),
        (3, "b " * 99_999, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = learner.fit(docs, docs, schedule=learning.TrainingConfig(sweeps=1))
    scores = [
        row.score
        for row in model.with_score(docs.withColumn("score", lit("x"))).collect()
    ]
    assert scores == pytest.approx([prior] * len(rows), abs=0.01)


def test_label_sample_is_bounded_and_deduplicated(spark):
    labels = spark.range(3_000).selectExpr(
        "id % 1000 AS doc_id", "CAST(id < 1000 AS INT) AS label"
    )
    sample = learning.sample_labels(
        labels, labels.where("doc_id >= 500"), 50
    ).toPandas()
    assert sample.doc_id.nunique() == len(sample) == 50
    assert sample.doc_id.min() >= 500 and sample.label.all()
