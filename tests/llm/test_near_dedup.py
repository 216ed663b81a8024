"""Near-duplicate classes against a comparison of all pairs. All texts are made up."""

import random

import numpy as np
from pyspark.sql.functions import lit

from kerbline.llm import linking, near_dedup
from kerbline.llm.components import components
from kerbline.llm.linking import find_similarity_components
from tests.helpers import assert_rows
from tests.llm import plain


def test_components_of_a_chain_a_hub_and_loose_pairs(spark, monkeypatch):
    monkeypatch.setattr("kerbline.llm.components._LINKS_PER_SALT", 10)
    chooser = random.Random(0)
    chain = chooser.sample(range(100), 24)
    links = [
        *zip(chain, chain[1:]),
        *((200, n) for n in range(150, 260)),
        (300, 301),
        (301, 300),
    ]
    lowest = plain.connected_components(
        {node for link in links for node in link}, links
    )
    found = components(spark.createDataFrame([*links, (400, 400)], "a long, b long"))
    assert_rows(found, [(node, root) for node, root in lowest.items() if node != root])


def test_a_group_far_larger_than_a_block_loses_no_link(spark):
    def neighbours(payloads):
        assert len(payloads) < 80
        values = np.array([int(payload) for payload in payloads])
        return lambda one, others: others[abs(values[others] - values[one]) <= 1]

    values = dict(
        enumerate([500] * 200 + [501, 502, 503, *range(0, 200, 5), 1, 6, 7, 96])
    )
    members = [(9, n, 1, 0.05) for n in values]
    members = spark.createDataFrame(members, ["group", "id", "size", "load"])
    payloads = spark.createDataFrame(
        [(n, b"%d" % v) for n, v in values.items()], ["id", "payload"]
    )
    links = [(a, b) for a in values for b in values if abs(values[a] - values[b]) <= 1]
    expected = [
        (n, root)
        for n, root in plain.connected_components(values, links).items()
        if n != root
    ]
    assert_rows(find_similarity_components(members, payloads, neighbours), expected)


def test_classes_are_those_of_all_pairs(spark):
    family = plain.generate_text(1, 120)
    footer = plain.generate_text(2, 60)
    texts = [plain.mutate_text(family, n, n % 15) for n in range(90)]
    texts += [f"{plain.generate_text(n, 12)} {footer}" for n in range(100, 130)]
    texts += [plain.generate_text(n, 1 + n % 12, vocabulary=3) for n in range(60)]
    texts += [
        plain.generate_text(3, 20_000),
        plain.mutate_text(plain.generate_text(3, 20_000), 0, 900),
    ]
    texts += [family] * 20 + [
        family.upper(),
        "a b c d e",
        "a b c d e f",
        "É",
        "é",
        None,
        "",
        " ",
    ]
    docs = list(zip(random.Random(0).sample(range(-50, 1_000), len(texts)), texts))
    settings = near_dedup.Settings(shingle_words=2, block_docs=20)
    found = near_dedup.find_duplicates(plain.make_docs_df(spark, docs), settings)
    assert_rows(found, plain.duplicate_clusters(docs, 2))


def test_pages_of_one_template_are_not_all_compared_with_each_other(spark, monkeypatch):
    seated, span_tiles = [], linking._span_tiles

    def counting(seats, payloads, matcher):
        seated.append(seats.count() if matcher.__name__ == "similar" else 0)
        return span_tiles(seats, payloads, matcher)

    monkeypatch.setattr(linking, "_span_tiles", counting)
    template = plain.generate_text(1, 210)
    texts = [
        f"{template} {plain.generate_text(n, 30 + n % 40, vocabulary=300)}"
        for n in range(2, 800)
    ]
    texts += [
        template,
        *(plain.mutate_text(text, n, n % 18) for n, text in enumerate(texts[:60])),
    ]
    docs = list(enumerate(texts))
    settings = near_dedup.Settings(shingle_words=2, block_docs=40)
    found = near_dedup.find_duplicates(plain.make_docs_df(spark, docs), settings)
    assert_rows(found, plain.duplicate_clusters(docs, 2))
    assert len(docs) < sum(seated) < 4 * len(docs)


def test_one_row_of_each_class_stays_with_all_its_columns(spark):
    text = plain.generate_text(1, 200)
    other = plain.generate_text(2, 200)
    stay = [
        (1, text),
        (3, other),
        (None, text),
        (None, text),
        (5, None),
        (6, None),
        (7, ""),
    ]
    docs = [
        *stay,
        (2, plain.mutate_text(text, 0, 2)),
        (3, other),
        (4, other),
        (4, other),
    ]
    clashing = {name: lit("x") for name in ("kept", "row", "id", "n")}
    left = near_dedup.drop_duplicates(
        plain.make_docs_df(spark, docs).withColumns(clashing)
    )
    assert_rows(left, [(*doc, *"xxxx") for doc in stay])
