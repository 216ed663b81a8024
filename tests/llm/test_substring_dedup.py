"""Substring deduplication checked against a brute-force set of all n-grams on synthetic texts."""

import random

import pytest
from pyspark.sql.functions import lit

from kerbline.llm.substring_dedup import remove_duplicate_substrings
from tests.helpers import assert_rows
from tests.llm import plain


@pytest.mark.parametrize("min_words", [1, 6, 13])
def test_finds_duplicate_passages_at_every_offset_and_length(spark, min_words):
    rng = random.Random(min_words)
    source_words = plain.generate_text(0, 80).split()
    docs = [
        (1_000, None),
        (1_001, ""),
        (1_002, " \t\n"),
        (1_003, "la " * 60),
        (-4, "la " * 13),
    ]
    for doc_id in range(120):
        start = rng.randrange(60)
        length = rng.randrange(10, 20)
        passage = rng.choice([" ", "\n", " \t"]).join(
            source_words[start : start + length]
        )
        prefix = plain.generate_text(doc_id + 1, doc_id % 9, 50)
        suffix = plain.generate_text(-doc_id, 30, 2)
        docs.append(
            (doc_id * 7 % 120, f"{prefix} é\u00a0{doc_id % 2} {passage} {suffix}")
        )

    expected = plain.deduplicate_words(docs, min_words)
    actual = remove_duplicate_substrings(
        plain.make_docs_df(spark, docs), min_words, chunk_bytes=4_000
    ).collect()
    assert {row.doc_id: plain.words(row.text) for row in actual} == expected
    for row in actual:
        num_removed = sum(span.end - span.start for span in row.spans)
        assert row.n_words - num_removed == len(expected[row.doc_id])


def test_removes_maximal_spans_and_handles_edge_case_rows(spark):
    long_text = plain.generate_text(1, 30_000)
    other_text = plain.generate_text(2, 13)
    short_excerpt = " ".join(long_text.split()[50:62])
    docs = [
        (1, long_text),
        (2, f"Intro,\n{long_text}\n\tand  end"),
        (3, short_excerpt),
        (4, other_text),
        (4, other_text),
        (None, other_text),
        (5, None),
    ]
    conflicting_columns = {name: lit("x") for name in ("chunk", "spans", "n_words")}
    assert_rows(
        remove_duplicate_substrings(
            plain.make_docs_df(spark, docs).withColumns(conflicting_columns)
        ),
        [
            (1, long_text, 30_000, []),
            (2, "Intro,\nand  end", 30_003, [(1, 30_001)]),
            (3, short_excerpt, 12, []),
            (4, other_text, 13, []),
            (4, other_text, 13, []),
            (None, "", 13, [(0, 13)]),
            (5, None, 0, []),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_duplicate_substrings(plain.make_docs_df(spark, [])), [])
