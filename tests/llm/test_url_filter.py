"""Tests for curated and mined URL rules. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from kerbline.llm import url_filter
from tests.helpers import assert_rows


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, set[str], bool]]:
    """Return (url, tokens, blocked) tuples. `free` is blocked only in combination with `spins`."""
    rng, labeled_urls = random.Random(0), []
    for n in range(600):
        host = rng.choice(["free", "news", "shop", "casino"])
        path_segment = rng.choice(["spins", "books", "maps"])
        query_key = rng.choice("abc")
        blocked = (
            host == "casino" and n % 25 > 0 or (host, path_segment) == ("free", "spins")
        )
        tokens = {
            f"host:{host}",
            "host:test",
            f"path:{path_segment}",
            f"query:{query_key}",
        }
        labeled_urls.append(
            (f"https://{host}.test/{path_segment}/{n}?{query_key}=1", tokens, blocked)
        )
    return labeled_urls


@pytest.fixture(scope="module")
def mined(spark, examples):
    rows = [(url, blocked) for url, _, blocked in examples] + [
        ("http://casino.test", None)
    ]
    return url_filter.mine_rules(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )


def mine_minimal_rules(examples, least: int = 2) -> list[tuple]:
    total_counts = Counter()
    blocked_counts = Counter()
    for _, tokens, blocked in examples:
        itemsets = [
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(sorted(tokens), size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    candidates = [
        itemset
        for itemset, n in blocked_counts.items()
        if n >= least and n / total_counts[itemset] >= 0.9
    ]
    minimal = [
        itemset
        for itemset in candidates
        if not any(set(other) < set(itemset) for other in candidates)
    ]
    return [
        (
            list(s),
            blocked_counts[s] / total_counts[s],
            blocked_counts[s] / len(examples),
        )
        for s in minimal
    ]


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(
    examples, mined
):
    expected = mine_minimal_rules(examples)
    assert ["host:free", "path:spins"] in [tokens for tokens, *_ in expected]
    assert_rows(mined.select("tokens", "confidence", "support"), expected)


def test_mines_all_rules_from_long_urls(spark):
    rng, examples = random.Random(1), []
    for n in range(300):
        words = rng.sample(ascii_lowercase[:20], 14 if n % 2 else 8)
        blocked = {"a", "b", "c"} <= set(words) or {"d", "e"} <= set(words)
        words += [f"x{letter}" for letter in ascii_lowercase[:12]] * (blocked and n % 2)
        tokens = {"host:test", *(f"path:{word}" for word in words)}
        examples.append((f"http://test/{'/'.join(words)}", tokens, blocked))
    urls_df = spark.createDataFrame(
        [example[::2] for example in examples], ["url", "blocked"]
    )
    rules_df = url_filter.mine_rules(urls_df, url_filter.RuleMiningConfig(min_urls=30))
    expected = mine_minimal_rules(examples, least=30)
    assert ["path:a", "path:b", "path:c"] in [tokens for tokens, *_ in expected]
    assert sorted(
        rules_df.select("tokens", "confidence", "support").collect()
    ) == sorted(expected)


def test_skewed_page_rows_are_preserved_and_spread_across_partitions(spark, mined):
    pages_df = spark.range(200_001).select(
        lit(1).alias("page_id"), lit("x://casino").alias("url")
    )
    classified_df = url_filter.classify_urls(
        pages_df, url_filter.create_curated_rules(spark), mined
    )
    partition_counts_df = (
        classified_df.filter("verdict = 'block'").groupBy(spark_partition_id()).count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 200_001 and max_partition_rows < 0.6 * total_rows


def test_longest_curated_rule_takes_precedence_over_mined_rules(spark, mined):
    long_host = "a." * 5_000 + "com"
    cases = {
        "http://Casino.COM/x": ("casino.com", "/x", "com/", "allow"),
        "http://m.example.com/en/a?b#c": (
            "m.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://net/es/http://a.com/": ("net", "/es/http://a.com/", "net/es/", "block"),
        "http://É.net/ES/": ("É.net", "/ES/", None, "allow"),
        "http://casino.com?/": ("casino.com", "", None, "block"),
        "http://free.org/old/Spins": ("free.org", "/old/Spins", None, "block"),
        "http://spins.org/free": ("spins.org", "/free", None, "allow"),
        f"http://{long_host}/": (long_host, "/", "com/", "allow"),
        "casino.org/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (None, None), (None, None)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string").withColumn(
        "host", lit(1)
    )
    classified_df = url_filter.classify_urls(
        pages_df, url_filter.create_curated_rules(spark), mined
    )
    assert_rows(
        classified_df.drop("mined_rule"),
        [(page_id, *cases[url]) for page_id, url in rows],
    )
