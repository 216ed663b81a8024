"""Naive reference implementations of the operators, and synthetic document generators."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

Docs = Iterable[tuple[int | None, str | None]]


def make_docs_df(spark: SparkSession, docs: Docs) -> DataFrame:
    return spark.createDataFrame(list(docs), "doc_id long, text string")


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a reproducible text of `num_words` random synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_changes):
        tokens[index] = f"x{seed}y{index}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def deduplicate_words(docs: Docs, width: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(docs):
        doc_ngrams = ngrams(words(text), width)
        dropped = {
            i + n
            for i, ngram in enumerate(doc_ngrams)
            if ngram in seen
            for n in range(width)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words(text)) if i not in dropped
        ]
        seen.update(doc_ngrams)
    return deduplicated


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(ngrams(tokens, min(width, len(tokens)))) if tokens else set()


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def duplicate_clusters(docs: Docs, width: int) -> list[tuple[int, int, int, bool]]:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in docs}

    def is_similar(a: set, b: set) -> bool:
        if 5 * min(len(a), len(b)) < 4 * max(len(a), len(b), 1):
            return False
        return 9 * len(a & b) >= 4 * (len(a) + len(b))

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    cluster_ids = connected_components(shingles, edges)
    return [
        (doc, len(shingles[doc]), cluster_ids[doc], cluster_ids[doc] == doc)
        for doc in shingles
    ]


def quality_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    five_grams = ngrams(tokens, 5)
    counts = Counter(five_grams)
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(
            {
                i + n
                for i, ngram in enumerate(five_grams)
                if counts[ngram] > 1
                for n in range(5)
            }
        ),
    )


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_regex = rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", re.compile(assignment_regex, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    )
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]
