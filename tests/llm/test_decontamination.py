"""Tests for benchmark decontamination against a brute-force window scan, on synthetic texts."""

import math
import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from kerbline.llm import decontamination
from tests.helpers import assert_rows
from tests.llm import plain

TEMPLATE = "which of the following statements is true of"
BENCHMARK_ITEMS = [
    (n, f"{TEMPLATE} {plain.generate_text(n, 6 + 20 * n)}?") for n in range(6)
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def shingles(text: str | None) -> list[tuple]:
    return plain.ngrams(re.findall(r"[^\W_]+", (text or "").lower()), 5)


def max_window_similarity(text: str | None, item: str) -> float:
    item_freq = Counter(
        shingle
        for _, item_text in BENCHMARK_ITEMS
        for shingle in set(shingles(item_text))
    )

    def total_weight(bag: Counter) -> int:
        return sum(
            math.ceil(100 / (1 + math.log(item_freq[s] or 1))) * n
            for s, n in bag.items()
        )

    doc_shingles = shingles(text)
    item_bag = Counter(shingles(item))
    window_bags = map(
        Counter, plain.ngrams(doc_shingles, item_bag.total()) or [doc_shingles]
    )
    return max(
        total_weight(bag & item_bag) / total_weight(bag | item_bag)
        for bag in window_bags
    )


def test_hamming_index_finds_all_fingerprints_within_radius(spark):
    rng = random.Random(0)
    items = [(n, 1, rng.getrandbits(64)) for n in range(10)]
    windows = [
        (
            n,
            1,
            items[n % 10][2] ^ sum(1 << bit for bit in rng.sample(range(64), n % 18)),
        )
        for n in range(360)
    ]

    def make_df(rows, id_column):
        signed_rows = [(n, size, bits - (bits >> 63 << 64)) for n, size, bits in rows]
        return spark.createDataFrame(
            signed_rows, f"{id_column} long, size int, fingerprint long"
        )

    index = decontamination.build_hamming_index(
        make_df(items, "item"), radius=14, blocks=5
    )
    result = decontamination.join_within_radius(
        make_df(windows, "window"), index, radius=14, blocks=5
    )
    pairs = [(w, i, (a ^ b).bit_count()) for w, _, a in windows for i, _, b in items]
    assert_rows(
        result.select("window", "item", "distance"), [p for p in pairs if p[2] <= 14]
    )


def test_flags_windows_that_meet_similarity_threshold(spark):
    def pad_passage(passage: str, prefix_words: int = 40) -> str:
        return f"{plain.generate_text(50, prefix_words)}\n{passage} {plain.generate_text(51, 25)}"

    longest_item = BENCHMARK_ITEMS[5][1]
    texts = [pad_passage(item) for _, item in BENCHMARK_ITEMS] + [
        pad_passage(longest_item.upper().replace(" ", ",\n"), prefix_words=3_000),
        pad_passage(plain.mutate_text(longest_item, 1, 1)),
        pad_passage(plain.mutate_text(longest_item, 1, 8)),
        pad_passage(longest_item[: len(longest_item) // 2]),
        pad_passage(f"{BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[1][1]}"),
        pad_passage(TEMPLATE),
        longest_item.rsplit(" ", 4)[0],
        "",
        None,
    ]
    items = benchmark(
        spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], (7, None), (8, "w1 w2")]
    )
    result = decontamination.flag_contaminated(
        plain.make_docs_df(spark, enumerate(texts)), items
    ).collect()

    similarities = {
        (doc_id, item_id): max_window_similarity(text, item)
        for doc_id, text in enumerate(texts)
        for item_id, item in BENCHMARK_ITEMS
    }
    leaks = {(row.doc_id, leak.item_id): leak for row in result for leak in row.leaks}
    assert {pair: leak.similarity for pair, leak in leaks.items()} == {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }
    assert tuple(leaks[0, 0]) == (0, 40, 14, 0, 1.0)
    assert sorted(row.doc_id for row in result if not row.contaminated) == [
        8,
        9,
        11,
        13,
        14,
    ]


def test_drops_contaminated_rows_by_text_regardless_of_doc_id(spark):
    leaked_text = f"{plain.generate_text(9, 50_000)} {BENCHMARK_ITEMS[2][1]}"
    clean_text = plain.generate_text(9, 50)
    clean_rows = [
        (1, clean_text),
        (None, clean_text),
        (3, None),
        (4, clean_text),
        (4, clean_text),
    ]
    docs = plain.make_docs_df(
        spark,
        [
            *clean_rows,
            (1, leaked_text),
            (None, leaked_text),
            (2, leaked_text),
            (2, leaked_text),
        ],
    )
    docs = docs.withColumns({name: lit("x") for name in ("doc", "row", "size")})
    result = decontamination.drop_contaminated(
        docs, benchmark(spark, [(None, BENCHMARK_ITEMS[2][1])])
    )
    assert_rows(result, [(*doc, *"xxx") for doc in clean_rows])
