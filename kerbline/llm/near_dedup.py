"""Near-duplicate detection with bottom-k sketches (Broder, 1997; Cohen and Kaplan, 2007).

A document's sketch holds the k lowest values of one hash function over its word shingles.

1. Documents with identical shingle sets are deduplicated.
2. An inverted index on the sketch values finds sketches that overlap enough. Since similar
   sketches share many values, each is indexed only under its rarer ones (prefix filtering), so
   common phrases don't create long posting lists. Overlapping sketches form candidate groups.
3. Within a candidate group, pairs are filtered by the similarity estimated from their union sketch.
4. The remaining pairs are verified with the exact Jaccard similarity of their shingles.

A sketch can't distinguish a similarity of 0.7 from 0.8, so all pages of one template form one large
candidate group with few matches. Step 2 is repeated on its members with their full hash sets,
which splits the group without losing a match and avoids an all-pairs comparison.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from kerbline.llm.linking import Matcher, find_similarity_components
from kerbline.llm.words import distinct, hash_ngrams, hash_words, apply_text_udf
from kerbline.operators.joins import broadcast_if_small, skew_aware_join
from kerbline.sources.scratch import compact_partitions, materialize, workspace

_BITMAP_BITS = 512
_MAX_PARITY_BITS = 1 << 14
_EMPTY_HASH = np.iinfo(np.int64).max
_SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("digest", pa.binary()),
        ("sketch", pa.list_(pa.int64())),
        ("outline", pa.binary()),
    ]
)


@dataclass(frozen=True)
class Settings:
    """Settings for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `threshold`. With sketches of `sketch_size` values, the false negative rate is at most
    `miss_rate` for a pair exactly at the threshold, and far lower for more similar pairs. Each task
    compares two blocks. A block holds about `block_docs` documents, or fewer if they reach
    `block_shingles` shingles in total.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-6
    block_docs: int = 512
    block_shingles: int = 1 << 18


def find_duplicates(docs: DataFrame, config: Settings = Settings()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the lowest id in the document's connected component of matches, and that
    document is `kept`. ASCII letters are lowercased, and texts are not truncated. A text shorter
    than a shingle forms a single shingle. A null or blank text has no shingles and matches nothing.
    A row with a null id also matches nothing and is kept. Rows that share an id count as one
    document and combine their matches. Other columns are ignored, and empty input returns no rows.
    """
    sketcher = _Sketcher(config)
    docs = docs.select(col("doc_id").cast("long"), "text")
    with workspace(docs.sparkSession) as store:
        sketches = docs.select(
            "doc_id", apply_text_udf(sketcher.describe, _SKETCH_TYPE).alias("of")
        )
        sketches = store(sketches.select("doc_id", "of.*"))
        is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        sketch_aggs = [
            first(name).alias(name) for name in _SKETCH_TYPE.names if name != "digest"
        ]
        sets = sketches.filter(is_matchable).groupBy("digest")
        sets = store(
            sets.agg(F.min("doc_id").alias("id"), count("*").alias("n"), *sketch_aggs)
        )

        components = _SimilaritySearch(config, sketcher, store).components(sets, docs)
        clusters = sets.join(components, "id", "left")
        clusters = clusters.select(
            "digest", "n", coalesce("component", "id").alias("component_id")
        )
        rows = sketches.select("doc_id", "n_shingles", "digest")
        singletons = rows.filter(~is_matchable).withColumn(
            "component_id", col("doc_id")
        )
        rows = skew_aware_join(
            rows.filter(is_matchable), store(compact_partitions(clusters)), "digest"
        ).drop("n")
        is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
        rows = rows.unionByName(singletons).select(
            "doc_id", "n_shingles", "component_id", is_kept
        )
        return materialize(compact_partitions(rows))


def drop_duplicates(docs: DataFrame, config: Settings = Settings()) -> DataFrame:
    """Return the rows of `docs` that `find_duplicates` marks as kept, unchanged.

    Among rows that share an id, the one whose text sorts last is kept.
    """
    id_stats = find_duplicates(docs, config).groupBy("doc_id")
    id_stats = id_stats.agg(F.min("kept").alias("kept"), count("*").alias("n"))
    affected_ids = materialize(
        compact_partitions(id_stats.filter(~col("kept") | (col("n") > 1)))
    )
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    result = rows.join(
        broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "left_anti"
    )
    result = result.select("row")
    if not affected_ids.filter("kept").isEmpty():
        rows_by_id = rows.join(
            affected_ids.filter("kept"), "doc_id", "left_semi"
        ).groupBy("doc_id")
        result = result.union(
            rows_by_id.agg(max_by("row", struct("text"))).drop("doc_id")
        )
    return result.select("row.*")


@dataclass(frozen=True)
class _SimilaritySearch:
    """Candidate generation and verification. `store` materializes the intermediate tables."""

    settings: Settings
    sketcher: "_Sketcher"
    store: Callable[[DataFrame], DataFrame]

    def components(self, sets: DataFrame, docs: DataFrame) -> DataFrame:
        """Return each `id` in `sets` connected to a lower id, with the lowest as `component`."""
        min_overlap = least(self.least_overlap(), lit(self.sketcher.least_shared))
        postings = self.inverted_lists(sets, min_overlap)
        candidates = self.neighbourhoods(postings, sets, self.sketcher.overlapping)
        texts = self.store(
            docs.select(
                col("doc_id").alias("id"), col("text").cast("binary").alias("payload")
            )
            .filter(col("payload").isNotNull())
            .join(broadcast_if_small(candidates.select("id")), "id", "left_semi")
        )
        return find_similarity_components(
            candidates, texts, self.sketcher.similar, partial(self.split, texts)
        )

    def split(self, texts: DataFrame, ids: DataFrame) -> DataFrame:
        """Rebuild the candidate groups for `ids` from their full shingle sets.

        Applies a positional filter: a pair's overlap is at most the `rank` of its rarest shared
        value. A set is dropped from a posting list if that overlap is too low even for the smallest
        set in the list. Posting lists with identical members are then deduplicated.
        """
        texts = texts.join(broadcast_if_small(ids), "id", "left_semi").toDF(
            "id", "text"
        )
        sets = texts.select(
            "id", apply_text_udf(self.sketcher.describe_whole, _SKETCH_TYPE).alias("of")
        )
        sets = self.store(sets.select("id", "of.*"))
        postings = self.store(self.inverted_lists(sets, self.least_overlap()))
        group_stats = postings.groupBy("group").agg(
            count("*").alias("n"),
            F.min("size").alias("partner"),
            bit_xor(xxhash64("id")).alias("members"),
        )
        group_stats = self.store(compact_partitions(group_stats.filter(col("n") > 1)))
        union_size = col("size") + col("partner") - col("rank")
        postings = (
            skew_aware_join(postings, group_stats, "group")
            .filter(self.sketcher.reaches(col("rank").cast("long"), union_size))
            .select(col("members").alias("group"), "id", "size")
            .distinct()
        )
        return self.neighbourhoods(postings, sets, self.sketcher.differing_little)

    def least_overlap(self) -> Column:
        """Return the minimum number of shingles a set of this `size` shares with any match."""
        return ceil(col("size") * self.sketcher.above / self.sketcher.below)

    def inverted_lists(self, sets: DataFrame, min_overlap: Column) -> DataFrame:
        """Build a prefix-filtered inverted index from shared hash values (`group`) to `id`.

        If two sketches share `min_overlap` values, the rarest of those lies outside the
        `min_overlap` - 1 most frequent values of either sketch, which therefore need no postings.
        `rank` starts at the most frequent value.
        """
        version = F.hash("digest").alias("version")
        size = col("n_shingles").alias("size")
        postings = sets.select("id", version, size, explode("sketch").alias("group"))
        counts = (
            postings.groupBy("group").agg(count("*").alias("n")).filter(col("n") > 1)
        )
        frequency_window = Window.partitionBy("id", "version").orderBy(
            desc("n"), "group"
        )
        return (
            skew_aware_join(postings, self.store(compact_partitions(counts)), "group")
            .withColumn("rank", row_number().over(frequency_window))
            .filter(col("rank") >= min_overlap)
            .select("group", "id", "size", "rank")
        )

    def neighbourhoods(
        self, postings: DataFrame, sets: DataFrame, matcher_factory: Callable
    ) -> DataFrame:
        """Materialize candidate groups by linking posting list members whose signatures match."""
        doc_load = lit(1 / self.settings.block_docs)
        postings = self.store(
            compact_partitions(
                postings.select("group", "id", "size", doc_load.alias("load"))
            )
        )
        components = find_similarity_components(
            postings,
            sets.select("id", col("outline").alias("payload")),
            matcher_factory,
        )
        ids = explode(array("id", "component")).alias("id")
        members = components.select(col("component").alias("group"), ids).distinct()
        members = members.join(sets.select("id", col("n_shingles").alias("size")), "id")
        load = greatest(col("size") / self.settings.block_shingles, doc_load)
        return self.store(compact_partitions(members.withColumn("load", load)))


class _Sketcher:
    """Computes document sketches and builds the matchers that compare them."""

    def __init__(self, config: Settings):
        self.width = config.shingle_words
        self.size = config.sketch_size
        self.above, self.below = Fraction(str(config.threshold)).as_integer_ratio()
        p, k = config.threshold, config.sketch_size
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        # Minimum number of shared values in a full union sketch for a pair to remain a candidate.
        self.least_shared = max(
            1, sum(prob <= config.miss_rate for prob in binomial_cdf)
        )

    def hashes(self, words: list[bytes]) -> np.ndarray:
        """Return the sorted hashes of the distinct shingles."""
        shingles = hash_ngrams(hash_words(words), min(self.width, len(words)) or 1)
        return distinct(shingles.view(np.int64))

    def needed(self, n_shingles: np.ndarray) -> np.ndarray:
        """Return the minimum number of sketch values a document must share with a match."""
        return np.minimum(-(-n_shingles * self.above // self.below), self.least_shared)

    def reaches(
        self, numerator: np.ndarray | Column, denominator: np.ndarray | Column
    ) -> np.ndarray | Column:
        return numerator * self.below >= denominator * self.above

    def of_like_size(
        self, sizes: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        query_size = sizes[query]
        candidate_sizes = sizes[candidates]
        return candidates[
            self.reaches(
                np.minimum(query_size, candidate_sizes),
                np.maximum(query_size, candidate_sizes),
            )
        ]

    def describe(self, text: bytes) -> tuple:
        """Compute the `_SKETCH_TYPE` fields for a text.

        `outline` is a signature made of the set size and a bitmap of the sketch.
        """
        hashes = self.hashes(text.lower().split())
        sketch = hashes[: self.size].copy()
        bitmap = np.bincount(sketch % _BITMAP_BITS, minlength=_BITMAP_BITS) > 0
        return (
            len(hashes),
            _digest_hashes(hashes),
            sketch,
            _encode_bitmap_signature(hashes, bitmap),
        )

    def describe_whole(self, text: bytes) -> tuple:
        """Like `describe`, but keep every hash and use a parity signature of the full set."""
        hashes = self.hashes(text.lower().split())
        return (
            len(hashes),
            _digest_hashes(hashes),
            hashes,
            _build_parity_signature(hashes),
        )

    def overlapping(self, signatures: Sequence[bytes]) -> Matcher:
        """Build a matcher that filters on an upper bound of the sketch overlap.

        Each bit set in only one of two bitmaps implies a value that the sketches don't share.
        """
        matrix = np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), -1
        )
        sizes = matrix[:, 0].astype(np.int64)
        bitmaps = matrix[:, 1:]
        max_unshared = np.minimum(sizes, self.size) - self.needed(sizes)

        def match(query: int, candidates: np.ndarray) -> np.ndarray:
            distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[query]).sum(
                axis=1, dtype=np.int64
            )
            candidates = candidates[
                distances <= max_unshared[candidates] + max_unshared[query]
            ]
            return (
                self.of_like_size(sizes, query, candidates)
                if len(candidates)
                else candidates
            )

        return match

    def differing_little(self, signatures: Sequence[bytes]) -> Matcher:
        """Build a matcher that filters on an upper bound of the full sets' Jaccard similarity.

        Shared values cancel out when two parity bitmaps are XORed.
        """
        rows = [np.frombuffer(signature, np.uint64) for signature in signatures]
        sizes = np.array([row[0] for row in rows], np.int64)
        widths = np.array([len(row) - 1 for row in rows])

        @cache
        def fold_bitmaps(width: int) -> np.ndarray:
            bitmaps = np.zeros((len(rows), width), np.uint64)
            for i in np.flatnonzero(widths >= width):
                bitmaps[i] = np.bitwise_xor.reduce(rows[i][1:].reshape(-1, width))
            return bitmaps

        def match(query: int, candidates: np.ndarray) -> np.ndarray:
            candidates = self.of_like_size(sizes, query, candidates)
            bitmaps = fold_bitmaps(widths[candidates].min(initial=widths[query]))
            distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[query]).sum(
                axis=1, dtype=np.int64
            )
            total_sizes = sizes[candidates] + sizes[query]
            return candidates[
                self.reaches(total_sizes - distances, total_sizes + distances)
            ]

        return match

    def shared_in_union(
        self, sketch: np.ndarray, candidate_sketches: np.ndarray
    ) -> np.ndarray:
        """Count how many of the k lowest values of each pair's union are in both sketches."""
        merged = np.sort(
            np.hstack(
                [np.broadcast_to(sketch, candidate_sketches.shape), candidate_sketches]
            ),
            axis=1,
        )
        is_shared = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != _EMPTY_HASH)
        rank = np.arange(1, merged.shape[1]) - is_shared.cumsum(axis=1)
        return (is_shared & (rank < self.size)).sum(axis=1)

    def similar(self, texts: Sequence[bytes]) -> Matcher:
        """Build a matcher that filters on the union sketch, then checks exact Jaccard similarity."""
        sketches = np.full((len(texts), self.size), _EMPTY_HASH)
        shingle_ids: dict[tuple, int] = {}
        sets, signatures = [], []
        for sketch, text in zip(sketches, texts):
            words = text.lower().split()
            hashes = self.hashes(words)
            sketch[: len(hashes)] = hashes[: self.size]
            signatures.append(_build_parity_signature(hashes))
            shingles = zip(
                *(words[offset:] for offset in range(min(self.width, len(words))))
            )
            sets.append(
                {
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in shingles
                }
            )
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlap = self.needed(sizes)
        parity_filter = self.differing_little(signatures)

        def match(query: int, candidates: np.ndarray) -> np.ndarray:
            candidates = self.of_like_size(sizes, query, candidates)
            sketch_overlap = self.shared_in_union(sketches[query], sketches[candidates])
            candidates = candidates[
                sketch_overlap
                >= np.maximum(min_overlap[candidates], max(min_overlap[query], 1))
            ]
            candidates = parity_filter(query, candidates)
            overlap = np.array(
                [
                    len(sets[query] & sets[candidate])
                    for candidate in candidates.tolist()
                ],
                int,
            )
            return candidates[
                self.reaches(overlap, sizes[query] + sizes[candidates] - overlap)
            ]

        return match


def _digest_hashes(hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashes.tobytes())


def _encode_bitmap_signature(hashes: np.ndarray, bitmap: np.ndarray) -> bytes:
    return np.int64(len(hashes)).tobytes() + np.packbits(bitmap).tobytes()


def _build_parity_signature(hashes: np.ndarray) -> bytes:
    """Build a signature in which each hash toggles one bit.

    Widths are powers of two, so a bitmap can be XOR-folded to any narrower width.
    """
    num_bits = min(max(2 << len(hashes).bit_length(), _BITMAP_BITS), _MAX_PARITY_BITS)
    return _encode_bitmap_signature(
        hashes, np.bincount(hashes % num_bits, minlength=num_bits) % 2 > 0
    )
