"""Benchmark decontamination using SimHash over item-sized sliding windows.

1. Tokenize benchmark items and documents into lowercase word shingles. Shingles are IDF-weighted
   across items, so shared question templates contribute little.
2. Compute a 64-bit weighted SimHash (Charikar, 2002) for each item-sized window.
   Out-of-vocabulary shingles do not affect the fingerprint, and windows with too many of them to
   reach the similarity threshold are pruned.
3. Generate candidates with multi-index hashing (Norouzi, Punjani and Fleet, 2012). Fingerprints are
   split into blocks, and any two within the Hamming radius nearly match in at least one block, so
   equi-joins on the blocks find every such pair.
4. Verify each candidate with the exact weighted Jaccard similarity of the window and the item.

The pipeline uses only DataFrame operations. Documents are scanned in place, and only shingles
that also occur in the benchmark are shuffled.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kerbline.operators.joins import broadcast_if_small, get_shuffle_partitions
from kerbline.sources.scratch import materialize, workspace

FINGERPRINT_BITS = 64

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Weight of a shingle that occurs in at most one item. Integer weights keep the sums exact.
_MAX_TERM_WEIGHT = 100
_WINDOW_KEYS = ("doc", "size", "start")


@dataclass(frozen=True)
class DecontaminationConfig:
    """Matching parameters for benchmark decontamination.

    A leak is a window within Hamming distance `radius` of an item, with a similarity of at least
    `threshold`. A verbatim copy has distance 0, and a match at the default threshold about 7. The
    number of `blocks` affects only the search cost, not the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 14
    blocks: int = 5


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the benchmark `leaks` for each input row.

    `benchmark` has columns `item_id` and `text`. Each leak holds the `item_id` and its best-matching
    window: `first_word`, `n_words`, Hamming `distance` and `similarity`. Ties go to the earliest
    window.

    Matching ignores case, punctuation and whitespace, and texts are not truncated. A text or item
    that is null or shorter than one shingle never matches. Each row is evaluated on its own text,
    even if its ID is null or duplicated. Other columns are ignored. Empty `docs` yields no rows,
    and an empty benchmark yields no leaks.
    """
    leaks_by_doc = _find_leaks(docs, benchmark, config)
    flagged = docs.select("doc_id", _doc_key()).join(leaks_by_doc, "doc", "left")
    is_contaminated = col("leaks").isNotNull().alias("contaminated")
    return flagged.select(
        "doc_id", is_contaminated, coalesce("leaks", array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows of `docs` that `flag_contaminated` does not flag, unchanged."""
    contaminated_keys = broadcast_if_small(
        _find_leaks(docs, benchmark, config).select("doc")
    )
    keyed_docs = docs.select(_doc_key(), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "doc", "left_anti").select("row.*")


def compute_simhash(terms: DataFrame, *keys: str) -> DataFrame:
    """Compute a SimHash per key as the bitwise majority of `term` hashes, weighted by `weight`."""
    bit_exprs = (
        f"if(2 * sum(bit_get(term, {bit}) * weight) > sum(weight), shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    return terms.groupBy(*keys).agg(expr(" | ".join(bit_exprs)).alias("fingerprint"))


def build_hamming_index(items: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Index rows by (`block`, `bits`) so any fingerprint within `radius` matches at least one key."""
    block_width = -(-FINGERPRINT_BITS // blocks)
    flip_masks = [
        sum(1 << bit for bit in flipped_bits)
        for num_flips in range(radius // blocks + 1)
        for flipped_bits in combinations(range(block_width), num_flips)
    ]
    return (
        _explode_blocks(items, blocks)
        .withColumn("flip", explode(lit(flip_masks)))
        .withColumn("bits", col("bits").bitwiseXOR(col("flip")))
        .withColumnRenamed("fingerprint", "indexed")
        .drop("flip")
    )


def join_within_radius(
    windows: DataFrame, index: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Join windows to indexed rows of the same `size` with Hamming `distance` at most `radius`."""
    return (
        _explode_blocks(windows, blocks)
        .join(index, ["size", "block", "bits"])
        .withColumn(
            "distance", bit_count(col("fingerprint").bitwiseXOR(col("indexed")))
        )
        .filter(col("distance") <= radius)
        .drop("block", "bits", "fingerprint", "indexed")
        .distinct()
    )


def _explode_blocks(df: DataFrame, blocks: int) -> DataFrame:
    boundaries = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_values = [
        shiftrightunsigned(
            shiftleft("fingerprint", low), FINGERPRINT_BITS - (high - low)
        )
        for low, high in zip(boundaries, boundaries[1:])
    ]
    return df.select("*", posexplode(array(*block_values)).alias("block", "bits"))


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return a materialized DataFrame with the `leaks` of each contaminated `doc`."""
    with workspace(docs.sparkSession) as store:
        items = benchmark.select("item_id", "text").distinct()
        items = items.withColumn("item", xxhash64("item_id", "text"))
        item_shingles = _explode_shingles(
            items, config.shingle_words
        ).withColumnRenamed("length", "size")
        vocabulary = broadcast_if_small(store(_build_vocabulary(item_shingles)))
        item_terms = item_shingles.join(vocabulary, "shingle").groupBy(
            "item", "item_id", "size", "term"
        )
        item_terms = store(item_terms.agg(F.sum("weight").alias("weight")))
        item_weights = item_terms.groupBy("item", "item_id").agg(
            F.sum("weight").alias("item_weight")
        )
        index = compute_simhash(item_terms, "item", "size")
        index = broadcast_if_small(
            store(build_hamming_index(index, config.radius, config.blocks))
        )

        doc_shingles = _explode_shingles(
            docs.select(_doc_key(), "text"), config.shingle_words
        )
        matches = store(
            _match_benchmark_shingles(doc_shingles, vocabulary, config.threshold)
        )
        window_terms = _extract_window_terms(
            matches.repartition(get_shuffle_partitions(docs), "doc")
        )
        candidates = join_within_radius(
            compute_simhash(window_terms, *_WINDOW_KEYS),
            index,
            config.radius,
            config.blocks,
        )
        scored = _with_weighted_jaccard(
            candidates, window_terms, item_terms, item_weights
        )

        best_window = F.max(
            struct("similarity", -col("start"), "start", "size", "distance")
        )
        leak = struct(
            "item_id",
            col("best.start").alias("first_word"),
            (col("best.size") + config.shingle_words - 1).alias("n_words"),
            "best.distance",
            "best.similarity",
        )
        return materialize(
            scored.filter(col("similarity") >= config.threshold)
            .groupBy("doc", "item_id")
            .agg(best_window.alias("best"))
            .groupBy("doc")
            .agg(sort_array(collect_list(leak)).alias("leaks"))
        )


def _doc_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("version")).alias("doc")


def _explode_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode `text` into one row per `shingle`, with its `position` and the count as `length`."""
    shingle = concat_ws(" ", *[col("words")[col("position") + n] for n in range(width)])
    positions = when(col("length") > 0, sequence(lit(0), col("length") - 1))
    return (
        df.withColumn("words", regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
        .withColumn("length", F.size("words") - width + 1)
        .withColumn("position", explode(positions))
        .withColumn("shingle", shingle)
        .drop("text", "words")
    )


def _build_vocabulary(item_shingles: DataFrame) -> DataFrame:
    """Return each benchmark shingle with its hash, weight and the sizes of items containing it."""
    weight = ceil(_MAX_TERM_WEIGHT / (1 + log(count("*")))).cast("int")
    return (
        item_shingles.select("shingle", "item", "size")
        .distinct()
        .groupBy("shingle")
        .agg(weight.alias("weight"), collect_set("size").alias("sizes"))
        .withColumn("term", xxhash64("shingle"))
    )


def _match_benchmark_shingles(
    shingles: DataFrame, vocabulary: DataFrame, threshold: float
) -> DataFrame:
    """Per document and item size, collect the shingles found in items of that size as `marks`.

    Unmatched shingles have the maximum weight, so the fraction of matched shingles in a window is
    an upper bound on its similarity. A window with fewer than `needed` matches cannot be a leak.
    """
    window_size = least("size", "length")
    matches = sort_array(collect_set(struct("position", "term", "weight")))
    return (
        shingles.join(vocabulary, "shingle")
        .withColumn("size", explode("sizes"))
        .groupBy("doc", "size", "length")
        .agg(matches.alias("marks"))
        .withColumn(
            "needed", greatest(floor(window_size * threshold), lit(1)).cast("int")
        )
        .filter(F.size("marks") >= col("needed"))
    )


def _extract_window_terms(matches: DataFrame) -> DataFrame:
    """Return the matched terms of every window with at least `needed` matches.

    A document shorter than the item size is treated as a single window.
    """
    first_index, size = col("first"), col("size")

    def get_position(index: Column) -> Column:
        return get("marks", index)["position"]

    # Find the starts of windows whose first match is `first_index` and that cover `needed` matches.
    min_covering_start = get_position(first_index + col("needed") - 1) - size + 1
    min_start = greatest(min_covering_start, get_position(first_index - 1) + 1, lit(0))
    max_start = least(get_position(first_index), greatest(col("length") - size, lit(0)))
    first_indices = sequence(lit(0), F.size("marks") - col("needed"))
    return (
        matches.withColumn("first", explode(first_indices))
        .withColumn(
            "start",
            explode(when(min_start <= max_start, sequence(min_start, max_start))),
        )
        .select(
            *_WINDOW_KEYS, "length", inline(F.slice("marks", first_index + 1, size))
        )
        .filter(col("position") < col("start") + size)
    )


def _with_weighted_jaccard(
    candidates: DataFrame,
    window_terms: DataFrame,
    item_terms: DataFrame,
    item_weights: DataFrame,
) -> DataFrame:
    """Add the weighted Jaccard `similarity` of each candidate (window, item) pair."""
    window_term_weights = window_terms.groupBy(*_WINDOW_KEYS, "length", "term").agg(
        F.sum("weight").alias("own"), count("*").alias("marks")
    )
    item_term_weights = broadcast_if_small(item_terms.select("item", "term", "weight"))
    unmatched_weight = (least("size", "length") - F.sum("marks")) * _MAX_TERM_WEIGHT
    shared_weight = F.sum(least("own", coalesce("weight", lit(0))))
    union_weight = col("window_weight") + col("item_weight") - col("shared")
    # Force a sort-merge join: Spark's size estimate ignores the explode fan-out, so it would
    # otherwise broadcast the window terms.
    return (
        candidates.join(window_term_weights.hint("merge"), list(_WINDOW_KEYS))
        .join(item_term_weights, ["item", "term"], "left")
        .groupBy(*_WINDOW_KEYS, "length", "item", "distance")
        .agg(
            shared_weight.alias("shared"),
            (F.sum("own") + unmatched_weight).alias("window_weight"),
        )
        .join(broadcast_if_small(item_weights), "item")
        .withColumn("similarity", col("shared") / union_weight)
    )
