"""URL classification using a curated allow/block list, with mined association rules as a fallback.

Each URL is tokenized into a set such as `host:casino` and `path:de`. FP-growth finds the itemsets
associated with blocked URLs. Each rule uses one of its tokens as a join key, so a URL is only
checked against rules it shares a token with.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from kerbline.operators.joins import broadcast_if_small, get_shuffle_partitions
from kerbline.sources.scratch import compact_partitions, materialize, workspace

ALLOW, BLOCK = "allow", "block"

# Each rule is (verdict, host, path prefix).
CURATED_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# Hostname keywords that indicate gambling, adult, pharmacy and advertising sites.
SEED_WORDS = (
    "casino",
    "poker",
    "bets",
    "adult",
    "porn",
    "pills",
    "viagra",
    "ads",
    "spam",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_COPIES_PER_BATCH = 10_000

_Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule has at most `max_tokens` tokens and a confidence of at least `min_confidence`. The blocked
    URLs it matches must number at least `min_urls` and make up at least `min_support` of all
    labelled URLs. FP-growth enumerates every subset of a frequent itemset, so URLs with more than
    `basket_tokens` frequent tokens are mined with Apriori instead, which can stop at `max_tokens`.
    `basket_tokens` does not affect the resulting rules.
    """

    min_support: float = 0.001
    min_urls: int = 2
    min_confidence: float = 0.9
    max_tokens: int = 3
    basket_tokens: int = 10


def create_curated_rules(
    spark: SparkSession, rules: Sequence[tuple[str, ...]] = CURATED_RULES
) -> DataFrame:
    """Create a DataFrame from (`verdict`, `host`, `path`) tuples."""
    return spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )


def host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, or an empty string if absent.

    Only ASCII letters are lowercased.
    """
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def tokens(url: Column) -> Column:
    """Return the distinct lowercased words of the host, path and query, prefixed by URL part."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def generate_weak_labels(
    pages: DataFrame, seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Weakly label an unlabelled crawl: a `url` is `blocked` if its host contains a seed word."""
    seed_tokens = lit([f"host:{word}" for word in seed_words])
    return pages.select(
        "url", arrays_overlap(tokens(col("url")), seed_tokens).alias("blocked")
    )


def mine_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine association rules that predict `blocked` from `url`.

    Each rule has `tokens`, `confidence`, `support` and a join `key`, which is its rarest token. A
    rule is pruned as redundant if a proper subset of its tokens is also a rule. Null labels are
    ignored and duplicate URLs count once per occurrence. The result is empty if no URL is blocked.
    """
    with workspace(labelled_urls.sparkSession) as store:
        urls = labelled_urls.filter(col("blocked").isNotNull())
        urls = urls.groupBy(array_sort(tokens(col("url"))).alias("has"), "blocked")
        urls = store(urls.agg(count("*").alias("n")))
        num_urls = urls.agg(F.sum("n")).first()[0] or 1
        min_count = max(config.min_urls, math.ceil(config.min_support * num_urls), 1)

        by_token = urls.withColumn("key", explode("has")).groupBy("key")
        frequent_tokens = by_token.agg(*_rule_aggregates()).filter(
            col("hits") >= min_count
        )
        frequent_tokens = broadcast_if_small(store(compact_partitions(frequent_tokens)))
        candidates = _generate_candidate_itemsets(
            urls.filter("blocked"), frequent_tokens, min_count, config, store
        )
        candidates = store(compact_partitions(candidates))

        candidate_stats = (
            _join_mined_rules(urls, candidates)
            .groupBy("tokens", "key")
            .agg(*_rule_aggregates())
        )
        frequent_itemsets = candidate_stats.filter(col("hits") >= min_count)
        rules = frequent_itemsets.filter(col("confidence") >= config.min_confidence)
        support = (col("hits") / num_urls).alias("support")
        rules = store(
            compact_partitions(rules.select("tokens", "key", "confidence", support))
        )
        redundant_rules = _join_mined_rules(
            rules.select(col("tokens").alias("has")), rules
        )
        redundant_rules = redundant_rules.filter(size("tokens") < size("has")).select(
            "has"
        )
        return materialize(
            rules.join(redundant_rules.toDF("tokens"), "tokens", "left_anti")
        )


def classify_urls(
    pages: DataFrame, curated_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the curated `rule`, `verdict` and `mined_rule` per row.

    A curated rule matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest match takes precedence, with ties resolved as a block. If no curated rule matches, a
    page is blocked when any mined rule does. A URL that is null or lacks `://` has an empty host and
    path, and is allowed. Duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    url = col("url")
    page_counts = pages.groupBy("page_id", "url").agg(count("*").alias("n"))
    page_counts = page_counts.withColumns({"host": host(url), "path": path(url)})
    group_cols = page_counts.columns

    curated_matches = (
        _join_curated_rules(page_counts, curated_rules)
        .groupBy(*group_cols)
        .agg(F.max("fit").alias("fit"))
    )
    best_mined_rule = F.max(struct("confidence", "support", "tokens"))["tokens"].alias(
        "tokens"
    )
    matches = _join_mined_rules(
        curated_matches.withColumn("has", tokens(url)), mined_rules, "left"
    )
    matches = matches.groupBy(*group_cols, "fit").agg(best_mined_rule)
    mined_verdict = when(col("tokens").isNull(), ALLOW).otherwise(BLOCK)
    return _replicate_rows(matches).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", mined_verdict).alias("verdict"),
        array_join("tokens", " ").alias("mined_rule"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def _rule_aggregates() -> tuple[Column, ...]:
    blocked_count = F.sum(col("n") * col("blocked").cast("int"))
    return (
        F.sum("n").alias("urls"),
        blocked_count.alias("hits"),
        (blocked_count / F.sum("n")).alias("confidence"),
    )


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row `n` times, splitting large counts across tasks to avoid skew."""
    n, batch_offset = col("n"), col("made")
    batched_df = (
        df.filter(n > _COPIES_PER_BATCH)
        .withColumn("made", explode(sequence(lit(0), n - 1, lit(_COPIES_PER_BATCH))))
        .repartition(get_shuffle_partitions(df), n, batch_offset)
        .withColumn("n", least(n - batch_offset, lit(_COPIES_PER_BATCH)))
        .drop("made")
    )
    df = df.filter(n <= _COPIES_PER_BATCH).unionByName(batched_df)
    return df.withColumn("n", explode(sequence(lit(1), n))).drop("n")


def _generate_candidate_itemsets(
    blocked_urls: DataFrame,
    frequent_tokens: DataFrame,
    min_count: int,
    config: RuleMiningConfig,
    store: _Materializer,
) -> DataFrame:
    """Return candidate itemsets (`tokens`, `key`) covering every rule with `min_count` support.

    Short and long baskets are mined separately, with the support threshold split between them. An
    itemset that misses both thresholds occurs in fewer than `min_count` blocked URLs overall.
    """
    low_confidence_token = when(col("confidence") < config.min_confidence, col("key"))
    baskets = store(
        blocked_urls.withColumn("key", explode("has"))
        .join(frequent_tokens, "key")
        .groupBy("has", "n")
        .agg(
            collect_list("key").alias("items"),
            collect_list(low_confidence_token).alias("weak"),
        )
        .drop("has")
    )
    is_long = size("items") > config.basket_tokens
    num_long_urls = baskets.filter(is_long).agg(F.sum("n")).first()[0] or 0
    support_slack = min(num_long_urls, min_count // 2)
    itemsets = _mine_with_fp_growth(
        baskets.filter(~is_long), min_count - support_slack, store
    )
    if num_long_urls > support_slack:
        itemsets = itemsets.union(
            _mine_with_apriori(
                baskets.filter(is_long), support_slack + 1, config, store
            )
        )
    return (
        itemsets.filter(size("tokens") <= config.max_tokens)
        .withColumn("key", explode("tokens"))
        .join(frequent_tokens, "key")
        .groupBy("tokens")
        .agg(F.min(struct("urls", "key"))["key"].alias("key"))
    )


def _mine_with_fp_growth(
    baskets: DataFrame, min_count: int, store: _Materializer
) -> DataFrame:
    """Return the sorted itemsets (`tokens`) found in the `items` of at least `min_count` URLs."""
    transactions = store(_replicate_rows(baskets.select("items", "n")))
    min_support = min(1.0, (min_count - 0.5) / max(transactions.count(), 1))
    model = FPGrowth(
        minSupport=min_support, numPartitions=get_shuffle_partitions(transactions)
    ).fit(transactions)
    return model.freqItemsets.select(array_sort("items").alias("tokens"))


def _mine_with_apriori(
    baskets: DataFrame, min_count: int, config: RuleMiningConfig, store: _Materializer
) -> DataFrame:
    """Mine frequent itemsets like `_mine_with_fp_growth`, but extend them one token at a time.

    Only low-confidence (`weak`) tokens are combined, since the others are already rules alone.
    """

    def filter_frequent(itemsets: DataFrame) -> DataFrame:
        itemsets = (
            itemsets.groupBy("tokens")
            .agg(F.sum("n").alias("n"))
            .filter(col("n") >= min_count)
        )
        return store(
            compact_partitions(
                itemsets.select("tokens", array_max("tokens").alias("key"))
            )
        )

    singletons = explode(transform("items", lambda token: array(token)))
    all_itemsets = current_level = filter_frequent(
        baskets.withColumn("tokens", singletons)
    )
    next_token = explode(F.filter("has", lambda token: token > col("key")))
    for _ in range(config.max_tokens - 1):
        matches = _join_mined_rules(
            baskets.select(col("weak").alias("has"), "n"), current_level
        )
        extensions = matches.withColumn("next", next_token)
        current_level = filter_frequent(
            extensions.withColumn("tokens", array_append("tokens", col("next")))
        )
        all_itemsets = all_itemsets.union(current_level)
    return all_itemsets.select("tokens")


def _join_mined_rules(df: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row to the rules whose `tokens` are a subset of `has`, using `key` as join key."""
    join_condition = (col("token") == col("key")) & (
        size(array_except("tokens", "has")) == 0
    )
    postings = df.withColumn("token", explode_outer("has"))
    return postings.join(broadcast_if_small(rules), join_condition, how)


def _join_curated_rules(df: DataFrame, curated_rules: DataFrame) -> DataFrame:
    """Left join curated rules on host suffix and path prefix. `fit` holds the match, or null."""
    rule = concat("host", "path")
    match_struct = struct(length(rule), "verdict", rule.alias("rule"))
    rule_lookup = materialize(
        curated_rules.select("host", "path", match_struct).toDF("domain", "at", "fit")
    )
    max_domain_depth = (
        rule_lookup.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    )
    host_suffixes = array(
        *[substring_index("host", ".", -i - 1) for i in range(max_domain_depth)]
    )
    join_condition = (col("suffix") == col("domain")) & startswith("path", "at")
    df = df.withColumn("suffix", explode(host_suffixes))
    return df.join(broadcast_if_small(rule_lookup), join_condition, "left")
