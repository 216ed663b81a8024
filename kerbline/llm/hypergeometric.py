"""Sampling of random count matrices (contingency tables) with fixed margins in Spark SQL.

When a uniformly random permutation assigns items from sources to targets of fixed sizes, the
source-to-target counts form such a matrix. It is sampled by recursive bisection of the sources,
and within each split the targets are bisected in the same way. Each step is a single
hypergeometric draw.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    col,
    flatten,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kerbline.llm.sampling import uniform

# Truncate the distribution at _TAIL_CUTOFF * (stddev + 1) from the mean. The probability of counts
# beyond that is below the resolution of a uniform double.
_TAIL_CUTOFF = 10
_LEVELS_PER_STAGE = 5


def sample_communication_matrix(
    spark: SparkSession, row_sums: Sequence[int], column_sums: Sequence[int], seed: int
) -> DataFrame:
    """Return one row per `source`, with the prefix sums of its per-target counts as `bounds`.

    `bounds` starts at 0 and ends at the source's entry in `row_sums`. Each target's counts add up to
    its entry in `column_sums`. Only these two lists are ever held on the driver.
    """
    full_range = lit(0).alias("first"), lit(len(row_sums)).alias("last")
    ranges = spark.range(1, numPartitions=1).select(
        *full_range, _prefix_sums(column_sums).alias("bounds")
    )
    halves = _bisect_sources(_prefix_sums(row_sums), len(column_sums), seed)
    for level in range(1, (len(row_sums) - 1).bit_length() + 1):
        ranges = ranges.select(inline(halves))
        if level % _LEVELS_PER_STAGE == 0:
            partition_id = col("first") / len(row_sums) * (1 << level)
            ranges = ranges.repartitionById(1 << level, ceil(partition_id).cast("int"))
    return ranges.select(col("first").alias("source"), "bounds")


def draw(num_good: Column, total: Column, sample_size: Column, key: Column) -> Column:
    """Draw a hypergeometric variate, deterministically for a given `key`.

    The result is the number of successes in `sample_size` draws without replacement from `total`
    items, of which `num_good` are successes. Iterates over the possible counts in ascending order,
    weights each by its probability relative to the first, and selects one by weighted reservoir
    sampling.
    """
    params = array(num_good, total - num_good, sample_size, key)
    return _let(
        params, lambda values: _sample_hypergeometric(*[values[n] for n in range(4)])
    )


def _sample_hypergeometric(
    num_good: Column, num_bad: Column, sample_size: Column, key: Column
) -> Column:
    total = greatest(num_good + num_bad, lit(1))
    mean = sample_size * (num_good / total)
    max_deviation = _TAIL_CUTOFF * (
        sqrt(mean * (num_bad / total) * (1 - sample_size / total)) + 1
    )
    min_count = greatest(lit(0), sample_size - num_bad, floor(mean - max_deviation))
    max_count = least(num_good, sample_size, ceil(mean + max_deviation))

    def make_state(weight: Column, total_weight: Column, choice: Column) -> Column:
        return struct(
            weight.alias("weight"), total_weight.alias("seen"), choice.alias("choice")
        )

    def update_reservoir(acc: Column, count: Column) -> Column:
        weight = acc["weight"]
        total_weight = acc["seen"] + acc["weight"]
        is_selected = uniform(0, key, count) * total_weight <= weight
        pmf_ratio = (
            (num_good - count)
            / (count + 1)
            * (sample_size - count)
            / (num_bad - sample_size + count + 1)
        )
        return make_state(
            weight * pmf_ratio,
            total_weight,
            when(is_selected, count).otherwise(acc["choice"]),
        )

    initial_state = make_state(lit(1e-300), lit(0.0), min_count)
    return aggregate(sequence(min_count, max_count), initial_state, update_reservoir)[
        "choice"
    ]


def _prefix_sums(counts: Sequence[int]) -> Column:
    return from_json(lit(str([0, *accumulate(counts)])), "array<long>")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once (a let binding)."""
    return transform(array(value), body)[0]


def _bisect_sources(source_bounds: Column, num_targets: int, seed: int) -> Column:
    """Split the source range [`first`, `last`) and its `bounds` into non-empty halves."""
    first = col("first")
    last = col("last")
    bounds = col("bounds")
    source_mid = shiftright(first + last, 1)
    lower_sum = source_bounds[source_mid] - source_bounds[first]

    def make_target_range(*fields: Column) -> Column:
        names = ("low", "high", "taken", "before")
        return struct(*[field.alias(name) for field, name in zip(fields, names)])

    def bisect_targets(target_range: Column) -> Column:
        """Split a target range into non-empty halves.

        The lower half of the sources sends `taken` items to this range and `before` items to
        earlier targets.
        """
        low = target_range.low
        high = target_range.high
        count = target_range.taken
        offset = target_range.before
        mid = shiftright(low + high, 1)
        key = xxhash64(lit(seed), first, last, low, high)
        subranges = _let(
            draw(bounds[mid] - bounds[low], bounds[high] - bounds[low], count, key),
            lambda left: array(
                make_target_range(low, mid, left, offset),
                make_target_range(mid, high, count - left, offset + left),
            ),
        )
        return F.filter(subranges, lambda subrange: subrange.low < subrange.high)

    leaf_ranges = aggregate(
        array_repeat(lit(0), (num_targets - 1).bit_length()),
        array(
            make_target_range(lit(0), lit(num_targets), lower_sum, lit(0).cast("long"))
        ),
        lambda ranges, _: flatten(transform(ranges, bisect_targets)),
    )

    def make_source_range(low: Column, high: Column, prefix_sums: Column) -> Column:
        return struct(
            low.alias("first"), high.alias("last"), prefix_sums.alias("bounds")
        )

    halves = _let(
        array_append(leaf_ranges["before"], lower_sum),
        lambda lower_bounds: array(
            make_source_range(first, source_mid, lower_bounds),
            make_source_range(
                source_mid,
                last,
                zip_with(bounds, lower_bounds, lambda total, lower: total - lower),
            ),
        ),
    )
    return F.filter(halves, lambda half: half["first"] < half["last"])
