"""A uniform shuffle into shards of exact sizes (Gustedt, 2008).

Rows are hash-partitioned and permuted within each partition. A hypergeometric communication matrix
specifies exactly how many rows each source partition sends to each target partition (`piece`), and
every piece is permuted again after the exchange. All permutations are then equally likely, without
a global sort or a second count.

A shard consists of many pieces, so no task holds a whole shard. All randomness is derived by
hashing the seed and the rows, so a retried task sends the same rows to the same partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    get,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from kerbline.llm.hypergeometric import sample_communication_matrix
from kerbline.operators.joins import get_shuffle_partitions
from kerbline.sources.scratch import materialize

# The matrix is quadratic in the partition count. Past this cap, tasks sort more rows and may spill.
MAX_PARTITIONS = 8_192


def assign_shards(
    docs: DataFrame, shards: int, seed: int = 0, partitions: int | None = None
) -> DataFrame:
    """Add or replace `shard` and `slot`, a contiguous zero-based row index within the shard.

    Shard sizes differ by at most one row. The result is determined by the rows, `seed` and
    `partitions`, which defaults to the session's shuffle partitions. `docs` is read twice and must
    not change between reads. Every row gets its own slot, even with null or duplicate values, and
    duplicate texts are distributed like any other rows. All columns pass through unchanged. With
    fewer rows than shards, the last shards are empty.
    """
    partitions = partitions or min(get_shuffle_partitions(docs), MAX_PARTITIONS)
    num_pieces = shards * -(-partitions // shards)
    source = pmod(xxhash64(lit(f"source {seed}"), "doc_id"), lit(partitions)).cast(
        "int"
    )
    rows = docs.select(struct("*").alias("row"), source.alias("source"))

    counts = dict(rows.groupBy("source").count().collect())
    base_size, remainder = divmod(sum(counts.values()), num_pieces)
    source_sizes = [counts.get(partition_id, 0) for partition_id in range(partitions)]
    target_sizes = [base_size + (piece < remainder) for piece in range(num_pieces)]
    matrix = materialize(
        sample_communication_matrix(docs.sparkSession, source_sizes, target_sizes, seed)
    )

    # Co-partition the matrix with the rows so the join doesn't shuffle them again.
    matrix = matrix.repartitionById(partitions, "source").hint("merge")
    routed = _with_rank_bucket(
        _shuffle_within_partitions(rows, "source", partitions, seed).join(
            matrix, "source"
        ),
        num_pieces,
    )
    shuffled = _shuffle_within_partitions(
        routed.select("row", "piece"), "piece", num_pieces, seed
    )

    # Pieces are assigned to shards round-robin, and the first `remainder` hold one extra row.
    shard = col("piece") % shards
    preceding_pieces = floor(col("piece") / shards)
    extra_rows = least(preceding_pieces, ceil((remainder - shard) / shards))
    slot = preceding_pieces * base_size + extra_rows + col("rank")
    row = col("row").withField("shard", shard).withField("slot", slot)
    return shuffled.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new path, partitioned by shard. Each file holds consecutive slots in order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _shuffle_within_partitions(
    df: DataFrame, partition_col: str, num_partitions: int, seed: int
) -> DataFrame:
    """Repartition by `partition_col` and add a random zero-based `rank` within each partition."""
    window = Window.partitionBy(partition_col).orderBy("draw", "id")
    sort_key = xxhash64(lit(f"{partition_col} order {seed}"), "row")
    partitioned = df.withColumns(
        {"draw": sort_key, "id": col("row.doc_id")}
    ).repartitionById(num_partitions, partition_col)
    return partitioned.select(
        "row", partition_col, (row_number().over(window) - 1).alias("rank")
    )


def _with_rank_bucket(df: DataFrame, num_pieces: int) -> DataFrame:
    """Add `piece`, the last index in `bounds` whose value is at most `rank`, by binary search."""

    def advance_piece(step: int) -> Column:
        candidate = col("piece") + step
        return when(get("bounds", candidate) <= col("rank"), candidate).otherwise(
            col("piece")
        )

    df = df.withColumn("piece", lit(0))
    for bit in reversed(range(num_pieces.bit_length())):
        df = df.withColumn("piece", advance_piece(1 << bit))
    return df
