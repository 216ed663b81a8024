"""Similarity clustering within groups, with bounded task sizes and no materialized pairs.

Each task processes a group one tile (a block or a pair of blocks) at a time and returns a spanning
forest, with at most one edge per member. Most groups fit in one tile. Larger ones take two passes:

1. Hash-partition the group into blocks and replicate a few hub members to every block: a random
   sample plus the smallest member, which among templated pages is closest to the template. For a
   large set of near-duplicates, this connects almost all members in linear time.
2. The largest connected component (the core) needs no further internal comparisons. Compare the
   remaining members with the core and with each other, block by block, so no connection is missed.
   If they span more than a few blocks, the caller can first split the group with a finer key.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from kerbline.llm.components import components
from kerbline.llm.sampling import uniform
from kerbline.operators.joins import skew_aware_join, get_shuffle_partitions
from kerbline.sources.scratch import compact_partitions, workspace

# Takes a member's index in a tile and candidate indices; returns the candidates similar to it.
Matcher = Callable[[int, np.ndarray], np.ndarray]

_HUBS = 16
_FEW_BLOCKS = 4
_OUTPUT_ROWS = 10_000


def find_similarity_components(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Callable[[Sequence[bytes]], Matcher],
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the connected `components` of the graph linking similar members of the same group.

    `members` is a materialized DataFrame of `group`, `id`, `size` and `load` (the fraction of a
    block that the member occupies). `payloads` has `id` and `payload`, and `matcher` builds a
    `Matcher` from the payloads of one tile. `regroup` maps a materialized DataFrame of `id`s to new
    `members`, and must keep similar members in the same group.
    """
    with workspace(members.sparkSession) as store:
        sizes = members.groupBy("group").agg(
            count("*").alias("n"),
            avg("load").alias("load"),
            F.min(struct("size", "id"))["id"].alias("smallest"),
        )
        sizes = store(compact_partitions(sizes.filter(col("n") > 1)))
        assignments = _build_blocks_with_hubs(
            skew_aware_join(members.select("group", "id"), sizes, "group")
        )
        forests = store(_span_tiles(assignments, payloads, matcher))
        edges = forests.select("id", "root")

        large_groups = sizes.filter(_blocks(col("n")) > 1)
        if large_groups.isEmpty():
            return components(edges)
        member_roots = (
            forests.filter("is_split")
            .groupBy("group", "id")
            .agg(F.min("root").alias("root"))
        )
        cores = store(
            compact_partitions(_find_largest_components(member_roots, large_groups))
        )

        is_fragmented = _blocks(col("n") - col("n_core")) > _FEW_BLOCKS
        if regroup is not None and not cores.filter(is_fragmented).isEmpty():
            ids = skew_aware_join(
                member_roots, cores.filter(is_fragmented), "group"
            ).select("id")
            edges = edges.union(
                find_similarity_components(
                    regroup(store(compact_partitions(ids))), payloads, matcher
                )
            )
            cores = cores.filter(~is_fragmented)
        if not cores.isEmpty():
            assignments = _build_remaining_block_pairs(
                skew_aware_join(member_roots, cores, "group")
            )
            edges = edges.union(
                store(_span_tiles(assignments, payloads, matcher)).select("id", "root")
            )
        return components(edges)


def _blocks(num_members: Column) -> Column:
    return least(ceil(num_members * col("load")), num_members)


def _assign_block(blocks: Column) -> Column:
    return pmod(xxhash64("id"), blocks)


def _build_blocks_with_hubs(members: DataFrame) -> DataFrame:
    num_blocks = _blocks(col("n"))
    # Sample by ID so groups with identical members get the same hubs and produce the same edges.
    is_sampled = uniform("hub", "id") * col("n") < _HUBS
    is_hub = (num_blocks > 1) & (is_sampled | (col("id") == col("smallest")))
    block_ids = when(is_hub, sequence(lit(0), num_blocks - 1)).otherwise(
        array(_assign_block(num_blocks))
    )
    assignments = members.withColumns({"is_split": num_blocks > 1, "leads": is_hub})
    assignments = assignments.withColumn("block", explode(block_ids))
    return assignments.withColumn("against", col("block"))


def _find_largest_components(member_roots: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return the root and size of the largest component in each group not yet fully connected."""
    component_sizes = member_roots.groupBy("group", "root").count()
    largest = F.max(struct(col("count").alias("n_core"), col("root").alias("core")))
    cores = (
        component_sizes.groupBy("group")
        .agg(largest.alias("largest"))
        .select("group", "largest.*")
    )
    return cores.join(sizes, "group").filter(col("n_core") < col("n"))


def _build_remaining_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each non-core block with every block, including itself. Non-core blocks are numbered first."""
    non_core_blocks = _blocks(col("n") - col("n_core"))
    core_blocks = _blocks(col("n_core"))
    in_core = col("root") == col("core")
    block = when(in_core, non_core_blocks + _assign_block(core_blocks)).otherwise(
        _assign_block(non_core_blocks)
    )
    num_pairs = when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks)
    assignments = members.withColumns(
        {"is_split": lit(False), "leads": ~in_core, "block": block}
    )
    return assignments.withColumn("against", explode(sequence(lit(0), num_pairs - 1)))


def _span_tiles(seats: DataFrame, payloads: DataFrame, matcher: Callable) -> DataFrame:
    """Compute a spanning forest per tile from the block assignments in `seats`.

    Returns the `root` of each non-root member, or of every member in tiles marked `is_split`.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = chain.from_iterable(
            zip(
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in batch.columns
                )
            )
            for batch in batches
        )
        for (group, _, is_split), tile_rows in groupby(rows, itemgetter(0, 1, 2)):
            *_, ids, blocks, tile_payloads = zip(*tile_rows)
            for member_id, root in zip(
                ids, _find_component_roots(np.array(blocks), matcher(tile_payloads))
            ):
                if is_split or member_id != ids[root]:
                    yield group, is_split, member_id, ids[root]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = generate_edges(batches)
        while chunk := list(islice(edges, _OUTPUT_ROWS)):
            yield pa.record_batch(
                list(zip(*chunk)), ["group", "is_split", "id", "root"]
            )

    tile_id = shiftleft(least("block", "against"), 32) + greatest("block", "against")
    return compact_partitions(
        seats.join(payloads, "id")
        .withColumn("tile", tile_id)
        .repartition(get_shuffle_partitions(seats), "group", "tile")
        .sortWithinPartitions("group", "tile", desc("leads"), "id")
        .select("group", "tile", "is_split", "id", "block", "payload")
        .mapInArrow(
            process_partition, "group long, is_split boolean, id long, root long"
        )
    )


def _find_component_roots(blocks: np.ndarray, find_similar: Matcher) -> list[int]:
    """Return the lowest index in each member's connected component.

    If the tile has two blocks, only cross-block pairs are compared.
    """
    roots = np.arange(len(blocks))
    sides = (blocks != blocks[0]).astype(int)
    unvisited = (
        np.array([sides == 1, sides == 0]) if sides.any() else np.array([sides == 0])
    )
    for root in range(len(blocks)):
        stack = [root] if roots[root] == root else []
        unvisited[:, root] = False
        while stack:
            member = stack.pop()
            candidates = unvisited[sides[member]].nonzero()[0]
            if len(candidates) and len(neighbors := find_similar(member, candidates)):
                roots[neighbors] = root
                unvisited[:, neighbors] = False
                stack += neighbors.tolist()
    return roots.tolist()
