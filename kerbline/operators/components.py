"""Connected-component labelling of grid cells.

Cells are first merged within small square tiles. Edges that cross a tile boundary are then
resolved within tiles 16 times as wide, and so on. The number of iterations depends on the grid
size, not on the diameter of a component, and a task processes only the edges along the internal
boundaries of one tile.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)

from kerbline.sources.scratch import materialize

# Coordinates lie within +-2**19. Offset to be non-negative, a pair packs into one sortable long.
_COORDINATE_BITS = 20
_COORDINATE_OFFSET = 1 << (_COORDINATE_BITS - 1)
_TILE_BITS = (8, 12, 16, _COORDINATE_BITS)
# Edges are undirected, so these four offsets cover all eight neighbours.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def with_region(cells_df: DataFrame, row: str, column: str) -> DataFrame:
    """Add a `region` struct with the minimum (`row`, `column`) of each cell's connected component.

    Cells must be distinct. They are adjacent if they share a side or a corner (8-connectivity).
    """
    cell_id = (
        shiftleft(col(row).cast("long") + _COORDINATE_OFFSET, _COORDINATE_BITS)
        + col(column)
        + _COORDINATE_OFFSET
    )
    labelled_df = materialize(cells_df.withColumn("region", cell_id))
    edges_df = materialize(
        _build_adjacency_edges(labelled_df.select(col("region").alias("a")))
    )

    for bits in sorted(
        level.bits for level in edges_df.select("bits").distinct().collect()
    ):
        level_edges_df = edges_df.where(col("bits") == bits)
        roots_df = materialize(
            level_edges_df.groupBy("tile").applyInPandas(
                _find_component_roots, "member long, root long"
            )
        )
        labelled_df = _relabel(labelled_df, "region", roots_df)
        edges_df = _relabel(
            _relabel(edges_df.where(col("bits") > bits), "a", roots_df), "b", roots_df
        )

    region = struct(
        (shiftright("region", _COORDINATE_BITS) - _COORDINATE_OFFSET)
        .cast("int")
        .alias(row),
        (col("region") % (1 << _COORDINATE_BITS) - _COORDINATE_OFFSET)
        .cast("int")
        .alias(column),
    )
    return labelled_df.withColumn("region", region)


def _tile_id(cell_col: str, bits: int) -> Column:
    mask = (1 << bits) - 1
    return col(cell_col).bitwiseOR(mask << _COORDINATE_BITS | mask)


def _build_adjacency_edges(cells_df: DataFrame) -> DataFrame:
    """Return adjacent cells `a` and `b`, with their smallest common `tile` and its `bits`."""
    offsets = array(
        *[
            lit((d_row << _COORDINATE_BITS) + d_col)
            for d_row, d_col in _NEIGHBOUR_OFFSETS
        ]
    )
    smallest_tile = coalesce(
        *[
            when(
                _tile_id("a", bits) == _tile_id("b", bits),
                struct(lit(bits).alias("bits"), _tile_id("a", bits).alias("tile")),
            )
            for bits in _TILE_BITS
        ]
    )
    return (
        cells_df.select("a", explode(offsets).alias("step"))
        .select("a", (col("a") + col("step")).alias("b"))
        .join(cells_df.withColumnRenamed("a", "b"), "b", "left_semi")
        .select("a", "b", inline(array(smallest_tile)))
    )


def _relabel(df: DataFrame, label_col: str, roots_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        roots_df.withColumnRenamed("member", label_col), label_col, "left"
    )
    return joined_df.withColumn(label_col, coalesce("root", label_col)).drop("root")


def _find_component_roots(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on one tile's edges, mapping each label to the minimum in its component."""
    parents: dict[int, int] = {}

    def find(label: int) -> int:
        while parents.setdefault(label, label) != label:
            parents[label] = parents[parents[label]]
            label = parents[label]
        return label

    for a, b in zip(links["a"].tolist(), links["b"].tolist()):
        low, high = sorted((find(a), find(b)))
        parents[high] = low
    return pd.DataFrame(
        {"member": list(parents), "root": [find(label) for label in parents]}
    )
