"""Distributed connected components using hooking and pointer jumping.

Each node takes its lowest neighbour as its parent. The edge to the parent is then redirected to
the grandparent, and all other edges move to the parents of their endpoints, until the graph is a
star forest. The iteration count is logarithmic in the longest path length (Liu and Tarjan, 2019).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from kerbline.operators.joins import get_shuffle_partitions
from kerbline.sources.scratch import compact_partitions, materialize

_LINKS_PER_SALT = 100_000


def components(edges: DataFrame) -> DataFrame:
    """Compute connected components from a materialized edge list of ID pairs.

    Return each `id` with the lowest ID it is connected to as `component`. The lowest ID of each
    component has no row of its own.
    """
    num_salts = min(get_shuffle_partitions(edges), edges.count() // _LINKS_PER_SALT + 1)
    edges = _orient_edges(edges, *map(col, edges.columns)).distinct()
    while True:
        edges = materialize(compact_partitions(_pointer_jump(edges, num_salts)))
        if _is_star_forest(edges):
            return edges.toDF("id", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a lower ID has no other edges."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), count("*").alias("links")
    )
    return nodes.filter("parent < node AND links > 1").isEmpty()


def _pointer_jump(edges: DataFrame, num_salts: int) -> DataFrame:
    # Salt the edges to avoid skew on high-degree nodes, and replicate each parent per salt in use.
    salt = pmod(xxhash64("high", "low"), lit(num_salts))
    salted = edges.select("high", "low", salt.alias("salt"))
    parents = (
        salted.select(explode(array("high", "low")).alias("node"), "low", "salt")
        .groupBy("node")
        .agg(F.min("low").alias("parent"), collect_set("salt").alias("salts"))
        .select("node", explode("salts"), "parent")
    )
    joined = salted.join(
        parents.toDF("high", "salt", "above_high"), ["high", "salt"]
    ).join(parents.toDF("low", "salt", "above_low"), ["low", "salt"])
    is_parent_edge = col("low") == col("above_high")
    src = when(is_parent_edge, col("high")).otherwise(col("above_high"))
    return _orient_edges(joined, src, col("above_low")).distinct()


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    return df.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
