"""Connected components of verified edges in candidate buckets, without materializing every pair.

Every bucket has a *pivot*, and a pivot's *neighbourhood* is all other nodes in its buckets.

1. Compare each pivot with its neighbourhood. This is linear and merges most of any cluster of
   near-duplicates.
2. Compare only the nodes still outside their pivot's component with the rest of its neighbourhood.
   Any two nodes in a bucket are therefore either compared or already known to be connected.

Both steps are partitioned into *cells*: a bounded tile of probes with a bounded tile of members.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from meterlake.llm.support.scratch import ScratchDir
from meterlake.llm.support.union_find import DisjointSets

_NEVER_PROBES = 2**63 - 1
_CROWDED_THRESHOLD = 4
_GRID_COLUMNS = ["pivot", "height", "width"]
_ENTRY_COLUMNS = ["node", "root", "is_probe", "turn", "crowded"]


def _compute_grid_sizes(entries: DataFrame, tile_weight: int) -> DataFrame:
    """Count the probe and member tiles for each pivot whose nodes span multiple components."""
    is_probe = col("is_probe")

    def count_tiles(condition: Column) -> Column:
        num_tiles = ceil(F.sum(when(condition, col("weight"))) / tile_weight)
        return least(num_tiles, count_if(condition))

    return (
        entries.groupBy("pivot")
        .agg(
            count_tiles(is_probe).alias("height"),
            count_tiles(~is_probe).alias("width"),
            (F.min("root") < F.max("root")).alias("divided"),
            (count_if(is_probe) > _CROWDED_THRESHOLD).alias("crowded"),
        )
        .filter("divided")
    )


def replicate_to_cells(entries: DataFrame) -> DataFrame:
    """Replicate each pivot's entries so that every probe-member pair shares exactly one cell."""

    def assign_tiles(is_partitioned: Column, count_col: str) -> Column:
        hashed_tile = array(pmod(xxhash64("node"), count_col))
        return explode(
            when(is_partitioned, hashed_tile).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    return (
        entries.withColumn("row", assign_tiles(col("is_probe"), "height"))
        .withColumn("column", assign_tiles(~col("is_probe"), "width"))
        .withColumn("cell", xxhash64("pivot", "row", "column"))
        .select("cell", *entries.drop(*_GRID_COLUMNS).columns)
    )


def find_connected_components(
    postings: DataFrame,
    verify_edges: Callable[[DataFrame], DataFrame],
    tile_weight: int,
    scratch: ScratchDir,
) -> DisjointSets:
    """Union the nodes that share a bucket and are connected by a verified edge.

    ``postings`` is a materialized table of ``bucket``, ``node``, ``copies`` and ``weight``. The
    node with the most copies, likely the original, is the pivot. ``tile_weight`` is the target
    total weight per tile.

    ``verify_edges`` receives entries with ``node``, ``root``, ``is_probe``, ``turn`` and
    ``crowded``, which flags nodes that are compared with many others. It can join any data it needs
    before calling `replicate_to_cells`. Within each cell, it compares every probe with the members
    that have a different root and a ``turn`` greater than the probe's node. It returns edges as two
    columns of roots; any subset that yields the same components is sufficient.
    """
    components = DisjointSets(postings.sparkSession, scratch)
    pivot_expr = F.max(struct("copies", "node"))["node"].alias("pivot")
    pivots = scratch.table(postings.groupBy("bucket").agg(pivot_expr), postings)
    neighbours = (
        postings.join(pivots, "bucket").select("pivot", "node", "weight").distinct()
    )
    neighbours = scratch.table(neighbours, postings)

    def verify_and_union(entries: DataFrame) -> None:
        grids = scratch.table(_compute_grid_sizes(entries, tile_weight), neighbours)
        if not grids.isEmpty():
            components.union(
                verify_edges(
                    entries.join(grids, "pivot").select(*_GRID_COLUMNS, *_ENTRY_COLUMNS)
                ),
                neighbours,
            )

    node = col("node")
    is_pivot = col("node") == col("pivot")
    verify_and_union(
        neighbours.withColumns(
            {"root": node, "is_probe": is_pivot, "turn": lit(_NEVER_PROBES)}
        )
    )

    non_pivots = components.find(
        components.find(neighbours.filter(~is_pivot)), "pivot", "pivot_root"
    )
    non_pivots = scratch.table(non_pivots, neighbours)
    is_unmerged = col("root") != col("pivot_root")
    # A node outside its pivot's component is both a probe and a member. For two such nodes, the
    # one with the lower id probes the other.
    roles = explode(array_distinct(array(lit(False), is_unmerged)))
    probe_order = when(is_unmerged, node).otherwise(_NEVER_PROBES)
    verify_and_union(
        non_pivots.withColumn("turn", probe_order).withColumn("is_probe", roles)
    )
    return components
