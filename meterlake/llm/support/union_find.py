"""Distributed union-find over integer node ids, using only joins and aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from meterlake.llm.support.scratch import ScratchDir


def _replace_with_parent(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace the node in ``column`` with its parent, if it has one.

    Both join sides are plain tables, so AQE can split partitions skewed by a very large set.
    """
    parents = forest.select(col("node").alias(column), col("root").alias("_parent"))
    updated_df = df.join(parents, column, "left").withColumn(
        column, coalesce("_parent", column)
    )
    return updated_df.select(df.columns)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    return edges.select(*endpoints).filter("node > root").distinct()


class DisjointSets:
    """Disjoint sets, each rooted at its minimum node. Only non-root nodes are stored."""

    def __init__(self, spark: SparkSession, scratch: ScratchDir) -> None:
        self._scratch = scratch
        self._forest = spark.range(0).selectExpr("id AS node", "id AS root").limit(0)

    def find(
        self, df: DataFrame, node_col: str = "node", root_col: str = "root"
    ) -> DataFrame:
        """Add the root of each row's node as ``root_col``."""
        return _replace_with_parent(
            df.withColumn(root_col, col(node_col)), root_col, self._forest
        )

    def union(self, edges: DataFrame, size_of: DataFrame | None = None) -> None:
        """Merge the sets of each row's two roots. See `ScratchDir.table` for ``size_of``.

        Each iteration hooks every root to its minimum adjacent root, then compresses paths.
        A root that takes no part in a merge does so in the next iteration, so the number of
        iterations is logarithmic in the size of the largest set.
        """
        materialize = self._scratch.table
        edges = materialize(_canonicalize_edges(edges), size_of)
        while not edges.isEmpty():
            parents = materialize(
                edges.groupBy("node").agg(F.min("root").alias("root")), edges
            )
            parents = self._compressed(parents)
            self._forest = materialize(
                _replace_with_parent(self._forest, "root", parents).union(parents)
            )
            edges = materialize(
                _canonicalize_edges(
                    _replace_with_parent(
                        _replace_with_parent(edges, "node", parents), "root", parents
                    )
                ),
                edges,
            )

    def _compressed(self, parents: DataFrame) -> DataFrame:
        """Compress paths by pointer jumping, halving the tree depth in each iteration."""
        while not parents.join(
            parents.selectExpr("node AS root"), "root", "left_semi"
        ).isEmpty():
            parents = self._scratch.table(
                _replace_with_parent(parents, "root", parents), parents
            )
        return parents
