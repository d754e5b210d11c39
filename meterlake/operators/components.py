"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from meterlake.operators.joins import salted_join
from meterlake.session import checkpoint_reliably


def _add_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum smaller neighbour of each edge's 'high' or 'low' node, if any."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    return salted_join(
        edges, min_neighbours, [endpoint], "left", spread_by=["high", "low"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum smaller neighbour, if any."""
    new_low = coalesce("lowest", "low")
    return _add_min_neighbour(edges, "low").select("high", new_low.alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        _add_min_neighbour(edges, "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("tangled")
    )
    return nodes.filter("tangled").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its component's minimum id, ``component``.

    The minimum node itself has no output row. The number of iterations is logarithmic in the
    length of the longest path, and a node's neighbours are never collected into a list.
    """
    edges = checkpoint_reliably(
        pairs.select(
            greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
        )
        .filter("high > low")
        .distinct()
    )
    while not _has_converged(edges):
        edges = checkpoint_reliably(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")
