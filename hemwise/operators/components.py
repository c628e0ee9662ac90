"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows logarithmically with component size, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.operators.joins import lookup
from hemwise.sources.scratch import LoopState


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's minimum node.

    Root nodes have no row of their own in the result.
    """
    node_cols = edges.columns
    ordered = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    state = LoopState()
    edges = state.advance(ordered.where(F.col("high") != F.col("low")).distinct())
    while not _has_converged(edges):
        edges = state.advance(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbor, if smaller."""
    joined = lookup(edges, _min_neighbors(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the minimum among them."""
    joined = lookup(edges, _min_neighbors(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether all components are stars: every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.where((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
