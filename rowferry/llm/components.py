"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.storage import ScratchFolder


def connected_components(edges_df: DataFrame, scratch_dir: ScratchFolder) -> DataFrame:
    """Reduce edges from ``high`` to a smaller ``low`` to one star graph per connected component.

    In the result, every node except its component's minimum appears once as ``high``, with that
    minimum as ``low``. Each iteration is one aggregation and one join, both staged in
    ``scratch_dir``. No task collects a node's adjacency list, and the number of iterations is
    logarithmic in the length of the longest path.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")
    edges_df = edges_df.select("high", "low")
    for is_small_star in cycle([True, False]):
        nodes_df = scratch_dir.stage(_nodes_with_smaller_neighbours(edges_df)).read()
        if nodes_df.filter("unsettled").isEmpty():
            return nodes_df.select(
                F.col("node").alias("high"), min_neighbour.alias("low")
            )
        if is_small_star:
            joined_df = edges_df.join(nodes_df, high == F.col("node"))
            next_edges_df = joined_df.select(
                F.when(low == min_neighbour, high).otherwise(low), min_neighbour
            )
        else:
            joined_df = edges_df.join(nodes_df, low == F.col("node"), "left")
            next_edges_df = joined_df.select(high, F.coalesce(min_neighbour, low))
        edges_df = scratch_dir.stage(
            next_edges_df.toDF("high", "low").distinct()
        ).read()


def _nodes_with_smaller_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the nodes that have a smaller neighbour, with their minimum neighbour as ``least``.

    ``unsettled`` is true if the node has any other neighbour, meaning it has not yet converged.
    """
    undirected_df = edges_df.union(edges_df.select("low", "high")).toDF(
        "node", "neighbour"
    )
    min_neighbour = F.min("neighbour")
    max_neighbour = F.max("neighbour")
    return (
        undirected_df.groupBy("node")
        .agg(
            min_neighbour.alias("least"),
            (min_neighbour < max_neighbour).alias("unsettled"),
        )
        .filter(F.col("least") < F.col("node"))
    )
