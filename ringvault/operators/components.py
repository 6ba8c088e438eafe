"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in a polylogarithmic number of iterations even on a long chain, never grows the edge
list and never collects a node's neighbours: each step is a per-node minimum followed by a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringvault.operators.joins import skew_aware_join
from ringvault.storage.scratch import ScratchTable


def component_roots(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    oriented_df = edges_df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    graph = ScratchTable(oriented_df.distinct(), "edges")
    while not _has_converged(graph.rows):
        with graph as current_df:
            graph = ScratchTable(_small_star(_large_star(current_df)), "edges")
    return graph.rows.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _lowest_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    lowest_df = _lowest_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = skew_aware_join(edges_df, lowest_df, ["low"], "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined_df = skew_aware_join(edges_df, _lowest_neighbours(edges_df), ["high"])
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees_df.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
