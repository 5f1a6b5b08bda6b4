"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Chains collapse in
a logarithmic number of iterations and the edge count never grows. A node's neighbours are reduced
to their minimum rather than collected, so a high-degree node costs no more than its edges.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.joins import null_safe_join
from cardlake.session import create_workspace, spill_to_parquet


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated `node` with its smallest reachable node as `component`."""
    workspace = create_workspace(raw_edges.sparkSession)
    edges = raw_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    ).filter(F.col("high") != F.col("low"))
    for iteration in count():
        edges = spill_to_parquet(
            _small_star(_large_star(edges)), f"{workspace}/{iteration}"
        )
        if _is_star_forest(edges):
            break
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.union(edges.select("low", "low").distinct())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return null_safe_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        null_safe_join(edges, _min_neighbours(edges), ["high"], "inner")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_leaf") == 1) & (F.col("n") > 1)).isEmpty()
