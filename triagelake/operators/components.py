"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the longest path, and the edge count never increases. Neighbours are
processed only through a ``min`` and a join, so a high-degree node's edges are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from triagelake.operators.joins import null_safe_join
from triagelake.sources.scratch import materialise


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest node connected to it.

    The smallest node of each component is omitted from the output.
    """
    src_col, dst_col = links_df.columns
    edges_df = materialise(
        links_df.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("neighbour"),
        )
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialise(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("neighbour", "component")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour. Edges point from a larger ``node`` to a smaller ``neighbour``."""
    return edges_df.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "neighbour")
    return null_safe_join(edges_df, min_neighbours_df, ["neighbour"]).select(
        "node", coalesce("lowest", "neighbour").alias("neighbour")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = col("neighbour") == col("lowest")
    return (
        null_safe_join(edges_df, _min_neighbours(edges_df), ["node"])
        .select(
            when(is_min_neighbour, col("node"))
            .otherwise(col("neighbour"))
            .alias("node"),
            col("lowest").alias("neighbour"),
        )
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "neighbour")).alias("end", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("end") == 0).alias("points")
    )
    return degrees_df.filter(col("points") & (col("edges") > 1)).isEmpty()
