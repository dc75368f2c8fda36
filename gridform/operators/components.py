"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Long chains shrink
geometrically, the edge count never grows, and the edges of high-degree nodes stay distributed
across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from gridform.operators.joins import with_group_aggregates
from gridform.sources.scratch import materialize


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted."""
    oriented_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("other")
    )
    current_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.unionByName(edges.toDF("other", "node"))
    edges_with_min = with_group_aggregates(
        symmetric_edges, ["node"], ["other"], least=F.min("other")
    )
    return edges_with_min.filter(col("other") > col("node")).select(
        col("other").alias("node"), least("node", "least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], ["other"], least=F.min("other")
    )
    new_src = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return edges_with_min.select(
        new_src.alias("node"), col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only incoming edges or a single edge to its root."""
    endpoints = edges.select(posexplode(array("other", "node")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter((col("points") == 1) & (col("links") > 1)).isEmpty()
