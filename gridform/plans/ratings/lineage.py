"""Entity resolution for teams across renames (same ID) and ownership changes (same name)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    split,
)

from gridform.operators.components import find_connected_components
from gridform.operators.groups import group_rows
from gridform.sources.feeds import Feeds
from gridform.sources.scratch import materialize


def team_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group team IDs and names into connected components, linking those that share a result row.

    Nodes are formatted as ``id:...`` or ``name:...``. Each lineage is labeled with its smallest
    node. IDs sort first, so the label is an ID whenever the lineage has one.
    """
    results = Feeds(spark, data_dir).results()
    edges = materialize(
        results.select(
            _node_id("id", "team_id"), _node_id("name", "constructor")
        ).distinct()
    )
    nodes = edges.select(explode(array("id", "name")).alias("node")).dropna().distinct()
    parts = split("node", ":", 2)
    labeled_nodes = nodes.join(
        find_connected_components(edges, "id", "name"), "node", "left"
    ).select(
        parts[0].alias("kind"),
        parts[1].alias("label"),
        coalesce("root", "node").alias("lineage"),
    )
    node_counts = {
        f"lineage_{kind}s": count_if(col("kind") == kind) for kind in ("id", "name")
    }
    return group_rows(labeled_nodes, "lineage").stats(**node_counts).rows()


def _node_id(kind: str, column: str) -> Column:
    return concat(lit(f"{kind}:"), column).alias(kind)
