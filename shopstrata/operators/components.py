"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration shortens
all paths by a factor and never increases the edge count. A node's neighbours are aggregated to
their minimum before any join, so a high-degree node's edges are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.relational import join_lookup
from shopstrata.sources.scratch import Workspace


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges from `node` to a smaller `parent`.

    The minimum node of a component has no row of its own.
    """
    with Workspace("links") as workspace:
        edges_df = workspace.store(edges_df)
        while not _has_converged(edges_df):
            edges_df = workspace.store(
                _small_star(_large_star(edges_df)), replacing=edges_df
            )
        return workspace.keep(edges_df)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = join_lookup(edges_df, grandparents_df, ["parent"], "left")
    return joined_df.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    parent = F.col("parent")
    min_parent = F.col("least")
    child = F.when(parent == min_parent, F.col("node")).otherwise(parent)
    joined_df = join_lookup(edges_df, _get_min_parents(edges_df), ["node"])
    return joined_df.select(child.alias("node"), min_parent.alias("parent")).distinct()


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("links")
    )
    return degrees_df.filter(
        (F.col("has_parent") == 1) & (F.col("links") > 1)
    ).isEmpty()
