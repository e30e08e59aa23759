"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly
halves the length of a long path, the edge count never grows, and no node's adjacency list is ever
collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bevmart.operators.joins import build_lookup
from bevmart.storage.scratch import materialize, workspace


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest id in its connected component.

    `edge_list` has two numeric id columns. Root nodes have no row of their own in the result.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    with workspace(edge_list.sparkSession) as scratch:
        edges = scratch.keep(
            "edges", edges.where(F.col("node") != F.col("root")).distinct()
        )
        while not _is_star_forest(edges):
            # Each step reads its input twice, so materialize both results.
            edges = scratch.keep("edges", _large_star(edges))
            edges = scratch.keep("edges", _small_star(edges))
        return materialize(edges)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return build_lookup(edges, "node", F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(root_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "id")
    )
    is_unconverged = (F.max("has_root") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
