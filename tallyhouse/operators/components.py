"""Connected components of a graph given as an edge list.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Each iteration shortens long paths by a factor rather
than by one hop, and the edge count never grows. A node's neighbours are only ever aggregated to
their minimum, so high-degree nodes do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import BROADCAST_BYTES, broadcast_if_small, spread_join
from tallyhouse.session import reliable_checkpoint


def find_nodes_with_shared_values(
    df: DataFrame,
    node_column: str,
    value_column: str,
    broadcast_limit: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the distinct (node, value) pairs whose value is shared by more than one node.

    The ``root`` column holds the smallest node with that value.
    """
    df = df.select(node_column, value_column).dropna()
    shared_values = reliable_checkpoint(
        df.groupBy(value_column)
        .agg(F.min(node_column).alias("root"), F.max(node_column).alias("largest"))
        .filter(F.col("root") < F.col("largest"))
        .drop("largest")
    )
    shared_values = broadcast_if_small(shared_values, broadcast_limit)
    return spread_join(df.distinct(), shared_values, value_column, "inner")


def build_edges_by_shared_value(
    df: DataFrame, node_column: str, value_column: str
) -> DataFrame:
    """Build (``node``, ``root``) edges to the smallest node with the same non-null value.

    This gives the same components as connecting every pair, with only one edge per node and value.
    """
    edges = find_nodes_with_shared_values(df, node_column, value_column).filter(
        F.col(node_column) != F.col("root")
    )
    return edges.select(F.col(node_column).alias("node"), "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of node ids. Root nodes get no row of their own.
    """
    src, dst = edges.columns
    edges = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = reliable_checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = reliable_checkpoint(
            _small_star(reliable_checkpoint(_large_star(edges)))
        )
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = spread_join(edges, min_neighbours, "root")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    src = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = spread_join(edges, _find_min_neighbours(edges), "node")
    return joined.select(src.alias("node"), F.col("smallest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("end") == "node").alias("has_lower"),
    )
    return degrees.filter(F.col("has_lower") & (F.col("links") > 1)).isEmpty()
