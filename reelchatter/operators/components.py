"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from reelchatter.operators.joins import skew_join
from reelchatter.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges between ``node`` and ``root``.

    The minimum nodes themselves have no output row. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): a path graph
    converges in a logarithmic number of iterations, and the edge count never grows.
    """
    edges = _orient_edges(edges, "node", "root")
    while not _has_converged(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    return materialize(
        edges.where(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each node's incoming edges to its minimum out-neighbour, if it has one."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = skew_join(edges, min_roots, ["root"], ["node"], "left")
    return _orient_edges(
        joined.withColumn("root", least("root", "smallest")), "node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its out-neighbours to the minimum node among them."""
    joined = skew_join(edges, _min_root_per_node(edges), ["node"], ["root"])
    members = joined.select(explode(array("node", "root")).alias("member"), "smallest")
    return _orient_edges(members, "member", "smallest")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("points_away", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("all"), F.sum("points_away").alias("out")
    )
    return degrees.where((col("out") > 0) & (col("all") > 1)).isEmpty()
