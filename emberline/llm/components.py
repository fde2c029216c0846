"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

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

from emberline.llm.corpus import Materializer
from emberline.storage import materialize


def connected_components(
    input_edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in ``input_edges(node, root)``.

    The root is the smallest node of its component. The iteration count is logarithmic in practice, even for chains.
    Each iteration is materialized, so losing an executor costs at most one. Neighbours of high-degree nodes are never
    collected: minima are partially aggregated before the shuffle and joined back with a plain join of two
    materialized tables, whose skewed partitions Spark splits.
    """

    def deduplicate_and_materialize(edges: DataFrame) -> DataFrame:
        return materializer(edges.filter(col("node") != col("root")).distinct())

    edges = deduplicate_and_materialize(
        input_edges.select(
            greatest("node", "root").alias("node"), least("node", "root").alias("root")
        )
    )
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = deduplicate_and_materialize(step(edges, materializer))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").count() == 0


def _with_min_neighbour(edges: DataFrame, materializer: Materializer) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("root"), col("node")).alias("lowest")
    )
    return edges.join(materializer(min_neighbours), "node")


def _large_star(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    bidirectional_edges = _with_min_neighbour(
        edges.union(edges.select("root", "node")), materializer
    )
    return bidirectional_edges.filter("root > node").select(
        col("root").alias("node"), col("lowest").alias("root")
    )


def _small_star(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    endpoints = explode(array("node", "root")).alias("node")
    return _with_min_neighbour(edges, materializer).select(
        endpoints, col("lowest").alias("root")
    )
