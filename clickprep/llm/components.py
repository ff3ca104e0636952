"""Compute the connected components of a graph that may be far too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from clickprep.session import ScratchTables


def connected_components(input_edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return each connected ``node`` with the minimum node of its component as ``label``.

    The minimum node itself is omitted. ``input_edges`` has two node columns. In each iteration, a
    node takes its minimum neighbor as its parent, connects to its grandparent, and moves its other
    edges to the endpoints' parents (Liu and Tarjan, 2019). Even a chain converges to a star in a
    logarithmic number of iterations. Each iteration is a partial aggregate and two joins, so no
    task has to collect all the edges of a high-degree node.
    """
    node = col("node")
    label = col("label")
    parent = col("least")
    edges = scratch.write(_canonicalize_edges(input_edges))
    while True:
        neighbors = edges.union(edges.select(label, node)).groupBy(node)
        min_neighbors, metrics = scratch.write_measured(
            neighbors.agg(
                least(F.min(label), node).alias("least"), count("*").alias("degree")
            ),
            unsettled=count_if((parent < node) & (col("degree") > 1)),
        )
        if not metrics["unsettled"]:
            return edges

        parents = min_neighbors.select(node, parent)
        src = when(label == parent, node).otherwise(parent)
        dst = col("end")
        rewired_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("label", "end"), "label")
            .select(src.alias("start"), dst)
        )
        previous_edges = edges
        edges = scratch.write(_canonicalize_edges(rewired_edges))
        scratch.discard(previous_edges, min_neighbors)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``node`` > ``label``, dropping self-loops and duplicates."""
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "label"
    )
    return edges.select(*endpoints).filter(col("node") != col("label")).distinct()
