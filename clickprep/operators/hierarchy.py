"""Traverse the category tree to any depth, allowing cycles and missing or multiple parents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickprep.session import materialize_measured


def find_category_ancestors(tree: DataFrame) -> DataFrame:
    """Pair each node with itself and each of its ancestors.

    ``distance`` is the shortest path length, and ``in_cycle`` flags ancestors that are in a cycle.
    """
    closure_df = _compute_transitive_closure(tree)
    is_cycle = col("ctgr_seq") == col("ancestor_seq")
    cyclic_nodes = closure_df.filter(is_cycle).select(
        "ancestor_seq", lit(True).alias("in_cycle")
    )
    names = tree.select("ctgr_seq", "ctgr_nm").toDF("ancestor_seq", "ancestor_nm")
    nodes = names.join(cyclic_nodes, "ancestor_seq", "left").fillna({"in_cycle": False})
    self_pairs = tree.selectExpr(
        "ctgr_seq", "ctgr_seq AS ancestor_seq", "0 AS distance"
    )
    pairs = self_pairs.unionByName(closure_df.filter(~is_cycle)).join(
        nodes, "ancestor_seq"
    )
    return pairs.select(
        "ctgr_seq", "ancestor_seq", "ancestor_nm", "distance", "in_cycle"
    )


def _compute_transitive_closure(tree: DataFrame) -> DataFrame:
    """Compute the shortest path of one or more edges from each node to each of its ancestors.

    Each iteration doubles the path length covered, so depth ``n`` takes ``log2(n)`` iterations.
    """
    children = tree.selectExpr("ctgr_seq", "hirnk_ctgr_seq AS via")
    parents = tree.selectExpr("ctgr_seq_new AS via", "ctgr_seq AS ancestor_seq")
    paths = children.join(parents, "via").selectExpr(
        "ctgr_seq", "ancestor_seq", "1 AS distance"
    )
    search_depth = max_distance = 1
    while max_distance == search_depth:
        frontier = paths.filter(col("distance") == search_depth)
        prefixes = frontier.select("ctgr_seq", col("ancestor_seq").alias("via"))
        extended_paths = prefixes.join(
            paths.withColumnRenamed("ctgr_seq", "via"), "via"
        ).select(
            "ctgr_seq",
            "ancestor_seq",
            (col("distance") + search_depth).alias("distance"),
        )
        grouped_paths = paths.unionByName(extended_paths).groupBy(
            "ctgr_seq", "ancestor_seq"
        )
        paths, metrics = materialize_measured(
            grouped_paths.agg(F.min("distance").alias("distance")),
            longest=F.max("distance"),
        )
        search_depth = 2 * search_depth
        max_distance = metrics["longest"]
    return paths
