"""Compute the subtree sums of a forest using centroid decomposition.

A component's centroid is the node whose removal leaves no subcomponent with more than half the
weight. The sum over the centroid's subtree is added to each node from the centroid up to the
component's root. The centroid is then removed and the subcomponents are processed recursively. A
node's value therefore reaches each ancestor exactly once: when a centroid first lies on the path
between them. The weight halves at every level, so even a single long chain takes a logarithmic
number of levels.

Components too large for one task are all split in parallel using partial aggregates and joins.
Each smaller component is sent to a single task, which continues the same recursion locally.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, when

from clickprep.llm.arrays import Batches, rebatch_by_group
from clickprep.operators.joins import build_lookup_with_metrics
from clickprep.session import ScratchTables

# Maximum number of nodes in a component that is processed by a single task.
MAX_NODES_PER_TASK = 1000


def subtree_sums(
    nodes: DataFrame,
    paths: DataFrame,
    values: Sequence[str],
    scratch: ScratchTables,
    task_nodes: int = MAX_NODES_PER_TASK,
) -> DataFrame:
    """Return each ``node`` with the ``values`` columns summed over itself and its descendants.

    The forest is the union of ``paths``, each starting at a root. ``paths`` has one row per
    ``path`` and step, with that step's ``node`` and ``parent``. ``nodes`` has one row per ``node``
    with its ``parent``, its tree's ``root``, one ``path`` through it, the integer ``values``
    columns, and its subtree weight ``below``: a sum of positive numbers over the subtree, such as
    the number of path steps in it. A root's parent is ignored. Both inputs are read repeatedly, so
    pass materialized tables.
    """
    state = nodes.select(
        "node", "parent", "path", "below", *values, col("root").alias("top")
    )
    partial_sums, small_components = [], []
    while True:
        centroids, num_large = _find_large_components(state, task_nodes)
        if not num_large:
            break
        small_components.append(state.join(centroids, "top", "anti"))
        level_sums, state = _split(state, centroids, paths, values, scratch)
        partial_sums.append(level_sums)

    local_sums = (
        reduce(DataFrame.unionByName, small_components, state)
        .select("top", "node", "parent", "below", *values)
        .repartition("top")
        .sortWithinPartitions("top")
        .mapInArrow(
            partial(_subtree_sum_batches, values), nodes.select("node", *values).schema
        )
    )
    by_node = reduce(DataFrame.unionByName, partial_sums, local_sums).groupBy("node")
    return by_node.agg(*(F.sum(name).alias(name) for name in values))


def _is_on_centroid_path() -> Column:
    """Test whether a node is on the path from its component's root to the centroid.

    These are exactly the nodes whose subtree holds more than half the component's weight.
    """
    return 2 * col("below") > col("whole")


def _find_large_components(state: DataFrame, task_nodes: int) -> tuple[DataFrame, int]:
    """Return the components that are too large for a single task, and their count.

    Each row has the component's root (``top``), total weight (``whole``), ``centroid`` and the
    centroid's subtree weight (``cut``).
    """
    weight = col("below")
    # Weight is an upper bound on node count, so low-weight components need not be counted.
    roots = state.filter((col("node") == col("top")) & (weight > task_nodes))
    candidates, metrics = build_lookup_with_metrics(
        roots.select("top", weight.alias("whole")), count=count("*")
    )
    if not metrics["count"]:
        return candidates, 0
    weight_on_path = when(_is_on_centroid_path(), weight)
    large_components, metrics = build_lookup_with_metrics(
        state.join(candidates, "top")
        .groupBy("top", "whole")
        .agg(min_by("node", weight_on_path), F.min(weight_on_path), count("*"))
        .toDF("top", "whole", "centroid", "cut", "size")
        .filter(col("size") > task_nodes),
        count=count("*"),
    )
    # Several joins read this small result, so coalesce it to avoid a task per shuffle partition.
    return (
        large_components.coalesce(state.sparkSession.sparkContext.defaultParallelism),
        metrics["count"],
    )


def _split(
    state: DataFrame,
    centroids: DataFrame,
    paths: DataFrame,
    values: Sequence[str],
    scratch: ScratchTables,
) -> tuple[DataFrame, DataFrame]:
    """Run one level of the decomposition.

    Return the partial sums for the nodes on each centroid path, and the remaining subcomponents.
    """
    weight = col("below")
    centroid_weight = col("cut")
    on_centroid_path = _is_on_centroid_path()
    # A node is in the subtree of a centroid's child if its own path passes through that child.
    branches = paths.join(centroids, col("parent") == col("centroid")).select(
        "top", "path", col("node").alias("branch")
    )
    labeled_nodes = scratch.write(
        state.join(centroids, "top")
        .join(branches, ["top", "path"], "left")
        .withColumn("branch", when(~on_centroid_path, col("branch")))
    )

    is_centroid = col("node") == col("centroid")
    centroid_sums = (
        labeled_nodes.filter(is_centroid | col("branch").isNotNull())
        .groupBy("top")
        .agg(*(F.sum(name).alias(name) for name in values))
    )
    level_sums = (
        labeled_nodes.filter(on_centroid_path)
        .select("top", "node")
        .join(centroid_sums, "top")
    )
    subcomponents = labeled_nodes.filter(~is_centroid).select(
        "node",
        "parent",
        "path",
        when(on_centroid_path, weight - centroid_weight)
        .otherwise(weight)
        .alias("below"),
        *values,
        coalesce("branch", "top").alias("top"),
    )
    return level_sums.drop("top"), subcomponents


def _subtree_sum_batches(values: Sequence[str], batches: Batches) -> Batches:
    for forest in rebatch_by_group(batches, "top"):
        is_root = pc.equal(forest["node"], forest["top"])
        parents = pc.if_else(
            is_root, -1, pc.index_in(forest["parent"], forest["node"])
        ).to_numpy()
        value_matrix = np.stack([forest[name].to_numpy() for name in values], axis=1)
        sums = local_subtree_sums(parents, forest["below"].to_numpy(), value_matrix)
        yield pa.record_batch({"node": forest["node"], **dict(zip(values, sums.T))})


def local_subtree_sums(
    parents: np.ndarray, subtree_weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute subtree sums of the rows of ``values`` in memory. Roots have parent -1."""
    sums = np.zeros_like(values)
    remaining = np.arange(len(parents))
    while len(remaining):
        roots = _find_roots(parents)
        on_centroid_path = 2 * subtree_weights > subtree_weights[roots]
        is_centroid = on_centroid_path.copy()
        is_centroid[parents[on_centroid_path & (parents >= 0)]] = False
        is_centroid_child = is_centroid[parents] & (parents >= 0)
        parents = np.where(is_centroid_child, -1, parents)

        in_centroid_subtree = is_centroid | is_centroid_child[_find_roots(parents)]
        centroid_sums = np.zeros_like(values)
        centroid_weights = np.zeros_like(subtree_weights)
        np.add.at(
            centroid_sums, roots[in_centroid_subtree], values[in_centroid_subtree]
        )
        centroid_weights[roots[is_centroid]] = subtree_weights[is_centroid]
        sums[remaining[on_centroid_path]] += centroid_sums[roots[on_centroid_path]]

        keep_mask = ~is_centroid
        parents = np.where(parents >= 0, (np.cumsum(keep_mask) - 1)[parents], -1)[
            keep_mask
        ]
        subtree_weights = (
            subtree_weights - on_centroid_path * centroid_weights[roots]
        )[keep_mask]
        remaining = remaining[keep_mask]
        values = values[keep_mask]
    return sums


def _find_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node's component by pointer jumping."""
    ancestors = np.where(parents >= 0, parents, np.arange(len(parents)))
    while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
        ancestors = next_ancestors
    return ancestors
