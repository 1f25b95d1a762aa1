"""Connected components for distributed edge tables and for small graphs within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.storage import materialize


def connected_components(
    edges: DataFrame, known_roots: DataFrame | None = None
) -> DataFrame:
    """Return (``node``, ``root``) for each non-root node in the graph with edges (``a``, ``b``).

    The root is the smallest node in a component. ``known_roots`` is a previous result to update
    with the new edges. Each iteration attaches nodes to their smallest neighbour, compresses paths
    and contracts each tree to one node. The node count at least halves every two iterations, and
    each step is materialized.
    """
    roots = known_roots
    if known_roots is not None:
        edges = map_to_roots(map_to_roots(edges, "a", known_roots), "b", known_roots)
    while True:
        normalized = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(normalized.filter("a < b").distinct(), "links")
        parents = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        if edges.isEmpty():
            return parents if roots is None else roots
        merged = _compress_paths(materialize(parents, "parents"))
        if roots is None:
            roots = merged
        else:
            roots = materialize(
                map_to_roots(roots, "root", merged).unionByName(merged), "roots"
            )
        edges = map_to_roots(map_to_roots(edges, "a", merged), "b", merged)


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root. Spark's skew join handles giant components."""
    lookup = roots.select(F.col("node").alias(column), F.col("root").alias("its_root"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("its_root", column)).select(*df.columns)


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges (``left``, ``right``)."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point each node directly at its root. Each iteration divides the tree depth by four."""
    while True:
        non_roots = forest.select(F.col("node").alias("root"))
        if forest.join(non_roots, "root", "left_semi").isEmpty():
            return forest
        compressed = forest
        for _ in range(3):
            compressed = map_to_roots(compressed, "root", forest)
        forest = materialize(compressed, "parents")
