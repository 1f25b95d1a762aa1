import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stepfree.llm import jobs
from stepfree.llm.similar_vectors import (
    CollisionOptions,
    collision_counts,
    similar_vector_groups,
)
from tests.llm.support import components


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def brute_force_clusters(vectors: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.95
    roots = components(range(len(normalized)), np.argwhere(adjacency).tolist())
    return [(n, adjacency[n].sum() - 1, root, n == root) for n, root in roots.items()]


def test_counts_collisions_in_query_centered_windows():
    queries, points = np.split(
        np.random.default_rng(1).normal(size=(20, 300)), [100], axis=1
    )
    expected = (np.abs(queries[:, :, None] - points[:, None]) <= 0.4).sum(axis=0)
    assert (collision_counts(queries, points, 0.4) == expected).all()


def test_min_collisions_is_highest_threshold_meeting_recall():
    options = CollisionOptions(recall=0.9)
    offsets = np.random.default_rng(2).normal(
        0, math.sqrt(0.1), (50_000, options.projections)
    )
    counts = (np.abs(offsets) <= options.half_width).sum(axis=1)
    assert (
        (counts >= options.min_collisions).mean()
        >= 0.95
        > (counts > options.min_collisions).mean()
    )


def test_groups_match_brute_force_across_cells_and_tiles(spark):
    """Use skewed data: a third of the vectors share a cell, and many are near the threshold."""
    rng = np.random.default_rng(3)
    centers = np.concatenate(
        [np.repeat(rng.normal(size=(100, 32)), 6, axis=0), np.ones((300, 32))]
    )
    vectors = rng.permutation(
        centers + rng.normal(size=(900, 32)) * rng.uniform(0.1, 0.3, (900, 1))
    )
    vectors = np.concatenate([vectors, vectors[:40], 3 * vectors[:10]])
    options = CollisionOptions(cell_vectors=60, recall=1 - 1e-7)
    result_df = similar_vector_groups(
        embeddings(spark, list(enumerate(vectors.tolist()))), options
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_clusters(vectors)


def test_handles_edge_case_rows(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    singletons = list(enumerate([*invalid, *invalid, [1.0, 1.0, 0.0], [-1.0, -1.0]]))
    similar = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300, 1.1e-300]),
    ]
    df = embeddings(spark, singletons + similar).withColumns(
        dict.fromkeys(["digest", "kept"], F.lit(1))
    )
    expected = [(n, 0, n, True) for n, _ in singletons] + [
        (n, 3, 20, n == 20) for n, _ in similar
    ]
    assert Counter(map(tuple, similar_vector_groups(df).collect())) == Counter(expected)
    assert similar_vector_groups(embeddings(spark, [])).count() == 0


def test_near_duplicate_embeddings_match_brute_force(spark, data_dir):
    rows = (
        jobs.read_corpus_table(spark, data_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    actual = jobs.near_duplicate_embeddings(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == brute_force_clusters(
        np.array([row.embedding for row in rows])
    )
