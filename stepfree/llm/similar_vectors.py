"""Group near-duplicate embeddings by cosine similarity, using LSH with collision counting.

Each vector is projected onto many random directions. Two vectors collide on a projection if one
falls in a window centred on the other (Huang et al., 2015). Pairs with enough collisions for the
target recall are verified by computing their exact cosine similarity.

A window holds a fixed fraction of all vectors, so counting over the full dataset would be
quadratic. Vectors are therefore bucketed by random hyperplanes, in as many hash tables as the
recall requires, and collisions are counted within buckets. Oversized buckets are split into blocks
and processed in tiles (pairs of blocks) of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.llm.batches import mix_hashes
from stepfree.llm.components import connected_components, find_local_roots, map_to_roots
from stepfree.storage import materialize

# Each hash table shuffles all vectors, so this limits how many copies are on disk at once.
HASH_TABLES_PER_PASS = 3

_VERIFY_PAIRS = 4096


@dataclass(frozen=True)
class CollisionOptions:
    """Settings for the LSH similarity search.

    A pair at ``min_cosine`` is found with probability ``recall``, and closer pairs with higher
    probability. ``window`` is the collision window's half-width, as a multiple of the distance
    between a pair at ``min_cosine``.
    """

    min_cosine: float = 0.95
    recall: float = 0.9995
    projections: int = 32
    window: float = 2.0
    cell_vectors: int = 1024
    seed: int = 1

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError(
                "The least cosine and the recall must lie between 0 and 1."
            )

    @property
    def half_width(self) -> float:
        return self.window * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that uses at most half of the false-negative budget."""
        p = math.erf(self.window / math.sqrt(2))
        n = self.projections
        binomial_pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)]
        return int(
            np.searchsorted(np.cumsum(binomial_pmf), (1 - self.recall) / 2, "right")
        )

    def cuts(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and the number of hyperplanes per table.

        Bucketing uses the other half of the false-negative budget (see ``min_collisions``).
        """
        num_planes = max(
            0, math.ceil(math.log2(max(num_vectors, 1) / self.cell_vectors))
        )
        if num_planes == 0:
            return 1, 0
        p_same_bucket = (1 - math.acos(self.min_cosine) / math.pi) ** num_planes
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-p_same_bucket)),
            num_planes,
        )


def similar_vector_groups(
    embeddings: DataFrame, options: CollisionOptions = CollisionOptions()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the row's connected component. ``embedding`` is compared
    by cosine similarity in double precision. Embeddings that are null, empty or all zero, or that
    contain a null or non-finite value, have no links. Vectors of different dimensions are never
    linked. Duplicate rows count as separate vectors linked to each other. ``component_id`` is null
    only if every id in the component is null. Other columns are ignored.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "embedding").alias(salt) for salt in "ab")
    )
    hashed = embeddings.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(is_valid, digest).alias("digest"),
    )
    vectors = (
        hashed.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        )
    )
    vectors = materialize(
        vectors.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    matches = _find_similar_vectors(vectors, options)

    roots = connected_components(
        matches.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    with_roots = map_to_roots(vectors.withColumn("root", F.col("node")), "root", roots)
    component_ids = materialize(
        with_roots.groupBy("root").agg(F.min("least_id").alias("name")), "names"
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    vector_groups = (
        with_roots.join(component_ids, "root")
        .join(degrees, "node", "left")
        .drop("embedding")
    )
    component_id = F.coalesce("name", "vec_id")
    return hashed.join(vector_groups, "digest", "left").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _find_similar_vectors(vectors: DataFrame, options: CollisionOptions) -> DataFrame:
    """Return each matched vector's count of linked rows and its local component root, per tile."""
    num_tables, num_planes = options.cuts(vectors.count())

    @F.arrow_udf("array<long>")
    def assign_buckets(embeddings: pa.Array) -> pa.Array:
        return _assign_lsh_buckets(embeddings, num_tables, num_planes, options.seed)

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table_index, row_block, col_block, members in zip(*batch.columns):
                yield _search_tile(
                    table_index.as_py(),
                    row_block.as_py(),
                    col_block.as_py(),
                    members.values,
                    options,
                )

    bucketed = materialize(
        vectors.select("node", assign_buckets("embedding").alias("cells")), "cells"
    )
    assignments = bucketed.select("node", F.posexplode("cells").alias("cut", "cell"))
    num_blocks = F.ceil(F.count("*") / (1.5 * options.cell_vectors)).alias("blocks")
    assignments = assignments.join(
        materialize(assignments.groupBy("cell").agg(num_blocks), "blocks"), "cell"
    )
    assignments = assignments.withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile_keys = (
        "cell",
        "cut",
        F.least("block", "other").alias("row"),
        F.greatest("block", "other").alias("column"),
    )
    assigned_vectors = assignments.join(vectors.join(bucketed, "node"), "node")
    tile_members = F.collect_list(
        F.struct("node", "block", "copies", "cells", "embedding")
    )
    pass_results = []
    for first_table in range(0, num_tables, HASH_TABLES_PER_PASS):
        pass_vectors = assigned_vectors.filter(
            F.col("cut").between(first_table, first_table + HASH_TABLES_PER_PASS - 1)
        )
        tiles = (
            pass_vectors.groupBy(*tile_keys)
            .agg(tile_members.alias("seats"))
            .drop("cell")
        )
        matches = tiles.mapInArrow(search_tiles, "node long, links long, root long")
        pass_results.append(materialize(matches, "neighbours"))
    return reduce(DataFrame.union, pass_results)


def _assign_lsh_buckets(
    embeddings: pa.Array, num_tables: int, num_planes: int, seed: int
) -> pa.Array:
    """Hash each vector's dimension and hyperplane sign bits to one bucket id per hash table."""
    dims = pc.list_value_length(embeddings).to_numpy()
    buckets = np.empty((len(dims), num_tables), np.uint64)
    for dim in np.unique(dims):
        rng = np.random.default_rng([seed, dim, 0])
        normals = rng.normal(size=(dim, num_tables * num_planes))
        salts = rng.integers(2**64, size=num_tables, dtype=np.uint64)
        unit_vectors = _l2_normalize(embeddings.filter(dims == dim))
        sign_bits = (unit_vectors @ normals > 0).reshape(
            len(unit_vectors), num_tables, num_planes
        )
        codes = sign_bits @ (1 << np.arange(num_planes, dtype=np.uint64))
        buckets[dims == dim] = mix_hashes(codes + salts)
    return pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64()))


def _search_tile(
    table_index: int,
    row_block: int,
    col_block: int,
    members: pa.StructArray,
    options: CollisionOptions,
) -> pa.RecordBatch:
    """Find similar vectors between two blocks of a bucket, or within a single block."""
    *scalar_fields, buckets, embeddings = members.flatten()
    nodes, blocks, copies = (values.to_numpy() for values in scalar_fields)
    unit_vectors = _l2_normalize(embeddings)
    buckets = buckets.flatten().to_numpy().reshape(len(nodes), -1)
    rng = np.random.default_rng([options.seed, unit_vectors.shape[1], 1])
    directions = rng.normal(size=(options.projections, unit_vectors.shape[1]))
    queries = np.flatnonzero(blocks == row_block)
    points = np.flatnonzero(blocks == col_block)
    counts = collision_counts(
        directions @ unit_vectors[queries].T,
        directions @ unit_vectors[points].T,
        options.half_width,
    )
    is_candidate = counts >= options.min_collisions
    left, right = np.nonzero(
        np.triu(is_candidate, 1) if row_block == col_block else is_candidate
    )
    left, right = queries[left], points[right]
    # Deduplicate pairs: count each only in the first hash table where it shares a bucket.
    for earlier_buckets in buckets.T[:table_index]:
        is_new_pair = earlier_buckets[left] != earlier_buckets[right]
        left = left[is_new_pair]
        right = right[is_new_pair]
    cosines = np.empty(len(left))
    for start in range(0, len(left), _VERIFY_PAIRS):
        chunk = slice(start, start + _VERIFY_PAIRS)
        cosines[chunk] = np.einsum(
            "ij,ij->i", unit_vectors[left[chunk]], unit_vectors[right[chunk]]
        )
    left = left[cosines >= options.min_cosine]
    right = right[cosines >= options.min_cosine]
    degrees = np.zeros(len(nodes), np.int64)
    np.add.at(degrees, left, copies[right])
    np.add.at(degrees, right, copies[left])
    roots = nodes[find_local_roots(len(nodes), left, right)]
    return pa.record_batch([nodes, degrees, roots], ["node", "links", "root"]).filter(
        degrees > 0
    )


def collision_counts(
    queries: np.ndarray, points: np.ndarray, half_width: float
) -> np.ndarray:
    """Count the projections (rows) on which each point falls within each query's window.

    Points are sorted along each projection, so a window is a contiguous range of ranks.
    """
    rank_dtype = np.min_scalar_type(2 * points.shape[1])
    counts = np.zeros(
        (queries.shape[1], points.shape[1]), np.min_scalar_type(len(points))
    )
    ranks = np.empty(points.shape[1], rank_dtype)
    for centres, positions in zip(queries, points):
        order = np.argsort(positions)
        ranks[order] = np.arange(len(order))
        start = np.searchsorted(positions[order], centres - half_width).astype(
            rank_dtype
        )
        end = np.searchsorted(positions[order], centres + half_width, "right").astype(
            rank_dtype
        )
        # Unsigned subtraction wraps ranks before the window to large values, which excludes them.
        counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
    return counts


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    """Return vectors of equal dimension as a matrix of unit-norm rows.

    Rows are scaled first so that squaring them does not overflow or underflow.
    """
    matrix = (
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1).astype(np.float64)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
