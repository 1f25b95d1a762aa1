"""Near-duplicate document detection with b-bit MinHash and LSH over word shingles.

Documents that agree on a band of MinHash values share an LSH bucket. Their packed b-bit signatures
filter the candidates, and the exact Jaccard similarity of the shingle sets confirms each match.

The pairs in a bucket are never materialized. Identical sets are deduplicated first. Each set is
then compared with one leader, which clusters near-duplicate groups of any size in linear work.
Only sets that still share a bucket with another group are compared again, in tiles of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.llm.batches import (
    Words,
    sizes_to_offsets,
    mix_hashes,
    slice_by_size,
    apply_text_udf,
)
from stepfree.llm.components import connected_components, find_local_roots, map_to_roots
from stepfree.llm.documents import (
    document_key,
    key_documents,
    prevent_broadcast,
    sanitize_text,
    with_struct_fields,
)
from stepfree.llm.packed_bits import SignatureShape
from stepfree.storage import materialize, materialize_steps

# Approximate number of shingles per side of a tile. Each set counts as at least _MIN_WEIGHT.
TILE_SHINGLES = 200_000
_MIN_WEIGHT = 400

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BLOCK = 512


@dataclass(frozen=True)
class MinHashOptions:
    """MinHash LSH settings. Sets match when their Jaccard similarity is at least ``min_percent``.

    With the defaults, banding misses a pair exactly at the threshold with probability 1 in 90,000,
    and the pair's estimate falls ``tolerance`` standard errors short about as rarely. At a
    similarity of 0.8 the rate is 1 in 10^7.
    """

    min_percent: int = 75
    shingle_words: int = 5
    bands: int = 42
    band_minima: int = 5
    shape: SignatureShape = SignatureShape(minima=256, bits=4)
    tolerance: float = 4.5
    seed: int = 1

    def __post_init__(self):
        if self.bands * self.band_minima > self.shape.minima:
            raise ValueError("The bands need more minima than a signature has.")

    def may_link(self, left: Column, right: Column) -> Column:
        """Return whether two sets are a candidate match based on their sizes and signatures."""
        threshold = self.min_percent / 100
        sizes = left["n_shingles"], right["n_shingles"]
        estimate = self.shape.similarity(left["signature"], right["signature"])
        return (100 * F.least(*sizes) >= self.min_percent * F.greatest(*sizes)) & (
            estimate
            >= threshold - self.tolerance * self.shape.standard_error(threshold)
        )


def near_duplicate_groups(
    docs: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    counts as one shingle. Null or blank text has no shingles and matches nothing. Rows with the
    same id are each evaluated on their own text. ``component_id`` is null only when every id in
    the group is null. Other columns are ignored.
    """
    return materialize_steps(lambda: _assign_groups(docs, options), "groups").select(
        F.col("key.doc_id").alias("doc_id"),
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Keep exactly one row per group, the one with the minimum id, preserving all columns."""
    groups = materialize_steps(lambda: _assign_groups(docs, options), "groups")
    canonical_keys = groups.filter("key = first").select("key").distinct()
    return (
        key_documents(docs)
        .dropDuplicates(["key"])
        .join(prevent_broadcast(canonical_keys), "key")
        .select("row.*")
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()[words.sequence]
    word_counts = np.diff(words.offsets)
    remaining_words = np.repeat(words.offsets[1:], word_counts) - np.arange(
        len(word_hashes)
    )
    hashes = word_hashes
    for shift in range(1, width):
        hashes = hashes * _MULTIPLIER + np.roll(word_hashes, -shift) * (
            remaining_words > shift
        )
    hashes = mix_hashes(hashes)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    sorted_hashes = (
        np.sort(hashes[start : start + n])
        for start, n in zip(words.offsets, shingle_counts)
    )
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]) for row in sorted_hashes
    ]


def _assign_groups(docs: DataFrame, options: MinHashOptions) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and the minimum key of its group (``first``)."""
    keyed_docs = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    schema = (
        "n_shingles long, digest binary, signature array<long>, buckets array<long>"
    )
    sketch = apply_text_udf(lambda texts: _compute_sketches(texts, options), schema)
    sketches = materialize(
        with_struct_fields(keyed_docs, sketch).drop("text"), "sketches"
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            F.first(F.struct("n_shingles", "signature")).alias("sketch"),
            F.first("buckets").alias("buckets"),
        )
    )
    distinct_sets = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()), "sets"
    )

    set_roots = distinct_sets.select("digest", "key", F.col("node").alias("root"))
    set_roots = map_to_roots(
        set_roots, "root", _find_components(distinct_sets, keyed_docs, options)
    )
    canonical_keys = materialize(
        set_roots.groupBy("root").agg(F.min("key").alias("first")), "firsts"
    )
    canonical_by_digest = set_roots.join(canonical_keys, "root").select(
        "digest", "first"
    )
    return sketches.join(canonical_by_digest, "digest", "left").select(
        "key", "n_shingles", F.coalesce("first", "key").alias("first")
    )


def _compute_sketches(texts: pa.Array, options: MinHashOptions) -> list:
    """Compute each text's shingle count, set digest, packed signature and LSH bucket per band."""
    shape = options.shape
    sets = shingle_sets(texts, options.shingle_words)
    rng = np.random.default_rng(options.seed)
    multipliers = rng.integers(2**32, size=(shape.minima, 1), dtype=np.uint32) | 1
    minima = np.full((len(sets), shape.minima), 2**32 - 1, np.uint32)
    for doc_minima, shingles in zip(minima, sets):
        for start in range(0, len(shingles), _HASH_BLOCK):
            permuted = multipliers * shingles[start : start + _HASH_BLOCK].astype(
                np.uint32
            )
            np.minimum(doc_minima, permuted.min(axis=1), out=doc_minima)
    # A product's low bits depend only on its operands' low bits, so mix before truncating.
    mixed = mix_hashes(minima + (np.arange(shape.minima, dtype=np.uint64) << 32))
    low_bits = mixed.reshape(len(sets), shape.words, shape.per_word) % 2**shape.bits
    signatures = (low_bits << np.arange(0, 64, shape.bits, dtype=np.uint64)).sum(axis=2)
    banded = mixed[:, : options.bands * options.band_minima].reshape(
        len(sets), options.bands, -1
    )
    return [
        pa.array(map(len, sets), pa.int64()),
        pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        pa.array(list(signatures.view(np.int64))),
        pa.array(list(banded.sum(axis=2).view(np.int64))),
    ]


def _find_components(
    distinct_sets: DataFrame, keyed_docs: DataFrame, options: MinHashOptions
) -> DataFrame:
    """Find the connected components of the similarity graph over the distinct shingle sets."""
    weight = F.greatest("sketch.n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
    node_buckets = distinct_sets.select(
        "node", weight, F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = materialize(
        node_buckets.join(shared_buckets, "bucket").select(
            *node_buckets.columns, total_bucket_size
        ),
        "members",
    )
    candidates = prevent_broadcast(
        distinct_sets.select("node", "key").join(members, "node", "left_semi")
    )
    texts = materialize(
        keyed_docs.dropDuplicates(["key"]).join(candidates, "key").drop("key"), "texts"
    )
    sketches = distinct_sets.select("node", "sketch")

    tiles = _build_leader_tiles(members, sketches, options)
    roots = connected_components(_confirm(tiles, texts, options))
    tiles = _build_cross_group_tiles(members, sketches, roots, options)
    return connected_components(_confirm(tiles, texts, options), roots)


def _build_leader_tiles(
    members: DataFrame, sketches: DataFrame, options: MinHashOptions
) -> DataFrame:
    """Assign each set to a tile with its most similar bucket leader, salting skewed leaders.

    A bucket's leader is the member with the largest total bucket size (``company``). Among edited
    copies this is the original, which they may all match even when they do not match each other.
    """
    leader = F.max(F.struct("company", "node"))["node"].alias("leader")
    with_leaders = members.join(
        materialize(members.groupBy("bucket").agg(leader), "led"), "bucket"
    )
    leader_sketches = sketches.select(
        F.col("node").alias("leader"), F.col("sketch").alias("other")
    )
    candidates = (
        with_leaders.filter("node != leader")
        .select("node", "weight", "leader")
        .distinct()
    )
    candidates = candidates.join(leader_sketches, "leader").join(sketches, "node")
    estimate = options.shape.similarity(
        F.col("sketch.signature"), F.col("other.signature")
    )
    assignments = (
        candidates.filter(options.may_link(F.col("sketch"), F.col("other")))
        .groupBy("node", "weight")
        .agg(F.max_by("leader", estimate).alias("leader"))
    )
    assignments = materialize(assignments, "choices")
    leaders = materialize(
        assignments.groupBy("leader").agg(_slice_count(F.sum("weight")).alias("n")),
        "leaders",
    )
    salted_members = assignments.join(leaders, "leader").select(
        F.xxhash64("leader", _assign_slice("n")).alias("tile"),
        "node",
        F.lit(False).alias("probes"),
    )
    replicated_leaders = leaders.withColumn(
        "slice", _explode_slices(F.col("n"))
    ).select(F.xxhash64("leader", "slice"), "leader", F.lit(True))
    return salted_members.union(replicated_leaders).withColumn("root", F.col("node"))


def _build_cross_group_tiles(
    members: DataFrame, sketches: DataFrame, roots: DataFrame, options: MinHashOptions
) -> DataFrame:
    """Build tiles comparing the sets outside a bucket's largest group with all bucket members.

    A tile member is dropped if the signatures rule out every candidate on the opposite side.
    """
    member_roots = map_to_roots(
        members.select("bucket", "node", "weight", F.col("node").alias("root")),
        "root",
        roots,
    )
    largest_group = F.max(F.struct("weight", "root"))
    bucket_grids = (
        member_roots.groupBy("bucket", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            largest_group["root"].alias("largest"),
            _slice_count(F.sum("weight") - largest_group["weight"]).alias("rows"),
            _slice_count(F.sum("weight")).alias("columns"),
        )
    )
    candidates = member_roots.join(
        materialize(bucket_grids.filter("rows > 0"), "contested"), "bucket"
    )
    # Probe sets form the rows of the bucket's tile grid, and all members form its columns.
    is_probe = F.col("probes")
    sides = candidates.withColumn("probes", F.explode(F.lit([False, True])))
    n_replicas = F.when(is_probe, F.col("columns")).otherwise(F.col("rows"))
    sides = sides.filter("NOT probes OR root != largest")
    replicated = sides.withColumn("slice", _explode_slices(n_replicas))
    tile = F.when(
        is_probe, F.xxhash64("bucket", _assign_slice("rows"), "slice")
    ).otherwise(F.xxhash64("bucket", "slice", _assign_slice("columns")))
    tile_members = materialize(
        replicated.select(tile.alias("tile"), "node", "root", "probes"), "seats"
    )
    tile_members = tile_members.join(sketches, "node")
    join_condition = F.expr(
        "own.tile = other.tile AND own.probes = (NOT other.probes) AND own.root != other.root"
    ) & options.may_link(F.col("own.sketch"), F.col("other.sketch"))
    return (
        tile_members.alias("own")
        .join(tile_members.alias("other"), join_condition, "left_semi")
        .drop("sketch")
    )


def _slice_count(weight: Column) -> Column:
    return F.ceil(weight / TILE_SHINGLES).cast("int")


def _assign_slice(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")


def _explode_slices(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _confirm(seats: DataFrame, texts: DataFrame, options: MinHashOptions) -> DataFrame:
    """Compare the full sets on the two sides of each tile and emit edges for matching groups."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(batch["bytes"].to_numpy()):
                tiles = batch["seats"][chunk]
                roots, is_probe, member_texts = tiles.flatten().flatten()
                roots, is_probe = roots.to_numpy(), is_probe.to_numpy(
                    zero_copy_only=False
                )
                sets = shingle_sets(member_texts, options.shingle_words)
                offsets = sizes_to_offsets(pc.list_value_length(tiles).to_numpy())
                edges = [
                    _find_tile_edges(
                        roots[tile], is_probe[tile], sets[tile], options.min_percent
                    )
                    for tile in map(slice, offsets, offsets[1:])
                ]
                yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])

    tiles = prevent_broadcast(seats).join(texts, "node").groupBy("tile")
    return tiles.agg(
        F.collect_list(F.struct("root", "probes", "text")).alias("seats"),
        F.sum(F.octet_length("text")).alias("bytes"),
    ).mapInArrow(find_edges, "a long, b long")


def _find_tile_edges(
    roots: np.ndarray, is_probe: np.ndarray, sets: list[np.ndarray], min_percent: int
) -> np.ndarray:
    """Return edges between matching groups as a two-row array.

    The edges form a forest, so there are fewer of them than tile members.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = sizes_to_offsets(sizes)
    unique_shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    groups, group_indices = np.unique(roots, return_inverse=True)
    targets = np.flatnonzero(~is_probe)
    target_codes = codes[np.repeat(~is_probe, sizes)]
    starts = sizes_to_offsets(sizes[targets])[:-1]
    adjacency = np.zeros((len(groups), len(groups)), bool)
    in_probe = np.zeros(len(unique_shingles), np.int32)
    for probe in np.flatnonzero(is_probe):
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = 1
        n_common = np.add.reduceat(in_probe.take(target_codes), starts).astype(np.int64)
        in_probe[probe_codes] = 0
        is_match = 100 * n_common >= min_percent * (
            sizes[probe] + sizes[targets] - n_common
        )
        adjacency[group_indices[probe], group_indices[targets[is_match]]] = True
    merged_roots = groups[find_local_roots(len(groups), *np.nonzero(adjacency))]
    return np.stack([merged_roots, groups])[:, merged_roots != groups]
