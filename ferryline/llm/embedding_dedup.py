"""Near-duplicate detection for embeddings, using multiprobe cross-polytope LSH with verification.

The hash follows Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH
for Angular Distance" (2015). Three rounds of random sign flips and a fast Hadamard transform rotate
a vector, and its hash is the nearest signed axis. A table's *bucket* combines several such hashes.
Each vector hashes to one *home* bucket per table, and also probes the closest neighbouring buckets.

Bucket keys are shuffled without the vectors. Colliding vectors are then compared in bundles by
exact cosine similarity, so there are no false positives and a large cluster of near-duplicates does
not produce a row per pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, lit, struct, when, xxhash64

from ferryline.llm.arrays import list_array, splitmix64
from ferryline.llm.bundles import (
    assign_bundles,
    deduplicate_by_fingerprint,
    compare_bundles,
    grid_skew_join,
    with_component_ids,
)
from ferryline.llm.tasks import (
    Batches,
    OutputColumns,
    map_batches,
    materialize,
    deduplicate_by_id,
)
from ferryline.llm.vectors import is_within_bound, as_matrix, split_by_vector_length

# Short vectors are zero-padded, since a few sign flips give too few distinct rotations.
MIN_ROTATED_DIMENSIONS = 16


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH where more ``hashes`` shrink buckets, and more ``tables`` and ``probes`` improve recall.

    In 64 dimensions the defaults give 2**28 buckets per table and over 99.9% recall for pairs with
    a cosine similarity of 0.98. A much lower threshold needs fewer hashes per table.
    """

    tables: int = 8
    hashes: int = 4
    probes: int = 4
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each vector and table, with the home bucket first."""
        dim = max(1 << (vectors.shape[1] - 1).bit_length(), MIN_ROTATED_DIMENSIONS)
        padded = np.zeros((dim, 1, len(vectors)), np.float32)
        padded[: vectors.shape[1], 0] = _l2_normalize(vectors).T
        rng = np.random.default_rng(self.seed)
        buckets_by_table = []
        for table in range(self.tables):
            rotated = padded
            for signs in rng.choice(np.float32([-1, 1]), (3, dim, self.hashes, 1)):
                rotated = hadamard_transform(rotated * signs)
            buckets_by_table.append(self._probe(rotated.transpose(2, 1, 0), table))
        return np.stack(buckets_by_table, axis=1)

    def _probe(self, rotated: np.ndarray, table: int) -> np.ndarray:
        """Return the buckets with the lowest total squared gap to each hash's top projection."""
        projections = np.concatenate([rotated, -rotated], axis=2)
        axes = np.argsort(-projections, axis=2)[..., : self.probes]
        top_projections = np.take_along_axis(projections, axes, axis=2)
        axis_costs = (top_projections[..., :1] - top_projections) ** 2
        buckets = splitmix64(np.full((len(rotated), 1), table + 1, np.uint64))
        costs = np.zeros(buckets.shape, np.float32)
        for axis, axis_cost in zip(axes.swapaxes(0, 1), axis_costs.swapaxes(0, 1)):
            extended = buckets[:, :, None] + axis[:, None].astype(np.uint64)
            buckets = splitmix64(extended).reshape(len(axis), -1)
            costs = (costs[:, :, None] + axis_cost[:, None]).reshape(len(axis), -1)
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            buckets, costs = (
                np.take_along_axis(x, best_idx, axis=1) for x in (buckets, costs)
            )
        return buckets


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0, whose length must be 2**n."""
    size = len(values)
    result = values.reshape(len(values), -1)
    stride = 1
    while stride < size:
        low, high = result.reshape(size // (2 * stride), 2, -1).swapaxes(0, 1)
        result = np.stack([low + high, low - high], axis=1)
        stride = 2 * stride
    return result.reshape(values.shape) / math.sqrt(size)


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    hashing: CrossPolytopeHash = CrossPolytopeHash(),
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Two rows are linked if LSH finds them as candidates and the double-precision cosine similarity
    of their ``embedding`` is at least ``threshold``. They must have the same dimension, and the
    same value in the ``within`` column, if given. Identical vectors are always linked. A row has no
    links if that value or its vector is null, or if the vector is empty, all zeros or has a null or
    non-finite component. ``kept`` marks the smallest id in each connected component.

    Rows with a null ``vec_id`` are dropped, duplicate ids keep the vector that sorts first, and
    other columns are ignored. Empty input returns an empty result.
    """
    label = col(within) if within else lit(0)
    df = vectors.select(col("vec_id").alias("id"), "embedding", label.alias("label"))
    df = deduplicate_by_id(df, "id", ["embedding", "label"])
    is_valid = (
        col("label").isNotNull()
        & is_within_bound("embedding", math.inf)
        & exists("embedding", lambda x: x != 0)
    )
    hashes = [
        xxhash64(lit(half), "label", "embedding").alias(half)
        for half in ("low", "high")
    ]
    items = materialize(
        df.select("id", when(is_valid, struct(hashes)).alias("fingerprint"))
    )
    representatives = deduplicate_by_fingerprint(items)
    distinct_vectors = materialize(
        df.join(representatives, "id").selectExpr(
            "id", "copies", "embedding", "xxhash64(label, size(embedding)) AS scope"
        )
    )

    collisions = _find_bucket_collisions(distinct_vectors, hashing)
    # Most vectors in a near-duplicate cluster share the same minimum colliding id.
    families = collisions.groupBy("id").agg(F.min("first").alias("family"))
    members = distinct_vectors.join(families, "id").withColumn(
        "size", F.size("embedding")
    )
    members = assign_bundles(materialize(members))
    bundle_buckets = collisions.join(members.select("id", "bundle"), "id").groupBy(
        "bucket", "bundle"
    )
    bundle_buckets = materialize(bundle_buckets.agg(F.max("is_home").alias("is_home")))
    home_buckets = bundle_buckets.filter("is_home").selectExpr(
        "bucket", "bundle AS other"
    )
    links = compare_bundles(
        members.drop("size"),
        grid_skew_join(bundle_buckets, home_buckets, "bucket").select(
            "bundle", "other"
        ),
        partial(_cosine_matches, threshold=threshold),
    )
    return with_component_ids(items, representatives, links).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def _find_bucket_collisions(
    vectors: DataFrame, hashing: CrossPolytopeHash
) -> DataFrame:
    """Return probes of home buckets hit by multiple vectors, with their minimum id as ``first``."""
    hashed = map_batches(
        vectors,
        partial(_hash_embeddings, hashing=hashing),
        "id long, buckets array<long>",
    )
    probes = (
        materialize(hashed)
        .selectExpr(
            "id",
            f"size(buckets) DIV {hashing.tables} AS probes",
            "posexplode(buckets) AS (place, bucket)",
        )
        .selectExpr("id", "bucket", "place % probes = 0 AS is_home")
    )
    bucket_stats = probes.groupBy("bucket").agg(
        F.min("id").alias("first"),
        expr("count(*) > 1 AND max(is_home)").alias("is_meeting"),
    )
    collision_buckets = materialize(
        bucket_stats.filter("is_meeting").select("bucket", "first")
    )
    return materialize(probes.join(collision_buckets, "bucket"))


def _hash_embeddings(
    batches: Batches, hashing: CrossPolytopeHash
) -> Iterator[OutputColumns]:
    for batch in batches:
        for rows in split_by_vector_length(batch, "embedding"):
            buckets = hashing.buckets(as_matrix(rows["embedding"], np.float64))
            buckets = splitmix64(
                buckets + rows["scope"].to_numpy().view(np.uint64)[:, None, None]
            )
            offsets = buckets[0].size * np.arange(len(buckets) + 1)
            yield rows["id"], list_array(buckets.view(np.int64).ravel(), offsets)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, so that squaring cannot overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_matches(
    left: pa.StructArray, right: pa.StructArray, threshold: float
) -> np.ndarray:
    combined = pa.concat_arrays([left.field("embedding"), right.field("embedding")])
    left_vecs, right_vecs = np.split(
        _rescale_vectors(as_matrix(combined, np.float64)), [len(left)]
    )
    norm_products = np.outer(
        np.linalg.norm(left_vecs, axis=1), np.linalg.norm(right_vecs, axis=1)
    )
    same_scope = np.equal.outer(
        left.field("scope").to_numpy(), right.field("scope").to_numpy()
    )
    return same_scope & (left_vecs @ right_vecs.T / norm_products >= threshold)
