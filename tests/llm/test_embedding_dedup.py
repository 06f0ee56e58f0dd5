"""Tests for near-duplicate embedding detection against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from ferryline.llm import bundles
from ferryline.llm.embedding_dedup import (
    CrossPolytopeHash,
    cluster_embeddings,
    hadamard_transform,
)
from tests.llm.corpus import components, table, add_conflicting_columns
from tests.support import values

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, generate a random one with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_hadamard_transform_matches_matrix_product():
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    columns = np.random.default_rng(1).normal(size=(16, 3))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns / 4)


@pytest.mark.parametrize(
    "dimensions, least_recall", [(3, 0.98), (64, 0.98), (300, 0.9)]
)
def test_pairs_at_threshold_collide_and_multiprobe_improves_recall(
    dimensions, least_recall
):
    rng = np.random.default_rng(2)
    vectors = unit(rng.normal(size=(1000, dimensions)))
    left, right = map(
        CrossPolytopeHash().buckets,
        (vectors, make_vectors_at_cosine(rng, vectors, 0.98)),
    )
    single_probe_recall = (left[..., 0] == right[..., 0]).any(axis=1).mean()
    multiprobe_recall = (
        ((left == right[..., :1]) | (right == left[..., :1])).any(axis=(1, 2)).mean()
    )
    assert multiprobe_recall >= least_recall
    assert multiprobe_recall > single_probe_recall
    assert dimensions == 3 or len(np.unique(left)) > 0.999 * left.size


def test_finds_duplicates_with_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(3)
    vectors = unit(rng.normal(size=(400, 64)))
    neighbours = [
        make_vectors_at_cosine(rng, vectors[:200], 0.9801),
        make_vectors_at_cosine(rng, vectors[200:], 0.9799),
    ]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(np.vstack([vectors, *neighbours]))
    ]
    duplicates = values(
        cluster_embeddings(table(spark, VECTORS_SCHEMA, rows)).filter("NOT kept")
    )
    assert set(duplicates) <= {
        (vec_id + 400, 1, vec_id, False) for vec_id in range(200)
    }
    assert len(duplicates) >= 190


def test_dense_clusters_match_brute_force(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(bundles, "MEMBERS_PER_BUNDLE", 40)
    rng = np.random.default_rng(4)
    centres = unit(rng.normal(size=(30, 64)))
    chain = [unit(rng.normal(size=(1, 64)))]
    for _ in range(25):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.988))
    vectors = np.vstack(
        [
            centres,
            make_vectors_at_cosine(rng, centres[[0] * 250 + [1] * 20], 0.99),
            *chain,
        ]
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[:60], 3 * vectors[:10]]))
    labels = np.where(
        unit(vectors) @ centres[0] > 0.9, rng.integers(0, 2, len(vectors)), 0
    )
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & np.equal.outer(
        labels, labels
    )
    cluster_ids = components(range(len(vectors)), np.argwhere(adjacency).tolist())

    df = table(spark, VECTORS_SCHEMA, zip(range(len(vectors)), vectors, labels))
    assert values(cluster_embeddings(df, within="label")) == [
        (vec_id, adjacency[vec_id].sum() - 1, cluster_id, vec_id == cluster_id)
        for vec_id, cluster_id in cluster_ids.items()
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = [
        *((vector, 1) for vector in invalid_vectors * 2),
        *[([1.0, 2.0], None)] * 2,
    ]
    singletons += [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1), ([-1.0, -2.0], 1)]
    duplicates = [
        (-3, [1.0, 2.0]),
        (-2, [1e300, 2e300]),
        (-1, [1e-300, 2e-300]),
        (-3, [5.0]),
        (None, [1.0, 2.0]),
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(singletons)] + [
        (*row, 1) for row in duplicates * 2
    ]
    df = add_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows), "id", "bucket", "kept", "scope"
    )
    assert values(cluster_embeddings(df, within="label")) == [
        *((vec_id, 2, -3, vec_id == -3) for vec_id in (-3, -2, -1)),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(singletons))),
    ]
    assert cluster_embeddings(df.limit(0)).isEmpty()
