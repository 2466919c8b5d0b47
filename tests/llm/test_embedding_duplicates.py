"""Test lattice LSH and embedding deduplication against brute force on synthetic vectors."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from insiderlens.llm.embedding_duplicates import embedding_duplicates
from insiderlens.llm.lattice import E8_ROOTS, LatticeHash, nearest_points
from tests.llm.brute_force import connected_components
from tests.support.compare import assert_same_rows, collect_column


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the inputs."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - np.vecdot(orthogonal, vectors)[:, None] * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture
def embeddings(spark):
    return lambda rows: spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    )


def test_decoder_returns_nearest_e8_lattice_point():
    points = np.random.default_rng(0).normal(size=(2000, 8)) * 3
    nearest = nearest_points(points)
    assert len(E8_ROOTS) == 240
    assert np.all(nearest.sum(axis=1) % 2 == 0) and np.all(
        np.ptp(nearest % 1, axis=1) == 0
    )
    neighbour_dist = np.linalg.norm((points - nearest)[:, None] - E8_ROOTS, axis=2).min(
        axis=1
    )
    assert np.all(np.linalg.norm(points - nearest, axis=1) <= neighbour_dist)


@pytest.mark.parametrize("vectors", [1000, 10**7])
def test_planned_hash_tables_reach_recall_at_threshold_with_few_false_positives(
    vectors,
):
    rng = np.random.default_rng(1)
    lsh = LatticeHash.plan(vectors, 0.9, 0.995)
    originals = normalize_vectors(rng.normal(size=(2000, 64)))

    def collision_rate(cosine):
        left = lsh.cells(originals)
        right = lsh.cells(rotate_to_cosine(originals, cosine, rng))
        return (left[..., None] == right[:, :, None]).any(axis=(1, 2, 3)).mean()

    assert collision_rate(0.9) >= 0.985
    assert collision_rate(0.0) <= 0.002


def make_clustered_vectors(count, rng):
    """Return unit vectors with a pairwise cosine similarity of about 0.5."""
    return rotate_to_cosine(np.eye(64)[[0] * count], math.sqrt(0.5), rng)


def test_comparisons_grow_subquadratically_for_clustered_vectors():
    def count_comparisons(count):
        vectors = make_clustered_vectors(count, np.random.default_rng(3))
        lsh = LatticeHash.plan(count, 0.9, 0.995, np.vecdot(vectors[1:], vectors[:-1]))
        _, bucket_sizes = np.unique(lsh.cells(vectors), return_counts=True)
        return (bucket_sizes * (bucket_sizes - 1) // 2).sum()

    assert count_comparisons(25_000) < 10 * count_comparisons(5000)


def test_default_recall_holds_for_clustered_vectors(embeddings):
    rng = np.random.default_rng(4)
    originals = make_clustered_vectors(1000, rng)
    vectors = np.concatenate([originals, rotate_to_cosine(originals, 0.905, rng)])
    degrees = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    result_df = embedding_duplicates(embeddings(list(enumerate(vectors.tolist()))))
    link_counts = np.array(collect_column(result_df.orderBy("vec_id"), "n_links"))
    assert np.all(link_counts <= degrees) and link_counts.sum() >= 0.99 * degrees.sum()


def test_links_match_brute_force_for_dense_sparse_and_exact_duplicate_clusters(
    embeddings, as_if_large
):
    rng = np.random.default_rng(2)
    centres = normalize_vectors(rng.normal(size=(60, 32)))
    parts = [
        centres,
        rotate_to_cosine(centres, 0.89, rng),
        rotate_to_cosine(centres, 0.95, rng),
        centres[[3] * 70],
    ]
    parts += [
        rotate_to_cosine(centres[[0] * 70], cosine, rng) for cosine in (0.999, 0.97)
    ]
    vectors = rng.permutation(np.concatenate(parts))

    edges = np.argwhere(np.triu(vectors @ vectors.T >= 0.9, 1)).tolist()
    degrees = Counter(np.ravel(edges).tolist())
    roots = connected_components(range(len(vectors)), edges)
    result_df = embedding_duplicates(
        embeddings(list(enumerate(vectors.tolist()))), recall=1 - 1e-7
    )
    assert_same_rows(
        result_df, [(n, degrees[n], root, n == root) for n, root in roots.items()]
    )


def test_invalid_opposite_and_mismatched_dimension_vectors_have_no_links(embeddings):
    unmatched = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    unmatched += [[1.0, 2.0, 0.0], [-1.0, -2.0]]
    parallel = [
        (100, [1.0, 2.0]),
        (100, [1.0, 2.0]),
        (101, [1e300, 2e300]),
        (102, [1e-300, 2e-300]),
    ]
    df = embeddings([*enumerate(unmatched), *parallel, (None, [1.0, 2.0])])

    result_df = embedding_duplicates(
        df.withColumns(dict.fromkeys(["id", "n_links"], lit(7)))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(unmatched))]
    assert_same_rows(
        result_df, expected + [(n, 2, 100, n == 100) for n in (100, 101, 102)]
    )
