import math
from collections import Counter

import numpy as np
import pytest

from tablewarden.llm import embedding_dedup
from tablewarden.llm.embedding_dedup import LshSearch, group_similar_embeddings
from tests.llm.texts import components
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return a random unit vector for each input vector, with exactly the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = units(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("cell_vectors", [1024, 16])
def test_links_and_groups_match_brute_force(crowded, cell_vectors):
    rng = np.random.default_rng(1)
    base_vectors = units(rng.standard_normal((200, 24)))
    loose_cluster = rotate_to_cosine(
        rng, np.repeat(base_vectors[:1], 150, axis=0), 0.99
    )
    dense_clusters = rotate_to_cosine(
        rng, np.repeat(base_vectors[:2], 150, axis=0), 0.9975
    )
    near_threshold = [
        rotate_to_cosine(rng, base_vectors[:60], 0.9801),
        rotate_to_cosine(rng, base_vectors[60:120], 0.9799),
    ]
    vectors = np.vstack(
        [
            base_vectors,
            loose_cluster,
            dense_clusters,
            *near_threshold,
            loose_cluster[:9],
            dense_clusters[:9],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.15).astype(int)

    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    groups = components(
        {
            vec_id: {ids[neighbor] for neighbor in np.flatnonzero(row)}
            for vec_id, row in zip(ids, adjacency)
        }
    )
    expected = [
        (vec_id, int(row.sum()), min(groups[vec_id]), vec_id == min(groups[vec_id]))
        for vec_id, row in zip(ids, adjacency)
    ]
    rows = zip(
        ids, (vectors * rng.choice([1.0, 3.0], (len(ids), 1))).tolist(), labels.tolist()
    )
    search = LshSearch(recall=0.99999, cell_vectors=cell_vectors)
    assert_same_rows(group_similar_embeddings(crowded(rows, SCHEMA), search), expected)


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_lsh_meets_target_recall_at_threshold_with_few_false_positives(recall):
    rng = np.random.default_rng(2)
    search = LshSearch(recall=recall)
    queries = units(rng.standard_normal((2000, 64)))
    neighbors = rotate_to_cosine(rng, queries, search.threshold)
    is_candidate = search.collisions(queries, neighbors) >= search.least_collisions
    shares_cell = (search.cells(queries, 12) == search.cells(neighbors, 12)).any(axis=1)
    assert (is_candidate.diagonal() & shares_cell).mean() >= recall - 3 * math.sqrt(
        recall * (1 - recall) / 2000
    )
    assert is_candidate.sum() - is_candidate.trace() < 40


def test_dense_cluster_links_are_counted_without_pairwise_search(crowded, monkeypatch):
    rng = np.random.default_rng(3)
    tile_row_counts = []
    original_tiles = embedding_dedup._tiles
    cluster = rotate_to_cosine(
        rng, np.repeat(units(rng.standard_normal((1, 24))), 500, axis=0), 0.997
    )
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_row_counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    embeddings = crowded(
        [(vec_id, vector, 1) for vec_id, vector in enumerate(cluster.tolist())], SCHEMA
    )
    actual = group_similar_embeddings(embeddings, LshSearch(cell_vectors=8))
    assert_same_rows(actual, [(vec_id, 499, 0, vec_id == 0) for vec_id in range(500)])
    assert tile_row_counts == [0]


def sample_cone_vectors(rng, n_vectors):
    """Sample anisotropic unit vectors that share a direction, with pairwise cosine similarity near 0.8."""
    return units(2 + rng.standard_normal((n_vectors, 64)))


def test_lsh_prunes_pairs_and_limits_replication_growth_on_anisotropic_vectors():
    rng = np.random.default_rng(4)
    search = LshSearch()
    replication_factors = []
    for n_vectors in (20_000, 80_000):
        vectors = sample_cone_vectors(rng, n_vectors)
        cells = (
            search.cutting(vectors[:256], n_vectors).cells(vectors, search).to_pylist()
        )
        cell_sizes = np.array(
            list(
                Counter(
                    cell for vector_cells in cells for cell in enumerate(vector_cells)
                ).values()
            )
        )
        replication_factors.append(
            cell_sizes @ np.ceil(cell_sizes / (2 * search.cell_vectors)) / n_vectors
        )
    assert (
        replication_factors[1] < 1.8 * replication_factors[0]
        and cell_sizes @ cell_sizes < 0.25 * n_vectors**2
    )


def test_default_search_has_high_recall_on_anisotropic_vectors(table):
    rng = np.random.default_rng(5)
    near_centroid = rotate_to_cosine(rng, np.full((200, 64), 1 / 8), 0.99)
    vectors = np.vstack([near_centroid, sample_cone_vectors(rng, 23_800)])
    vectors = np.vstack([vectors, rotate_to_cosine(rng, vectors[:1000], 0.9801)])
    expected_counts = np.concatenate(
        [
            (block @ vectors.T >= 0.98).sum(axis=1) - 1
            for block in np.split(vectors, 100)
        ]
    )
    embeddings = table(
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)], SCHEMA
    )
    actual_counts = (
        group_similar_embeddings(embeddings)
        .orderBy("vec_id")
        .toArrow()["n_links"]
        .to_numpy()
    )
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() >= 0.99 * expected_counts.sum() >= 1980


def test_handles_edge_case_vectors(crowded):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singletons = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)),
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    singletons += [
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
        (24, [-1.0, -2.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    duplicates = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in duplicates
    ]
    assert_same_rows(
        group_similar_embeddings(crowded(singletons + duplicates, SCHEMA)), expected
    )


def test_compares_all_rows_without_label_column(crowded):
    embeddings = crowded([(1, [1.0, 2.0], None), (2, [2.0, 4.1], 5)], SCHEMA)
    assert_same_rows(
        group_similar_embeddings(embeddings, label_column=None),
        [(1, 1, 1, True), (2, 1, 1, False)],
    )
