"""Tests for embedding nearest-neighbour search and near-duplicate detection against brute-force dot products."""

import math

import numpy as np
import pyarrow as pa
import pytest
from corpora import (
    make_embeddings_df,
    compute_component_ids,
    read_table_rows,
    with_conflicting_columns,
)
from made_up import collect_sorted_rows

from tillhouse.llm import neighbours, vector_copies
from tillhouse.llm.forest import Forest
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.queries import embedding_copy_groups, nearest_embeddings
from tillhouse.llm.vector_copies import Projections, link_near_duplicate_vectors
from tillhouse.llm.vectors import normalize_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, 0.0, 0.0],
]


def round_to_float32(matrix: np.ndarray) -> np.ndarray:
    return matrix.astype(np.float32).astype(np.float64)


def load_sample_matrix(sample_dir: str) -> np.ndarray:
    return np.array(
        [
            row["embedding"]
            for row in sorted(
                read_table_rows(sample_dir, "embeddings"), key=lambda r: r["vec_id"]
            )
        ]
    )


def compute_recall(result_df, matrix: np.ndarray, queries: range, k: int) -> float:
    """Return recall@k, asserting that each query has k distinct, ranked, correctly scored non-self neighbours."""
    rows, hits = collect_sorted_rows(result_df), 0
    assert [row[:2] for row in rows] == [
        (query, rank) for query in queries for rank in range(1, k + 1)
    ]
    for i, query in enumerate(queries):
        _, _, ids, scores = zip(*rows[k * i : k * (i + 1)])
        exact_scores = matrix @ matrix[query]
        assert (
            scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
            and len({*ids, query}) == k + 1
        )
        assert sorted(zip(scores, ids), key=lambda pair: (-pair[0], pair[1])) == list(
            zip(scores, ids)
        )
        hits += len(
            set(ids)
            & set(
                [
                    vec_id
                    for vec_id in np.argsort(-exact_scores)[: k + 1]
                    if vec_id != query
                ][:k]
            )
        )
    return hits / len(rows)


def test_recall_on_sample_embeddings(spark, sample_dir):
    matrix = load_sample_matrix(sample_dir)
    assert (
        compute_recall(
            nearest_embeddings(spark, sample_dir), matrix, range(0, len(matrix), 20), 20
        )
        >= 0.9
    )


def test_recall_with_varying_norms_unsampled_vectors_and_multiple_tiles(spark):
    rng = np.random.default_rng(1)
    matrix = round_to_float32(
        rng.normal(size=(4000, 24)) * rng.lognormal(0, 0.5, size=(4000, 1))
    )
    matrix[:1300] = round_to_float32(matrix[0] + rng.normal(size=(1300, 24)) / 1000)
    df = make_embeddings_df(spark, matrix)
    result_df = nearest_neighbours(
        df, df.filter("vec_id % 5 = 0"), k=10, trees=4, sample_rows=1024, tile_rows=300
    )
    assert compute_recall(result_df, matrix, range(0, 4000, 5), 10) >= 0.9


def test_top_leaves_contain_neighbours_in_clustered_data():
    rng = np.random.default_rng(2)
    matrix = normalize_rows(
        np.repeat(rng.normal(size=(200, 32)), 20, axis=0)
        + rng.normal(size=(4000, 32)) / 5
    )
    forest = Forest.grow(matrix, longest=1.0, trees=6, leaf_rows=30, seed=0)
    leaf_ids = forest.leaves_of(matrix)
    assert sorted(forest.search(matrix[0])) == list(range(6 * 128))
    hits = [
        np.isin(leaf_ids[q : q + 20], forest.best_leaves(matrix[q], 12, 1)).any(axis=1)
        for q in range(0, 4000, 20)
    ]
    assert np.mean(hits) > 0.95


def test_ties_between_identical_vectors_break_by_smallest_id(spark):
    df = make_embeddings_df(spark, [[0.1, 0.7, -0.3]] * 500)
    result_df = nearest_neighbours(
        df, df.filter("vec_id IN (1, 400)"), k=3, trees=2, tile_rows=100
    )
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id") == [
        *[(1, 1, 0), (1, 2, 2), (1, 3, 3)],
        *[(400, 1, 0), (400, 2, 1), (400, 3, 2)],
    ]


def test_duplicate_vectors_do_not_skew_leaves_or_drop_neighbours(spark, monkeypatch):
    indexed_id_counts = []
    original_tiles = neighbours._tiles

    def tiles_spy(indexed_df, *args):
        indexed_id_counts.append(indexed_df.select("id").distinct().count())
        return original_tiles(indexed_df, *args)

    monkeypatch.setattr(neighbours, "_tiles", tiles_spy)
    matrix = np.array(
        [[9.0, 9.0] if n % 3 == 0 else [n % 20 + 1, -(n // 20)] for n in range(600)]
    )
    df = make_embeddings_df(spark, matrix)
    result_df = nearest_neighbours(
        df, df.filter("vec_id % 7 = 0"), k=5, trees=1, leaf_rows=600
    )
    ranked = {
        query: np.argsort(-matrix @ matrix[query], kind="stable")
        for query in range(0, 600, 7)
    }
    expected = [
        (query, *pair)
        for query, ids in ranked.items()
        for pair in enumerate(ids[ids != query][:5], 1)
    ]
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id") == expected
    assert indexed_id_counts == [400 + 6]


def test_invalid_vectors_are_excluded_from_queries_and_results(spark):
    vectors = [
        [1.0, 0.0],
        [1.0, 0.0],
        [-2.0, 1.0],
        [3.0, 0.0],
        [9.0, 9.0],
        *INVALID_VECTORS,
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, vectors, [1, 1, 2, 3, None, *range(10, 17)])
    )
    assert collect_sorted_rows(nearest_neighbours(df, df)) == [
        *[(1, 1, 3, 3), (1, 2, 2, -2)],
        *[(2, 1, 1, -2), (2, 2, 3, -6)],
        *[(3, 1, 1, 3), (3, 2, 2, -6)],
    ]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0]]])
def test_too_few_vectors(spark, vectors):
    df = make_embeddings_df(spark, vectors)
    assert nearest_neighbours(df, df).collect() == []
    assert collect_sorted_rows(link_near_duplicate_vectors(df)) == [
        (0, 0, 0, True)
    ] * len(vectors)


def brute_force_components(matrix: np.ndarray) -> list[tuple]:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = compute_component_ids(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (key, adjacency[key].sum() - 1, root, key == root)
        for key, root in sorted(component_ids.items())
    ]


def test_sample_near_duplicates_match_brute_force(spark, sample_dir):
    assert collect_sorted_rows(
        embedding_copy_groups(spark, sample_dir)
    ) == brute_force_components(load_sample_matrix(sample_dir))


def test_links_chains_dense_clusters_and_duplicates_across_cells_and_tiles(spark):
    rng = np.random.default_rng(3)
    vectors = list(rng.normal(size=(200, 32)))
    for _ in range(300):
        vectors.append(
            vectors[rng.integers(len(vectors))]
            + rng.normal(size=32) * rng.choice([0, 0.1, 0.32])
        )
    vectors += [
        (vectors[0] + rng.normal(size=32) / 20) * rng.uniform(0.1, 9)
        for _ in range(250)
    ]
    vectors += [vectors[1] + rng.normal(size=32) / 4 for _ in range(250)]
    matrix = round_to_float32(rng.permutation(vectors))
    result_df = link_near_duplicate_vectors(
        make_embeddings_df(spark, matrix), tile_rows=100, recall=0.99999
    )
    assert collect_sorted_rows(result_df) == brute_force_components(matrix)


def test_dense_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    tiled_row_counts = []
    original_tiles = vector_copies._tiles

    def tiles_spy(*args):
        tiled_row_counts.append(
            (tiles_df := original_tiles(*args)).filter("cut = 0").count()
        )
        return tiles_df

    monkeypatch.setattr(vector_copies, "_tiles", tiles_spy)
    rng = np.random.default_rng(5)
    matrix = round_to_float32(rng.normal(size=(3000, 32)))
    matrix[:1500] = round_to_float32(matrix[0] + matrix[:1500] / 20)
    result_df = link_near_duplicate_vectors(
        make_embeddings_df(spark, matrix), tile_rows=100, recall=0.9
    )
    assert collect_sorted_rows(result_df.groupBy("n_links", "kept").count()) == [
        (0, True, 1500),
        (1499, False, 1499),
        (1499, True, 1),
    ]
    assert tiled_row_counts[0] < 2 * len(matrix)


def test_calibration_meets_target_recall_with_few_false_positives():
    rng = np.random.default_rng(4)
    hits = []
    false_positive_rates = []
    for seed in range(20):
        left = normalize_rows(rng.normal(size=(200, 48)))
        orthogonal = rng.normal(size=(200, 48))
        orthogonal = normalize_rows(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        right = 0.95 * left + math.sqrt(1 - 0.95**2) * orthogonal
        projections = Projections.calibrated(
            48, cells=64, threshold=0.95, recall=0.95, lines=32, seed=seed
        )
        collisions = projections.collide_enough(left, right)
        hits += list(
            collisions.diagonal()
            & (projections.cells(left) == projections.cells(right)).any(axis=1)
        )
        false_positive_rates.append(collisions[~np.eye(200, dtype=bool)].mean())
    assert 0.95 <= np.mean(hits) < 1 and np.mean(false_positive_rates) < 0.001


def test_invalid_vectors_are_not_linked_and_threshold_is_inclusive(spark):
    vectors = [
        [3.0, 4.0],
        [3.0, 4.0],
        [3e-200, 4e-200],
        [0.0, 1e200],
        [-3.0, 4.0],
        [3.0, 4.0],
        *INVALID_VECTORS,
    ]
    df = with_conflicting_columns(
        make_embeddings_df(
            spark, vectors, [5, 5, 6, 7, 8, None, *range(10, 17)], pa.float64()
        )
    )
    actual = collect_sorted_rows(
        link_near_duplicate_vectors(
            df.filter("vec_id IS DISTINCT FROM 6"), threshold=0.8
        )
    )
    assert actual == [
        (5, 1, 5, True),
        (7, 2, 5, False),
        (8, 1, 5, False),
        *((n, 0, n, True) for n in range(10, 17)),
    ]
    assert collect_sorted_rows(
        link_near_duplicate_vectors(df).filter("n_links > 0"), "vec_id"
    ) == [(5,), (6,)]
