"""Tests for cover trees and exact top-k search, checked against brute force."""

import math

import numpy as np
import pytest

from offermill.llm.cover_tree import CoverTree, DualTreeSearch
from offermill.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from offermill.llm.top_k import quantize_embeddings, top_k_inner_products
from offermill.session import create_small_dataframe
from tests.support import assert_matches_sql, assert_same_rows


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(x * y for x, y in zip(query, vector))
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def make_points(kind: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    if kind == "clustered":
        centres = rng.integers(-1000, 1000, (30, 8))
        return centres.repeat(200, axis=0) + rng.integers(-20, 20, (6000, 8))
    if kind == "one hot vector":
        return np.vstack([np.full((700, 5), 9), rng.integers(-9, 9, (1400, 5))])
    limit, num_dims = {"uniform": (1024, 32), "tied": (2, 4), "huge": (2**30, 4)}[kind]
    return rng.integers(-limit, limit, (1500, num_dims))


@pytest.mark.parametrize(
    "kind", ["clustered", "one hot vector", "uniform", "tied", "huge"]
)
def test_dual_tree_search_matches_brute_force(kind):
    points = make_points(kind)
    ids = np.random.default_rng(2).permutation(len(points)) - 100
    search = DualTreeSearch(CoverTree.build(points[::30], ids[::30]), 7)
    for shard in (slice(0, None, 2), slice(1, None, 2)):
        search.visit(
            CoverTree.from_bytes(CoverTree.build(points[shard], ids[shard]).to_bytes())
        )
    results = search.results()
    vectors = list(zip(ids.tolist(), points.tolist()))
    expected = brute_force_top_k(dict(vectors[::30]), dict(vectors), 7)
    assert sorted(zip(*results)) == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )


def test_search_prunes_most_pairs_on_clustered_data():
    points = make_points("clustered")
    tree = CoverTree.build(points, np.arange(len(points)))
    search = DualTreeSearch(tree, 5)
    search.visit(tree)
    assert 0 < search.scored_pairs < 0.25 * len(points) ** 2


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(make_points("clustered"), np.arange(6000))
    for node in np.flatnonzero(tree.child_counts):
        children = tree.opened(np.array([node]))
        assert tree.rows(children).tolist() == tree.rows(np.array([node])).tolist()
        centres = tree.points[tree.starts[children]]
        centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(centres), 1)
        ]
        assert centre_distances.min() > tree.radii[children].max()
        covered_points = tree.points[tree.rows(children)]
        assert (
            np.linalg.norm(covered_points - centres[0], axis=1).max()
            == tree.radii[node]
        )


def test_edge_case_vectors_across_many_blocks_match_brute_force(spark):
    rng = np.random.default_rng(3)
    valid_vectors = dict(enumerate(rng.integers(-3, 3, (60, 3)).astype(float).tolist()))
    valid_vectors |= {60: [], 61: [-0.0001], 62: [1.0, 1.0, 1.0, 5.0]}
    invalid_vectors = [
        None,
        [1.0, None, 1.0],
        [math.nan, 0.0, 0.0],
        [-math.inf, 0.0, 0.0],
        [1e30, 0.0, 0.0],
    ]
    rows = [
        *valid_vectors.items(),
        (7, valid_vectors[7]),
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 1.0, 1.0]),
    ]
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    )
    vectors_df = quantize_embeddings(
        embeddings_df.selectExpr("*", "1 AS vector")
    ).selectExpr("*", "1 AS block")
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    result_df = top_k_inner_products(
        vectors_df, vectors_df, k=4, block_rows=2, tile_trees=12
    )
    assert_same_rows(result_df, brute_force_top_k(quantized, quantized, 4))


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = create_small_dataframe(
        spark, [(1, [2]), (2, [-3])], "vec_id long, vector array<long>"
    )
    assert_same_rows(
        top_k_inner_products(vectors_df, vectors_df), [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert top_k_inner_products(vectors_df, vectors_df.limit(0)).count() == 0
    assert top_k_inner_products(vectors_df.limit(0), vectors_df).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        nearest_embeddings(spark, medium_dir), NEAREST_EMBEDDINGS_SQL, medium_dir
    )
