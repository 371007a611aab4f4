"""Compare dual-tree vector search with a brute-force baseline."""

import math

import numpy as np
import pytest

from courtmart.definitions import load_definition
from courtmart.llm.cover_tree import SCALE_BASE, CoverTree, DualTreeSearch
from courtmart.llm.vector_search import (
    embedding_neighbours,
    quantise_embeddings,
    top_inner_products,
)
from tests.llm.support import with_colliding_columns
from tests.support import assert_matches_sql, frame, collect_sorted_rows, sample_dir


def clustered(count, seed=6):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-1000, 1000, (30, 6))
    return centres[rng.integers(30, size=count)] + rng.integers(-40, 40, (count, 6))


def brute_force_knn(queries, data, k):
    neighbours = []
    for query_id, query in queries:
        scored = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in data
        ]
        top_k = sorted(match for match in scored if match[1] != query_id)[:k]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(neighbours)


def test_cover_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = CoverTree.from_bytes(
        CoverTree.build(np.arange(2000), clustered(2000)).to_bytes()
    )
    for node in np.flatnonzero(tree.child_counts)[:, None]:
        points = tree.points[tree.members(node)]
        children = tree.children(node)
        assert np.linalg.norm(points - points[0], axis=1).max() <= tree.radii[node]
        assert tree.members(children).tolist() == tree.members(node).tolist()
        centres = tree.points[tree.starts[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(centres), 1)
        ]
        assert (
            distances.min()
            > max(tree.radii[node][0] / SCALE_BASE, *tree.radii[children]) - 1e-6
        )


def test_search_prunes_most_pairs_on_clustered_data_and_stays_exact():
    points = clustered(6000)
    query_tree = CoverTree.build(np.arange(2000), points[:2000])
    search = DualTreeSearch(
        query_tree, CoverTree.build(np.arange(2000, 6000), points[2000:]), 5
    )
    _, _, scores = search.run()
    expected = -np.sort(-query_tree.points @ points[2000:].T)[:, :5]
    assert (scores.reshape(-1, 5) == expected).all()
    assert search.pairs_scored < 0.4 * 2000 * 4000


@pytest.mark.parametrize(
    ("kind", "points"),
    [
        ("long", clustered(500)),
        ("long", np.random.default_rng(7).integers(-1, 2, (500, 3))),
        ("long", np.random.default_rng(8).integers(-(2**30), 2**30, (500, 4))),
        ("double", clustered(500) / 64),
    ],
    ids=["clustered", "ties and copies", "beyond doubles", "fractions"],
)
def test_merged_block_results_match_brute_force(spark, kind, points):
    rows = list(enumerate(points.tolist()))
    vectors_df = frame(spark, f"vec_id long, embedding array<{kind}>", rows)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, k=4, block_rows=120
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(rows[::3], rows, 4)


def test_embedding_neighbours_matches_sql_definition(spark):
    data_dir = sample_dir("sf0.1")
    result_df = embedding_neighbours(spark, data_dir)
    assert_matches_sql(result_df, load_definition("embedding_neighbours"), data_dir)


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    valid_rows = [(1, [1.0, -0.0001]), (2, [0.5]), (3, []), (4, [1.0] * 3000)]
    input_df = frame(
        spark,
        "vec_id long, embedding array<float>",
        [*invalid_rows, *valid_rows, valid_rows[0]],
    )
    vectors_df = with_colliding_columns(quantise_embeddings(input_df))
    quantised_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    result_df = top_inner_products(vectors_df, vectors_df, block_rows=1)
    assert collect_sorted_rows(result_df) == brute_force_knn(
        quantised_rows, quantised_rows, 10
    )
    assert top_inner_products(vectors_df.limit(0), vectors_df).isEmpty()
    assert top_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()


def test_scores_saturate_on_long_overflow(spark):
    rows = [(1, [1e30]), (2, [-1e30])]
    vectors_df = quantise_embeddings(
        frame(spark, "vec_id long, embedding array<float>", rows)
    )
    assert (
        collect_sorted_rows(top_inner_products(vectors_df, vectors_df), "score")
        == [(1 - 2**63,)] * 2
    )
