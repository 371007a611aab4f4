"""Compare graph, edit-distance and nearest-neighbour operators with brute-force baselines."""

import itertools
import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtmart.operators import graphs
from courtmart.operators.neighbours import nearest_neighbours, assign_cells
from courtmart.operators.spelling import build_one_edit_edges
from courtmart.storage import write_scratch_table
from tests.brute_force import connected_components, is_one_edit_apart
from tests.support import frame, collect_sorted_rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((1050, leaf) for leaf in range(1000, 1100)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)),
    ]
    result_df = graphs.connected_components(
        frame(spark, "node int, other int", edges + edges[:5])
    )
    expected = [
        (node, root)
        for node, root in connected_components(edges).items()
        if node != root
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_one_edit_edges_give_same_components_as_brute_force(spark):
    rng = random.Random(4)
    texts = {
        "".join(rng.choices("ab\U0001d538 ", k=rng.randrange(4, 9))) for _ in range(300)
    }
    edges = collect_sorted_rows(
        build_one_edit_edges(frame(spark, "text string", zip(texts)), "text")
    )
    pairs = [
        pair for pair in itertools.combinations(texts, 2) if is_one_edit_apart(*pair)
    ]
    assert all(is_one_edit_apart(*edge) for edge in edges)
    assert connected_components(edges) == connected_components(pairs)


def test_one_edit_edges_handle_very_long_unmatched_text(spark):
    texts_df = frame(spark, "text string", zip(["abc", "abcd", "xy" * 1_000_000]))
    assert collect_sorted_rows(build_one_edit_edges(texts_df, "text")) == [
        ("abcd", "abc")
    ]


def test_long_texts_one_edit_apart_are_matched_within_time_limit(spark):
    long_text = "".join(random.Random(6).choices("abcé", k=100_000))
    texts = [
        long_text,
        f"{long_text[:70_000]}x{long_text[70_001:]}",
        long_text[1:],
        long_text[::-1],
    ]
    start = time.monotonic()
    edges = collect_sorted_rows(
        build_one_edit_edges(frame(spark, "text string", zip(texts)), "text")
    )
    assert time.monotonic() - start < 30
    assert sorted(sorted(map(texts.index, edge)) for edge in edges) == [[0, 1], [0, 2]]


def test_shortest_hops_follow_shared_groups(spark):
    groups = {1: "sa", 2: "abc", 3: "cd", 4: "bd", 5: "de", 6: "xy"}
    rows = [
        (member, group) for group, members in groups.items() for member in members * 2
    ]
    memberships_df = frame(spark, "member string, grp int", rows)
    hops = dict(
        graphs.shortest_hops_via_groups(
            memberships_df, "member", ["grp"], "s"
        ).collect()
    )
    assert hops == {
        "s": 0,
        "a": 1,
        "b": 2,
        "c": 2,
        "d": 3,
        "e": 4,
        "x": None,
        "y": None,
    }
    assert (
        graphs.shortest_hops_via_groups(memberships_df, "member", ["grp"], "absent")
        .dropna()
        .isEmpty()
    )


def test_page_rank_converges_to_fixed_point(spark):
    edges = [(0, 1, 1), (0, 2, 6), (1, 0, 1), (1, 3, 9), (2, 3, 2)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[3:] = 1
    expected = np.full(5, 0.2)
    for _ in range(300):
        expected = 0.15 / 5 + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranks_df = graphs.page_rank(
        frame(spark, "node int", zip(range(5))),
        frame(spark, "source int, target int, weight long", edges),
    )
    assert [score for _, score in collect_sorted_rows(ranks_df)] == pytest.approx(
        expected, rel=1e-7
    )


@pytest.mark.parametrize(("size", "fewest_levels"), [(500, 1), (20_000, 3)])
def test_cell_sizes_stay_bounded_as_point_count_grows(spark, size, fewest_levels):
    vector = F.array(F.randn(1), F.randn(2) ** 3).alias("vector")
    points_df = spark.range(size).select(
        F.expr("string(id) owner"), F.lit("").alias("item"), vector
    )
    assigned_df, levels = assign_cells(
        write_scratch_table(points_df), cell_points=50, fan_out=6
    )
    cell_sizes = [count for _, count in assigned_df.groupBy("cell").count().collect()]
    assert (
        sum(cell_sizes) == size
        and max(cell_sizes) <= 100
        and len(levels) >= fewest_levels
    )


def make_test_points():
    rng = random.Random(5)
    gaussian = [
        (f"p{n // 4}", str(n), [rng.gauss(0, 1) for _ in range(3)]) for n in range(900)
    ]
    coincident = [(f"c{n // 2}", str(n), [0.5, 0.5, 0.0]) for n in range(450)]
    grid = [
        (f"g{n}", "", [float(rng.randrange(3)) for _ in range(3)]) for n in range(100)
    ]
    outliers = [("hermit", str(n), [50 + n / 100, 0.0, 0.0]) for n in range(150)]
    return gaussian + coincident + grid + outliers


@pytest.mark.parametrize(
    "points",
    [make_test_points(), [("a", "1", [0.0]), ("a", "2", [1.0]), ("b", "1", [3.0])], []],
    ids=["scattered", "too few", "none"],
)
def test_nearest_neighbours_are_exact(spark, points):
    points_df = frame(spark, "owner string, item string, vector array<double>", points)
    vectors = {(owner, item): vector for owner, item, vector in points}
    actual = {key: {} for key in vectors}
    for row in (
        nearest_neighbours(points_df, 5, cell_points=100).orderBy("rank").collect()
    ):
        point = (row.owner, row.item)
        match = (row.match_owner, row.match_item)
        assert row.match_owner != row.owner
        assert row.distance == pytest.approx(math.dist(vectors[point], vectors[match]))
        actual[point][match] = row.distance

    for (owner, item), vector in vectors.items():
        distances = sorted(
            math.dist(vector, vectors[key]) for key in vectors if key[0] != owner
        )
        assert list(actual[owner, item].values()) == pytest.approx(distances[:5])
