"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import pytest

from courtmart.definitions import load_definition
from courtmart.llm import near_duplicates
from courtmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_clusters,
    jaccard_join,
    near_duplicate_classes,
)
from tests.brute_force import connected_components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    NO_BROADCAST_CONF,
    split_ascii_words,
    documents,
    prose,
)
from tests.support import assert_matches_sql, collect_sorted_rows, sample_dir


def make_near_duplicate_texts():
    """Generate near-threshold clusters and edit chains, boilerplate, duplicates and short texts."""
    rng = random.Random(9)
    texts = ["a b", "A  b", "a b c", "É", "é", "a a a a a", "a " * 9]

    def replace_words(text, n_edits):
        words = text.split()
        for i in rng.sample(range(len(words)), n_edits):
            words[i] = prose(rng.randrange(6), 1)
        return " ".join(words)

    for cluster, size in enumerate([2, 3, 8, 90]):
        texts += [
            replace_words(prose(100 + cluster, 80), rng.randrange(4))
            for _ in range(size)
        ]
    texts += itertools.accumulate([2] * 25, replace_words, initial=prose(200, 80))
    texts += [f"{prose(300)} {prose(400 + n, rng.randrange(3, 25))}" for n in range(50)]
    texts += [prose(500, n_words) for n_words in (7, 8)] + [
        prose(501, n_words) for n_words in (78, 104)
    ]
    rng.shuffle(texts)
    return texts + texts[:15]


def shingle_set(text):
    words = split_ascii_words(text)
    return frozenset(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


TEXTS = make_near_duplicate_texts()
SHINGLE_SETS = list(map(shingle_set, TEXTS))
SIMILAR_PAIRS = [
    (left, right)
    for left, right in itertools.combinations(range(len(SHINGLE_SETS)), 2)
    if 4 * len(SHINGLE_SETS[left] & SHINGLE_SETS[right])
    >= 3 * len(SHINGLE_SETS[left] | SHINGLE_SETS[right])
]


@pytest.fixture
def tiny_tiles(monkeypatch, configure):
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 4)
    configure(NO_BROADCAST_CONF)


def assert_clusters_match_brute_force(spark):
    component_ids = connected_components(SIMILAR_PAIRS)
    actual = find_duplicate_clusters(documents(spark, enumerate(TEXTS))).drop(
        "fingerprint"
    )
    assert collect_sorted_rows(actual) == [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in enumerate(SHINGLE_SETS)
    ]


def test_clusters_match_brute_force(spark):
    assert_clusters_match_brute_force(spark)


def test_clusters_match_brute_force_when_canopies_are_tiled(spark, tiny_tiles):
    assert_clusters_match_brute_force(spark)


def test_join_returns_all_similar_pairs_of_distinct_sets(spark, tiny_tiles):
    pairs, members = jaccard_join(documents(spark, enumerate(TEXTS)))
    canonical_ids = list(map(SHINGLE_SETS.index, SHINGLE_SETS))
    degrees = Counter(itertools.chain(*SIMILAR_PAIRS))
    assert collect_sorted_rows(pairs) == [
        (
            left,
            right,
            len(SHINGLE_SETS[left] & SHINGLE_SETS[right])
            / len(SHINGLE_SETS[left] | SHINGLE_SETS[right]),
        )
        for left, right in SIMILAR_PAIRS
        if (canonical_ids[left], canonical_ids[right]) == (left, right)
    ]
    assert collect_sorted_rows(members) == [
        (doc_id, canonical_id, degrees[doc_id])
        for doc_id, canonical_id in enumerate(canonical_ids)
    ]


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of shingle sets in each batch of tiles passed to ``_links``."""
    counts = []
    original_links = near_duplicates._links

    def spy_links(tiles, *args):
        counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    return counts


def test_large_near_duplicate_cluster_has_linear_cost(spark, shipped):
    words = prose(1, 150).split()
    texts = (
        " ".join([*words[: n % 150], f"own{n}", *words[n % 150 + 1 :]])
        for n in range(6000)
    )
    clusters = find_duplicate_clusters(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(clusters, "component_id") == [(0,)] * 6000
    assert sum(shipped) < 2 * 6000


def test_texts_sharing_only_boilerplate_are_not_compared(spark, shipped):
    texts = (f"{prose(5000, 84)} {prose(n, 20)}" for n in range(3000))
    clusters = find_duplicate_clusters(documents(spark, enumerate(texts)))
    assert clusters.filter("doc_id = component_id").count() == 3000
    assert sum(shipped) == 0


def test_query_matches_sql_definition(spark):
    data_dir = sample_dir("sf0.001")
    actual = near_duplicate_classes(spark, data_dir)
    assert_matches_sql(actual, load_definition("near_duplicate_classes"), data_dir)


def test_edge_case_rows(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (9, LONG_TEXT[70:]), (10, ""), (None, prose(6))]
    )
    assert collect_sorted_rows(find_duplicate_clusters(docs).drop("fingerprint")) == [
        (None, 56, None),
        (None, 56, 6),
        *((doc_id, 0, doc_id) for doc_id in (1, 2, 3)),
        *[(5, 56, 5)] * 2,
        *[(6, 56, 6)] * 2,
        (8, 199_996, 8),
        (9, 199_986, 8),
        (10, 0, 10),
    ]
    expected = documents(spark, {*EDGE_CASE_ROWS, (10, "")})
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        expected
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
