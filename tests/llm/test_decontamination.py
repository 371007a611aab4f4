"""Test containment search against a brute-force comparison of all item-document pairs."""

import random

import pytest

from courtmart.definitions import load_definition
from courtmart.llm.corpus import BENCHMARK
from courtmart.llm.decontamination import (
    benchmark_overlaps,
    decontaminate,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    NO_BROADCAST_CONF,
    documents,
    prose,
    with_colliding_columns,
)
from tests.support import assert_matches_sql, frame, collect_sorted_rows, sample_dir


def shingles(text, width):
    words = text.split()
    return set(zip(*(words[start:] for start in range(width))))


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_matches_brute_force_around_containment_threshold(spark, configure, settings):
    configure(settings)
    rng = random.Random(5)
    boilerplate = "which one of the following is true "
    items = [
        boilerplate * (n % 2) + prose(n, size)
        for n, size in enumerate([3, 2, 4, 9, 20, 61, 300])
    ]
    texts = []
    for n in range(300):
        words = rng.choice(items).split()
        words[rng.randrange(len(words))] += rng.choice(["", "x"])
        excerpt = " ".join(words[rng.randrange(len(words) // 3 + 1) :])
        texts.append(
            f"{prose(100 + n, rng.choice([0, 5, 400]))} {excerpt} {boilerplate * (n % 2)}"
        )
    expected = []
    for item_id, item in enumerate(items):
        width = min(len(item.split()), 5)
        for doc_id, text in enumerate(texts):
            n_shared = len(shingles(item, width) & shingles(text, width))
            if 4 * n_shared >= 3 * len(shingles(item, width)):
                expected.append((doc_id, item_id, n_shared))
    assert 50 < len(expected) < 250
    docs = documents(spark, enumerate(texts))
    actual = find_contamination(docs, frame(spark, BENCHMARK.schema, enumerate(items)))
    assert collect_sorted_rows(
        actual, "doc_id", "item_id", "shared_shingles"
    ) == sorted(expected)


def test_matching_ignores_case_and_punctuation(spark):
    items = frame(spark, BENCHMARK.schema, [(1, "Die große Frage, ist noch offen.")])
    docs = documents(
        spark, [(1, "DIE GROSSE\nFRAGE ist noch | offen!!"), (2, "Die große Frage")]
    )
    assert collect_sorted_rows(decontaminate(docs, items), "doc_id") == [(2,)]


def test_query_matches_sql_definition(spark):
    data_dir = sample_dir("sf0.001")
    actual = benchmark_overlaps(spark, data_dir)
    assert not actual.isEmpty()
    assert_matches_sql(actual, load_definition("benchmark_overlaps"), data_dir)


def test_edge_case_rows(spark):
    leaked_items = [
        (None, prose(4)),
        (2, prose(7)),
        (2, prose(7)),
        (3, prose(5)),
        (4, LONG_TEXT[-140:]),
    ]
    items = frame(
        spark, BENCHMARK.schema, [*leaked_items, (5, None), (6, ""), (7, prose(6, 2))]
    )
    docs = documents(spark, EDGE_CASE_ROWS)
    actual = find_contamination(docs, with_colliding_columns(items)).select(
        "doc_id", "item_id", "containment"
    )
    assert collect_sorted_rows(actual) == [
        (None, None, 1),
        (5, 3, 1),
        (6, 2, 1),
        (8, 4, 1),
    ]
    clean_docs = documents(spark, [*EDGE_CASE_ROWS[:3], (6, prose(6))])
    assert collect_sorted_rows(decontaminate(docs, items)) == collect_sorted_rows(
        clean_docs
    )


def test_empty_documents_or_benchmark(spark):
    docs = documents(spark, [(1, prose(1))])
    items = frame(spark, BENCHMARK.schema, [(1, prose(1))])
    assert find_contamination(docs.limit(0), items).isEmpty()
    assert decontaminate(docs, items.limit(0)).count() == 1
