"""Test source mix targets against iterative budget reallocation, and sampling to those targets."""

import itertools
import random
from collections import Counter

import pytest

from courtmart.llm.corpus import LABELS
from courtmart.llm.mixing import apply_mix, plan_mix, source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    NO_BROADCAST_CONF,
    split_ascii_words,
    documents,
)
from tests.support import frame, collect_sorted_rows


def compute_capped_allocation(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle([5, 2, 1])))
    budget, targets = 1.5 * sizes.total(), {}
    while True:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())
        weights = {source: weights[source] for source in weights.keys() - capped.keys()}


def test_each_source_is_within_half_a_document_of_target(spark, tmp_path, configure):
    rng = random.Random(10)
    sources = [
        None,
        "",
        "B",
        "a",
        "\uffee",
        "\U0001d538",
        *map(str, range(9)),
        *["hot"] * 8,
    ]
    rows = [
        (n, "w " * rng.randrange(40), None, rng.choice(sources)) for n in range(2000)
    ]
    rows.append((2000, None, None, "without words"))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    frame(spark, LABELS.schema, [(1, 1, 0)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_ascii_words(text))
    targets = compute_capped_allocation(sizes)
    mix = source_mix(spark, tmp_path).orderBy("doc_id").collect()

    for (_, text, _, source), row in zip(rows, mix, strict=True):
        assert (row.size, row.source_size) == (
            len(split_ascii_words(text)),
            sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        assert row.taken == row.copies * row.size <= 2 * row.size
        assert not row.size or 0 <= row.copies - row.target // row.source_size <= 1
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )
    configure(
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    assert source_mix(spark, tmp_path).orderBy("doc_id").collect() == mix


def test_sampling_follows_quality_weights_and_excludes_unlisted_sources(spark):
    docs = documents(
        spark, [(n, "word", None, "a" if n < 30_000 else "b") for n in range(40_000)]
    )
    quality = spark.range(30_000).selectExpr(
        "id AS doc_id", "array(0, 1, 3)[id % 3] AS weight"
    )
    plan = plan_mix(docs, {"a": 1}, quality, total_epochs=0.025)
    sample_counts = Counter(
        doc_id % 3 for (doc_id,) in collect_sorted_rows(apply_mix(docs, plan), "doc_id")
    )
    assert sample_counts.total() == 1000 and sample_counts[0] == 0
    assert sample_counts[2] == pytest.approx(750, abs=45)


def test_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    edge_case_weights = [(5, None), (6, float("nan")), (8, -1.0), (8, 2.0), (None, 1.0)]
    quality = frame(spark, "doc_id long, weight double", edge_case_weights)
    plan = plan_mix(docs, quality=quality, total_epochs=9)
    assert collect_sorted_rows(apply_mix(docs, plan)) == collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS[3:] * 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_empty_input(spark, rows):
    docs = documents(spark, rows)
    plan = plan_mix(docs)
    assert collect_sorted_rows(plan, "target", "copies") == [(0, 0)] * len(rows)
    assert apply_mix(docs, plan).isEmpty()
