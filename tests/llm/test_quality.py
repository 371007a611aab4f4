"""Test the held-out accuracy and sampling distribution of importance resampling."""

import math

import pytest
from pyspark.sql import functions as F

from courtmart.llm.corpus import DOCUMENTS, LABELS
from courtmart.llm.quality import drop_low_quality, gumbel_top_k, resample_by_quality
from courtmart.sources.inputs import read_inputs
from tests.llm.support import EDGE_CASE_ROWS, NO_BROADCAST_CONF, documents, prose
from tests.support import frame, collect_sorted_rows, sample_dir


def test_keeps_good_and_drops_bad_held_out_documents(spark):
    docs, labels = read_inputs(spark, sample_dir("sf0.1"), DOCUMENTS, LABELS)
    is_held_out = F.col("doc_id") % 3 == 0
    predictions = resample_by_quality(docs, labels.filter(~is_held_out))
    labelled = predictions.join(labels.filter(is_held_out), "doc_id")
    keep_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_sampling_follows_weights_and_is_deterministic(spark, configure):
    weights = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "0L AS fingerprint",
        "1 AS n_tokens",
        f"id % 2 * {math.log(3)}D log_weight",
    )
    sampled = collect_sorted_rows(gumbel_top_k(weights, 1000).filter("keep"), "doc_id")
    assert len(sampled) == 1000
    assert sum(doc_id % 2 for (doc_id,) in sampled) == pytest.approx(750, abs=45)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert (
        collect_sorted_rows(
            gumbel_top_k(weights.repartition(3), 1000).filter("keep"), "doc_id"
        )
        == sampled
    )
    assert (
        collect_sorted_rows(
            gumbel_top_k(weights, 1000, seed=1).filter("keep"), "doc_id"
        )
        != sampled
    )


def test_edge_case_rows(spark, configure):
    configure(NO_BROADCAST_CONF)
    junk = "%%% | " * 500
    labels = [
        (8, 1, None),
        (8, 1, 0),
        (9, 0, 0),
        (9, 1, 0),
        (None, 1, 0),
        (5, None, 1),
        (77, 1, 0),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, (9, junk), (6, junk), (None, junk)])
    filtered_docs = drop_low_quality(docs, frame(spark, LABELS.schema, labels))
    assert collect_sorted_rows(filtered_docs) == collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS[3:])
    )


def test_without_labels_keeps_all_non_empty_documents_unless_k_is_set(spark):
    docs = documents(spark, enumerate(["a", "b", "", "c"]))
    labels = frame(spark, LABELS.schema, [])
    assert collect_sorted_rows(drop_low_quality(docs, labels), "text") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert (
        resample_by_quality(docs, labels, k=2).filter("keep AND n_tokens > 0").count()
        == 2
    )
    assert drop_low_quality(docs.limit(0), labels).isEmpty()


def test_keeps_all_documents_with_only_negative_labels(spark):
    docs = documents(spark, [(n, prose(n)) for n in range(50)])
    assert (
        drop_low_quality(docs, frame(spark, LABELS.schema, [(1, 0, 0)])).count() == 50
    )
