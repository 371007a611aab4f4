"""Test language identification for held-out accuracy and edge cases."""

import random

import numpy as np
import pytest

from courtmart.llm import language
from courtmart.llm.language import (
    document_languages,
    fit_language_filters,
    identify_languages,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import collect_sorted_rows, sample_dir


def predict_languages(spark, filters, texts):
    predictions = identify_languages(documents(spark, enumerate(texts)), filters)
    return [row.lang_pred for row in predictions.orderBy("doc_id").collect()]


def test_held_out_accuracy(spark):
    data_dir = sample_dir("sf0.01")
    ground_truth = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = (
        document_languages(spark, data_dir)
        .filter("held_out")
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert 200 < len(rows) < 300 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)


def test_supports_multibyte_language_masks_and_non_latin_scripts(spark):
    rng = random.Random(3)

    def generate_text(lang_index):
        alphabet = [chr(0x4E00 + 4 * lang_index + offset) for offset in range(8)]
        return "".join(rng.choices([*alphabet, " "], k=300))

    langs = [f"l{lang_index}" for lang_index in range(20)]
    training_rows = [(n, generate_text(n % 20), langs[n % 20]) for n in range(100)]
    filters = fit_language_filters(
        documents(spark, [*training_rows, (100, "привет мир", "ru")])
    )
    assert predict_languages(
        spark, filters, [*map(generate_text, range(20)), "МИР!"]
    ) == [*langs, "ru"]


def test_corrects_for_false_positives_of_saturated_filter(spark):
    rows = [(1, prose(1, 100), "crowded"), (2, "αβγδ εζηθ", "sparse")]
    filters = fit_language_filters(
        documents(spark, rows), min_share=1e-4, cells_per_ngram=0.1
    )
    text = " ".join(["αβγδ εζηθ"] * 40 + [chr(0x4E00 + n) * 2 for n in range(200)])
    assert filters.false_positive_rates[0] > 0.8
    uncorrected = filters._replace(false_positive_rates=np.zeros(2))
    assert predict_languages(spark, uncorrected, [text]) == ["crowded"]
    assert predict_languages(spark, filters, [text]) == ["sparse"]


def test_ties_prefer_language_with_more_training_text(spark):
    filters = fit_language_filters(
        documents(spark, [(1, "abc", "a"), (2, "abc abc", "b")])
    )
    assert predict_languages(spark, filters, ["abc", "ω", "12 ?"]) == ["b", "b", "und"]


def test_edge_case_rows(spark):
    docs = documents(
        spark, [(*row, None if row[0] == 6 else "xx") for row in EDGE_CASE_ROWS]
    )
    predictions = identify_languages(docs, fit_language_filters(docs))
    assert collect_sorted_rows(predictions.filter("lang_pred = 'und'")) == [
        (n, "und", 0.0) for n in (1, 2, 3)
    ]
    assert predictions.filter("lang_pred = 'xx'").count() == len(EDGE_CASE_ROWS) - 3


def test_empty_input_and_too_many_languages(spark, monkeypatch):
    filters = fit_language_filters(documents(spark, []))
    assert predict_languages(spark, filters, []) == [] and predict_languages(
        spark, filters, ["a"]
    ) == ["und"]
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 different"):
        fit_language_filters(documents(spark, [(1, "a", "x"), (2, "b", "y")]))
