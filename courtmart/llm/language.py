"""Identify languages using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share the same size and hash
functions and are stored transposed, with one bit per language in each cell, so a few lookups return
a bitmask of all languages containing an n-gram. A text is assigned the language with the highest
hit rate after correcting for each filter's false positive rate.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart.llm.corpus import DOCUMENTS, in_fold
from courtmart.llm.tokens import (
    HASH_MULTIPLIER,
    rechunk_batches,
    concat_texts,
    map_texts,
    mix64,
)
from courtmart.operators.joins import lookup_join
from courtmart.sources.inputs import read_input, spread
from courtmart.storage import write_scratch_table

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MAX_NGRAM_LENGTH = 4
# Odd multipliers for the three multiply-shift hash functions.
_HASH_MULTIPLIERS = mix64(np.arange(1, 4, dtype=np.uint64)) | 1
# Lookup table: row m holds the eight bits of the byte m.
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters for ``languages``, ordered by descending training n-gram count.

    ``masks[g, cell]`` holds one bit for each language in the g-th group of eight.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    docs_df: DataFrame, min_share: float = 1e-5, cells_per_ngram: float = 5.0
) -> LanguageFilters:
    """Fit one Bloom filter per language from rows with a ``lang`` and a letter in their ``text``.

    A filter holds the n-grams with a relative frequency of at least ``min_share`` in its language.
    This excludes noise from quotations and mislabelled rows at any corpus size, and caps each
    filter at ``1 / min_share`` entries. Rows are not deduplicated. Raises ``ValueError`` for more
    than ``MAX_LANGUAGES`` languages, because every task holds all the filters in memory.
    """
    index_bits = max(math.ceil(math.log2(cells_per_ngram / min_share)), 3)
    labelled_df = docs_df.select(
        "lang", F.make_valid_utf8("text").alias("text")
    ).dropna()
    counts_df = spread(labelled_df).mapInArrow(
        _count_ngrams, "lang string, ngram long, count long"
    )
    counts_df = write_scratch_table(
        counts_df.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
    sorted_totals_df = totals_df.orderBy(F.desc("total"), "lang")
    languages = [row.lang for row in sorted_totals_df.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )

    def build_filter(profile: pa.Table) -> pa.Table:
        cells = np.zeros(2**index_bits, bool)
        for cell_indices in _cells(
            profile["ngram"].to_numpy().view(np.uint64), index_bits
        ):
            cells[cell_indices] = True
        return pa.table(
            {"lang": profile["lang"][:1], "bits": [np.packbits(cells).tobytes()]}
        )

    filters_df = (
        lookup_join(counts_df, F.broadcast(totals_df), ["lang"])
        .filter(F.col("count") >= min_share * F.col("total"))
        .groupBy("lang")
        .applyInArrow(build_filter, "lang string, bits binary")
    )
    masks = np.zeros((math.ceil(len(languages) / 8), 2**index_bits), np.uint8)
    fp_rates = np.zeros(len(languages))
    for language, bits in filters_df.collect():
        lang_idx, cells = languages.index(language), np.unpackbits(
            np.frombuffer(bits, np.uint8)
        )
        masks[lang_idx // 8] |= cells << (7 - lang_idx % 8)
        fp_rates[lang_idx] = cells.mean() ** len(_HASH_MULTIPLIERS)
    return LanguageFilters(languages, masks, fp_rates)


def identify_languages(docs_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of each row, returning ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the fraction of the text's n-grams found in the predicted language. Predictions use
    the full ``text`` and no other column. Ties go to the language with more training text. Null
    text or text without letters yields ``und`` with score 0, as does all text if no languages were
    fitted. Duplicate rows and null ids pass through, and empty input produces empty output.
    """
    labels = np.array([*filters.languages, UNDETERMINED], object)
    index_bits = filters.masks.shape[1].bit_length() - 1
    fp_rates = filters.false_positive_rates

    def predict_batch(texts: pa.Array) -> tuple:
        hits = np.zeros((len(texts), len(filters.masks), 8))
        ngram_counts = np.zeros(len(texts))
        for ngrams, text_indices in _iter_ngram_hashes(texts):
            ngram_counts += np.diff(
                np.searchsorted(text_indices, np.arange(len(texts) + 1))
            )
            cell_indices = _cells(ngrams, index_bits)
            for group, cells in enumerate(filters.masks):
                hit_masks = np.bitwise_and.reduce([cells[idx] for idx in cell_indices])
                mask_counts = np.bincount(
                    text_indices * 256 + hit_masks, minlength=256 * len(texts)
                )
                hits[:, group] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(fp_rates)]
            / np.maximum(ngram_counts, 1)[:, None]
        )
        scores = np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)
        best_indices = np.column_stack([scores, ngram_counts == 0]).argmax(axis=1)
        return labels[best_indices], scores.max(axis=1, initial=0)

    texts_df = docs_df.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return map_texts(texts_df, predict_batch, "lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document using filters fitted on a 75% training split."""
    docs_df = read_input(spark, data_dir, DOCUMENTS)
    is_held_out = in_fold(4, 2)
    predictions_df = identify_languages(
        docs_df, fit_language_filters(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their source text indices for each n-gram length.

    An n-gram lies within one lower-cased run of letters, including the word boundary on each side.
    """
    code_points = np.frombuffer(
        (concat_texts(texts)[0].decode() + " ").encode("utf-32-le"), np.uint32
    )
    lowercase_lookup = np.bincount(code_points).view(np.uint64)
    for code_point in np.flatnonzero(lowercase_lookup):
        lowercase_lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    letters = lowercase_lookup[code_points]
    is_letter = letters != 0
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy() + 1
    text_indices = np.repeat(np.arange(len(texts)), lengths)

    hashes, is_valid = letters, is_letter
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        if length > 1:
            hashes = hashes[:-1] * HASH_MULTIPLIER + letters[length - 1 :]
        if length == 2:
            is_valid = is_letter[:-1] | is_letter[1:]
        elif length > 2:
            is_valid = is_valid[:-1] & is_letter[length - 2 : -1]
        idx = np.flatnonzero(is_valid)
        yield hashes[idx], text_indices[idx]


def _cells(ngrams: np.ndarray, index_bits: int) -> list[np.ndarray]:
    return [
        (ngrams * multiplier >> (64 - index_bits)).view(np.int64)
        for multiplier in _HASH_MULTIPLIERS
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches):
        for language in batch["lang"].unique():
            for hashes, _ in _iter_ngram_hashes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                ngrams, counts = np.unique(hashes.view(np.int64), return_counts=True)
                columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                yield pa.record_batch(columns, ["lang", "ngram", "count"])
