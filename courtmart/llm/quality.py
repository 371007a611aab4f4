"""Select documents that resemble a trusted target corpus using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
weight is its likelihood ratio under the two models, and the Gumbel top-k trick samples documents by
weight without replacement.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart.llm.corpus import (
    DOCUMENTS,
    DOCUMENT_KEY,
    LABELS,
    exponential_draw,
    document_key_columns,
    in_fold,
    without,
)
from courtmart.llm.tokens import (
    WORDS_AND_PUNCTUATION,
    rechunk_batches,
    hash_ngrams,
    hash_tokens,
    map_texts,
    segment_positions,
    segment_sums,
)
from courtmart.operators.joins import lookup_join
from courtmart.operators.scans import add_exclusive_prefix_sum
from courtmart.sources.inputs import read_inputs, spread
from courtmart.storage import write_scratch_table

EXAMPLE_TOKENS = 128
SMOOTHING_TOKENS = 8
REPETITION_DISTANCE = 4


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, num_buckets: int = 10_000
) -> np.ndarray:
    """Return the log ratio of ``target`` probability to ``raw`` probability for each hash bucket.

    The target model is smoothed towards the raw model, so an empty target gives all zeros.
    """
    raw_counts, target_counts = (
        _count_features_by_bucket(docs, num_buckets) for docs in (raw, target)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    return np.log(
        (target_counts / raw_probs + num_buckets) / (target_counts.sum() + num_buckets)
    )


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``n_tokens``, ``log_ratio`` and ``log_weight`` for each row.

    ``log_ratio`` is the per-token mean over the full text. ``log_weight`` scales it to a fixed
    length of ``EXAMPLE_TOKENS`` so that document length does not dominate quality. The mean adds
    ``SMOOTHING_TOKENS`` to its denominator to limit the effect of one unusual word on a very short
    text. All three values are 0 for null or blank texts.
    """

    def score_batch(texts: pa.Array) -> tuple:
        unigrams, bigrams, counts = _hash_features(texts, len(log_ratios))
        mean_log_ratio = segment_sums(
            log_ratios[unigrams] + log_ratios[bigrams], counts
        ) / (counts + SMOOTHING_TOKENS)
        return counts, mean_log_ratio, mean_log_ratio * EXAMPLE_TOKENS

    schema = "n_tokens long, log_ratio double, log_weight double"
    return map_texts(docs.select(*document_key_columns(), "text"), score_batch, schema)


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add a ``keep`` column that is true for ``k`` rows sampled by weight.

    ``weights`` is the materialised output of ``compute_importance_weights``. The noise is a hash of
    the row and ``seed``, so results are deterministic. Texts without tokens are sampled last.
    Duplicate rows tie, and the cutoff may fall between them. The ranking is exact for any ``k`` and
    avoids a single-partition sort.
    """
    gumbel_key = F.col("log_weight") - F.log(exponential_draw(seed))
    with_sort_keys = weights.withColumns(
        {"blank": F.col("n_tokens") == 0, "descending": -gumbel_key}
    )
    ranked = add_exclusive_prefix_sum(
        with_sort_keys, F.lit(1), [], ["blank", "descending", *DOCUMENT_KEY], "ahead"
    )
    return ranked.select(*weights.columns, (F.col("ahead") < k).alias("keep"))


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    max_target_docs: int = 250_000,
) -> DataFrame:
    """Score each row against the documents labelled good and flag ``k`` sampled rows as ``keep``.

    ``labels`` provides binary ``quality`` and ``toxic`` values for some ids. Nulls are ignored, and
    conflicting labels resolve to the worst. The target corpus consists of good documents not
    labelled toxic, excluding a 20% holdout. It is downsampled to about ``max_target_docs`` if
    larger, so its ids can be broadcast and no text is shuffled.

    By default, ``k`` is the number of texts whose log ratio is closer to the mean of the held-out
    good examples than to the mean of the bad examples, so nothing is dropped from a clean corpus.
    The good mean defaults to 0 if there are no held-out examples. Without bad examples or a target,
    ``k`` is the number of texts with at least one token. Null and blank texts are therefore not
    kept. Extra columns are ignored, and empty input returns an empty result.
    """
    labels = write_scratch_table(
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        .withColumn("held_out", in_fold(5, 0))
    )
    target_labels = labels.filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1 AND NOT held_out"
    )
    downsample_factor = max(math.ceil(target_labels.count() / max_target_docs), 1)
    target_ids = target_labels.select("doc_id").filter(
        F.hash("doc_id") % downsample_factor == 0
    )
    target = docs.select("doc_id", "text").join(
        F.broadcast(target_ids), "doc_id", "left_semi"
    )
    weights = write_scratch_table(
        compute_importance_weights(docs, fit_log_ratios(docs, target))
    )
    return gumbel_top_k(
        weights, _estimate_high_quality_count(weights, labels) if k is None else k, seed
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents selected by ``resample_by_quality``, preserving all columns.

    Duplicate rows are kept or dropped together.
    """
    return without(docs, resample_by_quality(docs, labels).filter(~F.col("keep")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight and whether resampling keeps it."""
    scored_docs = resample_by_quality(*read_inputs(spark, data_dir, DOCUMENTS, LABELS))
    return scored_docs.select("doc_id", "keep", "log_weight", "log_ratio", "n_tokens")


def _hash_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the buckets of the unigram and bigram ending at each token, and token counts per text.

    A bag of n-grams cannot detect repetitive text, so every bigram that repeats one of the previous
    ``REPETITION_DISTANCE`` bigrams is mapped to the same bucket.
    """
    unigrams, counts = hash_tokens(texts, WORDS_AND_PUNCTUATION)
    bigrams = hash_ngrams(unigrams, counts, 2)
    positions = segment_positions(counts)
    is_repeat = np.zeros(len(bigrams), bool)
    for distance in range(1, REPETITION_DISTANCE + 1):
        is_repeat |= (bigrams == np.roll(bigrams, distance)) & (positions >= distance)
    bigrams[is_repeat] = 0
    return (
        *(
            ((hashes >> 32) * num_buckets >> 32).view(np.int64)
            for hashes in (unigrams, bigrams)
        ),
        counts,
    )


def _count_features_by_bucket(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for chunk in rechunk_batches(batches):
            for bucket_ids in _hash_features(chunk["text"], num_buckets)[:2]:
                counts += np.bincount(bucket_ids, minlength=num_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = spread(docs.select("text")).mapInArrow(
        count_partition_features, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), num_buckets
    )


def _estimate_high_quality_count(weights: DataFrame, labels: DataFrame) -> int:
    """Count texts whose log ratio exceeds the midpoint of the good and bad example means."""
    non_empty_docs = weights.filter(F.col("n_tokens") > 0)
    label_filters = (F.col("quality") == 0, (F.col("quality") == 1) & F.col("held_out"))
    mean_exprs = (
        F.avg(F.when(condition, F.col("log_ratio"))) for condition in label_filters
    )
    bad_mean, good_mean = (
        lookup_join(non_empty_docs, labels, ["doc_id"]).agg(*mean_exprs).first()
    )
    good_mean = good_mean or 0.0
    if bad_mean is None or bad_mean >= good_mean:
        return non_empty_docs.count()
    return non_empty_docs.filter(
        F.col("log_ratio") > (bad_mean + good_mean) / 2
    ).count()
