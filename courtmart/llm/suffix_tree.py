"""Text scoring with a word-level probabilistic suffix tree.

The model follows Ron, Singer and Tishby, "The Power of Amnesia" (1996). The tree is a table that
grows with the corpus: every context that passes the divergence test becomes a state, with no cap.

The log probability of a token in its longest matching state is a telescoping sum along the path
from the root. Each state on the path adds its back-off weight, and each that has the token as a
successor adds the gain of its own estimate over backing off. A text's score is therefore a sum of
one term per n-gram occurrence, and counting and scoring each need one shuffle of ``token_windows``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart.llm.corpus import DOCUMENTS, in_fold
from courtmart.llm.token_windows import (
    END_OF_TEXT,
    HOT_ROUTE,
    NO_TOKEN,
    TEXT_WINDOW_COUNT_DTYPE,
    Router,
    choose_bucket_count,
    iter_ngram_counts,
    fit_router,
    pack_window_batches,
    compute_ngram_keys,
    count_text_bytes,
    text_tag,
    unpack_window_batches,
)
from courtmart.llm.tokens import mix64, segment_sums
from courtmart.operators.joins import lookup_join
from courtmart.sources.inputs import read_input
from courtmart.storage import (
    scratch_path,
    write_scratch_table,
    materialize_to_folder,
    temporary_scratch,
)

PSEUDO_COUNT = 0.5
DISCOUNT = 0.9

# A counting task holds all its windows in memory; a scoring task holds n-grams and streams windows.
COUNTING_BYTES = 5 * 2**20
SCORING_BYTES = 256 * 2**20
SCORING_NGRAMS = 1_250_000

_SCORE_COLUMNS = ("known", "base", "gain", "states")
_TOTAL_COLUMNS = ("rows", "tokens", *_SCORE_COLUMNS)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model. ``strings`` holds per-occurrence score terms by n-gram ``key`` and ``route``.

    For a unigram, ``known`` is 1 and ``base`` is its log10 probability at the root. ``gain`` is an
    n-gram's additional score contribution, and ``states`` is 1 if the n-gram is a state.
    """

    strings: DataFrame
    router: Router
    train_tokens: int
    root_mass: float


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 3,
    significance: float = 3.0,
    max_hot_strings: int = 2_000_000,
) -> SuffixTree:
    """Fit a suffix tree from exact n-gram counts over the ``text`` column of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. A
    context has up to ``max_depth`` tokens, and its successors are the tokens that follow it at
    least ``min_count`` times. It becomes a state if their distribution diverges from its suffix's
    by ``significance`` standard deviations in a G-test, or if it is a suffix of a longer state.
    ``max_hot_strings`` limits the data replicated to every task and does not affect the model.

    Null text is treated as empty, and duplicate rows are each counted. Empty input produces a model
    with an empty vocabulary.
    """
    spark = docs.sparkSession
    total_bytes = count_text_bytes(docs)
    model_dir = scratch_path(spark, "suffix-tree")
    with temporary_scratch(spark):
        router = fit_router(docs, total_bytes, max_depth + 1, max_hot_strings)
        windows = pack_window_batches(
            docs, router, choose_bucket_count(docs, total_bytes / COUNTING_BYTES)
        )
        counts = _merge_partial_counts(
            write_scratch_table(_count_ngrams_by_bucket(windows, router, min_count)),
            min_count,
        )

        vocabulary = counts.where(F.col("length") == 1)
        train_tokens, vocab_size = (
            vocabulary.agg(F.sum("count"), F.count("*")).fillna(0).first()
        )
        root_mass = train_tokens + PSEUDO_COUNT * (vocab_size + 1)
        states = _select_states(
            _evaluate_context_divergence(counts, root_mass, max_depth, significance),
            max_depth,
        )
        ngram_terms = materialize_to_folder(
            model_dir, _terms(counts, states, root_mass)
        )
    return SuffixTree(ngram_terms, router, train_tokens, root_mass)


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Compute the log10 probability of each row's text, using each token's longest matching state.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (using
    only the root), ``score`` and ``mean_depth`` (of the states used). Null or empty text is scored
    as a single end-of-text token. Duplicate rows and null ids are scored normally, extra columns
    are ignored, and empty input returns no rows.
    """
    per_row = (
        (F.sum(name) / F.sum("rows")).alias(name)
        for name in ("tokens", *_SCORE_COLUMNS)
    )
    totals = write_scratch_table(
        _aggregate_bucket_scores(docs, tree).groupBy("tag").agg(*per_row)
    )
    unknown_count = F.col("tokens") - F.col("known")
    base_score = F.col("base") + unknown_count * math.log10(
        PSEUDO_COUNT / tree.root_mass
    )
    return lookup_join(docs.select("doc_id", text_tag()), totals, ["tag"]).select(
        "doc_id",
        F.col("tokens").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
        (F.col("states") / F.col("tokens")).alias("mean_depth"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix tree fitted on an 80% training split."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    is_held_out = in_fold(5, 1)
    tree = fit_suffix_tree(docs.where(~is_held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_depth",
    )


def _count_ngrams_by_bucket(
    windows: DataFrame, router: Router, min_count: int
) -> DataFrame:
    """Count all unigrams, and longer n-grams that are hot or frequent, within each bucket.

    ``context`` is the key of the n-gram without its last token, and ``suffix`` without its first.
    All occurrences of a non-hot suffix are in the same bucket, so its ``suffix_count`` is complete.
    """

    def count_by_length(bucket_windows: np.ndarray) -> Iterator[pa.Table]:
        levels = pairwise(iter_ngram_counts(bucket_windows, router, min_count))
        for length, (parents, ngrams) in enumerate(levels, 1):
            is_frequent = ngrams.occurrences >= min_count
            indices = np.flatnonzero(
                is_frequent | (ngrams.route == HOT_ROUTE) | (length == 1)
            )
            suffix_idx = ngrams.suffix[indices]
            context_tokens = bucket_windows[1:length, ngrams.example[indices]]
            context_keys = (
                compute_ngram_keys(context_tokens)[-1]
                if length > 1
                else parents.key[suffix_idx]
            )
            yield pa.table(
                {
                    "key": ngrams.key[indices].view(np.int64),
                    "context": context_keys.view(np.int64),
                    "suffix": parents.key[suffix_idx].view(np.int64),
                    "route": ngrams.route[indices],
                    "length": np.full(len(indices), length, np.int32),
                    "count": ngrams.occurrences[indices],
                    "suffix_count": parents.occurrences[suffix_idx],
                }
            )

    def count_bucket(bucket: pa.Table) -> pa.Table:
        return pa.concat_tables(
            count_by_length(
                np.hstack(list(unpack_window_batches(bucket, router.width)))
            )
        )

    ngram_schema = "key long, context long, suffix long, route int, length int"
    output_schema = f"{ngram_schema}, count long, suffix_count long"
    return windows.groupBy("bucket").applyInArrow(count_bucket, output_schema)


def _merge_partial_counts(counts: DataFrame, min_count: int) -> DataFrame:
    """Merge to one row per n-gram. Only the bounded set of hot n-grams has partial counts."""
    is_hot = F.col("route") == HOT_ROUTE
    hot_counts = write_scratch_table(
        counts.where(is_hot)
        .groupBy(*counts.drop("count", "suffix_count").columns)
        .agg(F.sum("count").alias("count"))
        .where((F.col("count") >= min_count) | (F.col("length") == 1))
    )
    return (
        counts.where(~is_hot)
        .unionByName(hot_counts, allowMissingColumns=True)
        .join(
            F.broadcast(hot_counts.select("key", "count").toDF("suffix", "if_hot")),
            "suffix",
            "left",
        )
        .withColumn("suffix_count", F.coalesce("if_hot", "suffix_count"))
        .drop("if_hot")
    )


def _smoothed_suffix_count() -> Column:
    """Return the smoothed count of an n-gram's last token in the parent of its context."""
    return F.col("suffix_count") + F.when(F.col("length") == 2, PSEUDO_COUNT).otherwise(
        -DISCOUNT
    )


def _evaluate_context_divergence(
    counts: DataFrame, root_mass: float, max_depth: int, significance: float
) -> DataFrame:
    """Compute the G-test result ``diverges`` and ``log_backoff`` for each context with a successor.

    ``share`` is the context's count as a fraction of its parent's.
    """
    count = F.col("count")
    length = F.col("length")
    parent_count = _smoothed_suffix_count()
    successor_stats = (
        counts.where(length > 1)
        .groupBy(F.col("context").alias("key"))
        .agg(
            F.count("*").alias("successors"),
            F.sum(count).alias("listed"),
            F.sum(parent_count).alias("inherited"),
            F.sum(count * F.log(count / parent_count)).alias("log_ratios"),
        )
    )
    n_successors = F.col("successors")
    successor_total = F.col("listed")
    share = count / F.when(length == 1, root_mass).otherwise(F.col("suffix_count"))
    divergence = F.col("log_ratios") - successor_total * F.log(share)
    # Pool all tokens that are not successors of the context into one extra G-test cell.
    other_count = count - successor_total
    other_expected = count - share * F.col("inherited")
    g_statistic = 2 * (
        divergence
        + other_count * F.log(F.greatest(other_count, F.lit(1)) / other_expected)
    )
    return successor_stats.join(counts.where(length <= max_depth), "key").select(
        "key",
        "route",
        "suffix",
        share.alias("share"),
        F.log10((other_count + DISCOUNT * n_successors) / other_expected).alias(
            "log_backoff"
        ),
        (g_statistic > n_successors + significance * F.sqrt(2 * n_successors)).alias(
            "diverges"
        ),
    )


def _select_states(contexts: DataFrame, max_depth: int) -> DataFrame:
    """Select the contexts that diverge from their parents, plus all their ancestors."""
    contexts = write_scratch_table(contexts)
    children = diverging = contexts.where("diverges")
    ancestors = contexts.limit(0)
    for _ in range(max_depth - 1):
        parents = children.select(F.col("suffix").alias("key")).distinct()
        children = contexts.where("NOT diverges").join(parents, "key", "left_semi")
        ancestors = ancestors.unionByName(children)
    return diverging.unionByName(write_scratch_table(ancestors.distinct()))


def _terms(counts: DataFrame, states: DataFrame, root_mass: float) -> DataFrame:
    """Sum each n-gram's score terms as a unigram, as a state, and as a state plus a successor."""
    count, length = F.col("count"), F.col("length")
    base = F.log10((count + PSEUDO_COUNT) / root_mass).alias("base")
    root_terms = counts.where(length == 1).select(
        "key", "route", F.lit(1).alias("known"), base
    )
    state_terms = states.selectExpr(
        "key", "route", "log_backoff AS gain", "1 AS states"
    )
    contexts = states.select(F.col("key").alias("context"), "share", "log_backoff")
    ratio_to_parent = (count - DISCOUNT) / (F.col("share") * _smoothed_suffix_count())
    successor_terms = lookup_join(
        counts.where(length > 1), contexts, ["context"]
    ).select(
        "key", "route", (F.log10(ratio_to_parent) - F.col("log_backoff")).alias("gain")
    )
    return (
        root_terms.unionByName(state_terms, allowMissingColumns=True)
        .unionByName(successor_terms, allowMissingColumns=True)
        .groupBy("key", "route")
        .agg(*(F.sum(name).alias(name) for name in _SCORE_COLUMNS))
        .fillna(0)
    )


def _aggregate_bucket_scores(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Sum score terms and count ``tokens`` and end-of-text tokens (``rows``) by bucket and ``tag``.

    Every bucket emits a row for each text with windows in it, so buckets are as large as memory
    allows.
    """
    is_hot = F.col("route") == HOT_ROUTE
    width = tree.router.width
    hot_ngrams = tree.strings.where(is_hot).drop("route").toArrow()
    (end_of_text,) = tree.router.symbols(np.array([END_OF_TEXT]))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtrees = _Subtrees(hot_ngrams)
        for batch in batches:
            subtrees.add(batch.slice(0, batch["parcel"].null_count))
            packed = batch.slice(batch["parcel"].null_count)
            for windows, text_metadata in zip(
                unpack_window_batches(packed, width), packed["texts"].to_pylist()
            ):
                tags, window_counts = (
                    np.frombuffer(text_metadata, TEXT_WINDOW_COUNT_DTYPE)[name]
                    for name in TEXT_WINDOW_COUNT_DTYPE.names
                )
                row_counts = segment_sums(
                    (windows[0] == end_of_text).astype(float), window_counts
                )
                totals = [
                    row_counts,
                    window_counts.astype(float),
                    *subtrees.terms(windows, window_counts).T,
                ]
                yield pa.record_batch([tags.copy(), *totals], ["tag", *_TOTAL_COLUMNS])

    min_buckets = max(
        count_text_bytes(docs) / SCORING_BYTES, tree.strings.count() / SCORING_NGRAMS
    )
    n_buckets = choose_bucket_count(docs, min_buckets)
    return (
        tree.strings.where(~is_hot)
        .select((F.col("route") % n_buckets).alias("bucket"), "key", *_SCORE_COLUMNS)
        .unionByName(
            pack_window_batches(docs, tree.router, n_buckets, tagged=True),
            allowMissingColumns=True,
        )
        .repartitionById(n_buckets, "bucket")
        .sortWithinPartitions(F.isnotnull("parcel"))
        .drop("bucket")
        .mapInArrow(
            score_partition,
            ", ".join(["tag long", *(f"{name} double" for name in _TOTAL_COLUMNS)]),
        )
    )


class _Subtrees:
    """A per-task lookup table of n-gram score terms. Add all n-grams before the first lookup."""

    def __init__(self, hot_ngrams: pa.Table) -> None:
        self._keys, self._terms = bytearray(), bytearray()
        self._index = None
        self.add(hot_ngrams)

    def add(self, ngrams: pa.Table | pa.RecordBatch) -> None:
        """Append rows of ``SuffixTree.strings``, growing the buffers in place."""
        if len(ngrams):
            terms = np.column_stack(
                [np.asarray(ngrams[name], float) for name in _SCORE_COLUMNS]
            )
            self._keys += np.asarray(ngrams["key"], np.int64).tobytes()
            self._terms += terms.tobytes()

    def terms(self, windows: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
        """Sum the score terms of all window suffixes for each segment of ``window_counts`` windows.

        The tree contains every suffix of its n-grams, so a window's lookup stops at the first miss.
        """
        if self._index is None:
            self._index = pd.Index(np.frombuffer(self._keys, np.uint64), copy=False)
        terms = np.frombuffer(self._terms).reshape(-1, len(_SCORE_COLUMNS))
        totals = np.zeros((len(window_counts), len(_SCORE_COLUMNS)))
        offsets = np.append(0, np.cumsum(window_counts))
        active = np.arange(windows.shape[1])
        keys = np.uint64(0)
        for row in windows:
            tokens = row[active]
            keys = mix64(keys + tokens)
            term_idx = self._index.get_indexer(keys)
            matched = np.flatnonzero((term_idx >= 0) & (tokens != NO_TOKEN))
            active, keys = active[matched], keys[matched]
            totals += segment_sums(
                terms.take(term_idx[matched], axis=0),
                np.diff(active.searchsorted(offsets)),
            )
        return totals
