"""Test the suffix tree model for exact counts, normalized probabilities and held-out likelihood."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from courtmart.llm.suffix_tree import (
    fit_suffix_tree,
    language_model_scores,
    score_texts,
)
from courtmart.llm.token_windows import (
    HOT_ROUTE,
    fit_router,
    pack_window_batches,
    count_text_bytes,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    NO_BROADCAST_CONF,
    split_ascii_words,
    documents,
    prose,
)
from tests.support import collect_sorted_rows, sample_dir


def test_base_scores_are_exact_and_contexts_improve_held_out_scores(spark):
    data_dir = sample_dir("sf0.01")
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    tokens = {row["doc_id"]: [*split_ascii_words(row["text"]), None] for row in rows}
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    scored = language_model_scores(spark, data_dir).collect()
    assert len(scored) == len(rows)
    for row in scored:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        n_known = sum(map(bool, token_counts))
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            n_known,
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
    improved = [row.score > row.base_score for row in scored if row.held_out]
    assert sum(improved) > 0.8 * len(improved)


@pytest.fixture(scope="module")
def tree(spark):
    """Fit a tree on random text in which only the context "p q r" determines the next word."""
    rng, texts = random.Random(1), []
    for _ in range(300):
        words = []
        while rng.random() > 0.01:
            words.append("a" if words[-3:] == ["p", "q", "r"] else rng.choice("abpqr"))
        texts.append(" ".join(words))
    return fit_suffix_tree(
        documents(spark, enumerate([*texts, "rare"])), significance=5
    )


def scores(spark, tree, texts):
    return (
        score_texts(documents(spark, enumerate(texts)), tree)
        .orderBy("doc_id")
        .collect()
    )


def test_only_predictive_contexts_become_states(spark, tree):
    baseline, likely, unlikely = scores(spark, tree, ["a b b a", "p q r a", "p q r b"])
    assert baseline.mean_depth == 0 and baseline.score == pytest.approx(
        baseline.base_score
    )
    assert likely.mean_depth == pytest.approx(3 / 5)
    assert likely.score - likely.base_score == pytest.approx(math.log10(5), abs=0.05)
    # The backoff mass for other words is only the discount plus the 1% of texts that end there.
    assert unlikely.score - unlikely.base_score == pytest.approx(-1.9, abs=0.4)


@pytest.mark.parametrize("context", ["", "a", "q r", "p q r"])
def test_next_token_probabilities_sum_to_one(spark, tree, context):
    next_words = [*"abpqr", "rare", "unseen"]
    empty, *single_words = scores(spark, tree, ["", *next_words])
    context_only, *continuations = scores(
        spark, tree, [f"{context} {word}" for word in ["", *next_words]]
    )
    # The context tokens are scored at the root, and end-of-text depends only on the appended word.
    prefix_score = context_only.base_score - empty.base_score
    end_scores = [
        row.score - (row.base_score - empty.base_score) for row in single_words
    ]
    total = sum(
        10 ** (row.score - prefix_score - end_score)
        for row, end_score in zip(continuations, end_scores)
    )
    assert total + 10 ** (context_only.score - prefix_score) == pytest.approx(1)


class ReferenceSuffixTree:
    """In-memory reference model that backs off from the longest matching context."""

    def __init__(self, texts):
        self.followers = defaultdict(Counter)
        for context, token in (step for text in texts for step in self.steps(text)):
            for start in range(len(context) + 1):
                self.followers[context[start:]][token] += 1
        significant_contexts = [
            ctx for ctx in self.followers if ctx and self.diverges(ctx)
        ]
        self.states = {
            ctx[start:] for ctx in significant_contexts for start in range(len(ctx))
        }

    @staticmethod
    def steps(text):
        tokens = (*split_ascii_words(text), None)
        return [(tokens[max(i - 3, 0) : i], token) for i, token in enumerate(tokens)]

    def listed(self, context):
        return {
            token: count
            for token, count in self.followers[context].items()
            if count >= 3
        }

    def probability(self, context, token):
        counts = self.followers[context]
        frequent_tokens = self.listed(context)
        if not context:
            return (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        if token in frequent_tokens:
            return (counts[token] - 0.9) / counts.total()
        backoff_mass, lower_order_mass = (
            1 - sum(self.probability(ctx, next_token) for next_token in frequent_tokens)
            for ctx in (context, context[1:])
        )
        return backoff_mass / lower_order_mass * self.probability(context[1:], token)

    def diverges(self, context):
        total = self.followers[context].total()
        frequent_tokens = self.listed(context)
        cells = [
            (n, total * self.probability(context[1:], token))
            for token, n in frequent_tokens.items()
        ]
        cells.append(
            (total - sum(n for n, _ in cells), total - sum(e for _, e in cells))
        )
        g_statistic = 2 * sum(n * math.log(n / expected) for n, expected in cells if n)
        return g_statistic > len(frequent_tokens) + 3 * math.sqrt(
            2 * len(frequent_tokens)
        )

    def score(self, text):
        log_prob = 0
        for context, token in self.steps(text):
            while context and context not in self.states:
                context = context[1:]
            log_prob += math.log10(self.probability(context, token))
        return log_prob


@pytest.mark.parametrize("max_hot_strings", [0, 40, 10**6])
def test_scores_match_reference_for_any_hot_string_limit(
    spark, configure, max_hot_strings
):
    configure(NO_BROADCAST_CONF)
    rng = random.Random(2)
    phrases = [
        " ".join(rng.choices("abcdefghij", k=rng.randint(1, 6))) for _ in range(40)
    ]
    texts = [
        " ".join([*rng.choices(phrases, k=12), prose(n % 50, 1)]) for n in range(80)
    ]
    docs = documents(spark, enumerate(texts))
    reference = ReferenceSuffixTree(texts[:60])

    tree = fit_suffix_tree(docs.filter("doc_id < 60"), max_hot_strings=max_hot_strings)
    assert tree.strings.filter(f"route = {HOT_ROUTE}").count() <= max_hot_strings
    assert tree.strings.filter("states = 1").count() == len(reference.states) > 40
    actual = [row.score for row in scores(spark, tree, texts)]
    assert actual == pytest.approx(list(map(reference.score, texts)))


def test_frequent_words_and_duplicates_do_not_skew_buckets(spark):
    texts = [
        prose(0) if n % 2 else " the ".join(prose(n, 30).split()) for n in range(1000)
    ]
    docs = documents(spark, enumerate(texts))
    router = fit_router(docs, count_text_bytes(docs), width=4, max_hot=1000)
    bucket_sizes = dict(
        pack_window_batches(docs, router, 16).groupBy("bucket").sum("windows").collect()
    )
    assert sum(bucket_sizes.values()) == sum(len(text.split()) + 1 for text in texts)
    assert max(bucket_sizes.values()) < 1.5 * sum(bucket_sizes.values()) / 16


def test_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored = score_texts(docs, fit_suffix_tree(docs))
    expected_lengths = Counter(
        (doc_id, len(split_ascii_words(text)) + 1) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter(collect_sorted_rows(scored, "doc_id", "n_tokens")) == expected_lengths
    )
    for row in scored.collect():
        assert -math.inf < row.score < 0 and row.n_known == row.n_tokens


def test_empty_input(spark):
    empty_docs = documents(spark, [])
    tree = fit_suffix_tree(empty_docs)
    assert score_texts(empty_docs, tree).isEmpty()
    assert [tuple(row) for row in scores(spark, tree, ["a"])] == [
        (0, 2, 0, 0.0, 0.0, 0.0)
    ]
