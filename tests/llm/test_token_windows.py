"""Token windows round-trip through packing, and their n-gram counts match a naive implementation."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from courtmart.llm import token_windows
from courtmart.llm.token_windows import (
    HOT_ROUTE,
    NO_TOKEN,
    Router,
    iter_ngram_counts,
    compute_ngram_keys,
)

WINDOW_SIZE = 4
# Values on both sides of each boundary in the packed encoding.
SYMBOLS = [
    1,
    2,
    255,
    256,
    2**16,
    2**24 - 2,
    2**24 - 1,
    2**24,
    2**32 - 1,
    2**32,
    2**64 - 1,
]


def texts_strategy(symbols):
    return st.lists(
        st.lists(st.sampled_from(symbols), min_size=1, max_size=30), min_size=1
    )


def reference_windows(texts):
    padded = ([NO_TOKEN] * (WINDOW_SIZE - 1) + text for text in texts)
    return [
        text[i : i + WINDOW_SIZE][::-1]
        for text in padded
        for i in range(len(text) - WINDOW_SIZE + 1)
    ]


def align_tokens(texts):
    tokens = np.array([token for text in texts for token in text], np.uint64)
    return token_windows._concat_with_padding(
        tokens, np.array(list(map(len, texts))), WINDOW_SIZE
    )[:2]


@settings(deadline=None, database=None)
@given(texts_strategy(SYMBOLS))
def test_packed_windows_round_trip(texts):
    padded_tokens, ends = align_tokens(texts)
    payload = token_windows._compress_symbols(
        padded_tokens, token_windows._window_indices(ends, WINDOW_SIZE)
    )
    packed = pa.table({"windows": [len(ends)], "parcel": [payload]})
    (windows,) = token_windows.unpack_window_batches(packed, WINDOW_SIZE)
    assert windows.T.tolist() == reference_windows(texts)


@settings(deadline=None, database=None)
@given(texts_strategy([1, 2, 3]), st.integers(1, 4))
def test_frequent_and_hot_ngrams_have_correct_counts_and_routes(texts, min_count):
    hot_ngrams = {(1,), (2,), (1, 2), (1, 2, 3), (1, 2, 3, 3)}
    hot_windows = [
        [*ngram, *[NO_TOKEN] * (WINDOW_SIZE - len(ngram))] for ngram in hot_ngrams
    ]
    router = Router(np.empty(0, np.uint64), np.array(hot_windows, np.uint64).T)
    reference = reference_windows(texts)
    windows = np.array(reference, np.uint64).T
    routes = router.routes(*align_tokens(texts))

    _, *levels = iter_ngram_counts(windows, router, min_count)
    for length, (level, keys) in enumerate(
        zip(levels, compute_ngram_keys(windows), strict=True), 1
    ):
        counts = Counter(
            tuple(window[:length])
            for window in reference
            if window[length - 1] != NO_TOKEN
        )
        ngrams = [tuple(reference[i][:length]) for i in level.example]
        assert level.occurrences.tolist() == [counts[ngram] for ngram in ngrams]
        assert {
            ngram
            for ngram in counts
            if counts[ngram] >= min_count or ngram in hot_ngrams
        } <= set(ngrams)
        assert (level.key == keys[level.example]).all()
        expected = [
            HOT_ROUTE if ngram in hot_ngrams else routes[i]
            for ngram, i in zip(ngrams, level.example)
        ]
        assert level.route.tolist() == expected
