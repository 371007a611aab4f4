"""Vectorised token hashing matches tokenising each text separately."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from courtmart.llm import tokens
from tests.llm.support import split_ascii_words

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\0\x1c\xa0 \n\x0b", max_size=40), min_size=2, max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5), st.sampled_from([pa.string(), pa.large_string()]))
def test_ngram_hashes_match_iff_tokens_match(texts, ngram_size, arrow_type):
    tokenised_texts = [split_ascii_words(text) for text in texts[1:]]
    hashes, counts = tokens.hash_tokens(pa.array(texts, arrow_type)[1:])
    assert counts.tolist() == list(map(len, tokenised_texts))
    ngrams = [
        tuple(words[: end + 1][-ngram_size:])
        for words in tokenised_texts
        for end in range(len(words))
    ]
    ngram_hashes = tokens.hash_ngrams(hashes, counts, ngram_size).tolist()
    assert (
        len(set(ngrams))
        == len(set(ngram_hashes))
        == len(set(zip(ngrams, ngram_hashes, strict=True)))
    )


def test_rechunking_preserves_rows_and_splits_on_row_boundaries():
    texts = [None, *["x" * 300_000] * 20, "y" * 5_000_000, ""]
    chunks = list(tokens.rechunk_batches([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert np.median([chunk.nbytes for chunk in chunks]) < 1.2 * tokens.CHUNK_BYTES
