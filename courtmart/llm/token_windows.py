"""Skew-aware partitioning that co-locates the occurrences of an n-gram in one task.

Each token in the corpus is shuffled in a *window* with its preceding tokens. A window is routed by
its shortest suffix that is not *hot* (high-frequency), so all occurrences of any longer n-gram with
that suffix land in one bucket. Hot n-grams can appear in any bucket, and windows whose suffixes are
all hot are salted across buckets. The choice of hot n-grams affects partitioning, never results.

Windows are the columns of an array whose row ``n`` holds the token at lag ``n``. Before packing,
they are represented by their end positions in a *sequence*, the concatenated tokens of many texts.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courtmart.llm.tokens import rechunk_batches, hash_tokens, mix64
from courtmart.sources.inputs import spread
from courtmart.storage import write_scratch_table

NO_TOKEN = 0
END_OF_TEXT = np.uint64(2**64 - 1)
HOT_ROUTE = -1
TEXT_WINDOW_COUNT_DTYPE = np.dtype([("tag", "<i8"), ("windows", "<i4")])

# Sampling fractions for finding frequent tokens and hot n-grams, and the minimum sample size.
_TOKEN_SAMPLE_FRACTION = 1 / 4
_NGRAM_SAMPLE_FRACTION = 1 / 64
_SAMPLE_BYTES = 2**19
_MIN_SAMPLE_COUNT = 3
_MIN_LONG_SYMBOL = 2**24 - 1
# ``texts`` is binary, not a list: Spark is very slow to transfer long runs of null lists to Python.
_WINDOW_BATCH_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "windows": pa.int64(),
        "parcel": pa.binary(),
        "texts": pa.binary(),
    }
)


class Ngrams(NamedTuple):
    """The distinct n-grams of one length in a set of windows.

    ``suffix`` is the index of an n-gram's suffix among the n-grams one token shorter, and
    ``example`` is the index of a window that ends with the n-gram.
    """

    key: np.ndarray
    occurrences: np.ndarray
    route: np.ndarray
    suffix: np.ndarray
    example: np.ndarray


class Router:
    """Encodes tokens and routes windows to buckets.

    Built from the frequent ``tokens``, most frequent first, and ``hot_ngrams`` in window layout.
    """

    def __init__(self, tokens: np.ndarray, hot_ngrams: np.ndarray) -> None:
        self.width = len(hot_ngrams)
        self._tokens = pd.Index(tokens)
        self._keys = pd.Index(
            compute_ngram_keys(np.stack([self.symbols(row) for row in hot_ngrams]))[-1]
        )

    def symbols(self, tokens: np.ndarray) -> np.ndarray:
        """Encode frequent tokens as small integers, which compress well; others keep their hash."""
        ranks = (self._tokens.get_indexer(tokens) + 1).astype(np.uint64)
        return np.where(ranks > 0, ranks, tokens)

    def own_routes(self, keys: np.ndarray) -> np.ndarray:
        """Return the top 31 bits of each n-gram key, or ``HOT_ROUTE`` for hot n-grams."""
        return np.where(
            self._keys.get_indexer(keys) >= 0, HOT_ROUTE, (keys >> 33).astype(np.int32)
        )

    def routes(self, sequence: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the route of each window's shortest non-hot suffix, or ``HOT_ROUTE`` if none."""
        keys = mix64(sequence[ends])
        routes = self.own_routes(keys)
        unrouted = still_hot = np.flatnonzero(routes == HOT_ROUTE)
        for lag in range(1, self.width):
            keys = _extend_keys(keys[still_hot], sequence[ends[unrouted] - lag])
            routes[unrouted] = suffix_routes = self.own_routes(keys)
            still_hot = np.flatnonzero(suffix_routes == HOT_ROUTE)
            unrouted = unrouted[still_hot]
        return routes


def compute_ngram_keys(windows: np.ndarray) -> list[np.ndarray]:
    """Hash each window's suffixes. Item ``n`` covers its last ``n + 1`` tokens, or all if fewer."""
    return list(accumulate(windows, _extend_keys, initial=np.uint64(0)))[1:]


def iter_ngram_counts(
    windows: np.ndarray, router: Router, min_count: int
) -> Iterator[Ngrams]:
    """Yield counts of the suffixes of a bucket's windows, for each n-gram length from 0 up.

    Non-hot n-grams with fewer than ``min_count`` occurrences are not extended, because no longer
    n-gram with that suffix can be hot or reach ``min_count``.
    """
    active = np.arange(windows.shape[1])
    suffix_idx = np.zeros(windows.shape[1], np.int64)
    zero = np.zeros(1, np.int64)
    ngrams = Ngrams(
        zero.view(np.uint64), zero, np.full(1, HOT_ROUTE, np.int32), zero, zero
    )
    yield ngrams
    for tokens in windows:
        can_extend = (ngrams.occurrences >= min_count) | (ngrams.route == HOT_ROUTE)
        still_active = np.flatnonzero(
            can_extend[suffix_idx] & (tokens[active] != NO_TOKEN)
        )
        active = active[still_active]
        suffix_idx = suffix_idx[still_active]
        codes, uniques, positions = dictionary_encode(
            ngrams.key[suffix_idx] + tokens[active]
        )
        keys = mix64(uniques)
        routes = ngrams.route[suffix_idx[positions]]
        unrouted = np.flatnonzero(routes == HOT_ROUTE)
        routes[unrouted] = router.own_routes(keys[unrouted])
        ngrams = Ngrams(
            keys, np.bincount(codes), routes, suffix_idx[positions], active[positions]
        )
        suffix_idx = codes
        yield ngrams


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, adding two bytes per row for the end-of-text token."""
    return (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 2)).first()[0]
        or 0
    )


def text_tag() -> Column:
    """Return a non-zero row hash that is stable across retries and shared by duplicate rows."""
    return F.xxhash64("doc_id", "text").bitwiseOR(1).alias("tag")


def fit_router(docs: DataFrame, total_bytes: int, width: int, max_hot: int) -> Router:
    """Build a router by sampling up to ``max_hot`` frequent tokens and hot n-grams from ``docs``.

    ``total_bytes`` is the corpus size. A suffix is at least as frequent as its n-gram, so every
    suffix of a hot n-gram is also hot.
    """
    min_fraction = _SAMPLE_BYTES / max(total_bytes, _SAMPLE_BYTES)
    (tokens,) = _sample_frequent_ngrams(
        docs, max(_TOKEN_SAMPLE_FRACTION, min_fraction), 1, max_hot
    )
    return Router(
        tokens,
        _sample_frequent_ngrams(
            docs, max(_NGRAM_SAMPLE_FRACTION, min_fraction), width, max_hot
        ),
    )


def choose_bucket_count(df: DataFrame, min_buckets: float) -> int:
    """Return a count of at least ``min_buckets``, to bound bucket size, and one bucket per core."""
    return max(math.ceil(min_buckets), df.sparkSession.sparkContext.defaultParallelism)


def pack_window_batches(
    docs: DataFrame, router: Router, n_buckets: int, tagged: bool = False
) -> DataFrame:
    """Pack the windows of all tokens, including end-of-text, into compressed batches by ``bucket``.

    If ``tagged``, a batch's ``texts`` holds one ``TEXT_WINDOW_COUNT_DTYPE`` record per text, in
    order: its ``text_tag`` and its number of windows in the batch.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            tokens, counts = _tokens(chunk["text"])
            sequence, ends, text_idx = _concat_with_padding(
                router.symbols(tokens), counts, router.width
            )
            routes = router.routes(sequence, ends)
            hot_idx = np.flatnonzero(routes == HOT_ROUTE)
            routes[hot_idx] = (chunk["salt"].to_numpy() % n_buckets)[text_idx[hot_idx]]
            packed, tags = [], chunk["tag"].to_numpy()
            for bucket, indices in _group_by_bucket(routes, n_buckets):
                payload = _compress_symbols(
                    sequence, _window_indices(ends[indices], router.width)
                )
                packed.append(
                    {"bucket": bucket, "windows": len(indices), "parcel": payload}
                )
                if tagged:
                    packed[-1]["texts"] = _count_windows_by_tag(
                        tags[text_idx[indices]]
                    ).tobytes()
            yield pa.RecordBatch.from_pylist(packed, _WINDOW_BATCH_SCHEMA)

    return (
        spread(docs.select(text_tag(), "text"))
        .withColumn("salt", F.xxhash64("tag", F.spark_partition_id()))
        .mapInArrow(pack_partition, from_arrow_schema(_WINDOW_BATCH_SCHEMA))
    )


def unpack_window_batches(
    packed: pa.Table | pa.RecordBatch, width: int
) -> Iterator[np.ndarray]:
    """Decode each batch from ``pack_window_batches`` into windows of ``width`` tokens."""
    for n_windows, payload in zip(packed["windows"].to_pylist(), packed["parcel"]):
        buffer = payload.as_buffer()
        compressed_end = 4 + int.from_bytes(buffer[:4].to_pybytes())
        byte_planes = pa.decompress(
            buffer[4:compressed_end], 3 * width * n_windows, "zstd"
        )
        high, middle, low = np.frombuffer(byte_planes, np.uint8).reshape(3, -1)
        codes = (high.astype(np.uint32) << 8 | middle) << 8 | low
        symbols = (codes - 1).astype(np.uint64)
        symbols[np.flatnonzero(codes == 0)] = np.frombuffer(
            buffer, np.uint64, offset=compressed_end
        )
        yield symbols.reshape(width, n_windows)


def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the dictionary codes, the unique values, and one input position per unique value."""
    codes, uniques = pd.factorize(values)
    positions = np.empty(len(uniques), np.int64)
    positions[codes] = np.arange(len(values))
    return codes, uniques, positions


def _extend_keys(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return np.where(tokens == NO_TOKEN, keys, mix64(keys + tokens))


def _run_bounds(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def _count_windows_by_tag(tags: np.ndarray) -> np.ndarray:
    bounds = _run_bounds(tags)
    window_counts = np.empty(len(bounds) - 1, TEXT_WINDOW_COUNT_DTYPE)
    window_counts["tag"], window_counts["windows"] = tags[bounds[:-1]], np.diff(bounds)
    return window_counts


def _group_by_bucket(
    routes: np.ndarray, n_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty bucket's id and the ascending indices of the routes assigned to it."""
    bucket_ids = (routes % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    for start, stop in pairwise(_run_bounds(bucket_ids[order])):
        yield int(bucket_ids[order[start]]), order[start:stop]


def _sample_frequent_ngrams(
    docs: DataFrame, fraction: float, width: int, max_ngrams: int
) -> np.ndarray:
    """Return a sample's most frequent n-grams of up to ``width`` tokens, in window layout."""
    columns = [f"back_{lag}" for lag in range(width)]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            sequence, ends, _ = _concat_with_padding(*_tokens(chunk["text"]), width)
            windows = sequence[_window_indices(ends, width)]
            for lag, keys in reversed(list(enumerate(compute_ngram_keys(windows)))):
                complete_idx = np.flatnonzero(windows[lag] != NO_TOKEN)
                codes, _, positions = dictionary_encode(keys[complete_idx])
                ngrams = windows[:, complete_idx[positions]].view(np.int64)
                yield pa.record_batch(
                    [*ngrams, np.bincount(codes)], [*columns, "count"]
                )
                windows[lag] = NO_TOKEN

    counts = write_scratch_table(
        spread(docs.select("text").sample(fraction=fraction, seed=0))
        .mapInArrow(
            count_ngrams, ", ".join(f"{name} long" for name in (*columns, "count"))
        )
        .groupBy(*columns)
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= _MIN_SAMPLE_COUNT)
    )
    # The unpartitioned window stays small: it has one row per distinct count, and n tokens produce
    # fewer than sqrt(2n) distinct counts.
    cumulative_ngrams = F.sum("strings").over(
        Window.partitionBy().orderBy(F.desc("count"))
    )
    cutoff = (
        counts.groupBy("count")
        .agg(F.count("*").alias("strings"))
        .select(F.when(cumulative_ngrams > max_ngrams, F.col("count")).alias("count"))
        .agg(F.max("count"))
    )
    top_ngrams = counts.where(F.col("count") > (cutoff.first()[0] or 0)).toArrow()
    top_ngrams = top_ngrams.sort_by(
        [(name, "descending") for name in ("count", *columns)]
    )
    return np.stack([top_ngrams[name].to_numpy() for name in columns]).view(np.uint64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = hash_tokens(texts)
    return np.insert(hashes, np.cumsum(counts), END_OF_TEXT), counts + 1


def _concat_with_padding(
    tokens: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the texts' tokens, with padding so that no window spans two texts.

    Returns the padded sequence, each token's position in it, and each token's text index.
    """
    text_idx = np.repeat(np.arange(len(counts)), counts)
    ends = np.arange(len(tokens)) + (text_idx + 1) * (width - 1)
    sequence = np.full(ends[-1] + 1, NO_TOKEN, np.uint64)
    sequence[ends] = tokens
    return sequence, ends, text_idx


def _window_indices(ends: np.ndarray, width: int) -> np.ndarray:
    return ends - np.arange(width)[:, None]


def _compress_symbols(sequence: np.ndarray, indices: np.ndarray) -> bytes:
    """Encode the symbols of ``sequence`` at ``indices`` as a length-prefixed zstd block.

    Each symbol is stored as a three-byte code, ``symbol + 1``. Codes are split into byte planes
    because the high bytes are mostly 0. Symbols that do not fit get the escape code 0 and are
    appended uncompressed after the block.
    """
    symbols = sequence[indices.ravel()]
    codes = symbols.astype(np.uint32) + 1
    long_idx = np.flatnonzero(symbols >= _MIN_LONG_SYMBOL)
    codes[long_idx] = 0
    byte_planes = b"".join((codes >> shift).astype(np.uint8) for shift in (16, 8, 0))
    compressed = pa.compress(byte_planes, "zstd")
    return b"".join([compressed.size.to_bytes(4), compressed, symbols[long_idx]])
