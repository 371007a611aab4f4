"""Text processing in chunks of a few megabytes, and vectorised token hashing with NumPy.

Tokens and n-grams are represented as 64-bit hashes. Task memory scales with the chunk size or the
longest text, whichever is larger; texts are never truncated.
"""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtmart.sources.inputs import spread

CHUNK_BYTES = 2 * 2**20
_ROW_OVERHEAD_BYTES = 256
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lookup tables from byte to character class. A token is a run of bytes of the same non-zero class.
WORDS = bytes(0 if chr(byte) in string.whitespace else 1 for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(
    2 if chr(byte) in string.punctuation else byte_class
    for byte, byte_class in enumerate(WORDS)
)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` of ``column`` data each."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Replace ``column`` with the ``schema`` columns that ``func`` computes per chunk of texts."""
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, column):
            result = chunk.drop_columns(column)
            for field, values in zip(arrow_schema, func(chunk[column]), strict=True):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return spread(df).mapInArrow(
        map_partition, StructType([*df.drop(column).schema, *added_schema])
    )


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 texts, each prefixed with a space, and their end offsets.

    Nulls are treated as empty strings.
    """
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    prefixed = pc.binary_join_element_wise(empty, texts.fill_null(empty), space)
    ends = np.cumsum(pc.binary_length(prefixed).to_numpy())
    return prefixed.buffers()[2][: ends[-1]].to_pybytes(), ends


def hash_tokens(
    texts: pa.Array, class_table: bytes = WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased tokens in order, and the token count per text."""
    data, text_ends = concat_texts(pc.ascii_lower(texts))
    data += b" " * 8
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    start_idx = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[start_idx]
    stops = boundaries[start_idx + 1]

    # Hash tokens in eight-byte blocks; most tokens fit in a single block.
    hashes = _hash_byte_blocks(data, starts, stops)
    long_idx = np.flatnonzero(stops - starts > 8)
    extra_blocks = (stops[long_idx] - starts[long_idx] - 1) >> 3
    offsets = np.repeat(starts[long_idx] + 8, extra_blocks) + 8 * segment_positions(
        extra_blocks
    )
    hashes[long_idx] += segment_sums(
        _hash_byte_blocks(data, offsets, np.repeat(stops[long_idx], extra_blocks)),
        extra_blocks,
    )
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def hash_ngrams(hashes: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` tokens ending at each token, using fewer at a text's start."""
    text_starts = (np.cumsum(counts) - counts)[counts > 0]
    ngrams = hashes
    for _ in range(width - 1):
        prefix_hashes = np.roll(ngrams, 1)
        prefix_hashes[text_starts] = 0
        ngrams = prefix_hashes * HASH_MULTIPLIER + hashes
    return ngrams


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's index in its segment, for consecutive segments of length ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive segments of length ``counts``. Empty segments sum to 0."""
    totals = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    totals[counts > 0] = np.add.reduceat(
        values, (np.cumsum(counts) - counts)[counts > 0]
    )
    return totals


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Convert ``values`` to an Arrow list array with list lengths given by ``counts``."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), values)


def _hash_byte_blocks(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash the eight-byte block at each start offset, shifting out any bytes past its stop."""
    remaining = (stops - starts).view(np.uint64)
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[starts]
    blocks <<= 64 - 8 * np.minimum(remaining, 8)
    blocks += remaining * HASH_MULTIPLIER
    return mix64(blocks)
