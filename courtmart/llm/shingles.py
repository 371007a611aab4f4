"""Word shingle sets, with candidate filters and exact Jaccard verification within a task."""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from courtmart.llm.tokens import (
    hash_ngrams,
    hash_tokens,
    segment_positions,
    mix64,
    segment_sums,
)

# Extra global orderings for prefix filtering: each sorts shingles by hash times an odd multiplier.
_HASH_MULTIPLIERS = mix64(np.arange(1, 3, dtype=np.uint64)) | 1
_EDGE_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
)
_EDGE_BATCH_SIZE = 10_000


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text.

    A text with fewer than ``width`` words produces one shingle; a text with no words produces none.
    """
    hashes, counts = hash_tokens(texts)
    partial_counts = np.clip(counts, 1, width) - 1
    is_complete = segment_positions(counts) >= np.repeat(partial_counts, counts)
    shingles = hash_ngrams(hashes, counts, width)[is_complete].view(np.int64)
    counts -= partial_counts
    for segment in _split_by_counts(shingles, counts):
        segment.sort()
    is_first = (shingles != np.roll(shingles, 1)) | (segment_positions(counts) == 0)
    return shingles[is_first], segment_sums(is_first.astype(np.int64), counts)


def compute_set_digests(shingles: np.ndarray, counts: np.ndarray) -> list[bytes | None]:
    """Return a 128-bit digest of each set from ``build_shingle_sets``, or None for an empty set."""
    segments = _split_by_counts(shingles, counts)
    return [
        hashlib.sha256(segment).digest()[:16] if len(segment) else None
        for segment in segments
    ]


def link_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Run a similarity join between the ``left`` and ``right`` sets of each ``tile``.

    Rows must be sorted by tile. Yields edges between the sets' ``label``s. Sets with the same label
    are not compared. With ``spanning``, sets already connected within the tile are also skipped.
    """
    edges = []
    for _, rows in groupby(_iter_rows(batches), itemgetter("tile")):
        sets = {(row["node"], row["left"]): _Set(row, threshold) for row in rows}
        edges.extend(_find_tile_edges(list(sets.values()), threshold, spanning))
        if len(edges) >= _EDGE_BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(edges, _EDGE_SCHEMA)
            edges = []
    yield pa.RecordBatch.from_pylist(edges, _EDGE_SCHEMA)


class _Set:
    """A tile row with its prefix under each ordering. Input ``shingles`` must be rarest first."""

    def __init__(self, row: dict, threshold: Fraction) -> None:
        self.node = row["node"]
        self.label = row["label"]
        self.probes = row["probes"]
        self.left, self.right = row["left"], row["right"]
        shingles = row["shingles"].view(np.uint64)
        prefix_len = len(shingles) - math.ceil(threshold * len(shingles)) + 1
        orderings = [
            shingles,
            *(
                np.partition(shingles * multiplier, prefix_len - 1)
                for multiplier in _HASH_MULTIPLIERS
            ),
        ]
        self.prefixes = [
            frozenset(hashes[:prefix_len].tolist()) for hashes in orderings
        ]
        self.shingles = np.sort(shingles)

    def similarity(self, other: "_Set", threshold: Fraction) -> float | None:
        """Return the exact Jaccard similarity, or None if it is below ``threshold``."""
        min_size, max_size = sorted((len(self.shingles), len(other.shingles)))
        if min_size * threshold.denominator < max_size * threshold.numerator:
            return None
        if any(map(frozenset.isdisjoint, self.prefixes, other.prefixes)):
            return None
        merged = np.sort(np.concatenate((self.shingles, other.shingles)), kind="stable")
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        union_size = len(merged) - overlap
        meets_threshold = (
            overlap * threshold.denominator >= union_size * threshold.numerator
        )
        return overlap / union_size if meets_threshold else None


def _find_tile_edges(
    sets: list[_Set], threshold: Fraction, spanning: bool
) -> Iterator[dict]:
    components = {member.label: member.label for member in sets}
    right_sets = [member for member in sets if member.right]
    for left in (member for member in sets if member.left):
        for right in right_sets:
            # A pair of probe sets appears in both orders, so compare it only once.
            is_duplicate_pair = right.probes and right.node <= left.node
            left_root, right_root = components[left.label], components[right.label]
            if (
                left_root != right_root
                and not is_duplicate_pair
                and (similarity := left.similarity(right, threshold))
            ):
                yield {
                    "node": left.label,
                    "other": right.label,
                    "similarity": similarity,
                }
                if spanning:
                    components |= {
                        label: left_root
                        for label, root in components.items()
                        if root == right_root
                    }


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row, shingles in zip(
            batch.drop_columns("shingles").to_pylist(), batch["shingles"]
        ):
            yield {**row, "shingles": shingles.values.to_numpy()}


def _split_by_counts(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    return np.split(values, np.cumsum(counts)[:-1])
