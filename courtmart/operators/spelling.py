"""Fuzzy matching of strings at edit distance 1, without an all-pairs comparison."""

import sys
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtmart.operators.joins import lookup_join
from courtmart.storage import write_scratch_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MODULUS = 2**61 - 1
_BASE = 0x1B873593CC9E2D51


def build_one_edit_edges(texts: DataFrame, column: str) -> DataFrame:
    """Build edges ``(node, other)`` that connect all distinct strings at edit distance 1.

    Each string is expanded into its single-character deletion variants. Strings with the same
    variant at the same position differ by a substitution; there is at most one per character of the
    alphabet, and they are linked in a chain. A variant that is itself an input string is a deletion.
    This gives the same connected components as the full set of pairs, with far fewer edges.

    Variants are shuffled as hashes and each edge is verified against the original strings, so the
    cost per string is linear in its length.
    """
    nodes = _filter_length_candidates(texts.select(F.col(column).alias("node")))
    nodes = write_scratch_table(
        nodes.select("node", F.monotonically_increasing_id().alias("id"))
    )
    hashes = F.arrow_udf(_deletion_variant_hashes, "array<long>")("node")

    position = F.col("place")
    variant_window = Window.partitionBy("remainder").orderBy("place", "id")
    deletion_match = F.when(
        F.first("place").over(variant_window) == 0, F.first("id").over(variant_window)
    )
    substitution_match = F.when(
        F.lag("place").over(variant_window) == position,
        F.lag("id").over(variant_window),
    )
    candidates = (
        nodes.select("id", F.posexplode(hashes).alias("place", "remainder"))
        .select(
            "id", "place", F.array(deletion_match, substitution_match).alias("others")
        )
        .select("id", "place", F.explode("others").alias("other_id"))
        .filter(F.col("id") != F.col("other_id"))
        .groupBy("id", "other_id")
        .agg(F.min("place").alias("place"))
    )
    other_nodes = nodes.toDF("other", "other_id")
    return (
        lookup_join(lookup_join(candidates, nodes, ["id"]), other_nodes, ["other_id"])
        .filter(
            _deletion_variant("node").isin(F.col("other"), _deletion_variant("other"))
        )
        .select("node", "other")
    )


def _deletion_variant(column: str) -> Column:
    return F.concat(
        F.left(column, F.col("place") - 1), F.substr(column, F.col("place") + 1)
    )


def _deletion_variant_hashes(texts: pa.Array) -> pa.Array:
    """Return the polynomial hash of each string, then of its deletion variants by position."""

    def hash_variants(text: str) -> list[int]:
        prefix_hashes = [
            *accumulate(
                map(ord, text), lambda acc, x: (acc * _BASE + x) % _MODULUS, initial=1
            )
        ]
        variant_hashes, weight = [], 1
        for position in range(len(text), 0, -1):
            delta = (prefix_hashes[position] - prefix_hashes[position - 1]) * weight
            variant_hashes.append((prefix_hashes[-1] - delta) % _MODULUS)
            weight = weight * _BASE % _MODULUS
        return [prefix_hashes[-1], *reversed(variant_hashes)]

    return pa.array(map(hash_variants, texts.to_pylist()), pa.list_(pa.int64()))


def _filter_length_candidates(texts: DataFrame) -> DataFrame:
    """Keep strings whose length is within 1 of another string's; the rest cannot match."""
    length = F.length("node")
    adjacent_lengths = texts.select(
        F.explode(F.sequence(length - 1, length + 1)).alias("length")
    )
    candidate_lengths = write_scratch_table(
        adjacent_lengths.groupBy("length").count().filter(F.col("count") > 1)
    )
    return lookup_join(
        texts.withColumn("length", length), candidate_lengths, ["length"], "left_semi"
    )
