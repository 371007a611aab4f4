"""Benchmark contamination detection, using only DataFrame functions.

A short item in a long document has a tiny Jaccard similarity, so fixed-length MinHash signatures
would miss it. As in Zhu et al., "LSH Ensemble" (2016), sets are therefore partitioned by size and
each partition gets its own parameters. The signatures here are bottom-k sketches:

- An item partition keeps one more hash than its largest item can be missing in a match.
- A document partition keeps all hashes up to the maximum signature hash of the item partitions
  small enough to match its documents, so a document's signature grows with its length.

This guarantees no false negatives. Candidate pairs with enough signature overlap are then verified
against the shingle text.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtmart.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    DOCUMENT_KEY,
    document_key_columns,
    join_decisions,
    without,
)
from courtmart.operators.joins import broadcast_if_small, lookup_join
from courtmart.sources.inputs import read_inputs, spread
from courtmart.storage import write_scratch_table

_SEPARATOR_PATTERN = r"[^a-zA-Z0-9\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    min_item_words: int = 3,
) -> DataFrame:
    """For each item, find documents containing at least ``threshold`` of its distinct shingles.

    Words are case-insensitive runs of letters and digits, and a shingle is ``width`` consecutive
    words. A shorter item is a single shingle. Items with fewer than ``min_item_words`` words,
    including null and empty ones, are too short to indicate contamination and never match. Null
    or empty documents never match either.

    Returns ``DOCUMENT_KEY``, ``item_id``, ``item_shingles``, ``shared_shingles`` and
    ``containment``. Duplicate rows in either input are reported once, null ids are preserved and
    extra columns are ignored. The result is empty if either input is empty.
    """
    min_containment = Fraction(str(threshold))
    shingles = write_scratch_table(
        _build_item_shingles(items, min_containment, width, min_item_words)
    )
    signatures = write_scratch_table(_build_item_signatures(shingles, min_containment))
    # Safe to collect: at most one row per width and power of two.
    partitions = signatures.groupBy("width", "partition").agg(F.max("hash")).collect()
    widths = sorted({partition.width for partition in partitions}) or [width]

    def build_hash_bound(shingle_width: int) -> Column:
        size = F.size("words") - shingle_width + 1
        eligible_max_hashes = (
            F.when(
                _partition_upper_bound(_size_partition(size))
                >= math.ceil(min_containment * 2**item_partition),
                F.lit(max_hash),
            )
            for item_width, item_partition, max_hash in partitions
            if item_width == shingle_width
        )
        hash_cutoff = F.array_max(F.array(*eligible_max_hashes).cast("array<long>"))
        return F.struct(
            F.lit(shingle_width).alias("width"), hash_cutoff.alias("ceiling")
        )

    hashes = _map_shingles(F.xxhash64)
    doc_signature = F.array_distinct(
        F.filter(hashes, lambda value: value <= F.col("ceiling"))
    )
    doc_hashes = (
        _tokenise_documents(spread(docs.select("doc_id", "text")))
        .select("*", F.inline(F.array(*map(build_hash_bound, widths))))
        .select(*DOCUMENT_KEY, F.explode(doc_signature).alias("hash"))
    )
    candidates = write_scratch_table(
        lookup_join(doc_hashes, broadcast_if_small(signatures), ["hash"])
        .groupBy(*DOCUMENT_KEY, "item", "min_hits")
        .count()
        .filter(F.col("count") >= F.col("min_hits"))
        .select(*DOCUMENT_KEY, "item")
    )
    return _verify_candidates(docs, candidates, shingles, widths)


def decontaminate(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Remove the documents flagged by ``find_contamination``, keeping all columns."""
    return without(docs, find_contamination(docs, items))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents that contain benchmark items, one row per document and item."""
    overlaps = find_contamination(*read_inputs(spark, data_dir, DOCUMENTS, BENCHMARK))
    return overlaps.drop("fingerprint")


def _tokenise_text() -> Column:
    # Uppercasing is safer for case folding: sharp s and final sigma stay distinct in lowercase.
    return F.array_remove(F.split(F.upper("text"), _SEPARATOR_PATTERN), "").alias(
        "words"
    )


def _tokenise_documents(docs: DataFrame) -> DataFrame:
    return docs.select(*document_key_columns(), _tokenise_text())


def _map_shingles(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each ``width``-word shingle of ``words``; return null if there are none."""
    num_shingles = F.size("words") - F.col("width") + 1
    starts = F.when(num_shingles > 0, F.sequence(F.lit(1), num_shingles))
    return F.transform(
        starts, lambda start: func(F.slice("words", start, F.col("width")))
    )


def _explode_distinct_shingles() -> Column:
    shingles = _map_shingles(lambda words: F.concat_ws(" ", words))
    return F.explode(F.array_distinct(shingles)).alias("shingle")


def _size_partition(size: Column) -> Column:
    """Return the size partition: partition n holds sets of 2^n to 2^(n+1) - 1 shingles."""
    return F.length(F.bin(F.greatest(size, F.lit(1)))) - 1


def _partition_upper_bound(partition: Column) -> Column:
    return F.pow(2, partition + 1).cast("long") - 1


def _required_overlap(size: Column, min_containment: Fraction) -> Column:
    return F.ceil(size * min_containment.numerator / min_containment.denominator)


def _build_item_shingles(
    items: DataFrame, min_containment: Fraction, width: int, min_words: int
) -> DataFrame:
    """Return distinct ``item`` and ``shingle`` pairs, with the overlap ``needed`` for a match."""
    return (
        items.select("item_id", "text")
        .distinct()
        .select(
            "item_id", F.xxhash64("item_id", "text").alias("item"), _tokenise_text()
        )
        .filter(F.size("words") >= max(min_words, 1))
        .withColumn("width", F.least(F.size("words"), F.lit(width)))
        .select("item_id", "item", "width", _explode_distinct_shingles())
        .withColumn("item_shingles", F.count("*").over(Window.partitionBy("item")))
        .withColumn(
            "needed", _required_overlap(F.col("item_shingles"), min_containment)
        )
    )


def _build_item_signatures(shingles: DataFrame, min_containment: Fraction) -> DataFrame:
    """Build each item's bottom-k signature, with the ``min_hits`` guaranteed for any match.

    Shingles shared by several items are ranked last. Otherwise a boilerplate phrase in the
    questions would pair every item with every document that uses the phrase.
    """
    shingle_counts = shingles.groupBy("shingle").agg(F.count("*").alias("uses"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("uses", "hash"))
    size = F.col("item_shingles")
    max_size = _partition_upper_bound(F.col("partition"))
    signature_length = F.least(
        max_size - _required_overlap(max_size, min_containment) + 1, size
    )
    return (
        lookup_join(shingles, shingle_counts, ["shingle"])
        .withColumn("hash", F.xxhash64(F.split("shingle", " ")))
        .withColumns({"partition": _size_partition(size), "place": rank})
        .filter(F.col("place") <= signature_length)
        .withColumn("min_hits", signature_length - (size - F.col("needed")))
        .select("hash", "item", "min_hits", "width", "partition")
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Verify candidate pairs by exact shingle overlap, shingling each document only once."""
    candidate_docs = join_decisions(
        docs, candidates.select(*DOCUMENT_KEY), "left_semi"
    ).select("document.*")
    doc_shingles = (
        _tokenise_documents(candidate_docs)
        .withColumn("width", F.explode(F.lit(widths)))
        .select(*DOCUMENT_KEY, _explode_distinct_shingles())
    )
    candidate_shingles = lookup_join(candidates, shingles, ["item"])
    return (
        lookup_join(
            candidate_shingles,
            doc_shingles,
            [*DOCUMENT_KEY, "shingle"],
            "left_semi",
            nulls_match=True,
        )
        .groupBy(*DOCUMENT_KEY, "item", "needed", "item_id", "item_shingles")
        .agg(F.count("*").alias("shared_shingles"))
        .filter(F.col("shared_shingles") >= F.col("needed"))
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .drop("item", "needed")
    )
