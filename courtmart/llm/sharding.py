"""Partition a corpus into shards of equal byte size, co-locating related documents.

Downstream per-shard steps can then find most duplicates and shared passages locally. The method is
balanced label propagation (Ugander and Backstrom, 2013). Identical texts form one node, initially
assigned to a shard by hash. In each pass, nodes propose moves to the shard they are most strongly
connected to, and each shard accepts the best moves up to its capacity. A final rebalancing step
moves the least connected documents out of oversized shards.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtmart.llm.corpus import DOCUMENTS, DOCUMENT_KEY, document_key_columns
from courtmart.operators.joins import lookup_join
from courtmart.operators.scans import add_exclusive_prefix_sum
from courtmart.sources.inputs import read_input, spread
from courtmart.storage import write_scratch_table

MIN_LINE_BYTES = 40
_GAIN_BUCKETS = 16
_TIE_BREAK_BUCKETS = 256


def build_shared_line_edges(docs: DataFrame) -> DataFrame:
    """Build ``(node, other, strength)`` edges between the fingerprints of texts that share lines.

    Texts sharing a line of at least ``MIN_LINE_BYTES`` are connected to a single hub text rather
    than pairwise. Each line contributes its byte length divided by its occurrence count, which
    downweights boilerplate.
    """
    line = F.col("line")
    lines = (
        spread(docs.select("text"))
        .withColumn("node", F.xxhash64("text"))
        .select("node", F.explode(F.split("text", "\n")).alias("line"))
        .select(
            "node", F.xxhash64(line).alias("line"), F.octet_length(line).alias("bytes")
        )
    )
    lines = write_scratch_table(lines.filter(F.col("bytes") >= MIN_LINE_BYTES))
    hubs = lines.groupBy("line").agg(
        F.min("node").alias("other"),
        F.max("node").alias("last"),
        F.count("*").alias("uses"),
    )
    return (
        lookup_join(lines, hubs.filter(F.col("other") != F.col("last")), ["line"])
        .filter(F.col("node") != F.col("other"))
        .groupBy("node", "other")
        .agg(F.sum(F.ceil(F.col("bytes") / F.col("uses"))).alias("strength"))
    )


def shard_documents(
    docs: DataFrame,
    num_shards: int = 8,
    edges: DataFrame | None = None,
    passes: int = 4,
    slack: float = 0.1,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    A document's size is its UTF-8 byte length plus 1, with null text treated as empty. Final shard
    sizes are within about one document of the mean, but may exceed it by the fraction ``slack``
    during the ``passes``. Identical texts share a shard unless balancing requires a split, such as
    for a group larger than a shard. ``edges`` defaults to ``build_shared_line_edges(docs)``.

    Rows with the same id and text get consecutive slots in one shard, and null ids are assigned
    normally. Ties are broken by hash, so results are deterministic. Extra columns are preserved,
    but existing ``shard`` and ``slot`` columns are overwritten. Empty input returns an empty result.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    unique_docs = write_scratch_table(
        docs.select(*document_key_columns(), size.alias("size"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
        .withColumn("node", F.col("fingerprint"))
    )
    target_bytes = (unique_docs.agg(F.sum("bytes")).first()[0] or 0) / num_shards
    edges = write_scratch_table(
        build_shared_line_edges(docs) if edges is None else edges
    )
    edges = edges.unionByName(
        edges.withColumns({"node": F.col("other"), "other": F.col("node")})
    )

    nodes = unique_docs.groupBy("node").agg(
        F.sum("bytes").alias("weight"), F.lit(0).alias("strength")
    )
    nodes = nodes.withColumn("shard", F.pmod("node", F.lit(num_shards)).cast("int"))
    for pass_index in range(passes):
        proposals = write_scratch_table(
            _propose_moves(nodes, edges, num_shards, pass_index)
        )
        nodes = _apply_moves(proposals, target_bytes * (1 + slack))

    balanced = _rebalance_shards(
        write_scratch_table(lookup_join(unique_docs, nodes, ["node"])),
        num_shards,
        target_bytes,
    )
    assignments = add_exclusive_prefix_sum(
        balanced, F.col("rows"), ["shard"], ["fingerprint", "doc_id"], "first_slot"
    )

    # Use the same single-column key for the join and the window so the texts are shuffled only once.
    join_key = F.concat_ws("/", *DOCUMENT_KEY).alias("unit")
    duplicate_index = (
        F.row_number().over(Window.partitionBy("unit").orderBy("unit")) - 1
    )
    updated_document = (
        F.col("document")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot"))
    )
    return (
        docs.select(*document_key_columns(), F.struct("*").alias("document"))
        .select(join_key, "document")
        .join(assignments.select(join_key, "shard", "first_slot"), "unit")
        .withColumn("slot", F.col("first_slot") + duplicate_index)
        .select(updated_document.alias("document"))
        .select("document.*")
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write ``shard_documents`` output to a new directory as Parquet.

    Files are partitioned as ``shard=<n>/`` and sorted by slot.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position across eight shards, with a size and checksum to verify it."""
    return shard_documents(read_input(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, num_shards: int, pass_index: int
) -> DataFrame:
    """Add each node's preferred shard as ``wanted``, and a ``priority`` if it proposes to move."""
    neighbours = nodes.select(
        F.col("node").alias("other"), F.col("shard").alias("wanted")
    )
    shard_affinities = lookup_join(edges, neighbours, ["other"]).select(
        "node", "wanted", "strength"
    )
    current_assignments = nodes.withColumns(
        {"wanted": F.col("shard"), "strength": F.lit(0)}
    )
    strength = F.col("strength")
    preferred_shards = (
        shard_affinities.unionByName(current_assignments, allowMissingColumns=True)
        .groupBy("node", "wanted")
        .agg(
            F.sum(strength).alias("strength"),
            *(F.max(c).alias(c) for c in ("shard", "weight")),
        )
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("shard", "weight")),
            F.sum(strength).alias("strength"),
            F.max_by("wanted", strength * num_shards + F.col("wanted")).alias("wanted"),
            (F.max(strength) - F.max(F.when(F.isnotnull("shard"), strength))).alias(
                "gain"
            ),
        )
    )
    # Allow one direction per shard pair in each pass; otherwise connected nodes would just swap.
    shard_delta = F.col("wanted") - F.col("shard")
    is_allowed_direction = (shard_delta > 0) == (
        F.pmod(shard_delta + pass_index, F.lit(2)) == 0
    )
    log_bytes_per_gain = F.floor(F.log2(F.col("weight") / F.col("gain")))
    gain_bucket = F.greatest(
        F.least(log_bytes_per_gain, F.lit(_GAIN_BUCKETS - 1)), F.lit(0)
    )
    priority = gain_bucket * _TIE_BREAK_BUCKETS + F.pmod(
        F.xxhash64("node", F.lit(pass_index)), F.lit(_TIE_BREAK_BUCKETS)
    )
    return preferred_shards.withColumn(
        "priority", F.when((F.col("gain") > 0) & is_allowed_direction, priority)
    )


def _apply_moves(proposals: DataFrame, capacity: float) -> DataFrame:
    """Apply moves in order of gain per byte while the target shard stays within ``capacity``."""
    current_assignments = proposals.withColumns(
        {"wanted": F.col("shard"), "priority": F.lit(-1)}
    )
    # Each window partition has only one row per priority, and the broadcast one row per shard.
    priority_cutoffs = (
        current_assignments.unionByName(proposals.dropna(subset="priority"))
        .groupBy("wanted", "priority")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "load",
            F.sum("weight").over(Window.partitionBy("wanted").orderBy("priority")),
        )
        .filter(F.col("load") <= capacity)
        .groupBy("wanted")
        .agg(F.max("priority").alias("last_admitted"))
    )
    is_accepted = F.col("priority") <= F.col("last_admitted")
    new_shard = F.when(is_accepted, F.col("wanted")).otherwise(F.col("shard"))
    with_cutoffs = proposals.join(
        F.broadcast(write_scratch_table(priority_cutoffs)), "wanted", "left"
    )
    return with_cutoffs.select("node", "weight", "strength", new_shard.alias("shard"))


def _rebalance_shards(
    docs: DataFrame, num_shards: int, target_bytes: float
) -> DataFrame:
    """Move documents from oversized to undersized shards by prefix sums of excess and deficit."""
    shard_sizes = docs.groupBy("shard").agg(F.sum("bytes").alias("bytes")).toArrow()
    imbalance = (
        np.bincount(
            shard_sizes["shard"].to_numpy(), shard_sizes["bytes"].to_numpy(), num_shards
        )
        - target_bytes
    )
    excess = np.maximum(imbalance, 0)
    cumulative_deficits = np.cumsum(np.maximum(-imbalance, 0))

    # Move unique, unconnected, short texts first: they cut no edges and fit deficits most closely.
    sort_keys = {
        "copied": F.col("weight") > F.col("bytes"),
        "pull": F.col("strength") / F.col("weight"),
    }
    order_cols = [*sort_keys, "weight", "fingerprint", "doc_id"]
    with_offsets = add_exclusive_prefix_sum(
        docs.withColumns(sort_keys), F.col("bytes"), ["shard"], order_cols, "ahead"
    )
    midpoint = F.col("ahead") + F.col("bytes") / 2
    excess_offset = F.get(F.lit(np.cumsum(excess) - excess), "shard") + midpoint
    target_shard = F.size(
        F.filter(
            F.lit(cumulative_deficits[:-1]), lambda boundary: boundary <= excess_offset
        )
    )
    new_shard = F.when(
        midpoint < F.get(F.lit(excess), "shard"), target_shard
    ).otherwise(F.col("shard"))
    return with_offsets.select(*DOCUMENT_KEY, "rows", new_shard.alias("shard"))
