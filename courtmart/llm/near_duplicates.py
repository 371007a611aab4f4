"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Under any global token ordering, two sets with similarity of at least t share a token within the
first ``1 - t`` fraction of each. Following Rong et al., "Efficient and Scalable Processing of
String Similarity Join" (2013), a pair must pass this filter under several orderings before it is
verified:

1. Hash order, which needs no statistics, prunes the many texts that have almost no overlap.
2. Rarest-first order, which keeps boilerplate out of the prefixes, groups the rest into canopies.
3. Within a canopy, the rarest-first prefixes and those of two more hash orders must all intersect.

Identical sets are deduplicated before the join. Canopies are split into tiles of bounded size, and
sets already known to be connected are not compared, so the cost of a large near-duplicate cluster
is roughly linear rather than quadratic. Shingles are compared by 64-bit hash; no other step is
approximate.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtmart.llm.corpus import (
    DOCUMENTS,
    DOCUMENT_KEY,
    document_key_columns,
    join_decisions,
    without,
)
from courtmart.llm.shingles import link_tiles, compute_set_digests, build_shingle_sets
from courtmart.llm.tokens import to_list_array, map_texts, segment_sums
from courtmart.operators.graphs import connected_components
from courtmart.operators.joins import broadcast_if_small, lookup_join
from courtmart.sources.inputs import read_input
from courtmart.storage import write_scratch_table

# Approximate target shingle count and maximum set count for each side of a tile.
TILE_SHINGLES = 256_000
TILE_SETS = 64
# Shingles found in at most this many sets all rank as rarest, which avoids joining their counts.
_MAX_RARE_FREQUENCY = 4
# Extend the hash-order prefix by this factor so that a single shared line does not pass the filter.
_PREFIX_MARGIN = 1.3


class JaccardJoin(NamedTuple):
    """Similar ``pairs`` of set representatives, and ``members`` mapping rows to representatives."""

    pairs: DataFrame
    members: DataFrame


class _Candidates(NamedTuple):
    """Prefix filter output: each row's set ``digest``, and a ``node`` id per candidate set."""

    rows: DataFrame
    nodes: DataFrame
    sets: DataFrame
    canopies: DataFrame


def find_duplicate_clusters(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the minimum document id in the row's connected component. A text's shingles
    are its distinct sequences of ``width`` words, split on ASCII whitespace with A-Z lower-cased; a
    shorter text is a single shingle. Two sets are connected if their similarity is at least
    ``threshold``. Null or blank texts have an empty set and match nothing.

    Duplicate rows are preserved, and ``component_id`` is null only if the cluster has no non-null
    id. Extra columns are ignored, and empty input returns an empty result.
    """
    min_similarity = Fraction(str(threshold))
    candidates = _generate_candidates(docs, min_similarity, width)
    roots = connected_components(
        _links(
            _build_leader_tiles(candidates.canopies),
            candidates.sets,
            min_similarity,
            True,
        )
    )
    unresolved = write_scratch_table(
        _find_unresolved_canopies(candidates.canopies, roots)
    )
    if not unresolved.isEmpty():
        cross_edges = write_scratch_table(
            _links(
                _build_probe_tiles(unresolved), candidates.sets, min_similarity, True
            )
        )
        if not cross_edges.isEmpty():
            roots = connected_components(cross_edges.drop("similarity").union(roots))

    node_roots = candidates.nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    digest_components = lookup_join(node_roots, component_ids, ["root"]).select(
        "digest", "component_id"
    )
    ids_by_digest = digest_components.union(
        candidates.rows.select("digest", "doc_id")
    ).groupBy("digest")
    return lookup_join(
        candidates.rows,
        ids_by_digest.agg(F.min("component_id").alias("least")),
        ["digest"],
        "left",
    ).select(
        *DOCUMENT_KEY, "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def jaccard_join(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> JaccardJoin:
    """Return all pairs of distinct shingle sets with a similarity of at least ``threshold``.

    Rows are handled as in ``find_duplicate_clusters``, which finds only enough edges to connect
    each cluster. A set's ``representative`` is the minimum id among documents with that set.
    ``pairs`` has ``representative``, ``other`` and ``similarity``, and grows quadratically with the
    size of a near-duplicate cluster. ``members`` has ``doc_id``, ``representative`` and ``n_links``,
    the number of other rows that the row matches.
    """
    min_similarity = Fraction(str(threshold))
    candidates = _generate_candidates(docs, min_similarity, width)
    probe_members = candidates.canopies.withColumns(
        {"label": F.col("node"), "probes": F.lit(True)}
    )
    edges = _links(
        _build_probe_tiles(probe_members), candidates.sets, min_similarity, False
    ).distinct()
    other_nodes = candidates.nodes.withColumnsRenamed(
        {"node": "other", "digest": "other_digest", "first_id": "other_id"}
    )
    edges = write_scratch_table(
        lookup_join(
            lookup_join(edges, candidates.nodes, ["node"]), other_nodes, ["other"]
        )
    )
    id_cols = ("first_id", "other_id")
    pairs = edges.select(
        F.least(*id_cols).alias("representative"),
        F.greatest(*id_cols).alias("other"),
        "similarity",
    )

    digest_counts = candidates.rows.groupBy("digest").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("rows")
    )
    symmetric_edges = edges.select("digest", "other_digest").union(
        edges.select("other_digest", "digest")
    )
    neighbour_counts = lookup_join(
        symmetric_edges, digest_counts, ["digest"]
    ).selectExpr("other_digest AS digest", "rows")
    match_counts = (
        digest_counts.unionByName(neighbour_counts, allowMissingColumns=True)
        .groupBy("digest")
        .agg(F.min("least").alias("least"), (F.sum("rows") - 1).alias("n_links"))
    )
    members = lookup_join(candidates.rows, match_counts, ["digest"], "left").fillna(
        0, "n_links"
    )
    representative = F.coalesce("least", "doc_id").alias("representative")
    return JaccardJoin(pairs, members.select("doc_id", representative, "n_links"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the minimum id in each cluster from ``find_duplicate_clusters``.

    All columns are preserved. Rows with the same id and text are deduplicated.
    """
    clusters = (
        find_duplicate_clusters(docs).groupBy(*DOCUMENT_KEY, "component_id").count()
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    has_duplicates = F.col("count") > 1
    duplicates = write_scratch_table(clusters.filter(~is_canonical | has_duplicates))
    canonical_copies = join_decisions(
        docs, duplicates.filter(is_canonical).select(*DOCUMENT_KEY), "left_semi"
    )
    return without(docs, duplicates).union(
        canonical_copies.dropDuplicates([*DOCUMENT_KEY]).select("document.*")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster of exact and near duplicates."""
    return find_duplicate_clusters(read_input(spark, data_dir, DOCUMENTS)).drop(
        "fingerprint"
    )


def _generate_candidates(docs: DataFrame, share: Fraction, width: int) -> _Candidates:
    if not 0 < share <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")

    def compute_sizes_and_digests(texts: pa.Array) -> tuple:
        shingles, counts = build_shingle_sets(texts, width)
        return counts, compute_set_digests(shingles, counts)

    texts = docs.select(*document_key_columns(), "text")
    doc_digests = write_scratch_table(
        map_texts(texts, compute_sizes_and_digests, "n_shingles long, digest binary")
    )
    nodes = write_scratch_table(
        lookup_join(
            doc_digests,
            _count_unique_prefix_shingles(texts, share, width),
            ["fingerprint"],
            "left",
        )
        .dropna(subset="digest")
        .filter(
            F.coalesce("unshared", F.lit(0))
            < _prefix_length(F.col("n_shingles"), share)
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(F.struct(*DOCUMENT_KEY)).alias("example"),
        )
        .select(
            "digest",
            "first_id",
            "example.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    candidate_docs = join_decisions(texts, nodes.select(*DOCUMENT_KEY, "node"), "inner")
    sets = map_texts(
        candidate_docs.select("node", "document.text"),
        lambda texts: [to_list_array(*build_shingle_sets(texts, width))],
        "shingles array<long>",
    )
    sets = write_scratch_table(_sort_shingles_by_frequency(sets))
    return _Candidates(
        doc_digests,
        nodes.drop(*DOCUMENT_KEY),
        sets,
        write_scratch_table(_build_canopies(sets, share)),
    )


def _prefix_length(size: Column, share: Fraction) -> Column:
    """Return the prefix length for a set of ``size`` tokens at similarity threshold ``share``.

    A pair cannot reach the threshold if this many of the set's tokens are missing from the other.
    """
    return (
        size - F.ceil(size.cast("long") * share.numerator / share.denominator) + 1
    ).cast("int")


def _count_unique_prefix_shingles(
    texts: DataFrame, share: Fraction, width: int
) -> DataFrame:
    """Count the hash-order prefix shingles that are unique to each ``fingerprint``."""
    max_prefix_hash = int(min((1 - share) * _PREFIX_MARGIN, 1) * (2**64 - 1)) - 2**63

    def extract_prefixes(texts: pa.Array) -> list:
        shingles, counts = build_shingle_sets(texts, width)
        in_prefix = shingles <= max_prefix_hash
        return [
            to_list_array(
                shingles[in_prefix], segment_sums(in_prefix.astype(np.int64), counts)
            )
        ]

    return (
        map_texts(texts.drop("doc_id"), extract_prefixes, "prefix array<long>")
        .select("fingerprint", F.explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("fingerprint").alias("fingerprint"),
            F.max("fingerprint").alias("last"),
        )
        .filter(F.col("fingerprint") == F.col("last"))
        .groupBy("fingerprint")
        .agg(F.count("*").alias("unshared"))
    )


def _sort_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set by shingle frequency, then hash, and count its rare shingles in ``rare``."""
    postings = sets.select("node", F.explode("shingles").alias("shingle"))
    frequencies = write_scratch_table(
        postings.groupBy("shingle").count().filter(F.col("count") > _MAX_RARE_FREQUENCY)
    )
    common_by_node = (
        lookup_join(postings, broadcast_if_small(frequencies), ["shingle"])
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_set(F.struct("count", "shingle"))).shingle.alias(
                "common"
            )
        )
    )
    common_shingles = F.coalesce("common", F.array())
    rare_shingles = F.array_except("shingles", common_shingles)
    return sets.join(common_by_node, "node", "left").select(
        "node",
        F.concat(rare_shingles, common_shingles).alias("shingles"),
        F.size(rare_shingles).alias("rare"),
    )


def _build_canopies(sets: DataFrame, share: Fraction) -> DataFrame:
    """Group sets into overlapping canopies so that every potential match shares at least one.

    Among sets sharing a prefix token, the ``guide`` is the one with the fewest rare shingles, and
    so the most likely original. Each set is assigned to the canopy of its guide's own best guide,
    the ``leader``. This puts a near-duplicate cluster in one canopy instead of one bucket per token.
    ``pieces`` is the number of tiles needed to hold the canopy.
    """
    size = F.size("shingles")
    postings = sets.select(
        "node",
        "rare",
        size.alias("size"),
        (F.col("rare") * 2**32 + F.hash("node")).alias("oddness"),
        F.posexplode(F.slice("shingles", 1, _prefix_length(size, share))).alias(
            "place", "shingle"
        ),
    )
    is_rare = F.col("place") < F.col("rare")
    assignments = write_scratch_table(
        _assign_canopies_by_rare_tokens(postings.filter(is_rare), share)
        .unionByName(
            _assign_canopies_by_common_tokens(postings.filter(~is_rare), share)
        )
        .distinct()
    )
    leaders = (
        assignments.groupBy("node")
        .agg(F.min_by("guide", "oddness"))
        .toDF("guide", "leader")
    )
    load = F.greatest("size", F.lit(TILE_SHINGLES // TILE_SETS)).alias("load")
    members = lookup_join(assignments, leaders, ["guide"]).select(
        "leader", "node", load
    )
    members = write_scratch_table(members.distinct())
    return lookup_join(
        members, members.groupBy("leader").agg(_pieces("pieces")), ["leader"]
    )


def _assign_canopies_by_rare_tokens(postings: DataFrame, share: Fraction) -> DataFrame:
    """Assign guides among sets that share a rare token and pass the length filter.

    At most ``_MAX_RARE_FREQUENCY`` sets contain such a token, so sizes can be compared pairwise.
    """
    member = F.struct("node", "size", "oddness")
    shingle_window = Window.partitionBy("shingle").orderBy("oddness", "node")
    guides = F.collect_list(member).over(
        shingle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = [F.col(name).cast("long") for name in ("size", "guide.size")]
    return (
        postings.withColumn("guides", guides)
        .withColumn("guide", F.explode("guides"))
        .filter(
            F.least(*sizes) * share.denominator >= F.greatest(*sizes) * share.numerator
        )
        .select(F.explode(F.array(member, "guide")).alias("member"), "guide")
        .select(
            "member.node",
            "member.size",
            F.col("guide.node").alias("guide"),
            "guide.oddness",
        )
    )


def _assign_canopies_by_common_tokens(
    postings: DataFrame, share: Fraction
) -> DataFrame:
    """Assign a single guide per common token, since any number of sets can contain it.

    The smaller set in a matching pair shares at least ``2t / (1 + t)`` of its tokens, which gives a
    shorter prefix. Tokens that fall outside this prefix in every set are skipped, as happens when a
    template is filled in differently each time.
    """
    in_short_prefix = F.col("place") < _prefix_length(
        F.col("size"), 2 * share / (1 + share)
    )
    guides = postings.groupBy("shingle").agg(
        F.min_by("node", "oddness").alias("guide"),
        F.min("oddness").alias("oddness"),
        ((F.count("*") > 1) & F.bool_or(in_short_prefix)).alias("gathers"),
    )
    assignments = lookup_join(
        postings.drop("oddness"), guides.filter("gathers"), ["shingle"]
    )
    return assignments.select("node", "size", "guide", "oddness")


def _pieces(name: str) -> Column:
    return F.ceil(F.sum("load") / TILE_SHINGLES).alias(name)


def _node_salt(salt_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), salt_count_col)


def _all_salts(salt_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(salt_count_col) - 1)


def _build_leader_tiles(canopies: DataFrame) -> DataFrame:
    """Salt each canopy into tiles, replicating the leader so components can connect across them."""
    is_leader = F.col("node") == F.col("leader")
    salts = F.when(is_leader, _all_salts("pieces")).otherwise(
        F.array(_node_salt("pieces"))
    )
    return canopies.withColumn("piece", F.explode(salts)).select(
        F.array("leader", "piece").alias("tile"),
        "node",
        F.col("node").alias("label"),
        *(F.lit(True).alias(flag) for flag in ("probes", "left", "right")),
    )


def _find_unresolved_canopies(canopies: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the multi-tile canopies that still contain more than one component.

    ``probes`` is true for members outside the canopy's largest component.
    """
    members = canopies.filter(F.col("pieces") > 1).join(roots, "node", "left")
    members = members.withColumn("label", F.coalesce("root", "node"))
    most_frequent_label = F.max(F.struct("count", "label")).label
    largest_components = (
        members.groupBy("leader", "label")
        .count()
        .groupBy("leader")
        .agg(most_frequent_label.alias("largest"), F.count("*").alias("classes"))
        .filter(F.col("classes") > 1)
    )
    is_probe = (F.col("label") != F.col("largest")).alias("probes")
    return lookup_join(members, largest_components, ["leader"]).select(
        *canopies.columns, "label", is_probe
    )


def _build_probe_tiles(members: DataFrame) -> DataFrame:
    """Build a tile grid per canopy that pairs each member flagged ``probes`` with every member."""
    grid_row_counts = members.filter("probes").groupBy("leader").agg(_pieces("rows"))
    members = lookup_join(members, grid_row_counts, ["leader"])
    left = members.filter("probes").withColumns(
        {"left": F.lit(True), "row": _node_salt("rows")}
    )
    right = members.withColumns({"left": F.lit(False), "piece": _node_salt("pieces")})
    return (
        left.withColumn("piece", F.explode(_all_salts("pieces")))
        .unionByName(right.withColumn("row", F.explode(_all_salts("rows"))))
        .withColumns(
            {"tile": F.array("leader", "piece", "row"), "right": ~F.col("left")}
        )
        .select("tile", "node", "label", "probes", "left", "right")
    )


def _links(
    tiles: DataFrame, sets: DataFrame, share: Fraction, spanning: bool
) -> DataFrame:
    # Set the partition count explicitly: this stage costs far more than its input size suggests.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        lookup_join(
            sets.drop("rare"), broadcast_if_small(write_scratch_table(tiles)), ["node"]
        )
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(
            partial(link_tiles, threshold=share, spanning=spanning),
            "node long, other long, similarity double",
        )
    )
