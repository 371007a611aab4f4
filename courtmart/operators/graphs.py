"""Iterative join-based graph algorithms. Each pass is checkpointed to shared storage."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtmart.operators.joins import lookup_join
from courtmart.storage import LoopState, cached_by, write_scratch_table

STEPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node of each connected component.

    ``edges`` has the columns ``node`` and ``other``; the root is the smallest node of a component.
    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until each component is a star. The edge count never grows, and a
    path of length n takes about log n passes.
    """
    node, other = F.col("node"), F.col("other")
    canonical_edge = [
        F.greatest(node, other).alias("node"),
        F.least(node, other).alias("other"),
    ]
    state = LoopState()
    edges = state.store(edges.filter(node != other).select(canonical_edge).distinct())
    while not _is_star_forest(edges):
        edges = state.store(_small_star(state.store(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def shortest_hops_via_groups(
    memberships: DataFrame, member_col: str, group_cols: list[str], source: str
) -> DataFrame:
    """Return each member's minimum ``hops`` from ``source``; members sharing a group are adjacent.

    The breadth-first search runs over groups, so member pairs are never materialised. Groups may be
    any size, but each member is assumed to belong to few groups. Unreachable members get null.
    """
    memberships = write_scratch_table(
        memberships.select(member_col, *group_cols).distinct()
    )
    source_groups = memberships.filter(F.col(member_col) == source)
    state = LoopState()
    visited = state.store(source_groups.select(*group_cols, F.lit(1).alias("hops")))
    hops_via_member = F.min("hops").over(Window.partitionBy(member_col)) + 1
    with cached_by(memberships, member_col) as by_member:
        for depth in count(1):
            if visited.filter(F.col("hops") == depth).isEmpty():
                break
            visited = state.store(
                lookup_join(by_member, visited, group_cols, "left")
                .withColumn("hops", F.coalesce("hops", hops_via_member))
                .dropna(subset="hops")
                .groupBy(*group_cols)
                .agg(F.min("hops").alias("hops"))
            )
    min_hops = F.when(F.col(member_col) == source, 0).otherwise(F.min("hops"))
    membership_hops = lookup_join(memberships, visited, group_cols, "left")
    return membership_hops.groupBy(member_col).agg(min_hops.alias("hops"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` to within a relative ``tolerance``.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``. A dangling node (one
    with no outgoing edges) distributes its score uniformly over all nodes.

    The teleport term only scales the fixed point, so it is held constant within a pass and updated
    between passes. The relative error of any score is bounded by the last step's largest change
    divided by the teleport term.
    """
    transitions = write_scratch_table(_transition_weights(nodes, edges, damping))
    state = LoopState()
    scores = nodes.select("node", F.lit(1.0).alias("score"))
    teleport = 1 - damping
    score = F.col("score")
    while True:
        for _ in range(STEPS_PER_PASS):
            scores = _page_rank_step(scores, transitions, teleport)
        scores = state.store(scores)
        teleport_mass = F.when(F.col("dead_end"), score).otherwise(
            (1 - damping) * score
        )
        summary = scores.agg(F.sum(score), F.avg(teleport_mass), F.max(F.abs("change")))
        total, next_teleport, max_delta = summary.first()
        if total is None or 2 * max_delta <= tolerance * teleport:
            return scores.select("node", (score / F.lit(total)).alias("score"))
        teleport = next_teleport


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    joined = lookup_join(
        edges, min_neighbours.withColumnRenamed("node", "other"), ["other"], "left"
    )
    return joined.select("node", F.coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    new_source = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.select(
        new_source.alias("node"), F.col("lowest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()


def _transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute damped transition weights (``share``) and add a zero-weight self-loop per node.

    Only these self-loops have the dangling-node flag ``dead_end``. They keep every node in a step's
    output, so each step reads the scores once and a multi-step query plan stays linear.
    """
    totals = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("total")
    )
    transitions = lookup_join(
        edges.withColumnRenamed("source", "node"), totals, ["node"]
    ).select(
        "node", "target", (damping * F.col("weight") / F.col("total")).alias("share")
    )
    self_loops = nodes.join(totals, "node", "left").selectExpr(
        "node", "node AS target", "0D AS share", "total IS NULL AS dead_end"
    )
    return self_loops.unionByName(transitions, allowMissingColumns=True)


def _page_rank_step(
    scores: DataFrame, transitions: DataFrame, teleport: float
) -> DataFrame:
    new_score = teleport + F.sum(F.col("score") * F.col("share"))
    old_score = F.max(F.when(F.isnotnull("dead_end"), F.col("score")))
    is_dangling = F.bool_or("dead_end").alias("dead_end")
    return (
        lookup_join(transitions, scores.select("node", "score"), ["node"])
        .groupBy(F.col("target").alias("node"))
        .agg(
            new_score.alias("score"),
            (new_score - old_score).alias("change"),
            is_dangling,
        )
    )
