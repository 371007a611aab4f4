"""Exact k-nearest-neighbour search over a DataFrame of low-dimensional points.

The space is partitioned into cells with similar point counts. A first pass over each cell computes
a search radius that bounds the distance to each point's neighbours. Each point is then replicated
to the few cells within its radius, and the nearest matches from those cells are merged.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from courtmart.operators.joins import lookup_join
from courtmart.storage import LoopState, write_scratch_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each split creates at most about FAN_OUT child cells; oversized children are split again.
FAN_OUT = 1024
SAMPLES_PER_CELL = 32
BLOCK_POINTS = 128

MATCHES_SCHEMA = (
    "owner string, item string, match_owner string, match_item string, distance double"
)
CELL_ASSIGNMENT_SCHEMA = (
    "owner string, item string, vector array<double>, radius double, cell string"
)


def nearest_neighbours(
    points: DataFrame, k: int, cell_points: int = 10_000
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours from other owners, by Euclidean distance.

    ``points`` has a ``vector`` column and is keyed by the strings ``owner`` and ``item``, with few
    points per owner. The result has ``match_owner``, ``match_item``, ``distance`` and ``rank``.
    """
    # Among points with identical vectors, those of k + 1 owners are enough for any search.
    owner_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("owner"))
    search_points = write_scratch_table(
        points.withColumn("standing", owner_rank).filter(f"standing <= {k + 1}")
    )
    matches = _search_candidates(
        search_points.drop("standing"), k, cell_points
    ).unionByName(_coincident_matches(points, search_points, k))
    distance_window = Window.partitionBy("owner", "item").orderBy(
        "distance", "match_owner", "match_item"
    )
    return matches.withColumn("rank", F.row_number().over(distance_window)).filter(
        F.col("rank") <= k
    )


def assign_cells(
    points: DataFrame, cell_points: int, fan_out: int = FAN_OUT
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign a ``cell`` to materialized points and return them with the splits of each level.

    A cell holds at most twice ``cell_points`` points, unless their vectors are identical.
    Nothing is collected to the driver.
    """
    state, splits_by_level = LoopState(), []
    assigned = points.withColumns({"radius": F.lit(-1.0), "cell": F.lit("")})
    while not (
        splits := write_scratch_table(
            _plan_cell_splits(assigned, cell_points, fan_out, len(splits_by_level))
        )
    ).isEmpty():
        assigned = state.store(_route_to_child_cells(assigned, splits))
        splits_by_level.append(splits)
    return assigned, splits_by_level


def _coincident_matches(
    points: DataFrame, search_points: DataFrame, k: int
) -> DataFrame:
    """Return zero-distance matches for the duplicate points excluded from the search."""
    match_struct = F.struct(
        F.col("owner").alias("match_owner"), F.col("item").alias("match_item")
    )
    duplicate_groups = (
        lookup_join(
            search_points,
            search_points.filter(F.col("standing") > k),
            ["vector"],
            "left_semi",
        )
        .groupBy("vector")
        .agg(
            F.max("owner").alias("last_searched"),
            F.slice(F.sort_array(F.collect_list(match_struct)), 1, k).alias("twins"),
        )
    )
    return (
        lookup_join(points, duplicate_groups, ["vector"])
        .filter(F.col("owner") > F.col("last_searched"))
        .select("owner", "item", F.inline("twins"), F.lit(0.0).alias("distance"))
    )


def _search_candidates(points: DataFrame, k: int, cell_points: int) -> DataFrame:
    """Return each point's top ``k`` matches in every cell that could hold a nearest neighbour."""

    def add_search_radius(references: pa.Table) -> pa.Table:
        return references.drop_columns("radius").append_column(
            "radius", [_squared_search_radii(references, k)]
        )

    def find_matches(queries: pa.Table, references: pa.Table) -> pa.Table:
        query_idx, match_idx, sq_distances = _nearest_within_radius(
            queries, references, k
        )
        columns = {name: queries[name].take(query_idx) for name in ("owner", "item")}
        columns |= {
            f"match_{name}": references[name].take(match_idx)
            for name in ("owner", "item")
        }
        return pa.table({**columns, "distance": np.sqrt(sq_distances)})

    assigned, splits_by_level = assign_cells(points, cell_points)
    references = _group_without_coalescing(assigned, "cell")
    queries = references.applyInArrow(
        add_search_radius, CELL_ASSIGNMENT_SCHEMA
    ).withColumn("cell", F.lit(""))
    for splits in splits_by_level:
        queries = _route_to_child_cells(write_scratch_table(queries), splits)
    return (
        _group_without_coalescing(queries, "cell")
        .cogroup(references)
        .applyInArrow(find_matches, MATCHES_SCHEMA)
    )


def _plan_cell_splits(
    assigned: DataFrame, cell_points: int, fan_out: int, level: int
) -> DataFrame:
    """Return a ``sample`` to split each oversized cell on and its salt bucket count, ``pieces``."""
    vector_hash = F.xxhash64("vector")
    oversized = (
        assigned.groupBy("cell")
        .agg(
            F.count("*").alias("size"),
            (F.min(vector_hash) != F.max(vector_hash)).alias("divisible"),
        )
        .filter((F.col("size") > 2 * cell_points) & F.col("divisible"))
        .select("cell", F.ceil(F.col("size") / cell_points).alias("pieces"))
    )
    sample_rate = (
        SAMPLES_PER_CELL / cell_points * F.least(F.lit(1), fan_out / F.col("pieces"))
    )
    return (
        lookup_join(assigned, oversized, ["cell"])
        .filter(
            F.pmod(F.xxhash64("owner", "item", F.lit(level)), F.lit(2**40))
            < sample_rate * 2**40
        )
        .groupBy("cell", "pieces")
        .agg(F.collect_list("vector").alias("sample"))
    )


def _route_to_child_cells(assigned: DataFrame, splits: DataFrame) -> DataFrame:
    """Route each point of a split cell to every child cell within its ``radius``."""

    def route(points: pa.Table, split: pa.Table) -> pa.Table:
        points = points.select(columns)
        if not len(points):
            return points
        tree = _KdTree(
            _vector_matrix(pa.table({"vector": split["sample"][0].values})),
            SAMPLES_PER_CELL,
        )
        rows, leaves = tree.reach(_vector_matrix(points), points["radius"].to_numpy())
        cells = pc.binary_join_element_wise(
            split["cell"][0], pc.cast(leaves, pa.string()), "/"
        )
        return points.drop_columns("cell").take(rows).append_column("cell", cells)

    columns = assigned.columns
    salted_key = ("cell", "piece")
    joined = lookup_join(assigned, splits.drop("sample"), ["cell"], "left")
    to_route = joined.dropna(subset="pieces")
    to_route = to_route.withColumn(
        "piece", F.pmod(F.xxhash64("owner", "item"), "pieces")
    )
    # Re-alias the columns, because Spark rejects a cogroup whose sides share a column reference.
    samples = splits.select(
        "cell", "sample", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    samples = samples.toDF("cell", "sample", "piece")
    routed = (
        _group_without_coalescing(to_route, *salted_key)
        .cogroup(_group_without_coalescing(samples, *salted_key))
        .applyInArrow(route, CELL_ASSIGNMENT_SCHEMA)
    )
    return routed.unionByName(joined.filter(F.isnull("pieces")).drop("pieces"))


def _group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so AQE does not coalesce a CPU-bound stage."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).groupBy(*keys)


class _KdTree:
    """A k-d tree that splits on the widest axis until each leaf has at most ``leaf_size`` points."""

    def __init__(self, vectors: np.ndarray, leaf_size: int) -> None:
        nodes, queue = [], [vectors]
        for subset in queue:
            if len(subset) <= leaf_size or (subset == subset[0]).all():
                nodes.append((0, 0.0, -1))
                continue
            axis = np.ptp(subset, axis=0).argmax()
            values = subset[:, axis]
            threshold = min(np.median(values), values[values < values.max()].max())
            nodes.append((axis, threshold, len(queue)))
            queue += [subset[values <= threshold], subset[values > threshold]]
        self.axis, self.cut, self.low_child = map(np.array, zip(*nodes))

    def reach(
        self, vectors: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired row and leaf indices for leaves that may be within each squared radius."""
        rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), dtype=np.int64)
        while (is_internal := self.low_child[nodes] >= 0).any():
            row, node = rows[is_internal], nodes[is_internal]
            offset = vectors[row, self.axis[node]] - self.cut[node]
            near = self.low_child[node] + (offset > 0)
            far = self.low_child[node] + (offset <= 0)
            crosses_split = offset**2 <= sq_radii[row]
            rows = np.concatenate([rows[~is_internal], row, row[crosses_split]])
            nodes = np.concatenate([nodes[~is_internal], near, far[crosses_split]])
        return rows, nodes

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        rows, leaves = self.reach(vectors, np.full(len(vectors), -1.0))
        return leaves[rows.argsort()]


def _squared_search_radii(points: pa.Table, k: int) -> np.ndarray:
    """Return each point's squared distance to its k-th nearest other-owner point in its block."""
    vectors = _vector_matrix(points)
    owners = _encode_owners(points)
    sq_radii = np.full(len(points), np.inf)
    for _, block in _indices_by_label(_KdTree(vectors, BLOCK_POINTS).home(vectors)):
        candidates = (
            block if len(np.unique(owners[block])) > k else np.arange(len(points))
        )
        if len(candidates) >= k:
            sq_distances = _squared_distances(
                vectors[block], owners[block], vectors[candidates], owners[candidates]
            )
            sq_radii[block] = np.partition(sq_distances, k - 1, axis=1)[:, k - 1]
    return sq_radii


def _nearest_within_radius(
    queries: pa.Table, references: pa.Table, k: int
) -> list[np.ndarray]:
    """Return query indices, reference indices and squared distances of each query's top ``k``."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(references):
        query_vectors = _vector_matrix(queries)
        ref_vectors = _vector_matrix(references)
        query_owners, ref_owners = np.split(
            _encode_owners(queries, references), [len(queries)]
        )
        sq_radii = np.minimum(queries["radius"].to_numpy(), np.finfo(float).max)
        tree = _KdTree(ref_vectors, BLOCK_POINTS)
        blocks = dict(_indices_by_label(tree.home(ref_vectors)))
        query_idx, leaves = tree.reach(query_vectors, sq_radii)
        for leaf, pair_idx in _indices_by_label(leaves):
            leaf_queries = query_idx[pair_idx]
            block = blocks[leaf]
            sq_distances = _squared_distances(
                query_vectors[leaf_queries],
                query_owners[leaf_queries],
                ref_vectors[block],
                ref_owners[block],
            )
            # Shrink the radius when a block has more than k matches, to limit the candidate count.
            exceeds_k = (sq_distances <= sq_radii[leaf_queries, None]).sum(axis=1) > k
            if exceeds_k.any():
                sq_radii[leaf_queries[exceeds_k]] = np.partition(
                    sq_distances[exceeds_k], k - 1, axis=1
                )[:, k - 1]
            row, column = np.nonzero(sq_distances <= sq_radii[leaf_queries, None])
            matches.append(
                (leaf_queries[row], block[column], sq_distances[row, column])
            )
    query_idx, match_idx, sq_distances = map(np.concatenate, zip(*matches))
    order = np.lexsort((sq_distances, query_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return [query_idx[top_k], match_idx[top_k], sq_distances[top_k]]


def _squared_distances(
    vectors: np.ndarray,
    owners: np.ndarray,
    other_vectors: np.ndarray,
    other_owners: np.ndarray,
) -> np.ndarray:
    """Return pairwise squared distances, with infinity for pairs that share an owner."""
    sq_distances = np.where(owners[:, None] == other_owners, np.inf, 0.0)
    for axis in range(vectors.shape[1]):
        sq_distances += (vectors[:, axis, None] - other_vectors[:, axis]) ** 2
    return sq_distances


def _indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct label with the indices at which it occurs."""
    order = labels.argsort(kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels, np.split(order, starts[1:]))


def _vector_matrix(points: pa.Table) -> np.ndarray:
    values = points["vector"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(points), -1 if len(points) else 0)


def _encode_owners(*tables: pa.Table) -> np.ndarray:
    owners = pa.concat_arrays([table["owner"].combine_chunks() for table in tables])
    return owners.dictionary_encode().indices.to_numpy()
