"""A cover tree over one block of vectors, and dual-tree search between two blocks.

The tree follows Beygelzimer, Kakade and Langford (2006), built top-down with small sets left as
leaves. The bound on inner products is from Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search"
(2014).
"""

import io
import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from courtmart.llm.tokens import segment_positions

SCALE_BASE = 1.3
LEAF_POINTS = 32
_POINT_BATCH_SIZE = 256
_ROUNDING_MARGIN = 1e-9
_MAX_LONG = 2**63 - 1


class CoverTree(NamedTuple):
    """A cover tree stored as flat arrays.

    Node n holds ``sizes[n]`` points starting at ``starts[n]``, all within ``radii[n]`` of the
    first. Its ``child_counts[n]`` children start at ``first_children[n]``. The root is node 0.
    """

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> Self:
        """Index one or more points. A node's children form an epsilon-net one scale finer."""
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        nodes = []
        for start, size in spans:
            members = order[start : start + size]
            offsets = points[members].astype(float) - points[members[0]]
            radius = np.linalg.norm(offsets, axis=1).max()
            child_sizes = []
            if size > LEAF_POINTS and 0 < radius < math.inf:
                permutation, child_sizes = _cluster_farthest_first(offsets, radius)
                members[:] = members[permutation]
            nodes.append((start, size, radius, len(spans), len(child_sizes)))
            spans.extend(zip(start + np.cumsum(child_sizes) - child_sizes, child_sizes))
        return cls(ids[order], points[order], *map(np.array, zip(*nodes)))

    @classmethod
    def from_bytes(cls, payload: bytes) -> Self:
        """Deserialise a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(payload)))

    def to_bytes(self) -> bytes:
        """Serialise the tree to a single binary value that Spark can shuffle."""
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all children of ``nodes``."""
        return _concat_ranges(self.first_children[nodes], self.child_counts[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points in ``nodes``."""
        return _concat_ranges(self.starts[nodes], self.sizes[nodes])


class DualTreeSearch:
    """Top-``k`` inner product search per query, excluding data points with the query's own id."""

    def __init__(self, queries: CoverTree, data: CoverTree, k: int) -> None:
        # Dimensions missing on one side count as zero; the radii remain valid after truncation.
        num_dims = min(queries.points.shape[1], data.points.shape[1])
        self.queries, self.data = (
            t._replace(points=t.points[:, :num_dims]) for t in (queries, data)
        )
        self.k = k
        min_score = -_MAX_LONG if data.points.dtype.kind == "i" else -math.inf
        self.scores = np.full((len(queries.ids), k), min_score)
        # Ties are broken by rank in id order; an out-of-range rank marks an empty slot.
        self.ranks = np.full(self.scores.shape, len(data.ids))
        self.rank_of = np.argsort(np.argsort(data.ids))
        self.pairs_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse both trees; return the query ids, data ids and scores of the top-k matches."""
        root = np.array([0])
        stack = [(root, root)]
        while stack:
            data_node, query_nodes = stack.pop()
            query_nodes = self._groups_at_scale_of(data_node, query_nodes)
            if len(query_nodes):
                next_nodes = (
                    self.data.children(data_node)
                    if self.data.child_counts[data_node].any()
                    else data_node
                )
                is_leaf = self.data.child_counts[next_nodes] == 0
                for leaves in self._runs(next_nodes[is_leaf]):
                    can_improve = self._can_improve(query_nodes, leaves)
                    self._score(
                        query_nodes[can_improve.any(axis=1)],
                        leaves[can_improve.any(axis=0)],
                    )
                stack.extend(
                    (child, query_nodes) for child in next_nodes[~is_leaf, None]
                )
        rows, columns = np.nonzero(self.ranks < len(self.data.ids))
        neighbour_ids = np.sort(self.data.ids)[self.ranks[rows, columns]]
        return self.queries.ids[rows], neighbour_ids, self.scores[rows, columns]

    def _groups_at_scale_of(
        self, data_node: np.ndarray, query_nodes: np.ndarray
    ) -> np.ndarray:
        """Split query nodes at least as wide as ``data_node``, pruning those it cannot improve."""
        frontier = []
        while len(query_nodes):
            query_nodes = query_nodes[self._can_improve(query_nodes, data_node)[:, 0]]
            is_wide = self.queries.radii[query_nodes] >= self.data.radii[data_node]
            should_split = is_wide & (self.queries.child_counts[query_nodes] > 0)
            frontier.append(query_nodes[~should_split])
            query_nodes = self.queries.children(query_nodes[should_split])
        return np.concatenate(frontier)

    def _can_improve(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> np.ndarray:
        """Check whether each node pair's upper bound reaches the query node's lowest kth score."""
        query_centres = self.queries.points[self.queries.starts[query_nodes]].astype(
            float
        )
        data_centres = self.data.points[self.data.starts[data_nodes]].astype(float)
        query_norms = np.linalg.norm(query_centres, axis=1)
        data_norms = np.linalg.norm(data_centres, axis=1)
        query_radii = self.queries.radii[query_nodes]
        data_radii = self.data.radii[data_nodes]
        norm_bound = np.outer(query_norms + query_radii, data_norms + data_radii)
        bound = (
            query_centres @ data_centres.T
            + norm_bound * (1 + _ROUNDING_MARGIN)
            - np.outer(query_norms, data_norms)
        )
        sizes = self.queries.sizes[query_nodes]
        kth_scores = self.scores[self.queries.members(query_nodes), -1]
        return ~(
            bound < np.minimum.reduceat(kth_scores, np.cumsum(sizes) - sizes)[:, None]
        )

    def _runs(self, leaves: np.ndarray) -> Iterator[np.ndarray]:
        """Group leaves into batches with enough points for an efficient matrix product."""
        batch_ids = np.cumsum(self.data.sizes[leaves]) // _POINT_BATCH_SIZE
        return filter(len, np.split(leaves, np.flatnonzero(np.diff(batch_ids)) + 1))

    def _score(self, query_nodes: np.ndarray, leaves: np.ndarray) -> None:
        """Score the points in ``query_nodes`` against those in ``leaves`` and update the top k."""
        rows = self.queries.members(query_nodes)
        all_columns = self.data.members(leaves)
        self.pairs_scored += len(rows) * len(all_columns)
        for start in range(0, len(all_columns), _POINT_BATCH_SIZE):
            columns = all_columns[start : start + _POINT_BATCH_SIZE]
            scores = _inner_products(
                self.queries.points[rows], self.data.points[columns]
            )
            ranks = self.rank_of[columns]
            kth_scores = self.scores[rows, -1:]
            is_better = (scores > kth_scores) | (
                (scores == kth_scores) & (ranks < self.ranks[rows, -1:])
            )
            ids_differ = self.queries.ids[rows, None] != self.data.ids[columns]
            row, column = np.nonzero(is_better & ids_differ)
            self._merge(rows[row], scores[row, column], ranks[column])

    def _merge(self, rows: np.ndarray, scores: np.ndarray, ranks: np.ndarray) -> None:
        updated_rows, candidate_counts = np.unique(rows, return_counts=True)
        rows = np.append(rows, np.repeat(updated_rows, self.k))
        scores = np.append(scores, self.scores[updated_rows])
        ranks = np.append(ranks, self.ranks[updated_rows])
        top_k = np.lexsort((ranks, -scores, rows))[
            segment_positions(candidate_counts + self.k) < self.k
        ]
        self.scores[updated_rows] = scores[top_k].reshape(-1, self.k)
        self.ranks[updated_rows] = ranks[top_k].reshape(-1, self.k)


def _cluster_farthest_first(
    offsets: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pick centres, farthest first, until they cover all points at the scale below ``radius``.

    Returns the point indices grouped by nearest centre (centre first) and the cluster sizes.
    """
    cover_radius = SCALE_BASE ** math.floor(
        math.log(radius, SCALE_BASE) - _ROUNDING_MARGIN
    )
    sq_norms = np.square(offsets).sum(axis=1)
    min_sq_distances = np.full(len(offsets), math.inf)
    assignments = np.zeros(len(offsets), int)
    centre = 0
    while min_sq_distances[centre] > cover_radius**2:
        sq_distances = np.maximum(
            sq_norms - 2 * (offsets @ offsets[centre]) + sq_norms[centre], 0
        )
        sq_distances[centre] = -1
        assignments[sq_distances < min_sq_distances] = centre
        min_sq_distances = np.minimum(min_sq_distances, sq_distances)
        centre = min_sq_distances.argmax()
    return (
        np.lexsort((min_sq_distances, assignments)),
        np.unique(assignments, return_counts=True)[1],
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products; integer results are exact, or saturate on int64 overflow."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    products = left_float @ right_float.T
    if left.dtype.kind != "i":
        return products
    if (
        np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max(initial=0)
        < 2**53
    ):
        return products.astype(np.int64)
    saturated = np.where(products > 0, _MAX_LONG, -_MAX_LONG)
    return np.where(np.abs(products) < 2.0**63, left @ right.T, saturated)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts, lengths) + segment_positions(lengths)
