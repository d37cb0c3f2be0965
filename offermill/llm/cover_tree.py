"""Cover trees and dual-tree maximum inner product search (Curtin and Ram, 2014).

For a query within ``a`` of centre ``q`` and a point within ``b`` of centre ``p``, the inner product
is at most ``<q, p> + a|p| + b|q| + ab``. A pair of nodes is pruned when that upper bound is below
the lowest k-th score among the queries in the query node.
"""

import io
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from offermill.llm.texts import iter_batch_bounds

# Ratio between the covering radii of consecutive levels.
_BASE = 1.3
_LEAF_SIZE = 32
_QUERIES_PER_BATCH = 256
_POINTS_PER_BATCH = 2_048
# Pruning cannot start until there is a k-th score, so keep the first batch small.
_INITIAL_POINTS = 256
# Pads the bounds so that floating-point error never prunes a true result.
_ROUNDING_TOLERANCE = 1e-9
_NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class CoverTree:
    """A tree over integer ``points`` and their ``ids``, where each node covers a contiguous range.

    Node 0 is the root. A node's first point is its centre, which its first child shares. Its
    children's centres cover its points within the radius of the next level down, and are separated
    by more than that radius. ``radii`` holds each centre's exact distance to its furthest point.
    """

    points: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, ids: np.ndarray) -> "CoverTree":
        """Build a tree from a non-empty array of points."""
        order = np.argsort(ids, kind="stable")
        ranges, node_info = [(0, len(order))], []
        while len(node_info) < len(ranges):
            start, size = ranges[len(node_info)]
            indices = order[start : start + size]
            offsets = (points[indices] - points[indices[0]]).astype(np.float64)
            radius = np.linalg.norm(offsets, axis=1).max()
            children = (
                _split_into_children(offsets, radius) if size > _LEAF_SIZE else []
            )
            node_info.append((radius, len(ranges), len(children)))
            if children:
                indices[:] = indices[np.concatenate(children)]
            for child in children:
                ranges.append((start, len(child)))
                start += len(child)
        return cls(
            points[order], ids[order], *map(np.array, [*zip(*ranges), *zip(*node_info)])
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "CoverTree":
        """Deserialize a tree written by ``to_bytes``."""
        arrays = dict(np.load(io.BytesIO(serialized)))
        return cls(**arrays | {"points": arrays["points"].astype(np.int64)})

    def to_bytes(self) -> bytes:
        """Serialize the tree, downcasting the points to the smallest dtype that holds them."""
        min_dtype = np.min_scalar_type(-int(np.abs(self.points).max(initial=0)) - 1)
        arrays = {name: getattr(self, name) for name in self.__annotations__}
        np.savez(
            buffer := io.BytesIO(), **arrays | {"points": self.points.astype(min_dtype)}
        )
        return buffer.getvalue()

    @cached_property
    def norms(self) -> np.ndarray:
        """The L2 norm of each point."""
        return np.linalg.norm(self.points, axis=1)

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row indices of all points under the given nodes."""
        return _concat_ranges(self.starts[nodes], self.sizes[nodes])

    def opened(self, nodes: np.ndarray) -> np.ndarray:
        """Expand internal nodes into their children, keeping leaves as they are."""
        counts = self.child_counts[nodes]
        return _concat_ranges(
            np.where(counts, self.first_children[nodes], nodes), counts.clip(min=1)
        )

    def runs(self, nodes: np.ndarray, batch_size: int) -> list[np.ndarray]:
        """Split nodes into consecutive batches that each cover about ``batch_size`` points."""
        return [
            nodes[start:end]
            for start, end in iter_batch_bounds(self.sizes[nodes], batch_size)
        ]


class DualTreeSearch:
    """Finds each query's top ``k`` points by exact inner product, breaking ties by smaller id.

    A query never matches a point with its own id. If dimensions differ, missing components are 0.
    Sibling nodes are visited together, so that bounds and scores are computed as matrix products.
    """

    def __init__(self, queries: CoverTree, k: int) -> None:
        self.queries, self.k = queries, k
        self.scored_pairs = 0
        self._scores = np.full((len(queries.ids), k), _NO_SCORE)
        self._ids = np.zeros_like(self._scores)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, point ids and scores of the results found so far."""
        rows, ranks = np.nonzero(self._scores != _NO_SCORE)
        return self.queries.ids[rows], self._ids[rows, ranks], self._scores[rows, ranks]

    def visit(self, data: CoverTree) -> None:
        """Search another data tree, using the scores from earlier trees for pruning."""
        queries = self.queries
        stack = [(np.array([0]), np.array([0]))]
        while stack:
            query_nodes, data_nodes = stack.pop()
            data_nodes = self._unpruned(query_nodes, data, data_nodes)
            if not len(data_nodes):
                continue
            max_query_radius = queries.radii[query_nodes][
                queries.child_counts[query_nodes] > 0
            ].max(initial=-1)
            max_data_radius = data.radii[data_nodes][
                data.child_counts[data_nodes] > 0
            ].max(initial=-1)
            if max_query_radius >= max(max_data_radius, 0):
                batches = queries.runs(queries.opened(query_nodes), _QUERIES_PER_BATCH)
                stack += [(batch, data_nodes) for batch in batches]
            elif max_data_radius >= 0:
                children = self._unpruned(query_nodes, data, data.opened(data_nodes))
                stack += [
                    (query_nodes, batch)
                    for batch in data.runs(children, _POINTS_PER_BATCH)[::-1]
                ]
            elif (
                self._is_unfilled(query_nodes)
                and len(batches := data.runs(data_nodes, _INITIAL_POINTS)) > 1
            ):
                self._score_leaves(query_nodes, data, batches[0])
                stack.append((query_nodes, np.concatenate(batches[1:])))
            else:
                self._score_leaves(query_nodes, data, data_nodes)

    def _is_unfilled(self, query_nodes: np.ndarray) -> bool:
        return bool(
            (self._scores[self.queries.rows(query_nodes), -1] == _NO_SCORE).any()
        )

    def _bounds(
        self, query_nodes: np.ndarray, data: CoverTree, data_nodes: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the score of each node pair, or ``-inf`` for pruned pairs."""
        query_centres = self.queries.starts[query_nodes]
        data_centres = data.starts[data_nodes]
        query_norms = self.queries.norms[query_centres]
        data_norms = data.norms[data_centres]
        query_radii = self.queries.radii[query_nodes]
        data_radii = data.radii[data_nodes]
        max_norm_products = np.outer(query_norms + query_radii, data_norms + data_radii)
        slack = max_norm_products * (1 + _ROUNDING_TOLERANCE) - np.outer(
            query_norms, data_norms
        )
        bounds = self._products(query_centres, data, data_centres) + slack
        sizes = self.queries.sizes[query_nodes]
        kth_scores = self._scores[self.queries.rows(query_nodes), -1]
        thresholds = np.minimum.reduceat(kth_scores, np.cumsum(sizes) - sizes)
        return np.where(bounds >= thresholds[:, None], bounds, -np.inf)

    def _unpruned(
        self, query_nodes: np.ndarray, data: CoverTree, data_nodes: np.ndarray
    ) -> np.ndarray:
        """Return the data nodes that can still improve a query node, highest bound first."""
        max_bounds = self._bounds(query_nodes, data, data_nodes).max(axis=0)
        return data_nodes[
            np.argsort(-max_bounds, kind="stable")[: np.isfinite(max_bounds).sum()]
        ]

    def _score_leaves(
        self, query_nodes: np.ndarray, data: CoverTree, data_nodes: np.ndarray
    ) -> None:
        active_nodes = query_nodes[
            np.isfinite(self._bounds(query_nodes, data, data_nodes)).any(axis=1)
        ]
        rows = self.queries.rows(active_nodes)
        columns = data.rows(data_nodes)
        scores = self._products(rows, data, columns)
        ids = data.ids[columns]
        self.scored_pairs += scores.size
        scores[self.queries.ids[rows, None] == ids] = _NO_SCORE
        kth_idx = max(len(columns) - self.k, 0)
        thresholds = np.maximum(
            np.partition(scores, kth_idx)[:, kth_idx], self._scores[rows, -1]
        )
        query_idx, point_idx = np.nonzero(scores >= thresholds[:, None])
        all_query_idx = np.concatenate([np.arange(len(rows)).repeat(self.k), query_idx])
        all_scores = np.concatenate(
            [self._scores[rows].ravel(), scores[query_idx, point_idx]]
        )
        all_ids = np.concatenate([self._ids[rows].ravel(), ids[point_idx]])
        order = np.lexsort((all_ids, ~all_scores, all_query_idx))
        query_starts = np.searchsorted(all_query_idx[order], np.arange(len(rows)))
        top_k = order[query_starts[:, None] + np.arange(self.k)]
        self._scores[rows], self._ids[rows] = all_scores[top_k], all_ids[top_k]

    def _products(
        self, rows: np.ndarray, data: CoverTree, columns: np.ndarray
    ) -> np.ndarray:
        dims = min(self.queries.points.shape[1], data.points.shape[1])
        query_points = self.queries.points[rows, :dims]
        data_points = data.points[columns, :dims]
        # float64 is faster, and exact as long as no sum can reach 2**53.
        if self.queries.norms[rows].max() * data.norms[columns].max() < 2**52:
            return (
                query_points.astype(np.float64) @ data_points.T.astype(np.float64)
            ).astype(np.int64)
        return query_points @ data_points.T


def _split_into_children(offsets: np.ndarray, radius: float) -> list[np.ndarray]:
    """Cluster points by farthest-first traversal, adding centres until all points are covered."""
    if radius == 0:
        return np.array_split(
            np.arange(len(offsets)), math.ceil(len(offsets) / _LEAF_SIZE)
        )
    cover_radius = _BASE ** (math.ceil(math.log(radius, _BASE) - 1e-6) - 1)
    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
    min_sq_distances = sq_norms.copy()
    assignments = np.zeros(len(offsets), np.intp)
    min_sq_distances[0] = -np.inf
    while min_sq_distances[centre := min_sq_distances.argmax()] > cover_radius**2:
        sq_distances = sq_norms + sq_norms[centre] - 2 * (offsets @ offsets[centre])
        sq_distances[centre] = -np.inf
        assignments[sq_distances < min_sq_distances] = centre
        np.minimum(min_sq_distances, sq_distances, out=min_sq_distances)
    order = np.lexsort((min_sq_distances, assignments))
    return np.split(order, np.flatnonzero(np.diff(assignments[order])) + 1)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
