"""Cover trees over a block of integer vectors, and exact dual-tree maximum inner product search.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), and for the bound
on inner products, Curtin and Ram, "Dual-tree Fast Exact Max-Kernel Search" (2014).
"""

from __future__ import annotations

import math

import numpy as np

from bitsieve.llm.batches import concat_ranges

# Scales are powers of this base. In high dimensions, halving a radius would give only singletons.
_SCALE_BASE = 1.15
_POINTS_PER_BATCH = 256
_FIRST_CANDIDATES, _MOST_CANDIDATES = 16, 128
# Relative tolerance used to widen bounds; far larger than any floating-point rounding error.
_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min


class CoverTree:
    """A tree of balls centred on points, stored in arrays indexed by node; node 0 is the root.

    A node's children are more than one scale apart, cover its points within that scale, and include
    its own centre. The points of a node are ``vectors[start : end]``, with the centre first.
    Nodes with at most ``leaf_size`` points, or only identical points, are not split. A row of
    ``balls`` holds a node's centre, the ball's maximum norm, and the centre's norm.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 1
    ) -> None:
        points = vectors.astype(np.float64)
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        radii = []
        child_ranges = []
        for start, end in spans:
            offsets = points[order[start:end]] - points[order[start]]
            radii.append(radius := np.linalg.norm(offsets, axis=1).max())
            first_child = len(spans)
            if end - start > leaf_size and radius > 0:
                scale = _SCALE_BASE ** math.floor(
                    math.log(radius, _SCALE_BASE) - _TOLERANCE
                )
                balls = _greedy_cover(offsets, scale)
                order[start:end] = order[start:end][np.concatenate(balls)]
                boundaries = np.cumsum([start, *map(len, balls)])
                spans.extend(zip(boundaries, boundaries[1:]))
            child_ranges.append((first_child, len(spans)))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.points = points[order]
        self.norms = np.linalg.norm(self.points, axis=1)
        self.radius = np.array(radii)
        self.start, self.end = np.array(spans).T
        self.first_child, self.end_child = np.array(child_ranges).T
        self.is_leaf = self.first_child == self.end_child
        centre_norms = self.norms[self.start]
        self.balls = np.column_stack(
            [self.points[self.start], centre_norms + self.radius, centre_norms]
        )

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all children of ``nodes``."""
        return concat_ranges(self.first_child[nodes], self.end_child[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points under ``nodes``."""
        return concat_ranges(self.start[nodes], self.end[nodes])


def _greedy_cover(points: np.ndarray, scale: float) -> list[np.ndarray]:
    """Cover the points with balls of radius ``scale``, each centred on the first uncovered point.

    Each batch of candidate centres is compared with only the uncovered points, in one matrix
    product. Batch size grows with the number of balls, so nodes with few children waste little work.
    """
    half_sq_norms = np.einsum("ij,ij->i", points, points) / 2
    remaining, balls = np.arange(len(points)), []
    while len(remaining):
        candidates = remaining[: min(len(balls) + _FIRST_CANDIDATES, _MOST_CANDIDATES)]
        similarity = points[candidates] @ points[remaining].T
        similarity -= half_sq_norms[remaining]
        covers = similarity >= half_sq_norms[candidates, None] - scale**2 / 2
        uncovered = np.ones(len(remaining), bool)
        for i, in_ball in enumerate(covers):
            if uncovered[i]:
                in_ball[i] = True
                members = np.flatnonzero(in_ball & uncovered)
                balls.append(remaining[members])
                uncovered[members] = False
        remaining = remaining[uncovered]
    return balls


class DualTreeSearch:
    """Find each query's top ``k`` points by inner product, excluding points with the same id.

    Data nodes are visited depth first, each with the query nodes not yet pruned for it. A node pair
    is pruned when its upper bound is below the lowest k-th score among the query node's points.
    ``scored`` counts the inner products computed to score point pairs.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int) -> None:
        self._queries = queries
        self._data = data
        self.scored = 0
        self._scores = np.full((len(queries.ids), k), _NO_SCORE)
        self._ids = np.zeros_like(self._scores)
        self._floors = self._scores[:, -1].copy()
        self._raise_floors()
        root = np.array([0])
        stack = [(root, root)]
        while stack:
            stack.extend(self._visit(*stack.pop()))

    def matches(self) -> dict[str, np.ndarray]:
        """Return the matches as ``query_id``, ``match_id`` and ``score`` columns."""
        found = self._scores != _NO_SCORE
        query_ids = self._queries.ids[np.nonzero(found)[0]]
        return {
            "query_id": query_ids,
            "match_id": self._ids[found],
            "score": self._scores[found],
        }

    def _raise_floors(self) -> None:
        """Seed each query's k-th score lower bound by greedy descent, so pruning starts early."""
        data, k = self._data, self._scores.shape[1]
        stack = [(np.arange(len(self._scores)), np.array([0]))]
        while stack:
            query_idx, node = stack.pop()
            point_idx = data.members(node)
            children = data.children(node)
            candidates = children[data.end[children] - data.start[children] > k]
            if len(point_idx) <= _POINTS_PER_BATCH or not len(candidates):
                self._score(query_idx, point_idx[:_POINTS_PER_BATCH])
                continue
            best = (
                self._queries.points[query_idx] @ data.points[data.start[candidates]].T
            ).argmax(axis=1)
            stack.extend(
                (query_idx[best == i], candidates[[i]]) for i in np.unique(best)
            )
        self._floors[:] = self._scores[:, -1]
        self._scores[:] = _NO_SCORE

    def _visit(
        self, groups: np.ndarray, nodes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Process sibling data nodes and return the child visits to push, highest bound last."""
        data = self._data
        groups = self._narrowed(groups, data.radius[nodes].max())
        bounds = self._bounds(groups, nodes)
        is_candidate = bounds >= self._worst_kth(groups)[:, None]
        is_leaf = data.is_leaf[nodes]
        is_active = is_candidate.any(axis=0)
        query_idx = self._queries.members(groups[is_candidate[:, is_leaf].any(axis=1)])
        point_idx = data.members(nodes[is_leaf & is_active])
        for start in range(0, len(point_idx), _POINTS_PER_BATCH):
            self._score(query_idx, point_idx[start : start + _POINTS_PER_BATCH])
        internal_idx = sorted(
            np.flatnonzero(~is_leaf & is_active), key=bounds.max(axis=0).__getitem__
        )
        return [
            (groups[is_candidate[:, i]], data.children(nodes[[i]]))
            for i in internal_idx
        ]

    def _narrowed(self, groups: np.ndarray, radius: float) -> np.ndarray:
        """Descend the query tree until only leaves have a radius greater than ``radius``."""
        tree = self._queries
        while (
            should_expand := (tree.radius[groups] > radius) & ~tree.is_leaf[groups]
        ).any():
            groups = np.concatenate(
                [groups[~should_expand], tree.children(groups[should_expand])]
            )
        return groups

    def _bounds(self, groups: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each (query node, data node) pair."""
        data_balls = self._data.balls[nodes]
        # Bound = inner product of the centres + product of max norms - product of centre norms.
        data_balls[:, -2:] *= [1 + _TOLERANCE, -1]
        return self._queries.balls[groups] @ data_balls.T

    def _kth(self, query_idx: np.ndarray) -> np.ndarray:
        """Return a lower bound on each query's final k-th score."""
        return np.maximum(self._scores[query_idx, -1], self._floors[query_idx])

    def _worst_kth(self, groups: np.ndarray) -> np.ndarray:
        sizes = self._queries.end[groups] - self._queries.start[groups]
        kth_scores = self._kth(self._queries.members(groups))
        min_scores = np.minimum.reduceat(kth_scores, np.cumsum(sizes) - sizes)
        return np.where(min_scores <= _NO_SCORE + 1, -np.inf, min_scores)

    def _score(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        """Score queries against data points and merge the results into each query's top k."""
        scores = self._products(query_idx, point_idx)
        ids = self._data.ids[point_idx]
        self.scored += scores.size
        # A batch rarely improves a query's top k, so filter out such queries in a single pass.
        can_improve = scores.max(axis=1) >= self._kth(query_idx)
        query_idx = query_idx[can_improve]
        scores = scores[can_improve].astype(np.int64)
        kth_scores = self._scores[query_idx, -1:]
        kth_ids = self._ids[query_idx, -1:]
        is_better = (scores > kth_scores) | (scores == kth_scores) & (ids < kth_ids)
        rows, columns = np.nonzero(
            is_better & (scores >= self._floors[query_idx, None])
        )
        not_self = self._queries.ids[query_idx[rows]] != ids[columns]
        rows, columns = rows[not_self], columns[not_self]

        updated_idx = np.unique(query_idx[rows])
        k = self._scores.shape[1]
        all_query_idx = np.append(np.repeat(updated_idx, k), query_idx[rows])
        all_scores = np.append(self._scores[updated_idx], scores[rows, columns])
        all_ids = np.append(self._ids[updated_idx], ids[columns])
        order = np.lexsort((all_ids, ~all_scores, all_query_idx))
        top_k = order[
            np.searchsorted(all_query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self._scores[updated_idx], self._ids[updated_idx] = (
            all_scores[top_k],
            all_ids[top_k],
        )

    def _products(self, query_idx: np.ndarray, point_idx: np.ndarray) -> np.ndarray:
        """Compute exact inner products in the narrowest lossless float type, else as integers."""
        queries, data = self._queries, self._data
        max_product = queries.norms[query_idx].max() * data.norms[point_idx].max()
        for dtype in (np.float32, np.float64):
            if max_product < 2.0 ** np.finfo(dtype).nmant:
                return (
                    queries.points[query_idx].astype(dtype)
                    @ data.points[point_idx].astype(dtype).T
                )
        exact = (
            queries.vectors[query_idx].astype(object)
            @ data.vectors[point_idx].astype(object).T
        )
        return np.clip(exact, _NO_SCORE + 1, -(_NO_SCORE + 1)).astype(np.int64)
