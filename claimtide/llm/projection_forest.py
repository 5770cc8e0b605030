"""A forest of random-projection trees (Dasgupta and Freund, 2008) for maximum inner product search.

Points are scaled into the unit ball and lifted onto the unit sphere with an extra coordinate. Queries are normalised
and get a zero in that coordinate (Bachrach et al., 2014). This reduces the problem to nearest neighbour search.
"""

import heapq
from collections.abc import Iterator

import numpy as np

_MAX_SPLIT_ATTEMPTS = 8


class ProjectionForest:
    """A forest of ``trees`` trees, each partitioning ``sample`` into up to ``leaves`` equal-sized leaves.

    ``radius`` is an upper bound on the vector norms. A child is encoded as the index of an internal node, or as the
    bitwise complement of a leaf id.
    """

    def __init__(
        self, sample: np.ndarray, radius: float, trees: int, leaves: int, seed: int
    ):
        self.leaves, self._radius = 0, radius
        points = self._lift(sample)
        rng = np.random.default_rng(seed)
        normals, offsets, children = [], [], []

        def build_subtree(node_points: np.ndarray, num_leaves: int) -> int:
            for _ in range(_MAX_SPLIT_ATTEMPTS if num_leaves > 1 else 0):
                point_a, point_b = node_points[rng.integers(len(node_points), size=2)]
                if not (distance := np.linalg.norm(point_a - point_b)):
                    continue
                normal = (point_a - point_b) / distance
                projections = node_points @ normal
                offset = np.quantile(projections, (num_leaves // 2) / num_leaves)
                if (is_above := projections > offset).any():
                    children.append(
                        [
                            build_subtree(node_points[~is_above], num_leaves // 2),
                            build_subtree(
                                node_points[is_above], num_leaves - num_leaves // 2
                            ),
                        ]
                    )
                    normals.append(normal)
                    offsets.append(offset)
                    return len(children) - 1
            self.leaves += 1
            return ~(self.leaves - 1)

        self._roots = [build_subtree(points, leaves) for _ in range(trees)]
        self._normals = np.array(normals).reshape(-1, points.shape[1])
        self._offsets = np.array(offsets)
        self._children = np.array(children, np.int32).reshape(-1, 2)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree."""
        points = self._lift(vectors)
        nodes = np.tile(np.array(self._roots, np.int32)[:, None], len(points))
        for tree_nodes in nodes:
            while len(active_idx := np.flatnonzero(tree_nodes >= 0)):
                node_ids = tree_nodes[active_idx]
                is_above = (
                    np.einsum("ij,ij->i", points[active_idx], self._normals[node_ids])
                    > self._offsets[node_ids]
                )
                tree_nodes[active_idx] = self._children[
                    node_ids, is_above.astype(np.intp)
                ]
        return ~nodes.T

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf ids of all trees in best-first order.

        All trees share one priority queue. A branch's cost is the sum of squared distances from the query to the
        hyperplanes crossed to reach it, so the search favours whichever tree splits closest to the query.
        """
        query = query / np.abs(query).max()
        point = np.append(query / np.linalg.norm(query), 0)
        queue = sorted((0.0, root) for root in self._roots)
        while queue:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(self._normals[node] @ point - self._offsets[node])
                left, right = self._children[node].tolist()
                node, far_child = (right, left) if margin > 0 else (left, right)
                heapq.heappush(queue, (cost + margin * margin, far_child))
            yield ~node

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))]
        )
