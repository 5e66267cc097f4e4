"""Random-projection trees built from a sample of vectors and searched with a shared priority queue."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Random-projection forest with splits stored in flat arrays. A negative node encodes the leaf id `~node`.

    Leaf ids are assigned tree by tree, and `leaf_ranges` holds each tree's id range.

    Vectors are augmented with one coordinate that places them on a sphere of radius `max_norm`, and queries are padded
    with 0. This reduces maximum inner product search to nearest-neighbour search (Neyshabur and Srebro 2015).
    """

    max_norm: float
    roots: list[int]
    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaf_ranges: list[range]

    @property
    def n_leaves(self) -> int:
        return self.leaf_ranges[-1].stop

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        max_norm: float,
        n_trees: int,
        leaf_size: int,
        seed: int,
    ) -> "Forest":
        """Build the trees by recursively splitting each node at its median along the line through two random points."""
        points = _lift_to_unit_sphere(sample, max_norm)
        rng = np.random.default_rng(seed)
        normals, offsets, children = [], [], []
        n_leaves = 0

        def build_subtree(node_points: np.ndarray) -> int:
            nonlocal n_leaves
            split = (
                _split_by_hyperplane(node_points, rng)
                if len(node_points) > leaf_size
                else None
            )
            if split is None:
                n_leaves += 1
                return -n_leaves
            normal, offset, is_above = split
            children.append(
                (
                    build_subtree(node_points[~is_above]),
                    build_subtree(node_points[is_above]),
                )
            )
            normals.append(normal)
            offsets.append(offset)
            return len(children) - 1

        roots, leaf_ranges = [], []
        for _ in range(n_trees):
            first_leaf = n_leaves
            roots.append(build_subtree(points))
            leaf_ranges.append(range(first_leaf, n_leaves))
        normals = np.reshape(normals, (-1, points.shape[1])).astype(np.float32)
        return cls(
            max_norm,
            roots,
            normals,
            np.array(offsets),
            np.array(children, int).reshape(-1, 2),
            leaf_ranges,
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree."""
        points = _lift_to_unit_sphere(vectors, self.max_norm)
        nodes = np.tile(self.roots, (len(points), 1))
        for tree_nodes in nodes.T:
            while len(active_rows := np.flatnonzero(tree_nodes >= 0)):
                current_nodes = tree_nodes[active_rows]
                is_above = (points[active_rows] * self.normals[current_nodes]).sum(
                    axis=1
                ) > self.offsets[current_nodes]
                tree_nodes[active_rows] = self.children[
                    current_nodes, is_above.astype(int)
                ]
        return ~nodes

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, ordered by the query's total squared distance to the splits separating it from each."""
        scaled = query / np.abs(query).max()
        point = np.append(scaled / np.linalg.norm(scaled), 0).astype(np.float32)
        queue = sorted((0.0, root) for root in self.roots)
        while queue:
            distance, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(self.normals[node].dot(point)) - self.offsets.item(node)
                below, above = self.children[node].tolist()
                node, far_child = (above, below) if margin > 0 else (below, above)
                heapq.heappush(queue, (distance + margin * margin, far_child))
            yield ~node


def _lift_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )


def _split_by_hyperplane(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Return a unit normal, the median projection and a mask of the points above it, or None if no split is found."""
    for _ in range(3):
        first, second = rng.choice(len(points), 2, replace=False)
        if norm := np.linalg.norm(direction := points[first] - points[second]):
            projections = points @ (direction / norm)
            offset = float(np.median(projections))
            if (is_above := projections > offset).any():
                return direction / norm, offset, is_above
    return None
