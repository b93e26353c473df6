"""Exact similarity join for a region that fits in one task. Continues the distributed pivot partitioning locally."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.shingles import Similarity
from skyledger.llm.voronoi import OUTER_DISTANCE, NUM_PIVOTS, EPSILON, MAX_SPLIT_RATIO

# Up to this size, an all-pairs comparison costs no more than computing distances to the pivots.
_LEAF_SIZE = 2 * NUM_PIVOTS

# Maximum number of entries in each dense matrix block used to count intersections.
_BLOCK_ENTRIES = 2**21


@dataclass(frozen=True)
class _Sets:
    """Sparse incidence matrix of the elements shared by multiple sets: set ``owners[i]`` contains ``columns[i]``."""

    sizes: np.ndarray
    owners: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "_Sets":
        values = lists.flatten().to_numpy()
        order = np.argsort(values)
        values = values[order]
        set_ids = lists.value_parent_indices().to_numpy()[order]
        is_boundary = np.ones(len(values) + 1, bool)
        is_boundary[1:-1] = values[1:] != values[:-1]
        shared = ~(is_boundary[:-1] & is_boundary[1:])
        return cls(
            lists.value_lengths().to_numpy().astype(np.int64),
            set_ids[shared],
            np.cumsum(is_boundary[:-1][shared]) - 1,
        )

    def common(self, indices: np.ndarray) -> np.ndarray:
        """Return the intersection sizes between every set and each of the sets at ``indices``."""
        counts = np.zeros((len(self.sizes), len(indices)), np.int64)
        width = max(1, _BLOCK_ENTRIES // len(self.sizes))
        for first_col in range(0, self.columns.max(initial=-1) + 1, width):
            start, stop = np.searchsorted(self.columns, (first_col, first_col + width))
            block = np.zeros(
                (len(self.sizes), self.columns[stop - 1] - first_col + 1), np.float32
            )
            block[self.owners[start:stop], self.columns[start:stop] - first_col] = 1
            counts += (block @ block[indices].T).astype(np.int32)
        counts[indices, np.arange(len(indices))] = self.sizes[indices]
        return counts

    def unions(self, overlaps: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the union sizes corresponding to the intersection sizes from :meth:`common`."""
        return self.sizes[:, None] + self.sizes[indices] - overlaps


def join_region(members: pa.Table, similarity: Similarity) -> pa.Table:
    """Return the total neighbour weight and component ``root`` of each ``node`` with edges counted in this region.

    The result has at most one row per member, regardless of the number of matching pairs.
    """
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    weights = members["weight"].to_numpy()
    all_indices = np.arange(len(nodes))
    shingles = members["shingles"].combine_chunks()

    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    for leaf, sets in _split_into_leaves(shingles, all_indices, similarity.reach):
        overlaps = sets.common(all_indices[: len(leaf)])
        adjacency[np.ix_(leaf, leaf)] = similarity.linked(
            overlaps, sets.unions(overlaps, all_indices[: len(leaf)])
        )
    adjacency &= _Sets.of(members["earlier"].combine_chunks()).common(all_indices) == 0
    np.fill_diagonal(adjacency, False)

    result = pa.table(
        {
            "node": nodes,
            "root": nodes[_find_component_roots(adjacency)],
            "links": adjacency @ weights,
        }
    )
    return result.filter(adjacency.any(axis=1))


def _split_into_leaves(
    shingles: pa.ListArray, indices: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, _Sets]]:
    """Recursively partition members by pivot and yield the leaves. Every matching pair shares at least one leaf."""
    sets = _Sets.of(shingles.take(indices))
    if len(indices) > _LEAF_SIZE:
        pivots = np.random.default_rng(len(indices)).choice(
            len(indices), NUM_PIVOTS, replace=False
        )
        overlaps = sets.common(pivots)
        distances = 1 - overlaps / sets.unions(overlaps, pivots)
        is_separated = ~np.tril(distances[pivots] <= radius, -1).any(axis=1)
        distances = np.column_stack(
            [distances[:, is_separated], np.full(len(indices), OUTER_DISTANCE)]
        )
        cells = (distances <= distances.min(axis=1, keepdims=True) + radius + EPSILON).T
        if (cells.sum(axis=1) ** 2).sum() <= MAX_SPLIT_RATIO * len(indices) ** 2:
            for cell in cells[cells.sum(axis=1) > 1]:
                yield from _split_into_leaves(shingles, indices[cell], radius)
            return
    yield indices, sets


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each member's connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = unvisited & (roots == root)
        while frontier.any():
            roots[frontier], unvisited[frontier] = root, False
            frontier = adjacency[frontier].any(axis=0) & unvisited
    return roots
