"""A vantage-point tree over 64-bit fingerprints, for exact range search in Hamming distance.

Each node partitions its points into rings by their distance from one of them, the vantage point. By the triangle
inequality, a query at distance ``d`` from the vantage point is at least ``|d - r|`` from every point of ring
``r``. Over all 64 bits that bound prunes little, because unrelated fingerprints all differ in about 32 bits.
Each level therefore measures distance on a separate 4-bit block. The per-level lower bounds are then additive
and count against the search radius, so the number of branches visited grows only polynomially with depth.
"""

from collections.abc import Iterator

import numpy as np

from wildledger.llm.arrays import parent_indices, batch_slices, concat_ranges, mix64

_LEVEL_BITS = 4
_LEVELS = 64 // _LEVEL_BITS
_RINGS = _LEVEL_BITS + 1
_SEARCH_BATCH_SIZE = 2**16


class VantagePointTree:
    """A vantage-point tree over ``points``. Set ``first_level`` to the root's level when extending another tree's leaf.

    Nodes have integer ids. Every ring has a node, even if empty, so any fingerprint maps to exactly one leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int, first_level: int = 0):
        # Sort by hash so that each node's first point is a pseudorandom choice of vantage point.
        self.points = points[np.argsort(mix64(points))]
        self.first_level = first_level
        start = np.zeros(1, np.int64)
        count = np.array([len(points)])
        levels, n_nodes = [], 0
        for level in range(first_level, _LEVELS + 1):
            n_nodes += len(count)
            split_nodes = np.flatnonzero((count > leaf_size) & (level < _LEVELS))
            vantage = np.zeros(len(count), np.uint64)
            first_ring = np.full(len(count), -1)
            vantage[split_nodes], first_ring[split_nodes] = self.points[
                start[split_nodes]
            ], n_nodes + _RINGS * np.arange(len(split_nodes))
            levels.append(
                (np.full(len(count), level), start, count, vantage, first_ring)
            )
            if not len(split_nodes):
                break
            point_idx = concat_ranges(start[split_nodes], count[split_nodes])
            parent = parent_indices(count[split_nodes])
            ring = _RINGS * parent + _hamming_distance_at_level(
                self.points[point_idx], vantage[split_nodes][parent], level
            )
            self.points[point_idx] = self.points[
                point_idx[np.argsort(ring, kind="stable")]
            ]
            sizes = np.bincount(ring, minlength=_RINGS * len(split_nodes)).reshape(
                -1, _RINGS
            )
            start = (start[split_nodes, None] + sizes.cumsum(axis=1) - sizes).ravel()
            count = sizes.ravel()
        self.level, self._start, self._count, self._vantage, self._first_ring = map(
            np.concatenate, zip(*levels)
        )
        self.leaves = np.flatnonzero(self._first_ring < 0)

    def descend(
        self, queries: np.ndarray, slack: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query, leaf, remaining slack) for the leaves that may contain a query's neighbours.

        ``slack`` is ``radius`` minus the accumulated lower bounds, so it equals ``radius`` only on the path to the
        query's own leaf. Inner rings are skipped along that path, so each pair is found from one side only.
        """
        prev_slack, distance, ring = np.ogrid[: radius + 1, :_RINGS, :_RINGS]
        slack_table = np.where(
            (prev_slack == radius) & (ring < distance),
            -1,
            prev_slack - abs(distance - ring),
        ).astype(np.int8)
        stack = [(self.first_level, queries, np.zeros(len(queries), np.int64), slack)]
        while stack:
            level, *frontier = stack.pop()
            if len(frontier[0]) > _SEARCH_BATCH_SIZE:
                stack.append(
                    (level, *(column[_SEARCH_BATCH_SIZE:] for column in frontier))
                )
            query, node, slack = (column[:_SEARCH_BATCH_SIZE] for column in frontier)
            is_internal = self._first_ring[node] >= 0
            if not is_internal.all():
                yield query[~is_internal], node[~is_internal], slack[~is_internal]
            if is_internal.any():
                query = query[is_internal]
                node = node[is_internal]
                child_slack = slack_table[
                    slack[is_internal],
                    _hamming_distance_at_level(query, self._vantage[node], level),
                ]
                query_idx, ring = np.nonzero(child_slack >= 0)
                stack.append(
                    (
                        level + 1,
                        query[query_idx],
                        self._first_ring[node][query_idx] + ring,
                        child_slack[query_idx, ring],
                    )
                )

    def pairs(
        self, queries: np.ndarray, slack: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, point) pairs within Hamming distance ``radius``, excluding exact matches."""
        for query, leaf, leaf_slack in self.descend(queries, slack, radius):
            for batch in batch_slices(self._count[leaf], _SEARCH_BATCH_SIZE):
                sizes = self._count[leaf[batch]]
                repeated_queries = np.repeat(query[batch], sizes)
                candidates = self.points[concat_ranges(self._start[leaf[batch]], sizes)]
                match_idx = np.flatnonzero(
                    np.bitwise_count(repeated_queries ^ candidates) <= radius
                )
                in_other_leaf = (
                    leaf_slack[batch][
                        np.searchsorted(sizes.cumsum(), match_idx, "right")
                    ]
                    < radius
                )
                match_idx = match_idx[
                    in_other_leaf
                    | (repeated_queries[match_idx] < candidates[match_idx])
                ]
                if len(match_idx):
                    yield repeated_queries[match_idx], candidates[match_idx]


def _hamming_distance_at_level(
    left: np.ndarray, right: np.ndarray, level: int
) -> np.ndarray:
    return np.bitwise_count(
        (left ^ right) & np.uint64((2**_LEVEL_BITS - 1) << (_LEVEL_BITS * level))
    )
