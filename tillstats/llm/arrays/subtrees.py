"""Implicit suffix tree over a contiguous range of sorted suffixes, derived from the longest common prefix (LCP) array.

Its internal nodes are the LCP intervals (Abouelhoda et al., 2004).
"""

from dataclasses import dataclass

import numpy as np

from tillstats.llm.arrays.ranges import lengths_to_bounds, expand_ranges


@dataclass(frozen=True)
class Subtree:
    """A suffix subtree where ``common[i]`` is the LCP length of leaves ``i - 1`` and ``i``, or 0 for the first leaf."""

    common: np.ndarray

    def internal_nodes(
        self, min_depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the depth, first leaf and leaf count of each branching node with a depth of at least ``min_depth``.

        Each node is a right-maximal repeat: extending it would lose an occurrence.
        """
        nodes = [np.zeros((3, 0), np.int64)]
        for depth in np.unique(self.common[self.common >= min_depth]):
            starts = np.flatnonzero(self.common < depth)
            is_branching = np.logical_or.reduceat(self.common == depth, starts)
            sizes = np.diff(starts, append=len(self.common))
            nodes.append(
                np.stack([np.full_like(starts, depth), starts, sizes])[:, is_branching]
            )
        return tuple(np.concatenate(nodes, axis=1))

    def earlier_match(self, order_keys: np.ndarray, min_depth: int) -> np.ndarray:
        """Return each leaf's longest match length with a leaf of smaller order key, or 0 if below ``min_depth``."""
        depths, starts, sizes = self.internal_nodes(min_depth)
        leaves = expand_ranges(starts, sizes)
        match_lens = np.zeros(len(order_keys), np.int64)
        has_earlier = order_keys[leaves] > np.repeat(
            np.minimum.reduceat(order_keys[leaves], lengths_to_bounds(sizes)[:-1]),
            sizes,
        )
        np.maximum.at(
            match_lens, leaves[has_earlier], np.repeat(depths, sizes)[has_earlier]
        )
        return match_lens

    def at_edge(self, depth: int) -> np.ndarray:
        """Return a mask of the leaves that may share their first ``depth`` symbols with suffixes outside this range."""
        interval_ids = np.cumsum(self.common < depth)
        return (interval_ids == 1) | (interval_ids == interval_ids[-1])
