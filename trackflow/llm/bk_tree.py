"""A forest of BK-trees over 64-bit fingerprints, stored in three flat arrays and built and searched level by level."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from trackflow.llm.corpus import concat_ranges, run_starts

_NUM_DISTANCES = 65
# Maximum number of (query, node) pairs a search holds in memory at once.
_MAX_FRONTIER_SIZE = 1 << 21


class BKForest(NamedTuple):
    """One BK-tree per shard. Nodes are stored in breadth-first order, starting with the roots sorted by shard.

    ``edges`` encodes each non-root node as ``65 * parent + Hamming distance to the parent``. It is sorted,
    so a node's children within a distance range form a contiguous slice.
    """

    shards: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, shards: np.ndarray, fingerprints: np.ndarray) -> "BKForest":
        """Build the forest. The first fingerprint to reach an empty slot becomes a node; the rest form its subtree."""
        pending, slots = np.arange(len(shards)), shards
        nodes, edges, num_inserted = [], [], 0
        while len(pending):
            order = np.argsort(slots, kind="stable")
            pending, slots = pending[order], slots[order]
            is_first_in_slot = run_starts(slots)
            nodes.append(pending[is_first_in_slot])
            edges.append(slots[is_first_in_slot] if num_inserted else slots[:0])
            parents = (np.cumsum(is_first_in_slot) - 1)[~is_first_in_slot]
            pending = pending[~is_first_in_slot]
            distances = _hamming_distance(
                fingerprints[pending], fingerprints[nodes[-1][parents]]
            )
            slots = (num_inserted + parents) * _NUM_DISTANCES + distances
            num_inserted += len(nodes[-1])
        order = np.concatenate(nodes)
        return cls(shards[order], fingerprints[order], np.concatenate(edges))

    def search(
        self, shards: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Search each query's shard, yielding (query indices, node indices, distances) for all visited nodes.

        By the triangle inequality, a subtree can contain a match only if its edge distance is within ``radius`` of
        the query's distance to the parent, so all other subtrees are pruned.
        """
        num_roots = len(self.shards) - len(self.edges)
        root_indices = np.minimum(
            np.searchsorted(self.shards[:num_roots], shards), num_roots - 1
        )
        queries_with_tree = np.flatnonzero(self.shards[root_indices] == shards)
        batch_size = max(
            1, _MAX_FRONTIER_SIZE // np.unique_counts(self.shards).counts.max()
        )
        for start in range(0, len(queries_with_tree), batch_size):
            queries = queries_with_tree[start : start + batch_size]
            nodes = root_indices[queries]
            while len(queries):
                distances = _hamming_distance(
                    fingerprints[queries], self.fingerprints[nodes]
                )
                yield queries, nodes, distances
                min_distances = np.maximum(distances - radius, 0)
                max_distances = np.minimum(distances + radius, _NUM_DISTANCES - 1)
                child_offsets = np.searchsorted(
                    self.edges, nodes * _NUM_DISTANCES + min_distances
                )
                child_counts = (
                    np.searchsorted(
                        self.edges, nodes * _NUM_DISTANCES + max_distances, "right"
                    )
                    - child_offsets
                )
                queries = np.repeat(queries, child_counts)
                nodes = num_roots + concat_ranges(child_offsets, child_counts)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
