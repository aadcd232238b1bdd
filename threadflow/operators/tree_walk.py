"""Vectorized level-order traversal of a batch of small reply trees within one task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


class _Forest:
    """Nodes sorted by thread and sibling order, with row indices for parents and levels."""

    def __init__(self, nodes: pa.Table, thread: Sequence[str]):
        sort_cols = [*thread, "sibling_pos", "comment_id"]
        self.nodes = nodes.sort_by([(name, "ascending") for name in sort_cols])
        self.size = len(nodes)
        self.ids = self.nodes["comment_id"].to_numpy()
        is_new_thread = np.zeros(self.size, dtype=bool)
        for name in thread:
            values = self.nodes[name].to_numpy()
            is_new_thread[1:] |= values[1:] != values[:-1]
        self.thread = np.cumsum(is_new_thread)
        is_root = self.nodes["parent_id"].is_null().to_numpy()
        self.parent = np.where(is_root, -1, self._parent_rows())
        self.n_children = np.bincount(
            self.parent[self.parent >= 0], minlength=self.size
        )
        self.levels = self._levels(np.flatnonzero(is_root))

    def _parent_rows(self) -> np.ndarray:
        """Return the row index of each node's parent in the same thread, or -1 if missing."""
        parent_ids = self.nodes["parent_id"].fill_null(0).to_numpy()
        unique_ids, codes = np.unique(
            np.concatenate([self.ids, parent_ids]), return_inverse=True
        )
        node_keys, parent_keys = codes.reshape(2, self.size) + self.thread * len(
            unique_ids
        )
        key_order = np.argsort(node_keys)
        candidates = key_order[
            np.searchsorted(node_keys[key_order], parent_keys).clip(max=self.size - 1)
        ]
        return np.where(node_keys[candidates] == parent_keys, candidates, -1)

    def _levels(self, frontier: np.ndarray) -> list[np.ndarray]:
        """Return the row indices at each depth, in parent order and then sibling order."""
        parent_order = np.argsort(self.parent, kind="stable")
        first_child = np.searchsorted(self.parent[parent_order], np.arange(self.size))
        levels = []
        while len(frontier):
            levels.append(frontier)
            child_counts = self.n_children[frontier]
            end_offsets = child_counts.cumsum()
            shift = (first_child[frontier] - (end_offsets - child_counts)).repeat(
                child_counts
            )
            frontier = parent_order[shift + np.arange(end_offsets[-1])]
        return levels

    def ordinals(self, mask: np.ndarray | None = None) -> np.ndarray:
        """Return breadth-first ordinals per thread, or 0 if unreachable or excluded by ``mask``."""
        visited = np.concatenate([np.empty(0, dtype=np.int64), *self.levels])
        if mask is not None:
            visited = visited[mask[visited]]
        visited = visited[np.argsort(self.thread[visited], kind="stable")]
        thread_ids = self.thread[visited]
        ordinal = np.zeros(self.size, dtype=np.int32)
        ordinal[visited] = (
            np.arange(len(visited)) - np.searchsorted(thread_ids, thread_ids) + 1
        )
        return ordinal


def places(nodes: pa.Table, thread: Sequence[str]) -> pa.Table:
    """Compute each node's depth, root and breadth-first ordinal, or nulls if it is unreachable."""
    forest = _Forest(nodes, thread)
    depth = np.full(forest.size, -1, dtype=np.int32)
    root_ids = forest.ids.copy()
    for level_index, level in enumerate(forest.levels):
        depth[level] = level_index
        if level_index:
            root_ids[level] = root_ids[forest.parent[level]]

    result = forest.nodes.select([*thread, "comment_id"])
    for name, values in {
        "depth": depth,
        "root_id": root_ids,
        "ordinal": forest.ordinals(),
    }.items():
        result = result.append_column(name, pa.array(values, mask=depth < 0))
    return result


def kept_ordinals(nodes: pa.Table, thread: Sequence[str]) -> pa.Table:
    """Number the reachable nodes flagged ``is_kept`` in breadth-first order within each thread."""
    forest = _Forest(nodes, thread)
    ordinal = forest.ordinals(forest.nodes["is_kept"].fill_null(False).to_numpy())
    result = forest.nodes.select([*thread, "comment_id"])
    return result.append_column("ordinal", pa.array(ordinal)).filter(ordinal > 0)


def subtrees(nodes: pa.Table, thread: Sequence[str]) -> pa.Table:
    """Compute the size, height and total score of each reachable node's subtree."""
    forest = _Forest(nodes, thread)
    n_descendants = np.zeros(forest.size, dtype=np.int64)
    height = np.zeros(forest.size, dtype=np.int32)
    subtree_score = forest.nodes["score"].fill_null(0).to_numpy().astype(np.int64)
    for level in reversed(forest.levels[1:]):
        parents = forest.parent[level]
        np.add.at(n_descendants, parents, n_descendants[level] + 1)
        np.add.at(subtree_score, parents, subtree_score[level])
        np.maximum.at(height, parents, height[level] + 1)

    result = forest.nodes.select([*thread, "comment_id"])
    for name, values in {
        "n_children": forest.n_children,
        "n_descendants": n_descendants,
        "height": height,
        "subtree_score": subtree_score,
    }.items():
        result = result.append_column(name, pa.array(values))
    return result.take(np.concatenate([np.empty(0, dtype=np.int64), *forest.levels]))
