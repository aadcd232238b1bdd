"""Test in-task and join-based reply tree traversal against a reference breadth-first search."""

import random
from collections import defaultdict, deque
from itertools import groupby

import pytest

from tests.support import assert_rows_equal, create_df
from threadflow.operators.trees import (
    number_kept_nodes,
    assign_thread_positions,
    compute_subtree_totals,
)

NODES_SCHEMA = (
    "post_id long, comment_id long, parent_id long, sibling_pos int, score int"
)


def make_forest() -> list[tuple]:
    """Build a wide tree, a deep tree with parallel branches, a star, orphans and cycles."""
    rng = random.Random(5)
    ids = iter(rng.sample(range(2**62, 2**62 + 5_000), 5_000))
    edges = []

    def add_node(post_id: int, parent_id: int | None) -> int:
        edges.append((post_id, next(ids), parent_id))
        return edges[-1][1]

    candidate_parents = [None]
    for _ in range(150):
        candidate_parents.append(add_node(1, rng.choice(candidate_parents)))
    leaves = [None] * 3
    for _ in range(140):
        leaves = [
            add_node(2, leaf if rng.random() < 0.97 else leaves[0]) for leaf in leaves
        ]
    star_root = add_node(3, None)
    for _ in range(60):
        add_node(3, star_root)
    add_node(4, add_node(4, None))
    add_node(4, star_root)
    add_node(1, add_node(1, 0))
    edges += [
        (1, 1, 2),
        (1, 2, 3),
        (1, 3, 1),
        (1, 4, 3),
        (2, 5, 5),
        (5, 6, 6),
        (6, 0, None),
    ]
    scores = [None, -3, 1, 2**31 - 1]
    return [(*edge, rng.randint(-1, 2), rng.choice(scores)) for edge in edges]


def traverse_forest(nodes: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected thread positions and subtree totals using breadth-first search."""
    children = defaultdict(list)
    for post_id, comment_id, parent_id, _, _ in sorted(
        nodes, key=lambda n: (n[3], n[1])
    ):
        children[post_id, parent_id].append(comment_id)
    scores = {node[1]: node[4] or 0 for node in nodes}
    positions = {node[:2]: (None, None, None) for node in nodes}
    totals = {}
    for post_id in {node[0] for node in nodes}:
        queue = deque((root_id, 0, root_id) for root_id in children[post_id, None])
        visited = []
        while queue:
            node, depth, root = queue.popleft()
            visited.append(node)
            positions[post_id, node] = (depth, root, len(visited))
            queue.extend((child, depth + 1, root) for child in children[post_id, node])
        for node in reversed(visited):
            child_totals = [totals[post_id, child] for child in children[post_id, node]]
            totals[post_id, node] = (
                len(child_totals),
                sum(child[1] + 1 for child in child_totals),
                max((child[2] + 1 for child in child_totals), default=0),
                scores[node] + sum(child[3] for child in child_totals),
            )
    return tuple(
        [key + value for key, value in result.items()] for result in (positions, totals)
    )


@pytest.mark.parametrize(
    "max_in_task", [10_000, 430, 20], ids=["one bundle", "bundles", "joins"]
)
def test_tree_operators_match_reference_bfs(spark, max_in_task):
    nodes = make_forest()
    positions, totals = traverse_forest(nodes)
    assert max(position[2] or 0 for position in positions) > 128
    assert_rows_equal(
        assign_thread_positions(
            create_df(spark, nodes, NODES_SCHEMA), max_in_task=max_in_task
        ),
        positions,
    )
    assert_rows_equal(
        compute_subtree_totals(
            create_df(spark, nodes, NODES_SCHEMA), max_in_task=max_in_task
        ),
        totals,
    )
    kept_nodes = sorted(
        (post_id, pos, node)
        for post_id, node, _, _, pos in positions
        if pos and node % 3
    )
    expected_ranks = [
        (post_id, node, rank)
        for _, thread in groupby(kept_nodes, key=lambda row: row[0])
        for rank, (post_id, _, node) in enumerate(thread, 1)
    ]
    flagged_df = create_df(spark, nodes, NODES_SCHEMA).selectExpr(
        "*", "comment_id % 3 > 0 AS is_kept"
    )
    assert_rows_equal(
        number_kept_nodes(flagged_df, max_in_task=max_in_task), expected_ranks
    )


@pytest.mark.parametrize("max_in_task", [10, 1])
def test_thread_without_root_has_null_positions(spark, max_in_task):
    cycle_df = create_df(spark, [(1, 1, 2, 0, 1), (1, 2, 1, 0, 1)], NODES_SCHEMA)
    expected = [(1, 1, None, None, None), (1, 2, None, None, None)]
    assert_rows_equal(
        assign_thread_positions(cycle_df, max_in_task=max_in_task), expected
    )
    assert_rows_equal(compute_subtree_totals(cycle_df, max_in_task=max_in_task), [])
