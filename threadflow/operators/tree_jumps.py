"""Join-based pointer jumping for reply trees that are too large for one task.

Every node keeps a pointer to an ancestor. Each iteration doubles the pointer's distance, so a
tree of depth d takes about log2(d) iterations. Resolved nodes leave the active set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from threadflow.operators.joins import skew_join
from threadflow.operators.ordered import number_rows
from threadflow.workspace import stage

MAX_PATH_LENGTH = 32


def _resolve_ancestor_paths(nodes: DataFrame, thread: Sequence[str]) -> DataFrame:
    """Return reachable nodes with depth, root_id and a ``path`` that orders each level.

    A path lists the sibling order of a node's ancestors from the root down. Long paths are
    replaced with their rank, which preserves sort order and keeps rows small in deep chains.
    """
    state = nodes.selectExpr(
        *thread,
        "comment_id",
        "parent_id AS ancestor",
        "0 AS depth",
        "comment_id AS root_id",
        "array(CAST(sibling_pos AS BIGINT), comment_id) AS path",
    )
    resolved = state.filter("ancestor IS NULL")
    path_length = 2
    # If an iteration resolves no nodes, the rest lead to cycles or missing parents.
    while all(
        state.selectExpr("any(ancestor IS NULL)", "any(ancestor IS NOT NULL)").first()
    ):
        unresolved = state.filter("ancestor IS NOT NULL")
        if path_length >= MAX_PATH_LENGTH:
            ranked = number_rows(unresolved, thread, ["path"], "rank")
            unresolved = stage(ranked.withColumn("path", array("rank")).drop("rank"))
            path_length = 1
        ancestors = unresolved.unionByName(resolved).selectExpr(
            *thread,
            "comment_id AS ancestor",
            "struct(ancestor, depth, root_id, path) AS above",
        )
        state = stage(
            skew_join(unresolved, ancestors, [*thread, "ancestor"]).selectExpr(
                *thread,
                "comment_id",
                "above.ancestor",
                "depth + above.depth + 1 AS depth",
                "above.root_id",
                "concat(above.path, path) AS path",
            )
        )
        resolved = resolved.unionByName(state.filter("ancestor IS NULL"))
        path_length *= 2
    return resolved.drop("ancestor")


def places(nodes: DataFrame, thread: Sequence[str]) -> DataFrame:
    """Compute each node's depth, root and breadth-first ordinal, or nulls if it is unreachable."""
    key_cols = [*thread, "comment_id"]
    numbered = number_rows(
        _resolve_ancestor_paths(nodes, thread), thread, ["depth", "path"], "ordinal"
    )
    positions = numbered.selectExpr(
        *key_cols, "depth", "root_id", "CAST(ordinal AS INT)"
    )
    return nodes.select(*key_cols).join(positions, key_cols, "left")


def subtrees(nodes: DataFrame, thread: Sequence[str]) -> DataFrame:
    """Compute the size, height and total score of each reachable node's subtree.

    Each node holds totals for ``jump_distance`` levels, starting with its own. Propagating them
    to the ancestor ``jump_distance`` levels up doubles the number of levels that ancestor covers.
    """
    key_cols = [*thread, "comment_id"]
    metric_cols = ["n_children", "n_descendants", "height", "subtree_score"]
    active = stage(
        nodes.join(
            _resolve_ancestor_paths(nodes, thread), key_cols, "left_semi"
        ).selectExpr(
            *key_cols,
            "parent_id AS ancestor",
            "0L AS n_children",
            "0L AS n_descendants",
            "0 AS height",
            "CAST(coalesce(score, 0) AS BIGINT) AS subtree_score",
        )
    )
    finished = active.select(*key_cols, *metric_cols).limit(0)
    jump_distance = 1
    while not active.isEmpty():
        ancestors = active.selectExpr(
            *thread, "comment_id AS ancestor", "ancestor AS further"
        )
        next_pointers = skew_join(active, ancestors, [*thread, "ancestor"]).select(
            *key_cols, "further"
        )
        contributions = active.filter("ancestor IS NOT NULL").selectExpr(
            *thread,
            "ancestor AS comment_id",
            f"{int(jump_distance == 1)}L AS n_children",
            "n_descendants + 1 AS n_descendants",
            f"height + {jump_distance} AS height",
            "subtree_score",
        )
        state = stage(
            active.drop("ancestor")
            .unionByName(contributions)
            .unionByName(next_pointers, allowMissingColumns=True)
            .groupBy(*key_cols)
            .agg(
                F.max("further").alias("ancestor"),
                *(
                    (F.max if name == "height" else F.sum)(name).alias(name)
                    for name in metric_cols
                ),
            )
        )
        jump_distance *= 2
        is_done = expr(f"ancestor IS NULL AND height < {jump_distance - 1}")
        finished = finished.unionByName(state.filter(is_done).drop("ancestor"))
        active = state.filter(~is_done)
    return finished
