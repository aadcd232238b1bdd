"""Traversal order and subtree metrics for reply trees of any size and depth.

Nodes have the columns ``comment_id``, ``parent_id`` and ``sibling_pos``, plus the thread key
columns. Thread sizes are computed first. Threads that fit in one task are traversed there after
a single shuffle; larger ones are distributed across the cluster. The input is read more than
once, so it should be cheap to recompute.
"""

from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadflow.operators import tree_jumps, tree_walk
from threadflow.operators.ordered import number_rows
from threadflow.schemas import INT, LONG, build_schema
from threadflow.workspace import stage

# A node is a few integers, so the largest thread handled by one task is about 30 MB of input.
MAX_NODES_IN_TASK = 1_000_000
NODES_PER_BATCH = 30_000
LINK_COLUMNS = ("comment_id", "parent_id", "sibling_pos")

# Pickle the traversal module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_walk)


def assign_thread_positions(
    nodes: DataFrame,
    thread: Sequence[str] = ("post_id",),
    max_in_task: int = MAX_NODES_IN_TASK,
) -> DataFrame:
    """Assign each node its ``depth``, ``root_id`` and 1-based breadth-first ``ordinal``.

    Each level is ordered by parent ordinal, then sibling_pos, then comment_id. All three columns
    are null for nodes that are unreachable from the top level of their thread.
    """
    return _dispatch_by_thread_size(
        nodes.select(*thread, *LINK_COLUMNS),
        thread,
        max_in_task,
        build_schema(depth=INT, root_id=LONG, ordinal=INT),
        tree_walk.places,
        tree_jumps.places,
    )


def number_kept_nodes(
    nodes: DataFrame,
    thread: Sequence[str] = ("post_id",),
    max_in_task: int = MAX_NODES_IN_TASK,
) -> DataFrame:
    """Number reachable nodes flagged ``is_kept`` from 1, in the full tree's breadth-first order."""

    def number_large_threads(
        large_nodes: DataFrame, thread: Sequence[str]
    ) -> DataFrame:
        key_cols = [*thread, "comment_id"]
        positions = tree_jumps.places(large_nodes.drop("is_kept"), thread).where(
            "ordinal IS NOT NULL"
        )
        kept_positions = stage(
            positions.join(large_nodes.where("is_kept"), key_cols, "left_semi")
        )
        numbered = number_rows(kept_positions, thread, ["ordinal"], "number")
        return numbered.selectExpr(*key_cols, "int(number) AS ordinal")

    return _dispatch_by_thread_size(
        nodes.select(*thread, *LINK_COLUMNS, "is_kept"),
        thread,
        max_in_task,
        build_schema(ordinal=INT),
        tree_walk.kept_ordinals,
        number_large_threads,
    )


def compute_subtree_totals(
    nodes: DataFrame,
    thread: Sequence[str] = ("post_id",),
    max_in_task: int = MAX_NODES_IN_TASK,
) -> DataFrame:
    """Compute reply counts, height and total ``score`` for each reachable node's subtree."""
    return _dispatch_by_thread_size(
        nodes.select(*thread, *LINK_COLUMNS, "score"),
        thread,
        max_in_task,
        build_schema(
            n_children=LONG, n_descendants=LONG, height=INT, subtree_score=LONG
        ),
        tree_walk.subtrees,
        tree_jumps.subtrees,
    )


def _dispatch_by_thread_size(
    nodes: DataFrame,
    thread: Sequence[str],
    max_in_task: int,
    added_fields: StructType,
    local_func: Callable,
    distributed_func: Callable,
) -> DataFrame:
    thread = list(thread)
    thread_sizes = nodes.groupBy(*thread).count()
    n_nodes, max_size = (
        size or 0 for size in thread_sizes.agg(F.sum("count"), F.max("count")).first()
    )
    n_batches = n_nodes // min(NODES_PER_BATCH, max_in_task) + 1
    schema = build_schema(nodes.select(*thread, "comment_id").schema, added_fields)
    arrow_schema = to_arrow_schema(schema)

    def traverse_small_threads(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("bundle", pmod(xxhash64(*thread), lit(n_batches)))
            .groupBy("bundle")
            .applyInArrow(
                lambda batch: local_func(batch, thread).cast(arrow_schema), schema
            )
        )

    if max_size <= max_in_task:
        return traverse_small_threads(nodes)
    large_threads = stage(
        thread_sizes.where(col("count") > max_in_task).select(*thread)
    )
    large_results = distributed_func(
        stage(nodes.join(large_threads, thread, "left_semi")), thread
    )
    return traverse_small_threads(
        nodes.join(large_threads, thread, "left_anti")
    ).unionByName(large_results)
