"""Nest each post's human comments inside it, in breadth-first order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from threadflow.functions.comments import BOT_MARKER, is_human
from threadflow.operators.trees import (
    LINK_COLUMNS,
    number_kept_nodes,
    assign_thread_positions,
)
from threadflow.plans.comments import FETCH_KEY, drop_placeholders
from threadflow.schemas import COMMENT_SCHEMA
from threadflow.workspace import materialize, stage

THREAD_KEY = ("post_id",)
PAGE_SIZE = 100
# A nested thread is a single value in a single task, and is copied several times when written.
MAX_THREAD_BYTES = 256 << 20
COMMENT_OVERHEAD_BYTES = 64


class ThreadTooLargeError(ValueError):
    """Raised when a post's comments exceed the size limit for one record."""


def stage_tree_nodes(comments: DataFrame, *columns: str) -> DataFrame:
    """Materialize the tree links and ``columns`` of non-placeholder comments for the tree operators."""
    return materialize(drop_placeholders(comments).select(*LINK_COLUMNS, *columns))


def order_human_comments(
    comments: DataFrame,
    thread_key: Sequence[str] = THREAD_KEY,
    bot_marker: str = BOT_MARKER,
) -> DataFrame:
    """Return the reachable human comments, with their ``ordinal`` in the full tree.

    The tree is ordered before authors are filtered, so replies to bots and deleted accounts are kept.
    """
    positions = assign_thread_positions(
        stage_tree_nodes(comments, *thread_key), thread_key
    )
    # A comment has one post, so the join key omits post_id to reuse the partitioning by comment_id.
    join_key = [name for name in (*thread_key, "comment_id") if name != "post_id"]
    reachable = materialize(
        positions.filter("ordinal IS NOT NULL").select(*join_key, "ordinal")
    )
    return comments.filter(is_human("author", bot_marker)).join(
        reachable.hint("merge"), join_key
    )


def number_human_comments(
    comments: DataFrame,
    thread_key: Sequence[str],
    bot_marker: str,
    contents: DataFrame | None = None,
) -> DataFrame:
    """Number human comments consecutively from 1 and stage the result.

    The order matches ``order_human_comments``. If ``contents`` (one row per fetch) is given,
    ``comments`` needs no body, score or creation time. Those columns are joined last, for the
    retained comments only.
    """
    flagged = drop_placeholders(comments).withColumn(
        "is_kept", is_human("author", bot_marker)
    )
    passthrough_cols = COMMENT_SCHEMA.names if contents is None else ["fetched_at"]
    nodes = stage(
        flagged.select(*thread_key, *LINK_COLUMNS, *passthrough_cols, "is_kept")
    )
    numbered = nodes.join(
        number_kept_nodes(nodes, thread_key).hint("merge"), [*thread_key, "comment_id"]
    )
    if contents is not None:
        numbered = numbered.join(contents.hint("merge"), list(FETCH_KEY))
    return stage(numbered.select(*thread_key, "ordinal", *COMMENT_SCHEMA.names))


def estimate_comment_bytes() -> Column:
    """Estimate how many bytes a comment adds to its post's nested record."""
    return zeroifnull(octet_length("body")) + COMMENT_OVERHEAD_BYTES


def validate_thread_sizes(threads: DataFrame) -> None:
    """Raise if any post's ``size``, a sum of ``estimate_comment_bytes``, is too large for one record."""
    oversized = threads.select("post_id", "size").filter(col("size") > MAX_THREAD_BYTES)
    if largest := oversized.orderBy(desc("size")).take(10):
        details = ", ".join(
            f"post {row.post_id} has {row.size} bytes of comments" for row in largest
        )
        raise ThreadTooLargeError(
            f"{details}; a record holds {MAX_THREAD_BYTES}, so store them in pages"
        )


def nest_comments(
    ordered_comments: DataFrame, group_cols: Sequence[str] = THREAD_KEY
) -> DataFrame:
    """Return one row per group, with ``n_comments`` and a ``comments`` array sorted by ordinal.

    Each row must fit in a task's memory. Use ``paginate_comments`` for threads that may not.
    """
    entry = struct("ordinal", struct(*COMMENT_SCHEMA.names).alias("comment"))
    sorted_array = sort_array(collect_list(entry))["comment"].alias("comments")
    return ordered_comments.groupBy(*group_cols).agg(
        expr("int(count(*)) AS n_comments"), sorted_array
    )


def paginate_comments(
    ordered_comments: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one row per post and 1-based ``page``, each covering ``page_size`` tree positions."""
    page = expr(f"int((ordinal - 1) DIV {page_size:d}) + 1")
    return nest_comments(
        ordered_comments.withColumn("page", page), [*THREAD_KEY, "page"]
    )


def attach_comments(
    posts: DataFrame,
    ordered_comments: DataFrame,
    thread_key: Sequence[str] = THREAD_KEY,
) -> DataFrame:
    """Add ``n_comments`` and a ``comments`` array to each post, empty if it has no comments."""
    nested = nest_comments(ordered_comments, thread_key)
    return posts.join(nested, list(thread_key), "left").withColumns(
        {
            "n_comments": zeroifnull("n_comments"),
            "comments": coalesce("comments", array()),
        }
    )
