"""Deduplicate fetched comments to their latest version and clean them for analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from threadflow.functions.comments import (
    BOT_MARKER,
    NOTICE_PREFIXES,
    is_bot,
    is_notice,
    is_placeholder,
)
from threadflow.functions.text import strip_links
from threadflow.functions.times import epoch_to_timestamp
from threadflow.operators.joins import skew_join
from threadflow.operators.ranking import get_latest_rows
from threadflow.workspace import materialize

FETCH_KEY = ("comment_id", "fetched_at")


def get_latest_comments(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each node in the comment tree."""
    return get_latest_rows(fetches, ["comment_id"], "fetched_at")


def drop_placeholders(comments: DataFrame) -> DataFrame:
    """Filter out the "load more" placeholder nodes."""
    return comments.filter(~is_placeholder(col("kind")))


def cleaning_outcome(
    bot_marker: str = BOT_MARKER, notice_prefixes: Sequence[str] = NOTICE_PREFIXES
) -> Column:
    """Return the name of the first cleaning rule that drops a comment, or 'kept'."""
    return (
        when(is_placeholder(col("kind")), "placeholder")
        .when(isnull("author"), "no_author")
        .when(is_bot("author", bot_marker), "bot")
        .when(isnull("body"), "no_body")
        .when(is_notice(col("body"), notice_prefixes), "notice")
        .otherwise("kept")
    )


def get_valid_comments(fetches: DataFrame) -> DataFrame:
    """Return the current comments that pass every cleaning rule, without stripping links."""
    return get_latest_comments(fetches).filter(cleaning_outcome() == "kept")


def clean_comments(fetches: DataFrame) -> DataFrame:
    """Return one row per valid comment, with a link-free ``body`` and a ``created`` timestamp."""
    return get_valid_comments(fetches).select(
        "comment_id",
        "post_id",
        "parent_id",
        "community",
        "author",
        strip_links("body").alias("body"),
        "score",
        epoch_to_timestamp(col("created_utc")).alias("created"),
    )


def join_parent_comments(comments: DataFrame, *columns: str) -> DataFrame:
    """Join each reply to its parent comment in the same post, selecting ``columns`` from both.

    The parent's columns are prefixed with ``parent_``.
    """
    projected = materialize(
        comments.select("comment_id", "post_id", "parent_id", *columns)
    )
    parents = projected.selectExpr(
        "post_id",
        "comment_id AS parent_id",
        *(f"{name} AS parent_{name}" for name in columns),
    )
    return skew_join(
        projected.filter("parent_id != comment_id"), parents, ["post_id", "parent_id"]
    )
