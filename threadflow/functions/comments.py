"""Predicates for individual comments and transformations for a post's comment array."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, isnotnull, lit, lower, struct, transform

from threadflow.functions.text import (
    ASCII_WORD_PATTERN,
    LINK_PATTERN,
    strip_links,
    tokenize,
)

PLACEHOLDER_KIND = "more"
BOT_MARKER = "bot"
# Prefix of the moderator's welcome notice, including its leading newline.
NOTICE_PREFIXES = ("\nWelcome to r/Morocco!",)


def is_placeholder(kind: Column) -> Column:
    """Check whether a comment tree node is a placeholder for replies that were not loaded."""
    return kind == PLACEHOLDER_KIND


def is_bot(author: Column | str, marker: str = BOT_MARKER) -> Column:
    """Check whether the author name contains ``marker``, ignoring case; null if deleted."""
    return lower(author).contains(marker.lower())


def is_human(author: Column | str, marker: str = BOT_MARKER) -> Column:
    """Check whether the author is neither deleted nor named like a bot."""
    return isnotnull(author) & ~is_bot(author, marker)


def is_notice(body: Column, prefixes: Sequence[str] = NOTICE_PREFIXES) -> Column:
    """Check whether a body starts with any of the notice prefixes (exact match)."""
    if not prefixes:
        return lit(False)
    return reduce(or_, (body.startswith(prefix) for prefix in prefixes))


def has_content(body: Column, prefixes: Sequence[str] = NOTICE_PREFIXES) -> Column:
    """Check whether a body is neither null nor a moderator notice."""
    return isnotnull(body) & ~is_notice(body, prefixes)


def drop_notices(
    comments: Column | str, prefixes: Sequence[str] = NOTICE_PREFIXES
) -> Column:
    """Remove moderator notices and comments with a null body from a comment array."""
    return F.filter(comments, lambda comment: has_content(comment["body"], prefixes))


def strip_comment_links(comments: Column | str, pattern: str = LINK_PATTERN) -> Column:
    """Remove links from each body in a comment array."""
    return transform(
        comments,
        lambda comment: comment.withField(
            "body", strip_links(comment["body"], pattern)
        ),
    )


def tokenize_comments(
    comments: Column | str, pattern: str = ASCII_WORD_PATTERN
) -> Column:
    """Map each comment to a (score, created_utc, body, tokens) struct with a lowercased body.

    Links are stripped after lowercasing so that uppercase links do not produce tokens.
    """

    def tokenize_comment(comment: Column) -> Column:
        body = lower(comment["body"])
        return struct(
            comment["score"].alias("score"),
            comment["created_utc"].alias("created_utc"),
            body.alias("body"),
            tokenize(strip_links(body), pattern).alias("tokens"),
        )

    return transform(comments, tokenize_comment)


def concat_comment_bodies(comments: Column) -> Column:
    """Concatenate comment bodies with newlines, treating null bodies as empty strings."""
    return array_join(comments["body"], "\n", "")
