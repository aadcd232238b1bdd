"""Extract post listings with nested comments from raw post and comment rows.

Posts are ranked on a narrow projection. Text columns are joined back only for the listed posts,
so the bulk of the archive is scanned but never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from threadflow.functions.comments import BOT_MARKER
from threadflow.operators.joins import fanout_join, filter_by_key_ranges, skew_join
from threadflow.operators.ordered import scan_in_order
from threadflow.operators.ranking import deduplicate_by_key
from threadflow.plans.comments import FETCH_KEY, get_latest_comments
from threadflow.plans.posts import (
    HOT_RANK_METRIC,
    LISTING_SIZE,
    POLL_KEY,
    SNAPSHOT_KEY,
    deduplicate_snapshots,
    get_latest_posts,
    rank_posts,
)
from threadflow.plans.threads import (
    THREAD_KEY,
    attach_comments,
    estimate_comment_bytes,
    number_human_comments,
    validate_thread_sizes,
)
from threadflow.schemas import COMMENT_SCHEMA
from threadflow.workspace import stage


@dataclass(frozen=True)
class ExtractSettings:
    """Listing options: communities (None for all), size, hot ranking metric and bot marker."""

    communities: Sequence[str] | None = None
    listing_size: int = LISTING_SIZE
    heat: str = HOT_RANK_METRIC
    bot_marker: str = BOT_MARKER


@dataclass(frozen=True)
class Listings:
    """Listed posts and their retained comment rows, with a 1-based ``ordinal`` per ``thread``."""

    posts: DataFrame
    comments: DataFrame
    thread: Sequence[str]

    def nested(self) -> DataFrame:
        """Return one row per listed post, with its comments as an array."""
        validate_thread_sizes(
            self.comments.groupBy(*self.thread).agg(
                F.sum(estimate_comment_bytes()).alias("size")
            )
        )
        return attach_comments(self.posts, self.comments, self.thread)

    def flat(self) -> DataFrame:
        """Return one row per listed post and ``comment``; posts with none get a row with ordinal 0."""
        comments = self.comments.select(
            *self.thread, "ordinal", struct(*COMMENT_SCHEMA.names).alias("comment")
        )
        posts_without_comments = self.posts.join(
            comments.filter("ordinal = 1"), list(self.thread), "left_anti"
        )
        return skew_join(comments, self.posts, self.thread).unionByName(
            posts_without_comments.withColumn("ordinal", lit(0)),
            allowMissingColumns=True,
        )


def build_current_listings(
    posts: DataFrame, fetches: DataFrame, settings: ExtractSettings = ExtractSettings()
) -> Listings:
    """Build each community's new and hot listings from the latest state of posts and comments."""
    entries = _build_listing_entries(
        _get_latest_community_posts(posts, settings), ["community"], settings
    )
    comment_ids = _get_listed_comment_ids(entries, fetches)
    comments = get_latest_comments(fetches.join(comment_ids, "comment_id", "left_semi"))
    listed_posts = _get_listed_posts(entries, _filter_by_communities(posts, settings))
    return Listings(
        listed_posts,
        number_human_comments(comments, THREAD_KEY, settings.bot_marker),
        THREAD_KEY,
    )


def _get_latest_community_posts(
    posts: DataFrame, settings: ExtractSettings
) -> DataFrame:
    """Return the latest row of each post ever seen in a selected community, even if it has moved."""
    if settings.communities is None:
        return get_latest_posts(posts)
    post_ids = stage(
        _filter_by_communities(posts, settings).select("post_id").distinct()
    )
    return get_latest_posts(posts.join(post_ids, "post_id", "left_semi"))


def _filter_by_communities(posts: DataFrame, settings: ExtractSettings) -> DataFrame:
    if settings.communities is None:
        return posts
    return posts.filter(col("community").isin(list(settings.communities)))


def build_listings_per_poll(
    polls: DataFrame, fetches: DataFrame, settings: ExtractSettings = ExtractSettings()
) -> Listings:
    """Build the new and hot listings for every poll, with comments as of the poll time.

    Polls list recent posts, so id range filters prune the files that hold older comments.
    Comment versions are joined to polls and ordered without their text columns.
    """
    entries = _build_listing_entries(deduplicate_snapshots(polls), POLL_KEY, settings)
    comment_ids = _get_listed_comment_ids(
        entries, filter_by_key_ranges(fetches, entries, "post_id")
    )
    history = filter_by_key_ranges(fetches, comment_ids, "comment_id").join(
        comment_ids, "comment_id", "left_semi"
    )
    metadata = deduplicate_by_key(
        history.drop(*COMMENT_SCHEMA.names, "community"), FETCH_KEY
    )
    contents = deduplicate_by_key(
        history.select(*FETCH_KEY, *COMMENT_SCHEMA.names), FETCH_KEY
    )
    versions = scan_in_order(
        metadata, ["comment_id"], ["fetched_at"], neighbours=["fetched_at"]
    )
    versions_as_of_poll = (
        fanout_join(
            versions, entries.select(*SNAPSHOT_KEY).distinct(), "post_id", "comment_id"
        )
        .filter(
            "fetched_at <= polled_at AND (following.fetched_at <= polled_at) IS NOT TRUE"
        )
        .drop("previous", "following")
    )
    listed_posts = _get_listed_posts(entries, polls)
    comments = number_human_comments(
        versions_as_of_poll, SNAPSHOT_KEY, settings.bot_marker, contents
    )
    return Listings(listed_posts, comments, SNAPSHOT_KEY)


def _build_listing_entries(
    posts: DataFrame, group_cols: Sequence[str], settings: ExtractSettings
) -> DataFrame:
    ranked_posts = rank_posts(
        _filter_by_communities(posts, settings),
        group_cols,
        settings.listing_size,
        settings.heat,
    )
    return stage(ranked_posts.select(*SNAPSHOT_KEY, "category", "place"))


def _get_listed_posts(entries: DataFrame, posts: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        posts.join(entries, list(SNAPSHOT_KEY)), [*SNAPSHOT_KEY, "category"]
    ).select(
        *POLL_KEY,
        "category",
        "place",
        "post_id",
        "title",
        "score",
        "url",
        "created_utc",
        col("selftext").alias("post_body"),
    )


def _get_listed_comment_ids(entries: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the ids of comments ever fetched under a listed post.

    Callers need every fetch of these ids, since a fetch may move a comment to another post.
    """
    return stage(
        fetches.join(entries, "post_id", "left_semi").select("comment_id").distinct()
    )
