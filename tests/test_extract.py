"""Test listing and comment extraction on small, hand-written threads."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import expr

from tests.support import assert_rows_equal, create_df
from threadflow.plans.extract import (
    ExtractSettings,
    build_current_listings,
    build_listings_per_poll,
)
from threadflow.plans.posts import rank_posts
from threadflow.plans.publishing import Publisher, validate_listings
from threadflow.plans.threads import ThreadTooLargeError
from threadflow.schemas import FORUM_COMMENTS_SCHEMA, FORUM_POSTS_SCHEMA
from threadflow.sources.message_log import FolderLog


def timestamp_at(hour: int) -> datetime:
    return datetime(2025, 3, 3, hour, tzinfo=UTC)


def make_post_row(post_id, score=1, created_utc=100.0, hour=1) -> tuple:
    return (
        post_id,
        "town",
        timestamp_at(hour),
        "op",
        "title",
        "body",
        "url",
        score,
        created_utc,
    )


def make_comment_row(
    comment_id, parent=None, pos=0, author="ana", kind="comment", hour=0, post=1
) -> tuple:
    body = f"{comment_id}@{hour}"
    return (
        comment_id,
        post,
        parent,
        pos,
        kind,
        "town",
        author,
        body,
        1,
        200.0,
        timestamp_at(hour),
    )


def test_ranking_sorts_null_and_nan_last_and_breaks_ties_by_lowest_id(spark):
    posts = [
        make_post_row(1, None, math.nan),
        make_post_row(2, -5, None),
        make_post_row(3, 7),
        make_post_row(4, 7, 300.0),
    ]
    ranked_df = rank_posts(create_df(spark, posts, FORUM_POSTS_SCHEMA), size=3)
    assert_rows_equal(
        ranked_df.select("category", "place", "post_id"),
        [
            ("new", 1, 4),
            ("new", 2, 3),
            ("new", 3, 1),
            ("hot", 1, 3),
            ("hot", 2, 4),
            ("hot", 3, 2),
        ],
    )


def test_hot_listing_supports_custom_ranking_expression(spark):
    posts_df = create_df(
        spark,
        [make_post_row(1, 100, 0.0), make_post_row(2, 10, 90_000.0)],
        FORUM_POSTS_SCHEMA,
    )
    settings = ExtractSettings(
        listing_size=1, heat="log10(score) + created_utc / 45000"
    )
    listings_df = build_current_listings(
        posts_df, create_df(spark, [], FORUM_COMMENTS_SCHEMA), settings
    ).nested()
    assert_rows_equal(
        listings_df.select("category", "post_id", "comments"),
        [("new", 2, []), ("hot", 2, [])],
    )


def test_keeps_replies_to_filtered_authors_and_drops_replies_under_placeholders(spark):
    comments = [
        make_comment_row(1, pos=1),
        make_comment_row(2, author="RemindBOT"),
        make_comment_row(3, parent=1, author="AutoModerator"),
        make_comment_row(4, parent=2, pos=5),
        make_comment_row(5, parent=4, author=None),
        make_comment_row(6, parent=5),
        make_comment_row(7, author="Abbott"),
        make_comment_row(8, kind="more"),
        make_comment_row(9, parent=8),
    ]
    posts_df = create_df(spark, [make_post_row(1)], FORUM_POSTS_SCHEMA)
    listings_df = build_current_listings(
        posts_df, create_df(spark, comments, FORUM_COMMENTS_SCHEMA)
    ).nested()
    assert_rows_equal(
        listings_df.select("comments.body"), [(["1@0", "4@0", "3@0", "6@0"],)] * 2
    )


def test_rejected_post_keeps_all_comments_and_reports_correct_error_paths(
    spark, tmp_path
):
    comments = [
        make_comment_row(
            n, pos=n, author="a bot" if n in (2, 7) else "ana", post=1 + n // 6
        )
        for n in range(1, 8)
    ]
    invalid_columns = {
        "body": expr("if(comment_id IN (2, 4, 7), NULL, body)"),
        "created_utc": expr("if(comment_id IN (4, 5), double('nan'), created_utc)"),
    }
    comments_df = create_df(
        spark, [*comments, make_comment_row(8, post=3)], FORUM_COMMENTS_SCHEMA
    ).withColumns(invalid_columns)
    posts_df = create_df(
        spark,
        [make_post_row(1), make_post_row(2), make_post_row(3, None, math.inf)],
        FORUM_POSTS_SCHEMA,
    )
    publisher = Publisher(FolderLog(f"{tmp_path}/log"), str(tmp_path))
    result_df = publisher.publish_listings(
        build_current_listings(posts_df, comments_df), ["post_id"], "pass"
    )
    third_comment_paths = ["comments[2].body", "comments[2].created_utc"]
    assert_rows_equal(
        result_df.select(
            "post_id", "status", "n_comments", "problems.path", "problems.problem"
        ),
        [
            (1, "rejected", 4, third_comment_paths, ["null", "invalid"]),
            (2, "published", 1, [], []),
            (3, "rejected", 1, ["score", "created_utc"], ["null", "invalid"]),
        ]
        * 2,
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_comments")
    assert_rows_equal(
        rejected_df.select("post_id", "ordinal", "body", "problems.path"),
        [
            (1, 1, "1@0", []),
            (1, 2, "3@0", []),
            (1, 3, None, third_comment_paths),
            (1, 4, "5@0", ["comments[3].created_utc"]),
            (3, 1, "8@0", []),
        ],
    )


def test_oversized_thread_raises_with_post_id_unless_post_is_rejected(
    spark, monkeypatch
):
    monkeypatch.setattr("threadflow.plans.threads.MAX_THREAD_BYTES", 150)
    comments_df = create_df(
        spark,
        [make_comment_row(comment_id, post=7) for comment_id in range(3)],
        FORUM_COMMENTS_SCHEMA,
    )
    listings = build_current_listings(
        create_df(
            spark, [make_post_row(1), make_post_row(7, None)], FORUM_POSTS_SCHEMA
        ),
        comments_df,
    )
    with pytest.raises(ThreadTooLargeError, match="post 7 has 201 bytes"):
        listings.nested()
    assert validate_listings(listings)[1].count() == 3


def test_each_poll_uses_thread_snapshot_as_of_poll_time(spark):
    comments = [
        make_comment_row(2, parent=1),
        make_comment_row(1, hour=2),
        make_comment_row(2, parent=1, hour=3),
    ]
    comments.append(make_comment_row(1, hour=4, post=99))
    polls_df = create_df(
        spark,
        [make_post_row(1, score=hour, hour=hour) for hour in (1, 2, 3, 4)],
        FORUM_POSTS_SCHEMA,
    )
    listings_df = build_listings_per_poll(
        polls_df, create_df(spark, comments, FORUM_COMMENTS_SCHEMA)
    ).nested()
    assert_rows_equal(
        listings_df.filter("category = 'new'").select("score", "comments.body"),
        [(1, []), (2, ["1@2", "2@0"]), (3, ["1@2", "2@3"]), (4, [])],
    )
