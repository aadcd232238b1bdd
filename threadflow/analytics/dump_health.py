"""Data quality audits of the landed dumps and the extraction rules applied to them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    regexp_extract,
    when,
)

from threadflow.functions.times import is_valid_epoch
from threadflow.operators.joins import skew_join
from threadflow.plans.comments import (
    drop_placeholders,
    get_valid_comments,
    get_latest_comments,
    cleaning_outcome,
)
from threadflow.plans.posts import (
    LISTING_SIZE,
    POLL_KEY,
    deduplicate_snapshots,
    rank_posts,
)

# Matches a welcome notice for any community, ignoring case and leading whitespace.
GREETING_PATTERN = r"(?i)^\s*welcome to r/[^!\s]+!"


def audit_comment_filters(raw_comments: DataFrame) -> DataFrame:
    """Count the comments and authors that each cleaning rule removes or keeps, per community."""
    return (
        get_latest_comments(raw_comments)
        .groupBy("community", cleaning_outcome().alias("verdict"))
        .agg(
            count("*").alias("n_comments"), count_distinct("author").alias("n_authors")
        )
        .withColumn(
            "share", expr("n_comments / sum(n_comments) OVER (PARTITION BY community)")
        )
    )


def find_missed_notices(raw_comments: DataFrame) -> DataFrame:
    """Count comments and authors for each exact greeting prefix that the notice filter misses."""
    return (
        get_valid_comments(raw_comments)
        .filter(col("body").rlike(GREETING_PATTERN))
        .groupBy(regexp_extract("body", GREETING_PATTERN, 0).alias("opening"))
        .agg(
            count("*").alias("n_comments"), count_distinct("author").alias("n_authors")
        )
    )


def compute_listing_coverage(polls: DataFrame, size: int = LISTING_SIZE) -> DataFrame:
    """Count the posts that listings of the given size include, miss and repeat, per community."""
    entries = rank_posts(deduplicate_snapshots(polls), POLL_KEY, size)
    # Every poll has exactly one top-ranked 'new' post, so counting those gives the poll count.
    post_aggs = [
        "count_if(category = 'new') > 0 AS as_new",
        "count_if(category = 'hot') > 0 AS as_hot",
        "count_if(category = 'new' AND place = 1) AS n_polls",
        "count(category) AS n_listed",
    ]
    community_aggs = [
        "sum(n_polls) AS n_polls",
        "count(*) AS n_posts",
        "count_if(as_new AND NOT as_hot) AS n_new_only",
        "count_if(as_hot AND NOT as_new) AS n_hot_only",
        "count_if(as_new AND as_hot) AS n_both",
        "count_if(NOT as_new AND NOT as_hot) AS n_missed",
        "sum(n_listed) AS n_listed",
    ]
    return (
        polls.unionByName(entries, allowMissingColumns=True)
        .groupBy("community", "post_id")
        .agg(*map(expr, post_aggs))
        .groupBy("community")
        .agg(*map(expr, community_aggs))
    )


def find_integrity_violations(posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Return one row per comment and violation: missing post or parent, or invalid timestamp."""
    epoch = col("created_utc")
    comments = drop_placeholders(get_latest_comments(raw_comments)).withColumn(
        "time", when(is_valid_epoch(epoch), epoch)
    )
    parents = comments.selectExpr(
        "post_id",
        "comment_id AS parent_id",
        "time AS parent_time",
        "true AS has_parent",
    )
    known_posts = posts.selectExpr("post_id", "true AS has_post").distinct()
    # Treat a top-level comment as its own parent so that it passes both parent checks.
    children = comments.withColumn("parent_id", coalesce("parent_id", "comment_id"))
    with_parents = skew_join(children, parents, ["post_id", "parent_id"], "left")
    checks = {
        "missing_post": "has_post IS NULL",
        "missing_parent": "has_parent IS NULL",
        "bad_time": "time IS NULL",
        "before_parent": "time < parent_time",
    }
    problems_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)" for problem, condition in checks.items()
    )
    return skew_join(with_parents, known_posts, ["post_id"], "left").selectExpr(
        "comment_id",
        f"explode(array_compact(array({problems_sql}))) AS problem",
        "post_id",
        "community",
    )
