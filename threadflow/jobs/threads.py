"""Jobs that process the full archive of comments and their reply trees."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from threadflow.functions.comments import concat_comment_bodies, is_human
from threadflow.functions.messages import to_json_text
from threadflow.functions.times import SECONDS_PER_DAY, utc_day
from threadflow.operators.trees import assign_thread_positions, compute_subtree_totals
from threadflow.plans import comments
from threadflow.plans.comment_table import get_comment_table, upsert_comments
from threadflow.plans.posts import get_latest_posts
from threadflow.plans.threads import (
    PAGE_SIZE,
    attach_comments,
    order_human_comments,
    paginate_comments,
    estimate_comment_bytes,
    validate_thread_sizes,
    stage_tree_nodes,
)
from threadflow.sources.archive import Archive
from threadflow.sources.tables import write_table
from threadflow.workspace import resolve_output_dir


def thread_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's depth, root comment and breadth-first position in its thread."""
    latest_comments = comments.get_latest_comments(Archive(spark, data_dir).comments())
    positions = assign_thread_positions(stage_tree_nodes(latest_comments, "post_id"))
    return positions.select("comment_id", "post_id", "depth", "root_id", "ordinal")


def comment_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reply counts, height and total score of each comment's subtree."""
    latest_comments = comments.get_latest_comments(Archive(spark, data_dir).comments())
    return compute_subtree_totals(
        stage_tree_nodes(latest_comments, "post_id", "score")
    ).select(
        "comment_id",
        "post_id",
        "n_children",
        "n_descendants",
        "height",
        "subtree_score",
    )


def nest_all_threads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every archived post, whether or not in a listing, with its comments nested in order."""
    archive = Archive(spark, data_dir)
    posts = get_latest_posts(archive.posts()).withColumnRenamed("selftext", "post_body")
    latest_comments = comments.get_latest_comments(
        archive.comments().withColumn("size", estimate_comment_bytes())
    )
    thread_sizes = (
        latest_comments.filter(is_human("author"))
        .groupBy("post_id")
        .agg(F.sum("size").alias("size"))
    )
    archived_posts = archive.read("forum_posts")
    validate_thread_sizes(thread_sizes.join(archived_posts, "post_id", "left_semi"))
    ordered_comments = order_human_comments(latest_comments).join(
        archived_posts, "post_id", "left_semi"
    )
    threads = attach_comments(posts, ordered_comments)
    return write_table(threads, f"{resolve_output_dir(spark, out_dir)}/threads").select(
        "post_id",
        "community",
        "title",
        "score",
        to_json_text("comments").alias("comments"),
        "n_comments",
        concat_comment_bodies(col("comments")).alias("comment_text"),
    )


def nest_thread_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write every thread as ordered pages of comments, to bound row size for large threads."""
    latest_comments = comments.get_latest_comments(Archive(spark, data_dir).comments())
    pages = paginate_comments(order_human_comments(latest_comments), page_size)
    return write_table(
        pages, f"{resolve_output_dir(spark, out_dir)}/thread_pages"
    ).select(
        "post_id",
        "page",
        "n_comments",
        concat_comment_bodies(col("comments")).alias("comment_text"),
    )


def clean_comments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a flat table of the comments that pass all cleaning rules, for downstream analysis."""
    cleaned_comments = comments.clean_comments(Archive(spark, data_dir).comments())
    return write_table(
        cleaned_comments, f"{resolve_output_dir(spark, out_dir)}/clean_comments"
    )


def comment_table_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert fetched comments into a current-state table, in incremental loads of whole days."""
    fetched_comments = Archive(spark, data_dir).comments()
    table = get_comment_table(spark, f"{resolve_output_dir(spark, out_dir)}/comments")
    fetch_day = unix_date(utc_day("fetched_at"))
    first_day, last_day = (
        bound or 0
        for bound in fetched_comments.agg(F.min(fetch_day), F.max(fetch_day)).first()
    )
    boundaries = sorted(
        {first_day + (last_day + 1 - first_day) * i // loads for i in range(loads + 1)}
    )
    for start, end in pairwise(
        f"timestamp_seconds({day * SECONDS_PER_DAY})" for day in boundaries
    ):
        upsert_comments(
            table,
            fetched_comments.filter(f"fetched_at >= {start} AND fetched_at < {end}"),
        )
    return table.read()
