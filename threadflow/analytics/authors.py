"""Author analytics: activity rollups, bot detection, PageRank and mutual-reply components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, expr, unix_seconds

from threadflow.functions.text import link_hosts
from threadflow.functions.times import utc_day
from threadflow.operators.graphs import connected_components, pagerank
from threadflow.operators.joins import skew_join
from threadflow.operators.medians import median_from_counts
from threadflow.operators.ordered import scan_in_order
from threadflow.plans.comments import join_parent_comments
from threadflow.workspace import materialize

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85


def compute_activity_rollup(comments: DataFrame) -> DataFrame:
    """Aggregate comments, threads, authors and scores by community and day with exact subtotals."""
    dated = comments.filter("created IS NOT NULL").withColumn("day", utc_day("created"))
    value_cols = ["post_id", "author", "score"]
    # One row per thread, author or score in each community and day; the other two are null.
    base_counts = dated.groupingSets(
        [["community", "day", name] for name in value_cols],
        "community",
        "day",
        *value_cols,
    ).count()
    group_cols = ["grain", "community", "day"]
    counts_by_grain = base_counts.selectExpr(
        """stack(4, 'community_day', community, day, 'community', community, NULL,
                    'day', NULL, day, 'total', NULL, NULL) AS (grain, community, day)""",
        *value_cols,
        "count",
    )
    by_score = (
        counts_by_grain.groupBy(*group_cols, *value_cols)
        .agg(F.sum("count").alias("n"))
        .groupBy(*group_cols, "score")
        .agg(
            expr("sum(if(score IS NULL, 0, n)) AS n_scored"),
            expr("sum(if(post_id IS NULL, 0, n)) AS n_comments"),
            count("post_id").alias("n_threads"),
            count("author").alias("n_authors"),
        )
    )
    count_cols = ["n_comments", "n_threads", "n_authors"]
    mean = expr(
        "try_divide(sum(double(score) * n_scored), sum(n_scored)) AS mean_score"
    )
    sums = (F.sum(name).alias(name) for name in count_cols)
    return median_from_counts(
        by_score, group_cols, "score", "n_scored", *sums, mean
    ).selectExpr(*group_cols, *count_cols, "mean_score", "median AS median_score")


def find_repetitive_accounts(comments: DataFrame, min_comments: int = 3) -> DataFrame:
    """Find authors whose distinct-body ratio is at most 0.5, with their median posting interval."""
    projected = materialize(comments.select("author", "body", "community", "created"))
    non_empty = projected.filter("body != ''")
    flagged_authors = materialize(
        non_empty.groupBy("author", "body")
        .count()
        .groupBy("author")
        .agg(
            F.sum("count").alias("n_comments"),
            count("*").alias("n_bodies"),
            expr("min(struct(-count, body)).body AS top_body"),
        )
        .filter(f"n_comments >= {min_comments:d} AND 2 * n_bodies <= n_comments")
    )
    flagged_comments = skew_join(
        non_empty, flagged_authors.select("author"), ["author"], "left_semi"
    )
    community_counts = flagged_comments.groupBy("author").agg(
        count_distinct("community").alias("n_communities")
    )
    return (
        flagged_authors.join(community_counts, "author")
        .join(_compute_median_intervals(flagged_comments), "author", "left")
        .select(
            "author",
            "n_comments",
            "n_bodies",
            "n_communities",
            "top_body",
            "median_gap",
        )
    )


def _compute_median_intervals(comments: DataFrame) -> DataFrame:
    """Compute each author's median seconds between comments; same-second gaps count as 0."""
    counts_per_second = (
        comments.filter("created IS NOT NULL")
        .groupBy("author", unix_seconds("created").alias("second"))
        .count()
    )
    gaps = (
        scan_in_order(counts_per_second, ["author"], ["second"], neighbours=["second"])
        .selectExpr(
            "author",
            "stack(2, 0L, count - 1, second - previous.second, 1L) AS (gap, n)",
        )
        .filter("n > 0")
        .groupBy("author", "gap")
        .agg(F.sum("n").alias("n"))
    )
    return median_from_counts(gaps, ["author"], "gap", "n").toDF("author", "median_gap")


def count_linked_hosts(valid_comments: DataFrame) -> DataFrame:
    """Count the links, comments, authors and communities that reference each host."""
    link_counts = (
        valid_comments.withColumn("host", explode(link_hosts("body")))
        .groupBy("host", "comment_id", "author", "community")
        .count()
    )
    return link_counts.groupBy("host").agg(
        F.sum("count").alias("n_links"),
        count("*").alias("n_comments"),
        count_distinct("author").alias("n_authors"),
        count_distinct("community").alias("n_communities"),
    )


def build_reply_graph(comments: DataFrame) -> DataFrame:
    """Build an author edge list where ``weight`` counts replies from ``source`` to ``target``."""
    return (
        join_parent_comments(comments, "author")
        .filter("author != parent_author")
        .groupBy("author", "parent_author")
        .count()
        .toDF("source", "target", "weight")
    )


def compute_author_pagerank(
    comments: DataFrame,
    iterations: int = PAGERANK_ITERATIONS,
    damping: float = PAGERANK_DAMPING,
) -> DataFrame:
    """Run PageRank on the reply graph, where authors gain influence by receiving replies."""
    edges = materialize(build_reply_graph(comments))
    reply_counts = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (author, gave, got)"
        )
        .groupBy("author")
        .agg(
            F.sum("gave").alias("replies_given"), F.sum("got").alias("replies_received")
        )
    )
    return (
        pagerank(edges, iterations, damping)
        .toDF("author", "influence")
        .join(reply_counts, "author")
    )


def find_mutual_reply_components(comments: DataFrame) -> DataFrame:
    """Find connected components of the mutual-reply graph, labelled by minimum author name."""
    mutual_edges = materialize(
        build_reply_graph(comments)
        .selectExpr("stack(2, source, target, target, source) AS (source, target)")
        .groupBy("source", "target")
        .count()
        .filter("count = 2")
        .drop("count")
    )
    degrees = mutual_edges.groupBy("source").count().toDF("node", "n_partners")
    members = materialize(connected_components(mutual_edges).join(degrees, "node"))
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("circle"), count("*").alias("circle_size")
    )
    return skew_join(members, component_stats, ["component"]).selectExpr(
        "node AS author", "circle", "circle_size", "n_partners"
    )
