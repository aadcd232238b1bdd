"""Author and community analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from threadflow.analytics import authors, estimates
from threadflow.plans.comments import clean_comments, get_valid_comments
from threadflow.sources.archive import Archive
from threadflow.sources.tables import KeyedTable, generate_batch_label
from threadflow.workspace import resolve_output_dir


def _load_clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_comments(Archive(spark, data_dir).comments())


def community_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment activity by community and day, with subtotals, for a dashboard."""
    return authors.compute_activity_rollup(_load_clean_comments(spark, data_dir))


def missed_bot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bot accounts missed by the username filter, based on repeated comment text."""
    return authors.find_repetitive_accounts(_load_clean_comments(spark, data_dir))


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comment links by host, using the raw text because cleaning strips URLs."""
    return authors.count_linked_hosts(
        get_valid_comments(Archive(spark, data_dir).comments())
    )


def author_influence(
    spark: SparkSession, data_dir: str, iterations: int = authors.PAGERANK_ITERATIONS
) -> DataFrame:
    """Rank authors by PageRank over the reply graph."""
    return authors.compute_author_pagerank(
        _load_clean_comments(spark, data_dir), iterations
    )


def conversation_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors into connected components of the mutual-reply graph."""
    return authors.find_mutual_reply_components(_load_clean_comments(spark, data_dir))


def approx_active_authors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert author sketches by community and day, and estimate daily and weekly active authors."""
    sketches = estimates.build_daily_author_sketches(
        _load_clean_comments(spark, data_dir)
    )
    path = f"{resolve_output_dir(spark, out_dir)}/author_sketches"
    table = KeyedTable(spark, path, sketches.schema, key=["community", "day"])
    table.upsert(sketches, generate_batch_label())
    return estimates.estimate_active_authors(table.read())


def approx_reply_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay between comments and their replies in each community."""
    return estimates.estimate_reply_delays(_load_clean_comments(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate commenter overlap to find communities whose opinions are not independent."""
    return estimates.estimate_audience_overlap(_load_clean_comments(spark, data_dir))
