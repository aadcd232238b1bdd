"""Jobs that build post and comment history from the snapshots in the message log."""

from pyspark.sql import DataFrame, SparkSession

from threadflow.analytics import history
from threadflow.sources.archive import Archive


def post_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a post's body with its validity interval (SCD Type 2)."""
    return history.build_edit_history(Archive(spark, data_dir).messages())


def post_score_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each post's score and comment count between consecutive snapshots."""
    return history.build_score_history(Archive(spark, data_dir).messages())


def hot_listing_spells(
    spark: SparkSession, data_dir: str, pause_seconds: int = history.SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each post's hot listing snapshots, with ``pause_seconds`` as the session gap."""
    return history.hot_spells(Archive(spark, data_dir).messages(), pause_seconds)


def comments_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate comments across post snapshots and flag those missing from the latest one."""
    return history.recover_comments(Archive(spark, data_dir).messages())
