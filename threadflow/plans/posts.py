"""Deduplicate polled post snapshots and rank them into new and hot listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadflow.operators.ranking import (
    deduplicate_by_key,
    get_latest_rows,
    top_n_per_group,
)

LISTING_SIZE = 5
HOT_RANK_METRIC = "score"
POLL_KEY = ("community", "polled_at")
SNAPSHOT_KEY = ("post_id", "polled_at")


def get_latest_posts(posts: DataFrame) -> DataFrame:
    """Return the latest snapshot of each post."""
    return get_latest_rows(posts, ["post_id"], "polled_at")


def deduplicate_snapshots(posts: DataFrame) -> DataFrame:
    """Return one row per post and poll."""
    return deduplicate_by_key(posts, SNAPSHOT_KEY)


def rank_posts(
    posts: DataFrame,
    group_cols: Sequence[str] = ("community",),
    size: int = LISTING_SIZE,
    hot_metric: str = HOT_RANK_METRIC,
) -> DataFrame:
    """Return the top new and hot posts per group, with their ``category`` and rank (``place``).

    Null and NaN values sort last, and ties go to the lower post_id. A post in both listings
    appears twice. ``hot_metric`` is the SQL expression that the hot listing ranks by.
    """
    entries = posts.selectExpr(
        "*",
        f"stack(2, 'new', created_utc, 'hot', double({hot_metric})) AS (category, _merit)",
    )
    order_by = [expr("nanvl(_merit, NULL)").desc_nulls_last(), "post_id"]
    return top_n_per_group(
        entries, [*group_cols, "category"], order_by, size, "place"
    ).drop("_merit")
