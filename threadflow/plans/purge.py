"""Purge the bodies of removed posts from the stored layers, including older row versions."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from threadflow.functions.messages import message_id
from threadflow.operators.joins import broadcast_if_small, skew_join
from threadflow.operators.ranking import get_latest_rows
from threadflow.plans.sightings import (
    POST_KEY,
    MESSAGE_ORDER_COLUMNS,
    drop_redeliveries,
)
from threadflow.sources.tables import KeyedTable
from threadflow.workspace import run_concurrently, stage

REMOVED_BODY = "[removed]"
BODY_COLUMNS = {
    "bronze": ("post_body",),
    "silver": ("post_body",),
    "gold": ("cleaned_post_body", "cleaned_post_body_tokens"),
}
# Broadcast up to this many purged ids (about 200 MB) to rewrite the layers without a shuffle.
MAX_BROADCAST_IDS = 1_500_000


class PurgeResult(NamedTuple):
    """The ``ids`` of the purged rows, and the superseded folders written by earlier runs.

    The folders in ``leftovers`` are no longer read, but may contain purged bodies until deleted.
    """

    ids: DataFrame
    leftovers: list[str]


def find_removed_post_message_ids(silver: DataFrame, log: DataFrame) -> DataFrame:
    """Return the ``id`` of every silver row of a post whose latest non-null body is ``REMOVED_BODY``.

    Rows are ordered by ``log``; those whose message is no longer in it count as the oldest. Rows
    without a url or a creation time match no post and are ignored. Bodies are never shuffled.
    """
    is_removed = (col("post_body") == REMOVED_BODY).alias("is_mark")
    observations = silver.select("id", *POST_KEY, is_removed).dropna(
        subset=list(POST_KEY)
    )
    message_order = drop_redeliveries(log.select(*MESSAGE_ORDER_COLUMNS)).withColumn(
        "id", message_id()
    )
    with_body = observations.filter(isnotnull("is_mark")).join(
        message_order, "id", "left"
    )
    removed_posts = get_latest_rows(
        with_body, POST_KEY, *MESSAGE_ORDER_COLUMNS, "id"
    ).filter("is_mark")
    return skew_join(observations, removed_posts.select(*POST_KEY), POST_KEY).select(
        "id"
    )


def _nullify_columns(
    table: KeyedTable, columns: tuple[str, ...], ids: DataFrame
) -> None:
    def nullify_bodies(df: DataFrame) -> DataFrame:
        flagged = df.join(ids.withColumn("_purged", lit(True)), "id", "left")
        masked_cols = {name: when(isnull("_purged"), col(name)) for name in columns}
        return flagged.withColumns(masked_cols).select(*df.columns)

    rows_to_purge = (
        table.read().filter(isnotnull(columns[0])).join(ids, "id", "left_semi")
    )
    if not rows_to_purge.isEmpty():
        table.rewrite(nullify_bodies)
    # Compact even if there was nothing to purge, since older row versions may still contain bodies.
    table.compact()
    table.remove_own_spare_folders()


def purge_removed_posts(
    tables: Mapping[str, KeyedTable], log: DataFrame
) -> PurgeResult:
    """Set the body to null in all rows of removed posts, and compact each table into one folder.

    The purge is idempotent and preserves all rows and other values. Silver is purged last because
    it identifies the removed posts, which lets the next run complete an interrupted purge.
    """
    ids = stage(find_removed_post_message_ids(tables["silver"].read(), log))
    hinted_ids = broadcast_if_small(ids, MAX_BROADCAST_IDS)

    def purge_layer(layer: str) -> None:
        _nullify_columns(tables[layer], BODY_COLUMNS[layer], hinted_ids)

    run_concurrently(
        log.sparkSession, partial(purge_layer, "bronze"), partial(purge_layer, "gold")
    )
    purge_layer("silver")
    return PurgeResult(
        ids, [path for table in tables.values() for path in table.spare_folders()]
    )
