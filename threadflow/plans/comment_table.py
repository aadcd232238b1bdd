"""Maintain a table of current comments from daily dumps, tracking edits and deletions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from threadflow.plans.comments import FETCH_KEY
from threadflow.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, build_schema
from threadflow.sources.tables import MAX_FOLDERS, KeyedTable, generate_batch_label
from threadflow.workspace import run_concurrently

CURRENT_COMMENTS_SCHEMA = build_schema(
    comment_id=LONG,
    post_id=LONG,
    author=STRING,
    body=STRING,
    score=INT,
    first_fetched=TIMESTAMP,
    last_fetched=TIMESTAMP,
    n_fetches=LONG,
    body_changed=BOOLEAN,
    deleted=BOOLEAN,
)


def get_comment_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, CURRENT_COMMENTS_SCHEMA, key=["comment_id"])


def upsert_comments(table: KeyedTable, fetches: DataFrame) -> None:
    """Upsert a batch of fetches into the comment table.

    A second table records every fetch key, so batches may repeat, overlap, cover partial days and
    arrive out of order. Only the comments that the batch changes are written.
    """
    fetch_table = KeyedTable(
        table.spark,
        f"{table.path}_fetches",
        fetches.select(*FETCH_KEY).schema,
        FETCH_KEY,
    )
    comment_ids = fetches.select("comment_id")
    batch_label = generate_batch_label()
    existing_comments, existing_fetches = run_concurrently(
        table.spark, *(partial(t.lookup, comment_ids) for t in (table, fetch_table))
    )
    new_fetches = fetches.select(*FETCH_KEY).subtract(existing_fetches)
    incoming_comments = fetches.selectExpr(
        *CURRENT_COMMENTS_SCHEMA.names[:5],
        "fetched_at AS first_fetched",
        "fetched_at AS last_fetched",
        "0L AS n_fetches",
        "false AS body_changed",
        "false AS deleted",
    )
    # These aggregates are idempotent: reprocessing a fetch does not change them.
    agg_exprs = [
        "max_by(struct(post_id, author, body, score), last_fetched) AS latest",
        "min(first_fetched) AS first_fetched",
        "max(last_fetched) AS last_fetched",
        "max(n_fetches) AS n_merged",
        "any(body_changed) OR min(struct(body)) != max(struct(body)) AS body_changed",
        "any(deleted OR author IS NOT NULL) AND isnull(max_by(author, last_fetched)) AS deleted",
    ]
    fetch_counts = (
        new_fetches.union(existing_fetches)
        .groupBy("comment_id")
        .agg(count("*").alias("n_fetches"))
    )
    merged = (
        incoming_comments.unionByName(existing_comments)
        .groupBy("comment_id")
        .agg(*map(expr, agg_exprs))
        .join(fetch_counts, "comment_id")
        .filter("n_fetches != n_merged")
    )
    fetch_table.upsert(new_fetches, batch_label)
    table.upsert(
        merged.select("*", "latest.*").select(*CURRENT_COMMENTS_SCHEMA.names),
        batch_label,
    )
    for target_table in (fetch_table, table):
        target_table.compact(MAX_FOLDERS)
