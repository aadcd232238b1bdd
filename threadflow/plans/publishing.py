"""Publish validated posts as messages, and record which were published and which were rejected."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from threadflow.functions.messages import title_preview, to_json_text
from threadflow.plans.extract import Listings
from threadflow.plans.threads import (
    attach_comments,
    estimate_comment_bytes,
    validate_thread_sizes,
)
from threadflow.plans.validation import (
    comment_validation_errors,
    post_validation_errors,
)
from threadflow.schemas import POST_SCHEMA, build_schema
from threadflow.sources.message_log import MessageLog
from threadflow.sources.tables import AppendOnlyTable
from threadflow.workspace import materialize, run_concurrently, stage


def validate_listings(listings: Listings) -> tuple[DataFrame, DataFrame]:
    """Return the validated posts and the comments of the rejected posts.

    Every post gets ``problems``, and valid posts also get a ``post`` struct. One invalid comment
    rejects a post, which is common for the largest threads, so comments are nested only for valid
    posts. Comments of rejected posts stay as rows, each with its own ``problems``, and the post
    reports the errors of its first invalid comment.
    """
    thread_key = list(listings.thread)
    comments = listings.comments.withColumn("problems", comment_validation_errors())
    thread_stats = comments.groupBy(*thread_key).agg(
        expr("int(count(*)) AS n_comments"),
        F.sum(estimate_comment_bytes()).alias("size"),
        expr(
            "min(if(size(problems) > 0, struct(ordinal, problems), NULL)).problems AS faults"
        ),
    )
    staged_posts = stage(
        listings.posts.join(thread_stats, thread_key, "left")
        .withColumn(
            "problems", concat(post_validation_errors(), coalesce("faults", array()))
        )
        .withColumn("n_comments", zeroifnull("n_comments"))
        .drop("faults")
    )
    valid = staged_posts.filter("size(problems) = 0")
    rejected = staged_posts.filter("size(problems) > 0")
    validate_thread_sizes(valid)
    nested = attach_comments(
        valid.drop("n_comments"), comments.join(valid, thread_key, "semi"), thread_key
    )
    with_post_struct = nested.withColumn("post", struct(*POST_SCHEMA.names)).drop(
        "comments"
    )
    validated = with_post_struct.unionByName(rejected, allowMissingColumns=True).drop(
        "size"
    )
    return validated, comments.join(rejected, thread_key, "semi")


def with_messages(validated: DataFrame, topic: str) -> DataFrame:
    """Add ``status`` and, for valid posts, ``topic``, ``preview`` and the JSON ``message``."""
    is_valid = isnotnull("post")
    return validated.withColumns(
        {
            "status": when(is_valid, "published").otherwise("rejected"),
            "topic": when(is_valid, topic),
            "preview": title_preview("post.title"),
            "message": to_json_text("post"),
        }
    ).drop("post")


@dataclass(frozen=True)
class Publisher:
    """Sends valid posts to ``log`` and maintains the ``audit`` and ``rejects`` tables in ``folder``.

    Both publish methods return every row of the batch with its outcome.
    """

    log: MessageLog
    folder: str

    def has_published(self, spark: SparkSession, batch_label: str) -> bool:
        """Return whether a batch was fully published, based on the audit table (written last)."""
        return AppendOnlyTable(spark, f"{self.folder}/audit", build_schema()).holds(
            batch_label
        )

    def publish_listings(
        self, listings: Listings, key_cols: Sequence[str], batch_label: str
    ) -> DataFrame:
        """Validate and publish listings. All comments of rejected posts go to ``rejected_comments``."""
        validated, rejected_comments = validate_listings(listings)
        table = AppendOnlyTable(
            validated.sparkSession,
            f"{self.folder}/rejected_comments",
            rejected_comments.schema,
        )
        outcomes, _ = run_concurrently(
            table.spark,
            lambda: materialize(with_messages(validated, self.log.topic)),
            lambda: table.append(rejected_comments, batch_label),
        )
        self._send(outcomes, key_cols, batch_label)
        return outcomes

    def publish_records(
        self, validated: DataFrame, key_cols: Sequence[str], batch_label: str
    ) -> DataFrame:
        """Publish validated rows, skipping keys that an earlier batch published or rejected."""
        outcomes = materialize(with_messages(validated, self.log.topic))
        audit_table, rejects_table = (
            AppendOnlyTable(
                validated.sparkSession,
                f"{self.folder}/{name}",
                validated.select(*key_cols).schema,
            )
            for name in ("audit", "rejects")
        )
        pending = outcomes
        if audit_table.last_number():
            pending = materialize(
                outcomes.join(
                    audit_table.read().union(rejects_table.read()),
                    list(key_cols),
                    "anti",
                )
            )
        self._send(pending, key_cols, batch_label)
        return outcomes

    def _send(
        self, outcomes: DataFrame, key_cols: Sequence[str], batch_label: str
    ) -> None:
        """Send one materialized batch, unless its label has already been published.

        ``key_cols`` identifies a post in the audit table. Rejected rows keep all their columns.
        """
        spark = outcomes.sparkSession
        published = outcomes.filter("status = 'published'")
        audit_entries = published.select(*key_cols, "preview", "topic")
        rejected = outcomes.filter("status = 'rejected'").drop(
            "topic", "preview", "message"
        )
        audit_table = AppendOnlyTable(
            spark, f"{self.folder}/audit", audit_entries.schema
        )
        rejects_table = AppendOnlyTable(
            spark, f"{self.folder}/rejects", rejected.schema
        )
        if not audit_table.holds(batch_label):
            run_concurrently(
                spark,
                lambda: self.log.publish(published, batch_label),
                lambda: rejects_table.append(rejected, batch_label),
            )
            audit_table.append(audit_entries, batch_label)
