"""Reconstruct post history from repeated observations in the message log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    posexplode_outer,
    struct,
    try_divide,
)

from threadflow.functions.text import digest
from threadflow.functions.times import (
    SECONDS_PER_HOUR,
    epoch_to_timestamp,
    seconds_between,
)
from threadflow.operators.joins import skew_join
from threadflow.operators.ordered import scan_in_order
from threadflow.operators.spans import merge_spans, aggregate_into_spans
from threadflow.plans.sightings import (
    POST_KEY,
    MESSAGE_ORDER_COLUMNS,
    parse_observations,
    drop_redeliveries,
    parse_selected_fields,
    sightings,
)
from threadflow.schemas import LOG_POSITION_COLUMNS
from threadflow.workspace import materialize, stage

SESSION_GAP_SECONDS = 1_800


def build_edit_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per run of identical post bodies.

    Only a hash of each body is carried through the sort. The first message of each version is
    then parsed again to retrieve the full body.
    """
    bodies = parse_observations(log, "post_body").filter("post_body IS NOT NULL")
    digests = bodies.withColumn("text", digest("post_body")).drop("post_body")
    messages = scan_in_order(
        drop_redeliveries(digests),
        POST_KEY,
        MESSAGE_ORDER_COLUMNS,
        totals={"number": lit(1)},
        neighbours=["text"],
    )
    # Later steps only need the first message of each version and the last message of each post.
    boundaries = (
        messages.withColumn("opens", expr("text IS DISTINCT FROM previous.text"))
        .filter("opens OR following IS NULL")
        .selectExpr(
            *POST_KEY,
            *LOG_POSITION_COLUMNS,
            "if(opens, msg_time, NULL) AS valid_from",
            "if(opens, number, number + 1) AS number",
        )
    )
    versions = scan_in_order(
        boundaries,
        POST_KEY,
        ["number"],
        totals={"version": lit(1)},
        neighbours=["valid_from", "number"],
    )
    versions = stage(versions.filter("valid_from IS NOT NULL"))
    version_bodies = parse_selected_fields(
        log.join(versions, list(LOG_POSITION_COLUMNS), "left_semi"), "post_body"
    )
    return versions.join(
        drop_redeliveries(version_bodies), list(LOG_POSITION_COLUMNS)
    ).selectExpr(
        *POST_KEY,
        "CAST(version AS INT)",
        "post_body",
        "valid_from",
        "following.valid_from AS valid_to",
        "coalesce(following.number - number, 1) AS n_messages",
    )


def build_score_history(log: DataFrame) -> DataFrame:
    """Return each scored observation with deltas from the previous one and the running maximum."""
    observations = scan_in_order(
        sightings(log, "score", "n_comments").filter("score IS NOT NULL"),
        POST_KEY,
        MESSAGE_ORDER_COLUMNS,
        peaks={"peak_score": "score"},
        neighbours=["msg_time", "score", "n_comments"],
    )
    score_change = expr("CAST(score AS BIGINT) - previous.score")
    elapsed_hours = seconds_between("previous.msg_time", "msg_time") / SECONDS_PER_HOUR
    return observations.select(
        *LOG_POSITION_COLUMNS,
        *POST_KEY,
        "msg_time",
        "score",
        score_change.alias("score_change"),
        expr("n_comments - previous.n_comments AS comment_change"),
        try_divide(score_change, elapsed_hours).alias("points_per_hour"),
        "peak_score",
    )


def hot_spells(log: DataFrame, pause_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize each post's hot-listing observations with ``pause_seconds`` as the session gap."""
    hot_observations = sightings(log, "category", "score").filter("category = 'hot'")
    partial_aggs = [count("*").alias("n_messages"), F.max("score").alias("peak_score")]
    merge_aggs = [
        F.sum("n_messages").alias("n_messages"),
        F.max("peak_score").alias("peak_score"),
    ]
    partial_spans = aggregate_into_spans(
        hot_observations, POST_KEY, "msg_time", pause_seconds, *partial_aggs
    )
    return merge_spans(
        partial_spans, POST_KEY, pause_seconds, *merge_aggs
    ).withColumnsRenamed({"span": "spell", "started": "entered", "ended": "last_seen"})


def recover_comments(log: DataFrame) -> DataFrame:
    """Deduplicate a post's comments by body and time; flag those absent from its latest message."""
    comment_key = [*POST_KEY, "comment_created", "body"]
    # Keep a null row for a message with no comments, because it may be the post's latest.
    comment_observations = (
        sightings(log, "comments")
        .filter("comments IS NOT NULL")
        .select(
            *POST_KEY,
            *MESSAGE_ORDER_COLUMNS,
            posexplode_outer("comments").alias("index", "comment"),
        )
        .withColumn("comment_created", epoch_to_timestamp(col("comment.created_utc")))
        .withColumn("body", col("comment.body"))
        .groupBy(*comment_key, *MESSAGE_ORDER_COLUMNS)
        .agg(max_by("comment.score", "index").alias("score"))
    )
    message_order = struct(*MESSAGE_ORDER_COLUMNS)
    comments = materialize(
        comment_observations.groupBy(*comment_key).agg(
            F.min("msg_time").alias("first_seen"),
            F.max(message_order).alias("last_message"),
            count("*").alias("n_messages"),
            max_by("score", message_order).alias("score"),
        )
    )
    latest_messages = comments.groupBy(*POST_KEY).agg(
        F.max("last_message").alias("final_message")
    )
    return skew_join(
        comments.filter("comment_created IS NOT NULL"), latest_messages, POST_KEY
    ).selectExpr(
        *comment_key,
        "first_seen",
        "last_message.msg_time AS last_seen",
        "n_messages",
        "score",
        "last_message != final_message AS vanished",
    )
