"""Streaming jobs that incrementally maintain a result table.

Each job processes all available input and returns the result. Rerun with the same ``out_dir``
to resume from the checkpoint, or pass ``every_seconds`` to keep the job running. ``source`` is a
Kafka address or a message directory to read instead of the archive's log.
"""

from pyspark.sql import DataFrame, SparkSession

from threadflow.sources.archive import Archive
from threadflow.streaming import comment_views, post_views
from threadflow.workspace import resolve_output_dir


def post_state_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Upsert post snapshots into a table with one current row per post."""
    view = post_views.PostState(
        spark, f"{resolve_output_dir(spark, out_dir)}/post_state"
    )
    return view.follow(Archive(spark, data_dir).message_stream(source), every_seconds)


def stream_distinct_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Deduplicate the stream by post and body, since every poll resends the same text."""
    archive = Archive(spark, data_dir)
    view_dir = f"{resolve_output_dir(spark, out_dir)}/distinct_texts"
    view = post_views.DistinctTexts(spark, view_dir, archive.stop_words())
    return view.follow(archive.message_stream(source), every_seconds).selectExpr(
        "url",
        "created",
        "post_body",
        "array_join(terms, ' ') AS cleaned_post_body_tokens",
    )


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain hourly counts of post snapshots per listing."""
    view = post_views.HourlyActivity(
        spark, f"{resolve_output_dir(spark, out_dir)}/hourly_activity"
    )
    return view.follow(Archive(spark, data_dir).message_stream(source), every_seconds)


def stream_new_to_hot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Match new posts to their first snapshot in the hot listing, and report the elapsed time."""
    view = post_views.NewToHot(
        spark, f"{resolve_output_dir(spark, out_dir)}/new_to_hot"
    )
    return view.follow(Archive(spark, data_dir).message_stream(source), every_seconds)


def stream_subject_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain hourly post sentiment aggregates for each watched subject."""
    archive = Archive(spark, data_dir)
    view_dir = f"{resolve_output_dir(spark, out_dir)}/subject_sentiment"
    view = post_views.HourlySubjectSentiment(
        spark, view_dir, archive.watch_terms(), archive.lexicon()
    )
    return view.follow(archive.message_stream(source), every_seconds)


def stream_sliding_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain the top ten comment terms per 24-hour window, sliding every six hours."""
    archive = Archive(spark, data_dir)
    view_dir = f"{resolve_output_dir(spark, out_dir)}/sliding_terms"
    view = comment_views.SlidingWindowTopTerms(spark, view_dir, archive.stop_words())
    return view.follow(archive.stream("forum_comments"), every_seconds)


def stream_thread_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Sessionize each thread's incoming comments into bursts of activity."""
    view = comment_views.ThreadBursts(
        spark, f"{resolve_output_dir(spark, out_dir)}/thread_bursts"
    )
    return view.follow(Archive(spark, data_dir).stream("forum_comments"), every_seconds)
