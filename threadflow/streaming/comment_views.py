"""Incrementally maintained streaming views of fetched comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    struct,
    when,
    window,
)

from threadflow.analytics.terms import with_terms
from threadflow.functions.text import strip_links
from threadflow.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_to_timestamp,
    period_start,
)
from threadflow.operators.ranking import top_n_per_group
from threadflow.operators.spans import merge_spans, aggregate_into_spans
from threadflow.operators.word_lists import WordList
from threadflow.plans.comments import (
    drop_placeholders,
    get_latest_comments,
    cleaning_outcome,
)
from threadflow.schemas import INT, LONG, STRING, TIMESTAMP, STRING_ARRAY, build_schema
from threadflow.streaming.views import StreamingView
from threadflow.workspace import materialize, stage, task_count

BURST_GAP_SECONDS = 1_800


class ThreadBursts(StreamingView):
    """Sessionizes each thread's comments into bursts. A late comment may extend or merge bursts.

    Refetched comments are deduplicated against a state table of seen events. New events are merged
    into their threads' stored bursts, which avoids re-sorting historical events.
    """

    schema = build_schema(
        post_id=LONG, started=TIMESTAMP, ended=TIMESTAMP, n_comments=LONG
    )
    key = ("post_id", "started")

    def __init__(
        self, spark: SparkSession, view_dir: str, gap_seconds: int = BURST_GAP_SECONDS
    ):
        super().__init__(spark, view_dir)
        self.pause_seconds = gap_seconds
        event_schema = build_schema(comment_id=LONG, post_id=LONG, created=TIMESTAMP)
        self.events = self.table("events", event_schema, event_schema.names)

    def update(self, batch_df: DataFrame, label: str) -> None:
        created = epoch_to_timestamp(col("created_utc")).alias("created")
        events_df = (
            drop_placeholders(batch_df)
            .select("comment_id", "post_id", created)
            .dropna()
        )
        self.events.upsert(events_df.subtract(self.events.lookup(events_df)), label)

        thread_key = ["post_id"]
        gap_seconds = self.pause_seconds
        new_events_df = self.events.batch(label)
        new_bursts_df = aggregate_into_spans(
            new_events_df,
            thread_key,
            "created",
            gap_seconds,
            count("*").alias("n_comments"),
        )
        existing_df = self.result.lookup(new_events_df.select(*thread_key))
        total = F.sum("n_comments").alias("n_comments")
        merged_df = merge_spans(
            existing_df.unionByName(new_bursts_df), thread_key, gap_seconds, total
        )
        self.result.replace(existing_df, merged_df.drop("span"), label)


class SlidingWindowTopTerms(StreamingView):
    """Ranks the most frequent comment terms in each sliding window.

    A later fetch replaces a comment, so each batch retracts the previous version's term counts.
    Counts are stored per slide interval, and only affected windows are re-ranked.
    """

    schema = build_schema(
        window_start=TIMESTAMP, rank=INT, term=STRING, n_comments=LONG
    )
    key = ("window_start", "rank")

    def __init__(
        self,
        spark: SparkSession,
        view_dir: str,
        stop_words: WordList,
        limit: int = 10,
        window_seconds: int = SECONDS_PER_DAY,
        slide_seconds: int = 6 * SECONDS_PER_HOUR,
    ):
        if window_seconds % slide_seconds:
            raise ValueError("the window must be a whole number of steps")
        super().__init__(spark, view_dir)
        self.stop_words = stop_words
        self.limit = limit
        self.window_seconds = window_seconds
        self.step_seconds = slide_seconds
        comment_schema = build_schema(
            comment_id=LONG, fetched_at=TIMESTAMP, step=TIMESTAMP, terms=STRING_ARRAY
        )
        self.counted = self.table("counted", comment_schema, ["comment_id"])
        count_schema = build_schema(step=TIMESTAMP, term=STRING, n=LONG)
        self.counts = self.table("counts", count_schema, ["step", "term"], daily=True)

    def update(self, batch_df: DataFrame, label: str) -> None:
        # Deltas are computed against the comment state, so commit the counts before updating it.
        if not self.counted.holds(label):
            updates_df = self._newer_than_counted(batch_df)
            self.counts.upsert(self._changed_counts(updates_df), label)
            self.counted.upsert(updates_df.drop("old"), label)
        self._rank_windows(self.counts.batch(label), label)

    def _newer_than_counted(self, batch_df: DataFrame) -> DataFrame:
        """Return new or more recently fetched comments, with prior state in the ``old`` struct."""
        existing_df = self.counted.lookup(batch_df.select("comment_id"))
        updates_df = (
            get_latest_comments(batch_df)
            .join(
                existing_df.select("comment_id", struct("*").alias("old")),
                "comment_id",
                "left",
            )
            .filter("(old.fetched_at >= fetched_at) IS NOT TRUE")
        )
        step = period_start(epoch_to_timestamp(col("created_utc")), self.step_seconds)
        body = when(cleaning_outcome() == "kept", strip_links("body"))
        tokenized_df = with_terms(
            updates_df.withColumns({"step": step, "body": body}),
            "body",
            self.stop_words,
        )
        distinct_terms_df = tokenized_df.withColumn("terms", array_distinct("terms"))
        return materialize(distinct_terms_df.select(*self.counted.schema.names, "old"))

    def _changed_counts(self, updates_df: DataFrame) -> DataFrame:
        unpivot_expr = (
            "stack(2, step, terms, 1, old.step, old.terms, -1) AS (step, terms, change)"
        )
        deltas_df = updates_df.selectExpr(unpivot_expr).filter("step IS NOT NULL")
        return (
            deltas_df.select("step", explode("terms").alias("term"), "change")
            .unionByName(
                self.counts.lookup(deltas_df.select("step")), allowMissingColumns=True
            )
            .groupBy("step", "term")
            .agg(F.sum("change").alias("change"), expr("sum(coalesce(n, change)) AS n"))
            .filter("change != 0")
            .drop("change")
        )

    def _rank_windows(self, changed_df: DataFrame, label: str) -> None:
        def assign_windows(df: DataFrame) -> DataFrame:
            durations = (
                f"{seconds} seconds"
                for seconds in (self.window_seconds, self.step_seconds)
            )
            windowed_df = df.withColumn("window", window("step", *durations))
            return windowed_df.withColumn("window_start", col("window.start")).drop(
                "window"
            )

        affected_windows_df = stage(
            assign_windows(changed_df.select("step").distinct()).select("window_start")
        )
        offsets_expr = f"sequence(0, {self.window_seconds - 1}, {self.step_seconds})"
        steps_expr = f"transform({offsets_expr}, s -> timestamp_seconds(unix_seconds(window_start) + s))"
        step_counts_df = self.counts.lookup(
            affected_windows_df.selectExpr(f"explode({steps_expr}) AS step")
        )
        # Repartition by term first so each count is shuffled once rather than once per window.
        window_counts_df = (
            assign_windows(step_counts_df.repartition(task_count(self.spark), "term"))
            .join(affected_windows_df, "window_start", "left_semi")
            .groupBy("window_start", "term")
            .agg(F.sum("n").alias("n_comments"))
            .filter("n_comments > 0")
        )
        top_terms_df = top_n_per_group(
            window_counts_df, ["window_start"], [desc("n_comments"), "term"], self.limit
        )
        self.result.replace(
            self.result.lookup(affected_windows_df), top_terms_df, label
        )
