"""Streaming views over the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from threadflow.analytics.sentiment import with_polarity
from threadflow.analytics.subjects import mentions
from threadflow.analytics.terms import with_terms
from threadflow.functions.text import digest
from threadflow.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_start,
    seconds_between,
)
from threadflow.operators.joins import skew_join
from threadflow.operators.ranking import deduplicate_by_key
from threadflow.operators.word_lists import WordList
from threadflow.plans.sightings import (
    POST_KEY,
    MESSAGE_ORDER_COLUMNS,
    parse_observations,
    drop_redeliveries,
    parse_selected_fields,
)
from threadflow.schemas import (
    BINARY,
    DOUBLE,
    BOOLEAN,
    INT,
    LOG_POSITION_SCHEMA,
    LONG,
    LOG_POSITION_COLUMNS,
    STRING,
    TIMESTAMP,
    STRING_ARRAY,
    build_schema,
)
from threadflow.streaming.views import StreamingView
from threadflow.workspace import materialize

_POST_KEY_SCHEMA = build_schema(url=STRING, created=TIMESTAMP)
# Leading the key with the timestamp lets lookups read only the days their posts were created on.
_CREATION_ORDER_COLUMNS = ("created", "url")


class PostState(StreamingView):
    """Maintain one current row per post with a stateful aggregation over all its observations."""

    schema = build_schema(
        _POST_KEY_SCHEMA,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        n_messages=LONG,
        ever_hot=BOOLEAN,
        max_score=INT,
        title=STRING,
        score=INT,
        n_comments=INT,
    )
    key = POST_KEY

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_columns = ["title", "score", "n_comments"]
        return (
            parse_observations(stream, "category", *latest_columns)
            .dropDuplicates(list(LOG_POSITION_COLUMNS))
            .groupBy(*POST_KEY)
            .agg(
                F.min("msg_time").alias("first_seen"),
                F.max("msg_time").alias("last_seen"),
                count("*").alias("n_messages"),
                expr("any(category <=> 'hot') AS ever_hot"),
                F.max("score").alias("max_score"),
                max_by(struct(*latest_columns), struct(*MESSAGE_ORDER_COLUMNS)).alias(
                    "current"
                ),
            )
            .select("*", "current.*")
            .drop("current")
        )

    def update(self, batch: DataFrame, label: str) -> None:
        # The state store only advances when the batch is evaluated, so force evaluation on retries.
        self.result.upsert(
            materialize(batch) if self.result.holds(label) else batch, label
        )


class DistinctTexts(StreamingView):
    """Store each distinct body of each post, inserted by the first batch that contains it.

    Batches are deduplicated against the result table, so only new texts are tokenized.
    """

    schema = build_schema(
        _POST_KEY_SCHEMA, text=BINARY, post_body=STRING, terms=STRING_ARRAY
    )
    key = (*_CREATION_ORDER_COLUMNS, "text")
    daily = True

    def __init__(self, spark: SparkSession, folder: str, stop_words: WordList):
        super().__init__(spark, folder)
        self.stop_words = stop_words

    def update(self, batch: DataFrame, label: str) -> None:
        bodies_df = parse_observations(batch, "post_body").filter(
            "post_body IS NOT NULL"
        )
        texts_df = bodies_df.select(
            *POST_KEY, "post_body", digest("post_body").alias("text")
        )
        texts_df = materialize(deduplicate_by_key(texts_df, self.key))
        existing_df = self.result.lookup(texts_df.select(*self.key))
        new_texts_df = texts_df.join(existing_df, list(self.key), "left_anti")
        self.result.upsert(
            with_terms(new_texts_df, "post_body", self.stop_words), label
        )


class HourlyActivity(StreamingView):
    """Aggregate observations by hour and category, recomputing only the groups a batch affects."""

    _hour = build_schema(hour_start=TIMESTAMP, category=STRING)
    schema = build_schema(
        _hour,
        n_messages=LONG,
        n_urls=LONG,
        max_score=INT,
        mean_score=DOUBLE,
        n_comments=LONG,
    )
    key = _hour.names

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        fact_schema = build_schema(
            self._hour, LOG_POSITION_SCHEMA, url=STRING, score=INT, n_comments=INT
        )
        self.sightings = self.table(
            "sightings", fact_schema, [*self.key, *LOG_POSITION_COLUMNS]
        )

    def update(self, batch: DataFrame, label: str) -> None:
        parsed_df = parse_selected_fields(
            batch, "category", "url", "score", "comments"
        ).withColumns(
            {
                "hour_start": period_start("msg_time", SECONDS_PER_HOUR),
                "n_comments": array_size("comments"),
            }
        )
        self.sightings.upsert(
            drop_redeliveries(parsed_df.select(*self.sightings.schema.names)), label
        )
        agg_exprs = [
            "count(*) AS n_messages",
            "count(DISTINCT url) AS n_urls",
            "max(score) AS max_score",
            "avg(score) AS mean_score",
            "coalesce(sum(n_comments), 0) AS n_comments",
        ]
        affected_df = self.sightings.touched_by(label, self.key)
        self.result.upsert(
            affected_df.groupBy(*self.key).agg(*map(expr, agg_exprs)), label
        )


class HourlySubjectSentiment(StreamingView):
    """Aggregate the hourly sentiment of observed posts that mention each watched subject."""

    _hour = build_schema(hour_start=TIMESTAMP, subject=STRING)
    schema = build_schema(_hour, n_messages=LONG, n_negative=LONG, mean_polarity=DOUBLE)
    key = _hour.names

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watch_terms: DataFrame,
        lexicon: WordList,
    ):
        super().__init__(spark, folder)
        self.watch_terms = watch_terms
        self.lexicon = lexicon
        fact_schema = build_schema(self._hour, LOG_POSITION_SCHEMA, polarity_sum=LONG)
        self.mentions = self.table(
            "mentions", fact_schema, [*self.key, *LOG_POSITION_COLUMNS]
        )

    def update(self, batch: DataFrame, label: str) -> None:
        scored_df = with_polarity(
            parse_selected_fields(batch, "post_body"), "post_body", self.lexicon
        )
        scored_df = scored_df.withColumn(
            "hour_start", period_start("msg_time", SECONDS_PER_HOUR)
        )
        mentions_df = mentions(
            scored_df,
            self.watch_terms,
            *LOG_POSITION_COLUMNS,
            "hour_start",
            "polarity_sum",
        )
        self.mentions.upsert(mentions_df, label)
        agg_exprs = [
            "count(*) AS n_messages",
            "count_if(polarity_sum < 0) AS n_negative",
            "avg(polarity_sum) AS mean_polarity",
        ]
        affected_df = self.mentions.touched_by(label, self.key)
        self.result.upsert(
            affected_df.groupBy(*self.key).agg(*map(expr, agg_exprs)), label
        )


class NewToHot(StreamingView):
    """Track when each "new" post first appears in "hot" and the delay, up to a day by default.

    Hot observations are retained because a late message may move ``first_new`` back before them.
    They are re-read only for posts that appear as "new" in the current batch.
    """

    schema = build_schema(
        _POST_KEY_SCHEMA, first_new=TIMESTAMP, first_hot=TIMESTAMP, wait_seconds=DOUBLE
    )
    key = _CREATION_ORDER_COLUMNS
    daily = True

    def __init__(
        self, spark: SparkSession, folder: str, max_wait_seconds: int = SECONDS_PER_DAY
    ):
        super().__init__(spark, folder)
        self.max_wait_seconds = max_wait_seconds
        observation_schema = build_schema(_POST_KEY_SCHEMA, msg_time=TIMESTAMP)
        self.hot = self.table(
            "hot",
            observation_schema,
            [*_CREATION_ORDER_COLUMNS, "msg_time"],
            daily=True,
        )

    def update(self, batch: DataFrame, label: str) -> None:
        parsed_df = materialize(
            parse_observations(batch, "category").drop(*LOG_POSITION_COLUMNS).distinct()
        )
        new_df, hot_df = (
            parsed_df.filter(f"category = '{category}'").select(*POST_KEY, "msg_time")
            for category in ("new", "hot")
        )
        existing_df = self.result.lookup(parsed_df.select(*_CREATION_ORDER_COLUMNS))
        first_new_df = (
            new_df.union(existing_df.select(*POST_KEY, "first_new"))
            .groupBy(*POST_KEY)
            .agg(F.min("msg_time").alias("first_new"))
        )
        # Rows with a null timestamp keep posts that were never hot in the result.
        candidates_df = (
            hot_df.union(self.hot.lookup(new_df.select(*_CREATION_ORDER_COLUMNS)))
            .union(existing_df.select(*POST_KEY, "first_hot"))
            .union(new_df.withColumn("msg_time", lit(None)))
        )
        within_max_wait = seconds_between("first_new", "msg_time").between(
            0, self.max_wait_seconds
        )
        wait_times_df = (
            skew_join(candidates_df, first_new_df, POST_KEY)
            .groupBy(*POST_KEY, "first_new")
            .agg(F.min(when(within_max_wait, col("msg_time"))).alias("first_hot"))
            .withColumn("wait_seconds", seconds_between("first_new", "first_hot"))
        )
        self.hot.upsert(hot_df, label)
        self.result.upsert(wait_times_df, label)
