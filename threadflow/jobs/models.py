"""Jobs that train, save and apply models.

When ``model_dir`` is provided, the job loads that model instead of training a new one.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode_outer

from threadflow.analytics.sentiment import with_polarity
from threadflow.analytics.terms import term_counts
from threadflow.models import hot_posts, neighbours, topics
from threadflow.models.sentiment import (
    SentimentModel,
    compute_test_metrics,
    with_splits,
)
from threadflow.models.topics import N_TOPICS, SEED, Corpus, TopicModel
from threadflow.plans.comments import clean_comments
from threadflow.plans.posts import get_latest_posts
from threadflow.sources.archive import Archive
from threadflow.sources.files import StoragePath
from threadflow.sources.tables import write_table
from threadflow.streaming.scoring import PredictedSentiment
from threadflow.workspace import resolve_output_dir, run_concurrently, stage

# Posts created before this time form the training set for the hot-post model.
TRAINING_CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)


def _materialize_term_counts(archive: Archive) -> DataFrame:
    """Stage term counts as Parquet, which is far smaller than a checkpoint for many narrow rows."""
    return term_counts(archive.posts(), archive.stop_words(), stage)


def topic_model_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_topics: int = N_TOPICS,
    seed: int = SEED,
) -> DataFrame:
    """Fit a topic model on the posts, save it and return the top terms for each topic."""
    archive = Archive(spark, data_dir)
    corpus = Corpus.learn(_materialize_term_counts(archive))
    model = TopicModel.fit(corpus, n_topics, seed)
    model.save(f"{resolve_output_dir(spark, out_dir)}/topic_model")
    return model.leading_terms()


def _infer_topic_distributions(
    archive: Archive, out_dir: str | None, model_dir: str | None
) -> DataFrame:
    term_counts_df = _materialize_term_counts(archive)
    if model_dir:
        model = TopicModel.load(archive.spark, model_dir)
        return model.mixes(model.encode(term_counts_df))
    model_dir = f"{resolve_output_dir(archive.spark, out_dir)}/topic_model"
    corpus = Corpus.learn(term_counts_df)
    TopicModel.fit(corpus).save(model_dir)
    return TopicModel.load(archive.spark, model_dir).mixes(corpus)


def post_topic_mix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Infer each post's topic distribution using a saved model."""
    distributions_df = _infer_topic_distributions(
        Archive(spark, data_dir), out_dir, model_dir
    )
    weights = posexplode_outer("weights").alias("topic_id", "weight")
    return distributions_df.select("*", weights).select(
        "post_id", "topic_id", "n_tokens", "weight"
    )


def topic_trends(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the weekly prevalence and sentiment of each topic."""
    archive = Archive(spark, data_dir)
    scored_df = with_polarity(
        get_latest_posts(archive.posts()), "selftext", archive.lexicon()
    )
    return topics.compute_weekly_trends(
        _infer_topic_distributions(archive, out_dir, model_dir), scored_df
    )


def topic_count_selection(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (5, 10, 20),
    seed: int = SEED,
) -> DataFrame:
    """Compare candidate topic counts by held-out perplexity and select the best."""
    archive = Archive(spark, data_dir)
    return topics.compare_topic_counts(_materialize_term_counts(archive), sizes, seed)


def sentiment_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a sentiment model, classify all cleaned comments and write test metrics."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    comments_df = clean_comments(archive.comments())
    model = SentimentModel.fit(comments_df, archive.labels())
    scored_df = model.predict(with_splits(comments_df, archive.labels())).select(
        "comment_id", "split", "actual", "predicted", "confidence"
    )
    predictions_df, _ = run_concurrently(
        spark,
        lambda: write_table(scored_df, f"{output_dir}/predictions"),
        lambda: model.save(f"{output_dir}/sentiment_model"),
    )
    write_table(compute_test_metrics(predictions_df), f"{output_dir}/held_out_metrics")
    return predictions_df


def sentiment_stream_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    source: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Classify the posts and comments in incoming messages with a saved sentiment model.

    A restart reuses the model that the first run saved in ``out_dir``.
    """
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    if not model_dir:
        model_dir = f"{output_dir}/sentiment_model"
        if not StoragePath(spark, model_dir).exists():
            SentimentModel.fit(
                clean_comments(archive.comments()), archive.labels()
            ).save(model_dir)
    view = PredictedSentiment(spark, f"{output_dir}/predicted_sentiment", model_dir)
    return view.follow(archive.message_stream(source), every_seconds)


def watch_term_neighbours(
    spark: SparkSession, data_dir: str, limit: int = 10, min_contexts: int = 1
) -> DataFrame:
    """Find the words most semantically similar to each watched term, to extend the watch list.

    Increase ``min_contexts`` to exclude rare words, whose similarity scores may be spurious.
    """
    archive = Archive(spark, data_dir)
    cooccurrences_df = neighbours.count_word_contexts(
        clean_comments(archive.comments()), archive.stop_words()
    )
    vectors_df = neighbours.word_vectors(cooccurrences_df)
    return neighbours.find_similar_words(
        vectors_df, archive.watch_terms(), limit, min_contexts
    )


def hot_post_prediction(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict from each recent post's first snapshot whether it will reach the hot listing."""
    return hot_posts.predict_hot(Archive(spark, data_dir).messages(), train_before)
