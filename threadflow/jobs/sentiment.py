"""Jobs that analyze comment and post sentiment and mentions of watched subjects."""

from pyspark.sql import DataFrame, SparkSession

from threadflow.analytics import sentiment, subjects
from threadflow.plans.comments import clean_comments
from threadflow.sources.archive import Archive


def _score_comments(archive: Archive) -> DataFrame:
    return sentiment.with_polarity(
        clean_comments(archive.comments()), "body", archive.lexicon()
    )


def comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cleaned comment with the lexicon, taking negation into account."""
    return _score_comments(Archive(spark, data_dir)).select(
        "comment_id", "post_id", "n_hits", "polarity_sum", "sentiment"
    )


def post_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment of each post in the log with the sentiment of its comments."""
    archive = Archive(spark, data_dir)
    return sentiment.compare_post_and_comment_sentiment(
        archive.messages(), archive.lexicon()
    )


def thread_polarization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly each thread is split between positive and negative comments."""
    return sentiment.compute_thread_polarization(
        _score_comments(Archive(spark, data_dir))
    )


def reply_sentiment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute parent-to-reply sentiment transitions for each community."""
    return sentiment.compute_sentiment_transitions(
        _score_comments(Archive(spark, data_dir))
    )


def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate lexicon predictions against manual labels, as a baseline for a trained model."""
    archive = Archive(spark, data_dir)
    comments_df = clean_comments(archive.comments())
    return sentiment.evaluate_lexicon(comments_df, archive.labels(), archive.lexicon())


def lexicon_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-lexicon words, such as slang, and infer their polarity from manual labels."""
    archive = Archive(spark, data_dir)
    return sentiment.find_lexicon_candidates(
        clean_comments(archive.comments()),
        archive.labels(),
        archive.read("sentiment_lexicon"),
        archive.stop_words(),
    )


def subject_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment towards each watched party, office and issue."""
    archive = Archive(spark, data_dir)
    return subjects.compute_daily_sentiment(
        _score_comments(archive), archive.watch_terms()
    )


def sentiment_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when sentiment towards a subject deviates from its trailing seven-day baseline."""
    archive = Archive(spark, data_dir)
    return subjects.detect_sentiment_shifts(
        _score_comments(archive), archive.watch_terms()
    )


def subject_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watched subject's share of mentions per community and week."""
    archive = Archive(spark, data_dir)
    return subjects.compute_share_of_voice(
        clean_comments(archive.comments()), archive.watch_terms()
    )


def subject_term_associations(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the top co-occurring terms for each watched subject, to show how it is framed."""
    archive = Archive(spark, data_dir)
    comments_df = clean_comments(archive.comments())
    return subjects.find_associated_terms(
        comments_df, archive.watch_terms(), archive.stop_words(), limit
    )


def subject_post_search(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the posts most relevant to each watched subject."""
    archive = Archive(spark, data_dir)
    return subjects.rank_relevant_posts(
        archive.posts(), archive.watch_terms(), archive.stop_words(), limit
    )
