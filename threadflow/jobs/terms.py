"""Term analysis jobs for posts and comments."""

from pyspark.sql import DataFrame, SparkSession

from threadflow.analytics import estimates, terms
from threadflow.plans.comments import clean_comments
from threadflow.sources.archive import Archive
from threadflow.sources.tables import write_table
from threadflow.workspace import resolve_output_dir


def top_terms_by_category(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the most frequent terms per post category (new or hot), excluding stop words."""
    archive = Archive(spark, data_dir)
    return terms.find_top_terms(archive.messages(), archive.stop_words(), limit)


def stop_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much post text each stop word removes, for tuning the stop word list."""
    archive = Archive(spark, data_dir)
    return terms.compute_stop_word_impact(
        archive.messages(), archive.read("stop_words")
    )


def tokenizer_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each community's text the ASCII tokenizer drops."""
    return terms.compute_tokenizer_loss(Archive(spark, data_dir).posts())


def vocabulary_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_posts: int = 2
) -> DataFrame:
    """Write the indexed ``vocabulary`` and per-post ``term_counts`` tables for topic modelling."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    term_counts = terms.term_counts(archive.posts(), archive.stop_words())
    vocabulary = write_table(
        terms.vocabulary(term_counts, min_posts), f"{output_dir}/vocabulary"
    )
    write_table(
        terms.index_term_counts(term_counts, vocabulary), f"{output_dir}/term_counts"
    )
    return vocabulary


def post_keywords(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the top keywords of each post, ranked by TF-IDF."""
    archive = Archive(spark, data_dir)
    return terms.extract_keywords(
        terms.term_counts(archive.posts(), archive.stop_words()), limit
    )


def community_distinctive_terms(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the post terms with the highest lift in each community relative to all others."""
    archive = Archive(spark, data_dir)
    return terms.find_distinctive_terms(archive.posts(), archive.stop_words(), limit)


def collocations(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Find bigram collocations in comments, for use as phrases in topic modelling."""
    archive = Archive(spark, data_dir)
    return terms.find_collocations(
        clean_comments(archive.comments()), archive.stop_words(), min_count
    )


def trending_terms(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return each day's comment terms with the largest spike relative to the previous week."""
    archive = Archive(spark, data_dir)
    return terms.find_trending_terms(
        clean_comments(archive.comments()), archive.stop_words(), limit
    )


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent trigrams in comments, such as slogans and unfiltered notices."""
    return estimates.estimate_frequent_phrases(
        clean_comments(Archive(spark, data_dir).comments())
    )
