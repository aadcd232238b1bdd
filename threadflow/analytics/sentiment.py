"""Lexicon-based sentiment scoring of comments and posts, evaluated against manual labels."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, struct

from threadflow.analytics.terms import with_terms
from threadflow.functions.text import tokenize
from threadflow.operators.ranking import get_latest_rows
from threadflow.operators.word_lists import WordList
from threadflow.plans.comments import join_parent_comments
from threadflow.plans.sightings import (
    POST_KEY,
    MESSAGE_ORDER_COLUMNS,
    parse_observations,
)
from threadflow.workspace import materialize

SENTIMENTS = ("negative", "neutral", "positive")
# Tokens that flip the next word's polarity. "t" comes from tokenizing contractions like "isn't".
NEGATIONS = ("not", "no", "never", "t")


def with_polarity(df: DataFrame, text_col: str, lexicon: WordList) -> DataFrame:
    """Score a text column, adding ``tokens``, ``n_hits``, ``polarity_sum`` and ``sentiment``.

    Sums the polarity of each token found in the lexicon, flipping the sign after a negation.
    Null text yields nulls. Stop words are kept because some carry sentiment.
    """
    tokenized, polarity = lexicon.lookup(
        df.withColumn("tokens", tokenize(text_col)), "tokens"
    )
    token_score = f"({polarity}) * if(get(tokens, i - 1) IN {NEGATIONS}, -1, 1)"
    hits = expr(f"array_compact(transform(tokens, (token, i) -> {token_score}))")
    return (
        tokenized.withColumn("hits", hits)
        .withColumn(
            "polarity_sum", expr("aggregate(hits, 0L, (total, hit) -> total + hit)")
        )
        .selectExpr(
            *df.columns,
            "tokens",
            "array_size(hits) AS n_hits",
            "polarity_sum",
            f"get(array{SENTIMENTS}, int(sign(polarity_sum)) + 1) AS sentiment",
        )
    )


def compare_post_and_comment_sentiment(
    messages: DataFrame, lexicon: WordList
) -> DataFrame:
    """Compare each post's polarity with that of its comments, using its latest observation."""
    latest = get_latest_rows(
        parse_observations(messages, "post_body", "comments"),
        POST_KEY,
        *MESSAGE_ORDER_COLUMNS,
    )
    # Null votes distinguish the post's row from its comment rows.
    texts = latest.selectExpr(
        *POST_KEY,
        """inline(concat(
             array(struct(post_body AS body, bigint(NULL) AS votes)),
             nvl(transform(comments, c -> struct(c.body AS body, greatest(c.score, 1L) AS votes)),
                 array())))""",
    )
    agg_exprs = [
        "max(polarity_sum) FILTER (WHERE votes IS NULL) AS post_polarity",
        "int(count(votes)) AS n_comments",
        "avg(polarity_sum) FILTER (WHERE votes IS NOT NULL) AS mean_polarity",
        "sum(double(polarity_sum) * votes) / sum(votes) AS voted_polarity",
    ]
    return (
        with_polarity(texts, "body", lexicon)
        .groupBy(*POST_KEY)
        .agg(*map(expr, agg_exprs))
        .withColumn("opposed", expr("(post_polarity * mean_polarity < 0) IS TRUE"))
    )


def compute_thread_polarization(scored_comments: DataFrame) -> DataFrame:
    """Compute each thread's positive/negative comment balance, skipping threads with neither."""
    agg_exprs = [
        "count(*) AS n_comments",
        "count_if(polarity_sum > 0) AS n_positive",
        "count_if(polarity_sum < 0) AS n_negative",
        "stddev_pop(polarity_sum) AS polarity_sd",
        "count_if(score < 0) AS n_downvoted",
    ]
    thread_stats = scored_comments.groupBy("post_id").agg(*map(expr, agg_exprs))
    return thread_stats.filter("n_positive + n_negative > 0").selectExpr(
        "post_id",
        "n_comments",
        "n_positive",
        "n_negative",
        "2 * least(n_positive, n_negative) / (n_positive + n_negative) AS balance",
        "polarity_sd",
        "n_downvoted",
    )


def compute_sentiment_transitions(scored_comments: DataFrame) -> DataFrame:
    """Compute the parent-to-reply sentiment transition matrix for each community."""
    group_cols = ["community", "parent_sentiment", "reply_sentiment"]
    return (
        join_parent_comments(scored_comments, "community", "sentiment", "score")
        .withColumnRenamed("sentiment", "reply_sentiment")
        .groupBy(*group_cols)
        .agg(count("*").alias("n_replies"), avg("score").alias("mean_score"))
        .selectExpr(
            *group_cols,
            "n_replies",
            "n_replies / sum(n_replies) OVER (PARTITION BY community, parent_sentiment) AS share",
            "mean_score",
        )
    )


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return manual labels with a valid sentiment class as (comment_id, actual, holdout)."""
    valid_labels = labels.filter(f"sentiment IN {SENTIMENTS}")
    return valid_labels.withColumnRenamed("sentiment", "actual")


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Compute the full 3x3 confusion matrix. Shares on the diagonal are recall and precision."""
    cells = ", ".join(f"struct{pair}" for pair in product(SENTIMENTS, repeat=2))
    zero_counts = predictions.sparkSession.range(1).selectExpr(
        f"inline(array({cells}))", "0"
    )
    share_cols = {
        f"share_of_{label_col}": expr(
            f"try_divide(n_comments, sum(n_comments) OVER (PARTITION BY {label_col}))"
        )
        for label_col in ("actual", "predicted")
    }
    return (
        predictions.selectExpr("actual", "predicted", "1 AS n")
        .union(zero_counts)
        .groupBy("actual", "predicted")
        .agg(F.sum("n").alias("n_comments"))
        .withColumns(share_cols)
    )


def evaluate_lexicon(
    comments: DataFrame, labels: DataFrame, lexicon: WordList
) -> DataFrame:
    """Return the confusion matrix of lexicon predictions against manual labels."""
    scored = with_polarity(
        comments.join(filter_valid_labels(labels), "comment_id"), "body", lexicon
    )
    return compute_confusion_matrix(scored.withColumnRenamed("sentiment", "predicted"))


def find_lexicon_candidates(
    comments: DataFrame,
    labels: DataFrame,
    lexicon_table: DataFrame,
    stop_words: WordList,
    min_comments: int = 5,
    min_ratio: int = 3,
) -> DataFrame:
    """Score out-of-lexicon terms by positive-to-negative likelihood ratio in the training set."""
    train_labels = filter_valid_labels(labels).filter(
        "actual != 'neutral' AND NOT holdout"
    )
    # Add a null sentinel term to every comment so the same aggregation yields both class totals.
    counts = materialize(
        with_terms(comments.join(train_labels, "comment_id"), "body", stop_words)
        .selectExpr("actual", "explode(array_union(terms, array(NULL))) AS term")
        .groupBy("term")
        .agg(
            *(
                expr(f"count_if(actual = '{label}') AS n_{label}")
                for label in ("positive", "negative")
            )
        )
    )
    totals = (
        counts.filter("term IS NULL")
        .select(struct("n_positive", "n_negative"))
        .scalar()
    )
    pos = "(CAST(n_positive + 1 AS DECIMAL(16)) * (totals.n_negative + 2))"
    neg = "(CAST(n_negative + 1 AS DECIMAL(16)) * (totals.n_positive + 2))"
    return (
        counts.filter(
            f"term IS NOT NULL AND n_positive + n_negative >= {min_comments:d}"
        )
        .join(lexicon_table.selectExpr("word AS term"), "term", "left_anti")
        .withColumn("totals", totals)
        .selectExpr(
            "term",
            "n_positive",
            "n_negative",
            f"double{pos} / double{neg} AS ratio",
            f"int({pos} >= {min_ratio:d} * {neg}) - int({neg} >= {min_ratio:d} * {pos})"
            " AS suggested",
        )
    )
