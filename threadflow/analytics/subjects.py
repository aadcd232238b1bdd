"""Mention and sentiment analytics for watchlist subjects: parties, offices and issues."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, desc, explode, expr

from threadflow.analytics.terms import (
    TIE_DECIMALS,
    extract_post_terms,
    previous_week_window,
)
from threadflow.functions.text import tokenize
from threadflow.functions.times import utc_day, utc_week
from threadflow.operators.joins import skew_join
from threadflow.operators.ranking import deduplicate_by_key, top_n_per_group
from threadflow.operators.word_lists import (
    WordList,
    keep_words,
    remove_words,
    word_list,
)
from threadflow.workspace import materialize

# Standard BM25 parameters for term frequency saturation and length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def mentions(docs: DataFrame, watch_terms: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per document (keyed by ``key_cols``) and ``subject`` its ``tokens`` match."""
    tokens = docs.select(*key_cols, explode(array_distinct("tokens")).alias("term"))
    return tokens.join(watch_terms, "term").select(*key_cols, "subject").distinct()


def _build_watch_word_list(watch_terms: DataFrame) -> WordList:
    return word_list(watch_terms.selectExpr("term AS word"))


def _group_daily_mentions(
    scored_comments: DataFrame, watch_terms: DataFrame
) -> GroupedData:
    dated = scored_comments.filter("created IS NOT NULL").withColumn(
        "day", utc_day("created")
    )
    subject_mentions = mentions(
        dated, watch_terms, "comment_id", "day", "author", "polarity_sum"
    )
    return subject_mentions.groupBy("subject", "day")


def compute_daily_sentiment(
    scored_comments: DataFrame, watch_terms: DataFrame
) -> DataFrame:
    """Aggregate comment counts and sentiment by mentioned subject and day."""
    agg_exprs = [
        "count(*) AS n_comments",
        "count(DISTINCT author) AS n_authors",
        "count_if(polarity_sum > 0) AS n_positive",
        "count_if(polarity_sum < 0) AS n_negative",
        "avg(polarity_sum) AS mean_polarity",
    ]
    return _group_daily_mentions(scored_comments, watch_terms).agg(
        *map(expr, agg_exprs)
    )


def detect_sentiment_shifts(
    scored_comments: DataFrame,
    watch_terms: DataFrame,
    min_comments: int = 5,
    z_threshold: int = 3,
) -> DataFrame:
    """Flag days whose mean polarity is over ``z_threshold`` standard errors from the prior week."""
    daily_stats = _group_daily_mentions(scored_comments, watch_terms).agg(
        count("*").alias("n"),
        expr("sum(double(polarity_sum)) AS total"),
        expr("sum(pow(polarity_sum, 2)) AS squares"),
    )
    window = previous_week_window("subject")
    baseline = {
        f"base_{name}": F.sum(name).over(window) for name in ("n", "total", "squares")
    }
    # Cross-multiply to compare whole numbers, so a day exactly at the threshold does not alert.
    scaled_variance = "abs(base_n * base_squares - pow(base_total, 2))"
    is_anomaly = f"pow(total * base_n - base_total * n, 2) > {z_threshold**2} * n * {scaled_variance}"
    return daily_stats.withColumns(baseline).selectExpr(
        "subject",
        "day",
        "n AS n_comments",
        "total / n AS mean_polarity",
        "coalesce(base_n, 0) AS n_baseline",
        "base_total / base_n AS baseline_mean",
        f"sqrt({scaled_variance}) / base_n AS baseline_sd",
        f"(least(n, base_n) >= {min_comments:d} AND {is_anomaly}) IS TRUE AS alert",
    )


def compute_share_of_voice(comments: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Compute each subject's share of a community's weekly mentions, and its prior-week share."""
    dated = comments.filter("created IS NOT NULL").withColumns(
        {"week": utc_week("created"), "tokens": tokenize("body")}
    )
    prev_week = "ORDER BY unix_date(week) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return (
        mentions(dated, watch_terms, "comment_id", "community", "week")
        .groupBy("community", "week", "subject")
        .agg(count("*").alias("n_mentions"))
        .withColumn(
            "no_share", expr(f"max(0D) OVER (PARTITION BY community {prev_week})")
        )
        .withColumn(
            "share",
            expr("n_mentions / sum(n_mentions) OVER (PARTITION BY community, week)"),
        )
        .withColumn(
            "previous_share",
            expr(
                f"nvl(max(share) OVER (PARTITION BY community, subject {prev_week}), no_share)"
            ),
        )
        .drop("no_share")
    )


def find_associated_terms(
    comments: DataFrame,
    watch_terms: DataFrame,
    stop_words: WordList,
    limit: int = 20,
    min_comments: int = 2,
) -> DataFrame:
    """Return each subject's top co-occurring terms by Jaccard similarity of their comment sets."""
    docs = comments.select(
        "comment_id", array_distinct(tokenize("body")).alias("terms")
    )
    docs = docs.withColumn("watched", col("terms"))
    docs = keep_words(docs, "watched", _build_watch_word_list(watch_terms))
    docs = materialize(remove_words(docs, "terms", stop_words))
    matches = docs.withColumn("term", explode("watched")).join(watch_terms, "term")
    subject_mentions = deduplicate_by_key(matches, ["comment_id", "subject"])

    term_counts = docs.select(explode("terms").alias("term")).groupBy("term").count()
    subject_counts = subject_mentions.groupBy("subject").count()
    pair_counts = (
        subject_mentions.select("subject", explode("terms").alias("term"))
        .groupBy("subject", "term")
        .agg(count("*").alias("n_both"))
        .filter(f"n_both >= {min_comments:d}")
        .join(watch_terms, ["subject", "term"], "left_anti")
    )
    pair_counts = skew_join(pair_counts, term_counts.toDF("term", "n_term"), ["term"])
    pair_counts = skew_join(
        pair_counts, subject_counts.toDF("subject", "n_subject"), ["subject"]
    )
    scored = pair_counts.withColumn(
        "overlap", expr("n_both / (n_subject + n_term - n_both)")
    )
    top_terms = top_n_per_group(scored, ["subject"], [desc("overlap"), "term"], limit)
    return top_terms.select("subject", "rank", "term", "n_both", "overlap")


def rank_relevant_posts(
    posts: DataFrame, watch_terms: DataFrame, stop_words: WordList, limit: int = 20
) -> DataFrame:
    """Return each subject's top posts by BM25 score, using the subject's terms as the query."""
    post_terms = extract_post_terms(posts, stop_words).selectExpr(
        "post_id", "terms", "size(terms) AS length"
    )
    docs = materialize(
        keep_words(post_terms, "terms", _build_watch_word_list(watch_terms))
    ).filter("length > 0")
    corpus_stats = docs.selectExpr(
        "struct(count(*) AS size, avg(length) AS mean_length)"
    ).scalar()
    term_freqs = (
        docs.withColumn("term", explode("terms"))
        .groupBy("post_id", "length", "term")
        .agg(count("*").alias("tf"))
    )
    query_terms = (
        term_freqs.groupBy("term").agg(count("*").alias("df")).join(watch_terms, "term")
    )
    idf = "ln(1 + (corpus.size - df + 0.5D) / (df + 0.5D))"
    length_norm = (
        f"{BM25_K1}D * (1 - {BM25_B}D + {BM25_B}D * length / corpus.mean_length)"
    )
    scored = (
        skew_join(term_freqs, query_terms.withColumn("corpus", corpus_stats), ["term"])
        .groupBy("subject", "post_id")
        .agg(
            expr(
                f"sum({idf} * {BM25_K1 + 1}D * tf / (tf + {length_norm})) AS relevance"
            )
        )
    )
    order_by = [F.round("relevance", TIE_DECIMALS).desc(), "post_id"]
    top_posts = top_n_per_group(scored, ["subject"], order_by, limit)
    return top_posts.select("subject", "rank", "post_id", "relevance")
