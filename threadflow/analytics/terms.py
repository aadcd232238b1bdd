"""Term statistics: frequencies, vocabulary, keywords, collocations and trends."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode_outer,
    expr,
    length,
    log,
    negative,
    posexplode_outer,
    regexp_replace,
    sort_array,
    try_divide,
    unix_date,
    zeroifnull,
)

from threadflow.functions.text import explode_tokens, tokenize
from threadflow.functions.times import utc_day
from threadflow.operators.joins import skew_join
from threadflow.operators.ordered import number_rows
from threadflow.operators.ranking import top_n_per_group
from threadflow.operators.word_lists import (
    WordList,
    mask_words,
    keep_words,
    remove_words,
    word_list,
)
from threadflow.plans.posts import get_latest_posts
from threadflow.plans.sightings import drop_redeliveries, parse_selected_fields
from threadflow.workspace import materialize

BASELINE_DAYS = 7
# Round scores to this many decimals so that ties do not depend on floating-point summation order.
TIE_DECIMALS = 9


def previous_week_window(partition_col: str) -> WindowSpec:
    """Return a window over the seven calendar days before ``day``. Expects one row per key/day."""
    return (
        Window.partitionBy(partition_col)
        .orderBy(unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )


def with_terms(df: DataFrame, text_col: str, stop_words: WordList) -> DataFrame:
    """Add a ``terms`` column by tokenizing ``text_col`` and removing stop words."""
    return remove_words(df.withColumn("terms", tokenize(text_col)), "terms", stop_words)


def extract_post_terms(posts: DataFrame, stop_words: WordList) -> DataFrame:
    """Return the latest version of each post, with ``terms`` extracted from its body."""
    return with_terms(get_latest_posts(posts), "selftext", stop_words)


def term_counts(
    posts: DataFrame,
    stop_words: WordList,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Compute term frequencies (``tf``) per post and materialize them for reuse.

    Run-length encodes each post's sorted terms, so no task needs a hash table of all its posts.
    """
    run_ends = "transform(terms, (term, i) -> if(term = get(terms, i + 1), NULL, i))"
    tf_struct = (
        "struct(terms[at] AS term, bigint(at - nvl(get(ends, i - 1), -1)) AS tf)"
    )
    return store(
        extract_post_terms(posts, stop_words)
        .selectExpr("post_id", "sort_array(terms) AS terms")
        .selectExpr("*", f"array_compact({run_ends}) AS ends")
        .selectExpr("post_id", f"inline(transform(ends, (at, i) -> {tf_struct}))")
    )


def vocabulary(term_freqs: DataFrame, min_posts: int = 2) -> DataFrame:
    """Assign zero-based IDs to terms found in at least ``min_posts`` posts, most frequent first."""
    term_stats = (
        term_freqs.groupBy("term")
        .agg(F.sum("tf").alias("n_occurrences"), count("*").alias("n_posts"))
        .filter(f"n_posts >= {min_posts:d}")
        .withColumn("rarity", negative("n_occurrences"))
    )
    return number_rows(term_stats, [], ["rarity", "term"], "number").selectExpr(
        "term", "number - 1 AS term_id", "n_occurrences", "n_posts"
    )


def index_term_counts(term_freqs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Return term counts as (post_id, term_id, tf), dropping out-of-vocabulary terms."""
    indexed = skew_join(term_freqs, vocab.select("term", "term_id"), ["term"])
    return indexed.select("post_id", "term_id", "tf")


def extract_keywords(term_freqs: DataFrame, limit: int = 5) -> DataFrame:
    """Return each post's top terms by TF-IDF weight."""
    n_posts = term_freqs.select(count_distinct("post_id")).scalar()
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("df"))
    idf = doc_freqs.select("term", log((n_posts + 1) / (col("df") + 1)).alias("idf"))
    weighted = skew_join(term_freqs, idf, ["term"]).withColumn(
        "weight", expr("tf * idf")
    )
    order_by = [F.round("weight", TIE_DECIMALS).desc(), "term"]
    top_terms = top_n_per_group(weighted, ["post_id"], order_by, limit)
    return top_terms.select("post_id", "rank", "term", "tf", "weight")


def find_top_terms(
    messages: DataFrame, stop_words: WordList, limit: int = 20
) -> DataFrame:
    """Return the most frequent terms in post bodies for each listing category."""
    posts = drop_redeliveries(parse_selected_fields(messages, "category", "post_body"))
    counts = (
        with_terms(posts.filter("category IS NOT NULL"), "post_body", stop_words)
        .select("category", explode_tokens("terms").alias("term"))
        .groupBy("category", "term")
        .agg(count("*").alias("n_occurrences"))
    )
    top_terms = top_n_per_group(
        counts, ["category"], [desc("n_occurrences"), "term"], limit
    )
    return top_terms.select("category", "rank", "term", "n_occurrences")


def compute_stop_word_impact(
    messages: DataFrame, stop_word_table: DataFrame
) -> DataFrame:
    """Compute tokens removed, messages affected and share of all tokens for each stop word."""
    tokenized = (
        drop_redeliveries(parse_selected_fields(messages, "post_body"))
        .select(tokenize("post_body").alias("tokens"))
        .withColumn("length", array_size("tokens"))
    )
    # Each message has exactly one row with index 0 or null, so its length is only counted once.
    word_stats = materialize(
        keep_words(tokenized, "tokens", word_list(stop_word_table))
        .withColumn("tokens", sort_array("tokens"))
        .select("length", "tokens", posexplode_outer("tokens").alias("index", "word"))
        .groupBy("word")
        .agg(
            count("word").alias("n_removed"),
            expr(
                "count_if(word IS DISTINCT FROM get(tokens, index - 1)) AS n_messages"
            ),
            expr("sum(if(index > 0, 0, length)) AS n_tokens"),
        )
    )
    words = stop_word_table.groupBy("word").agg(
        expr("every(word_list != 'english') AS is_extra")
    )
    return (
        words.join(word_stats.drop("n_tokens"), "word", "left")
        .fillna(0)
        .withColumn(
            "share",
            try_divide("n_removed", word_stats.select(F.sum("n_tokens")).scalar()),
        )
    )


def compute_tokenizer_loss(posts: DataFrame) -> DataFrame:
    """Count the non-ASCII letters dropped by the default tokenizer in each community."""
    letters = regexp_replace(expr("coalesce(selftext, '')"), r"\P{L}+", "")
    letter_counts = (
        get_latest_posts(posts)
        .withColumn("letters", letters)
        .select(
            "community",
            length("letters").alias("total"),
            length(regexp_replace("letters", "[A-Za-z]+", "")).alias("lost"),
        )
    )
    agg_exprs = [
        "count(*) AS n_posts",
        "count_if(lost > 0) AS n_damaged",
        "count_if(lost > total - lost) AS n_mostly_lost",
        "sum(total) AS n_letters",
        "sum(lost) AS n_lost",
        "try_divide(sum(lost), sum(total)) AS lost_share",
    ]
    return letter_counts.groupBy("community").agg(*map(expr, agg_exprs))


def find_collocations(
    comments: DataFrame, stop_words: WordList, min_count: int = 5
) -> DataFrame:
    """Find bigrams that occur more often than expected if their terms were independent."""
    docs = mask_words(
        comments.select(tokenize("body").alias("tokens")), "tokens", stop_words
    )
    bigrams = materialize(
        docs.selectExpr("inline(arrays_zip(tokens, slice(tokens, 2, size(tokens))))")
        .toDF("first_term", "second_term")
        .dropna()
        .groupBy("first_term", "second_term")
        .agg(count("*").alias("n_pair"))
    )
    frequent_bigrams = bigrams.filter(f"n_pair >= {min_count:d}")
    for position in ("first", "second"):
        totals = bigrams.groupBy(f"{position}_term").agg(
            F.sum("n_pair").alias(f"n_{position}")
        )
        frequent_bigrams = skew_join(frequent_bigrams, totals, [f"{position}_term"])
    return (
        frequent_bigrams.withColumn("n_all", bigrams.select(F.sum("n_pair")).scalar())
        .filter(
            "CAST(n_pair AS DECIMAL(18)) * n_all > CAST(n_first AS DECIMAL(18)) * n_second"
        )
        .selectExpr(
            "first_term",
            "second_term",
            "n_pair",
            "double(n_pair) * n_all / (double(n_first) * n_second) AS lift",
        )
    )


def find_trending_terms(
    comments: DataFrame, stop_words: WordList, limit: int = 10, min_comments: int = 3
) -> DataFrame:
    """Return each day's top terms by growth in usage relative to the previous seven days."""
    dated = with_terms(comments.filter("created IS NOT NULL"), "body", stop_words)
    # explode_outer keeps comments without terms, so they still count toward the earliest day.
    daily_counts = materialize(
        dated.select("created", explode_outer(array_distinct("terms")).alias("term"))
        .groupBy(utc_day("created").alias("day"), "term")
        .agg(count("*").alias("n_comments"))
    )
    first_eligible_day = daily_counts.select(
        date_add(F.min("day"), BASELINE_DAYS)
    ).scalar()
    scored = (
        daily_counts.filter("term IS NOT NULL")
        .withColumn(
            "n_before",
            zeroifnull(F.sum("n_comments").over(previous_week_window("term"))),
        )
        .filter(
            (col("day") >= first_eligible_day) & (col("n_comments") >= min_comments)
        )
        .withColumn("surge", expr("n_comments / (n_before + 1)"))
    )
    top_terms = top_n_per_group(scored, ["day"], [desc("surge"), "term"], limit)
    return top_terms.select("day", "rank", "term", "n_comments", "n_before", "surge")


def find_distinctive_terms(
    posts: DataFrame, stop_words: WordList, limit: int = 10, min_posts: int = 2
) -> DataFrame:
    """Return each community's top post terms by lift over all other communities."""
    # Add a null sentinel term to every post so the same aggregation yields the post counts.
    counts = materialize(
        extract_post_terms(posts, stop_words)
        .selectExpr(
            "community",
            "explode(array_union(nvl(terms, array()), array(NULL))) AS term",
        )
        .groupBy("community", "term")
        .agg(count("*").alias("n_here"))
    )
    post_counts = counts.filter("term IS NULL").selectExpr(
        "community", "n_here AS posts_here"
    )
    global_counts = counts.groupBy("term").agg(F.sum("n_here").alias("n_everywhere"))
    frequent_terms = counts.filter(f"term IS NOT NULL AND n_here >= {min_posts:d}")
    term_stats = skew_join(frequent_terms, global_counts, ["term"]).withColumn(
        "n_elsewhere", expr("n_everywhere - n_here")
    )
    # Within a community, lift is proportional to this ratio. A scale of 25 avoids false ties.
    ratio = expr(
        "CAST(n_here AS DECIMAL(25, 12)) / CAST(n_elsewhere + 1 AS DECIMAL(13))"
    )
    return (
        top_n_per_group(term_stats, ["community"], [ratio.desc(), "term"], limit)
        .join(post_counts, "community")
        .withColumn("all_posts", post_counts.select(F.sum("posts_here")).scalar())
        .selectExpr(
            "community",
            "rank",
            "term",
            "n_here",
            "n_elsewhere",
            "(n_here / posts_here) / ((n_elsewhere + 1) / (all_posts - posts_here + 1)) AS lift",
        )
    )
